"""Jobs over the current state of each item: backlog, orders, seller statements, promotions.

The fact table keeps earlier versions and exact copies of an item's row.
These jobs count an item once, by its rows with the greatest update time (an
unknown time is the earliest; rows that tie all count). Rows are first
aggregated per item and update time and then the latest of these is taken, so
both steps combine before they shuffle and no task holds all rows of an item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.functions import rules
from order_mart.functions.workdays import days_excl_weekend
from order_mart.operators.incremental import DEFAULT_AS_OF, DEFAULT_START
from order_mart.schemas import FACT_TABLE
from order_mart.session import tune_session
from order_mart.sources.schema_check import require_valid_inputs
from order_mart.sources.tables import load_inputs

# Fulfilment models by precedence, for an item whose rows disagree; a missing model comes last.
MODELS = ("PL", "MDS", "FDS", "OCF")


def all_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole fact table, once its columns are checked and the session is tuned to its size."""
    inputs = load_inputs(spark, source_dir)
    require_valid_inputs(inputs, (FACT_TABLE,))
    tune_session(spark, inputs.fact_bytes())
    return inputs.facts


def latest(facts: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Per key the aggregates ``values`` over its rows with the greatest update time."""
    versions = facts.groupBy(*keys, "item_updated_at_ts").agg(*[v.alias(n) for n, v in values.items()])
    newest = F.max(F.struct("item_updated_at_ts", *values)).alias("newest")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[f"newest.{n}" for n in values])


def model_rank() -> Column:
    """The place of a fact row's fulfilment model in MODELS, beyond them if it has none."""
    model = rules.fulfilment_model("seller_key", "shipping_by")
    rank = F.lit(len(MODELS))
    for i, name in reversed(list(enumerate(MODELS))):
        rank = F.when(model == name, F.lit(i)).otherwise(rank)
    return rank


def model_name(rank: str) -> Column:
    """The fulfilment model of a :func:`model_rank`."""
    return F.get(F.array(*[F.lit(m) for m in MODELS]), F.col(rank))


def backlog_history(
    spark: SparkSession, source_dir: str, first_day: dt.date = DEFAULT_START, last_day: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per day and fulfilment model: items opened, items closed and items open at the day's end.

    An item opens on its creation date. It closes, if its status is final, on
    the date of that status, but never before it opens.
    """
    items = latest(
        all_facts(spark, source_dir),
        ["sales_item_key"],
        {
            "opened": F.min("item_created_at_dt"),
            "done": F.bool_and(rules.has_status("status", rules.FINAL_STATUSES)),
            "status_dt": F.max("last_status_dt"),
            "model": F.min(model_rank()),
        },
    )
    closed = F.when(F.col("done"), F.greatest("opened", "status_dt"))
    events = F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(closed.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    # Everything before the first day counts as one day before it, and likewise after the last.
    before, after = first_day - dt.timedelta(days=1), last_day + dt.timedelta(days=1)
    day = F.least(F.greatest("day", F.lit(before)), F.lit(after)).alias("day")
    moves = items.select("model", F.inline(events)).where("day IS NOT NULL").select("model", day, "opened", "closed")
    daily = moves.groupBy("model", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    every_day = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    quiet = daily.select("model").distinct().select("model", every_day, F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    whole = daily.unionByName(quiet).groupBy("model", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # At this point a model has one row a day.
    running = "sum(opened - closed) OVER (PARTITION BY model ORDER BY day)"
    return (
        whole.withColumn("open_items", F.expr(running))
        .where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .select(
            F.col("day").alias("backlog_date"),
            model_name("model").alias("shipping_by_module"),
            "opened",
            "closed",
            "open_items",
        )
    )


def order_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: items, delivered items, delivery dates and working days until all was delivered."""
    delivered = rules.delivered_flag("status") == 1
    items = latest(
        all_facts(spark, source_dir),
        ["order_key", "sales_item_key"],
        {
            "created": F.min("item_created_at_dt"),
            "delivered": F.max(delivered),
            "dates": F.collect_set(F.when(delivered, F.col("last_del_status_dt"))),
        },
    )
    # One row per item and delivery date; the first one stands for the item.
    dated = items.select("order_key", "created", "delivered", F.posexplode_outer("dates").alias("place", "delivery"))
    is_item = F.coalesce("place", F.lit(0)) == 0
    orders = dated.groupBy("order_key").agg(
        F.count_if(is_item).alias("items"),
        F.count_if(is_item & F.col("delivered")).alias("delivered_items"),
        F.min("delivery").alias("first_delivery_dt"),
        F.max("delivery").alias("last_delivery_dt"),
        F.count_distinct("delivery").alias("delivery_dates"),
        F.min("created").alias("created"),
    )
    complete = F.col("items") == F.col("delivered_items")
    return orders.select(
        "order_key",
        "items",
        "delivered_items",
        complete.alias("fully_delivered"),
        "first_delivery_dt",
        "last_delivery_dt",
        "delivery_dates",
        F.when(complete, days_excl_weekend("created", "last_delivery_dt")).alias("creation_to_complete_wk"),
    )


def seller_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and month: delivered items with value and commission, and items lost after all.

    Lost items were returned, closed or rejected. The month is that of the
    item's operating date. Missing amounts count as 0.
    """
    items = latest(
        all_facts(spark, source_dir),
        ["sales_item_key"],
        {
            "operating_dt": F.max(rules.operating_date("status", "last_del_status_dt", "last_rej_status_dt")),
            "delivered": F.max(rules.delivered_flag("status") == 1),
            "seller_id": F.max("seller_key"),
            "item_value": F.max("item_value"),
            "seller_commission": F.max("seller_commission"),
        },
    )
    delivered = F.col("delivered")

    def total(amount: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(amount))), F.lit(0)).cast("decimal(22,2)")

    return (
        items.where(delivered | F.col("operating_dt").isNotNull())
        .groupBy("seller_id", F.trunc("operating_dt", "month").alias("month"))
        .agg(
            F.count_if(delivered).alias("delivered_items"),
            total("item_value", delivered).alias("delivered_value"),
            total("seller_commission", delivered).alias("commission"),
            F.count_if(~delivered).alias("lost_items"),
            total("item_value", ~delivered).alias("lost_value"),
        )
    )


def promotion_rule_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promotion rule: items and orders it was applied to, delivered items, and items with other rules too.

    All versions of an item count here: a rule that an earlier row names was applied.
    """
    listed = F.transform(F.split("sales_item_rules_applied", ","), lambda rule: F.trim(rule))
    named = F.array_distinct(F.filter(listed, lambda rule: rule != ""))
    rows = all_facts(spark, source_dir).select(
        "sales_item_key", "order_key", (rules.delivered_flag("status") == 1).alias("delivered"), named.alias("named")
    )
    uses = rows.select("*", F.explode("named").alias("rule_id"), (F.size("named") > 1).alias("combined"))
    # Repeated rows of an item collapse before the distinct counts.
    items = uses.groupBy("rule_id", "sales_item_key", "order_key").agg(
        F.max("delivered").alias("delivered"), F.max("combined").alias("combined")
    )
    item = F.col("sales_item_key")
    return items.groupBy("rule_id").agg(
        F.count_distinct(item).alias("items"),
        F.count_distinct("order_key").alias("orders"),
        F.count_distinct(F.when(F.col("delivered"), item)).alias("delivered_items"),
        F.count_distinct(F.when(F.col("combined"), item)).alias("combined_items"),
    )
