"""Data-quality audits of a report run: fan-out, orphans, duplicates, calendar checks.

The report deliberately keeps the source's row multiplication and dirty
keys; these jobs measure them so a run can be watched. Counts that combine
several tables are computed as one aggregation over a tagged union of narrow
key columns rather than as joins of aggregates, so each audit is one shuffle
of small rows, pre-aggregated map-side, whatever the key skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.functions.rules import HOUSE_LABEL_SELLERS
from order_mart.functions.workdays import DEFAULT_WEEKEND, WorkCalendar, working_days_between
from order_mart.operators.durations import (
    LEAD_TIMES_HOLIDAY,
    LEAD_TIMES_WEEKEND,
    add_day_numbers,
    duration_sql,
)
from order_mart.operators.incremental import DEFAULT_START, updated_since
from order_mart.operators.joins import bounded_broadcast, left_join
from order_mart.plans.item_views import enriched_rows
from order_mart.schemas import FACT_TABLE
from order_mart.session import tune_session
from order_mart.sources.schema_check import input_schema_check as _schema_check
from order_mart.sources.schema_check import require_valid_inputs
from order_mart.sources.tables import Inputs, load_inputs, sql_over_frames

# Tables of the six lookups' joins, facts included.
_LOOKUPS = (
    FACT_TABLE,
    "retail_app_order_items",
    "retail_app_employees",
    "retail_app_stores",
    "product",
    "comm_sub_old",
    "comm_sub",
)


def _inputs(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> Inputs:
    """The inputs, after checking that the listed tables are usable."""
    inputs = load_inputs(spark, source_dir)
    require_valid_inputs(inputs, tables)
    tune_session(spark, inputs.fact_bytes() if FACT_TABLE in tables else None)
    return inputs


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def join_fanout_audit(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """One row: extract rows, report rows, and report rows matched by each lookup."""
    inputs = _inputs(spark, source_dir, _LOOKUPS)
    extract = updated_since(inputs.facts, start)
    enriched = enriched_rows(inputs, start)
    shape = {
        "store_key": "bigint",
        "store_name": "string",
        "matched_product_key": "bigint",
        "legacy_id": "bigint",
        "sub_sku": "string",
        "seller_key": "bigint",
    }
    extract_side = extract.select(
        F.lit(False).alias("is_report"), *[F.lit(None).cast(t).alias(c) for c, t in shape.items()]
    )
    report_side = enriched.select(F.lit(True).alias("is_report"), *shape)
    rows = extract_side.unionByName(report_side)
    return rows.agg(
        _count_where(~F.col("is_report")).alias("extract_rows"),
        _count_where(F.col("is_report")).alias("report_rows"),
        F.count("store_key").alias("store_matched"),
        _count_where(F.col("store_key").isNotNull() & F.col("store_name").isNotNull()).alias("store_named"),
        F.count("matched_product_key").alias("product_matched"),
        F.count("legacy_id").alias("legacy_matched"),
        F.count("sub_sku").alias("period_matched"),
        _count_where(F.col("seller_key").isin(*HOUSE_LABEL_SELLERS)).alias("pl_rows"),
    )


def _tagged(df: DataFrame, key: str, tag: int) -> DataFrame:
    return df.select(F.col(key).cast("bigint").alias("sales_item_key"), F.lit(tag).alias("tag"))


def fanout_items(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Sales items that the lookups multiply into more report rows than extract rows."""
    inputs = _inputs(spark, source_dir, _LOOKUPS)
    extract = updated_since(inputs.facts, start)
    keys = (
        _tagged(extract, "sales_item_key", 0)
        .unionByName(_tagged(enriched_rows(inputs, start), "sales_item_key", 1))
        .unionByName(_tagged(inputs.app_items, "item_key", 2))
        .unionByName(_tagged(inputs.legacy_ids, "id", 3))
    )
    per_key = keys.groupBy("sales_item_key").agg(
        *[
            _count_where(F.col("tag") == i).alias(name)
            for i, name in enumerate(["fact_rows", "report_rows", "app_rows", "legacy_rows"])
        ]
    )
    return per_key.where(F.col("report_rows") > F.col("fact_rows")).select(
        "sales_item_key", "fact_rows", "report_rows", "app_rows", "legacy_rows"
    )


def legacy_lookup_fanout(
    spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START
) -> DataFrame:
    """Per extracted item: its rows, its legacy-id matches, and the rows a left join leaves."""
    inputs = _inputs(spark, source_dir, (FACT_TABLE, "comm_sub_old"))
    extract = updated_since(inputs.facts, start)
    keys = _tagged(extract, "sales_item_key", 0).unionByName(_tagged(inputs.legacy_ids, "id", 1))
    per_key = keys.groupBy("sales_item_key").agg(
        _count_where(F.col("tag") == 0).alias("fact_rows"),
        _count_where(F.col("tag") == 1).alias("legacy_matches"),
    )
    return per_key.where(F.col("fact_rows") > 0).select(
        "sales_item_key",
        "fact_rows",
        "legacy_matches",
        (F.col("fact_rows") * F.greatest(F.col("legacy_matches"), F.lit(1))).alias("joined_rows"),
    )


def _orphan_counts(name: str, used: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """One row: distinct non-NULL used keys and how many the lookup lacks."""
    used = used.toDF("k").where(F.col("k").isNotNull()).distinct()
    found = lookup_keys.toDF("lk").where(F.col("lk").isNotNull()).distinct()
    matched = left_join(used, found, [("k", "lk")])
    return matched.agg(
        F.lit(name).alias("lookup"),
        F.count(F.lit(1)).alias("used_keys"),
        _count_where(F.col("lk").isNull()).alias("orphan_keys"),
    )


def lookup_orphans(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Per lookup: keys the extract uses and keys the lookup table lacks."""
    inputs = _inputs(spark, source_dir, _LOOKUPS)
    extract = updated_since(inputs.facts, start)
    items = extract.select(F.col("sales_item_key").alias("k"))
    app_rows = inputs.app_items.join(items, F.col("item_key") == F.col("k"), "left_semi")
    clients = app_rows.select("client_key")
    reached = inputs.employees.join(
        clients.where(F.col("client_key").isNotNull()).distinct().withColumnRenamed("client_key", "c"),
        F.col("client_key") == F.col("c"),
        "left_semi",
    )
    parts = [
        _orphan_counts("retail_app_employees", clients, inputs.employees.select("client_key")),
        _orphan_counts("retail_app_stores", reached.select("store_key"), inputs.stores.select("store_key")),
        _orphan_counts("product", extract.select("product_key"), inputs.product.select("product_key")),
        _orphan_counts("comm_sub", extract.select("sku"), inputs.periods.select("sku")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values; each is written with its length, and NULL as ``-``."""
    quoted = ["`" + c.replace("`", "``") + "`" for c in columns]
    parts = [f"coalesce(concat(length(string({c})), ':', string({c})), '-')" for c in quoted]
    return F.expr(f"unhex(sha2(concat({', '.join(parts)}), 256))")


def fact_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales items stored in more than one fact row: copies versus newer versions.

    All fact rows are read, without the date filter. Distinct rows compare
    all columns with NULL equal to NULL, by a SHA-256 digest of the row, so
    that only key, update time and digest are shuffled and not the wide rows.
    Both group-bys combine map-side before they shuffle, so a pile of exact
    copies or one item with a huge share of rows never reaches one task whole.
    """
    facts = _inputs(spark, source_dir, (FACT_TABLE,)).facts
    rows = facts.select("sales_item_key", "item_updated_at_ts", row_digest(facts.columns).alias("digest"))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("sales_item_key").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("item_updated_at_ts").alias("versions"),
        F.max("item_updated_at_ts").alias("latest_update"),
    )
    return per_key.where(F.col("rows") > 1)


def negative_lead_times(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Per lead-time column: rows with a negative value, NULL rows and the smallest value.

    One aggregate over the extract gives a single row, which is then turned
    into the 43 durations; an empty extract gives them too, with counts of 0.
    """
    inputs = _inputs(spark, source_dir, (FACT_TABLE, "public_holidays"))
    extract = updated_since(inputs.facts, start)
    calendar = WorkCalendar.from_table(inputs.holidays, DEFAULT_WEEKEND)
    weekend_only = calendar.without_holidays()
    numbered, hol = add_day_numbers(extract, LEAD_TIMES_HOLIDAY, calendar, "hol")
    numbered, wk = add_day_numbers(numbered, LEAD_TIMES_WEEKEND, weekend_only, "wk")
    durations = duration_sql(LEAD_TIMES_HOLIDAY, calendar, None, hol)
    durations.update(duration_sql(LEAD_TIMES_WEEKEND, weekend_only, None, wk))
    values = numbered.selectExpr(*[f"{sql} AS `{name}`" for name, sql in durations.items()])
    counts = [
        f"struct('{name}' AS duration, count_if(`{name}` < 0) AS negative_rows, "
        f"count_if(`{name}` IS NULL) AS null_rows, min(`{name}`) AS min_days)"
        for name in durations
    ]
    return values.selectExpr(f"array({', '.join(counts)}) AS counts").selectExpr("inline(counts)")


def holiday_calendar_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per holiday date: listings, distinct names, unnamed listings, and whether on a weekend."""
    holidays = _inputs(spark, source_dir, ("public_holidays",)).holidays
    holidays = holidays.where(F.col("holiday_date").isNotNull())
    name = F.nullif(F.trim("holiday_name"), F.lit(""))
    per_date = holidays.groupBy("holiday_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.lower(name)).alias("names"),
        _count_where(name.isNull()).alias("unnamed"),
    )
    # dayofweek: Sunday = 1 ... Friday = 6, Saturday = 7.
    return per_date.withColumn("on_weekend", F.dayofweek("holiday_date").isin(6, 7))


def working_day_calendar(
    spark: SparkSession,
    source_dir: str,
    first_day: dt.date = dt.date(2021, 1, 1),
    last_day: dt.date = dt.date(2024, 12, 31),
    weekend: tuple[str, ...] = DEFAULT_WEEKEND,
) -> DataFrame:
    """Calendar dimension: every date with weekend and holiday flags and running numbers.

    By default it spans the years 2021 to 2024, whatever holidays are listed.
    ``wk_number`` counts the non-weekend days from the first day up to and including each date and
    ``hol_number`` those that are not holidays either, so the working days
    between two dates are a difference of two numbers.
    """
    inputs = _inputs(spark, source_dir, ("public_holidays",))
    calendar = WorkCalendar.from_table(inputs.holidays, weekend)
    days = (last_day - first_day).days + 1
    before = first_day - dt.timedelta(days=1)
    dates = spark.range(0, days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("cal_date"))
    holiday_dates = (
        inputs.holidays.select(F.col("holiday_date").alias("h"))
        .where(F.col("h").isNotNull())
        .distinct()
    )
    flagged = left_join(dates, bounded_broadcast(holiday_dates), [("cal_date", "h")])
    # Spark's dayofweek counts Sunday = 1 ... Saturday = 7; the calendar Monday = 0.
    weekend_days = [(d + 1) % 7 + 1 for d in calendar.weekend]
    return flagged.select(
        "cal_date",
        F.date_format("cal_date", "EEEE").alias("weekday"),
        F.dayofweek("cal_date").isin(*weekend_days).alias("is_weekend"),
        F.col("h").isNotNull().alias("is_holiday"),
        working_days_between(before, "cal_date", calendar.without_holidays()).alias("wk_number"),
        working_days_between(before, "cal_date", calendar).alias("hol_number"),
    )


def input_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per missing or unusable input column; empty means the report may run."""
    return _schema_check(spark, source_dir)


# Daily update volume of the extract, written in SQL over registered frames:
# rows and items updated per day, and how many of those rows were sold
# through the retail app.
DAILY_UPDATES_SQL = """
WITH app AS (SELECT DISTINCT item_key FROM app_items)
SELECT f.item_updated_at_dt AS update_date,
       COUNT(*) AS updated_rows,
       COUNT(DISTINCT f.sales_item_key) AS updated_items,
       COUNT(a.item_key) AS app_rows
FROM extract f
LEFT JOIN app a ON a.item_key = f.sales_item_key
GROUP BY f.item_updated_at_dt
"""


def daily_updates_sql(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Updated rows and items per day, run as SQL over the extract and the app-item frames."""
    inputs = _inputs(spark, source_dir, (FACT_TABLE, "retail_app_order_items"))
    frames = {"extract": updated_since(inputs.facts, start), "app_items": inputs.app_items}
    return sql_over_frames(spark, DAILY_UPDATES_SQL, frames)
