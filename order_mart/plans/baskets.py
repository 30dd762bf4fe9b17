"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.plans.current_items import all_facts

# Products of one order that are paired in one task; larger orders are paired in parts.
PART_PRODUCTS = 1000
MIN_ORDERS = 2


def pair_counts(lines: DataFrame, min_orders: int = MIN_ORDERS, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, with the orders of both and of each.

    ``lines``: order_key, product_key, in any number of copies. Products that
    too few orders hold make no pair and are left out before any are formed.
    A large order is cut into parts and every two parts meet in a task of
    their own, so no task forms all pairs of it.
    """
    held = lines.where("order_key IS NOT NULL AND product_key IS NOT NULL").select("order_key", "product_key").distinct()
    orders = held.groupBy("product_key").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    kept = held.join(orders, "product_key")
    large = kept.groupBy("order_key").agg(F.ceil(F.count("*") / part_products).cast("int").alias("parts")).where("parts > 1")
    dealt = kept.join(large, "order_key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("product_key"), F.col("parts")).cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))

    def side(name: str, own: str, other: str) -> DataFrame:
        return dealt.select(
            "order_key", F.col("part").alias(own), every_part.alias(other), F.col("product_key").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}")
        )

    pairs = side("a", "part_a", "part_b").join(side("b", "part_b", "part_a"), ["order_key", "part_a", "part_b"])
    together = pairs.where("product_a < product_b").groupBy("product_a", "product_b", "orders_a", "orders_b")
    return together.agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that two or more orders hold, and their lift.

    Above a lift of 1 customers order the two together more often than chance
    would have it. Status and quantity do not matter.
    """
    lines = all_facts(spark, source_dir).select("order_key", "product_key")
    baskets = lines.where("product_key IS NOT NULL").agg(F.count_distinct("order_key")).first()[0]
    return pair_counts(lines).select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together") * F.lit(baskets) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )
