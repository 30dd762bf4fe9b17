"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_mart.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) of every id in ``links`` (a, b).

    Links are re-hung in alternating steps onto the smallest neighbour, first
    of the larger ends and then of the smaller ones, until each hangs on the
    smallest id of its component. Each step is a grouped minimum and a join, and
    leaves no more links than before.
    """
    links = written(links.where("a != b").select("a", "b").distinct(), "links")
    while not _settled(links):
        links = written(_hang(_hang(links, larger=True), larger=False), "links")
    stars = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component_id"))
    return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every larger end has one smaller end, which is never a larger end itself."""
    low, high = F.least("a", "b"), F.greatest("a", "b")
    ends = links.select(low.alias("low"), F.explode(F.array(low, high)).alias("id"))
    ids = ends.groupBy("id").agg(F.min("low").alias("least"), F.max("low").alias("most"))
    return ids.where("least != most").isEmpty()


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang onto each end's smallest neighbour its larger neighbours, or its smaller ones and itself."""
    a, b = F.col("a"), F.col("b")
    if larger:
        sides = links.select("a", "b").unionByName(links.select(b.alias("a"), a.alias("b")))
    else:
        sides = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    least = sides.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    hung = sides.join(least, "a")
    if larger:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a != b").distinct()
