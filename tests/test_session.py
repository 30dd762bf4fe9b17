"""Session sizing: shuffle partitions follow the facts' size and are never lowered."""

from __future__ import annotations

from order_mart.schemas import FACT_TABLE
from order_mart.session import input_bytes, shuffle_partitions_for, tune_session

GIB = 1024**3


def test_partitions_scale_with_input():
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(100 * 1024 * GIB) == 500_000
    assert shuffle_partitions_for(10 * GIB) == 60


def test_tune_never_lowers(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    size = input_bytes(spark, f"{sf001}/{FACT_TABLE}.parquet")
    assert size > 0
    tune_session(spark, size)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert int(spark.conf.get("spark.sql.codegen.maxFields")) >= 256


def test_large_inputs_raise_the_advisory_size(spark):
    keys = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.shuffle.partitions",
    )
    before = {k: spark.conf.get(k) for k in keys}
    try:
        tune_session(spark, 200 * GIB)
        assert spark.conf.get(keys[0]) == spark.conf.get(keys[1]) == str(256 * 1024 * 1024)
        assert int(spark.conf.get(keys[2])) == shuffle_partitions_for(200 * GIB)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
