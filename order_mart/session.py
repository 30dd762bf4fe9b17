"""Session settings the report's plans rely on.

The fact table has 101 columns and the report 166. Spark's default
``spark.sql.codegen.maxFields`` (100) would turn off the vectorised Parquet
reader for the fact scan and whole-stage code generation for the report's
projection, so jobs raise it (never lower it). The plans also count on
adaptive execution, on by default, to switch joins to broadcast at run time
and to split skewed join partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Lower bound for spark.sql.codegen.maxFields: wider than the report's 166 columns.
MIN_CODEGEN_FIELDS = 256

# Target bytes of one shuffle partition before adaptive coalescing, and the
# growth of the facts' on-disk bytes once decoded into shuffle rows.
SHUFFLE_PARTITION_BYTES = 512 * 1024 * 1024
SHUFFLE_EXPANSION = 3.0
MAX_SHUFFLE_PARTITIONS = 500_000
# Coalesced partition and scan split size once the facts pass LARGE_INPUT_BYTES:
# fewer, larger tasks and output files than the 64 MiB and 128 MiB defaults.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
LARGE_INPUT_BYTES = 100 * 1024**3


def shuffle_partitions_for(input_bytes: int) -> int:
    """Shuffle partitions so that the facts' shuffles stay near 512 MiB per task."""
    wanted = math.ceil(input_bytes * SHUFFLE_EXPANSION / SHUFFLE_PARTITION_BYTES)
    return max(1, min(wanted, MAX_SHUFFLE_PARTITIONS))


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from a file listing (contents are not read)."""
    sizes = spark.read.format("binaryFile").load(path).agg(F.sum("length").alias("n"))
    return int(sizes.first().n or 0)


def tune_session(spark: SparkSession, fact_bytes: int | None = None) -> None:
    """Raise session settings to the report's width and, given it, the facts' size.

    ``spark.sql.codegen.maxFields`` covers the 166 columns. With ``fact_bytes``,
    the initial shuffle partition count is raised (never lowered) to
    :func:`shuffle_partitions_for`; adaptive execution then coalesces small
    partitions back to its advisory size. For inputs of 100 GiB and more the
    advisory size and the scan split size are raised to 256 MiB, halving the
    number of tasks and output files; the vectorised reader decodes a split in
    batches, so task memory does not grow with it.
    """
    fields = int(spark.conf.get("spark.sql.codegen.maxFields", "100"))
    if fields < MIN_CODEGEN_FIELDS:
        spark.conf.set("spark.sql.codegen.maxFields", str(MIN_CODEGEN_FIELDS))
    if fact_bytes is not None:
        wanted = shuffle_partitions_for(fact_bytes)
        current = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        if wanted > current:
            spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    if fact_bytes is not None and fact_bytes >= LARGE_INPUT_BYTES:
        for key, default in (
            ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"),
            ("spark.sql.files.maxPartitionBytes", "128MB"),
        ):
            if _bytes(spark.conf.get(key, default)) < ADVISORY_PARTITION_BYTES:
                spark.conf.set(key, str(ADVISORY_PARTITION_BYTES))


def _bytes(setting: str) -> int:
    """A Spark size setting such as ``64MB`` or ``67108864`` in bytes."""
    text = setting.strip().lower().removesuffix("b")
    units = {"k": 1024, "m": 1024**2, "g": 1024**3, "t": 1024**4}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming progress and intermediate tables go under it. The setting is
    the cluster's; a job fails rather than fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")
