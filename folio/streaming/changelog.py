"""Changelog tables written by streaming ``foreachBatch`` sinks.

Every micro-batch writes its changed rows into partition ``batch_id=<n>``
with dynamic partition overwrite.  A micro-batch that is replayed after a
failure (Structured Streaming re-runs the last uncommitted batch with the
same id and the same input) rewrites exactly its own partition, so the sink
is idempotent and, together with the query checkpoint, exactly-once.

Readers resolve the current state per key as the row of the latest batch
(merge on read).  A periodic compaction can rewrite the log as one batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.sources.versioned import NOTHING_STORED


def write_batch(df: DataFrame, path: str, batch_id: int, sort_by: Sequence[str] = ()) -> None:
    """Store ``df`` as the changes of micro-batch ``batch_id`` (replaces a replay).

    ``sort_by`` orders rows inside each file, so Parquet row-group statistics
    let later lookups by those keys skip most of the log."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All logged changes (of batches before ``before``), or None if nothing is logged."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_STORED:
            raise
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    return log


def latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key (``batch_id`` dropped)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
