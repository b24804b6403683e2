"""Ranking helpers that keep sorting bounded and distributed.

``top_k`` is a global top-k: Spark plans ``orderBy(...).limit(k)`` as
``TakeOrderedAndProject`` (a bounded heap per partition, then a merge), and
the rank is numbered over at most k rows.  ``top_k_per_group`` filters
``row_number() <= k``; Spark inserts a partial ``WindowGroupLimit`` before the
shuffle, so a hot group never sends more than k rows per input partition.
``sequential_index`` numbers every row of a table in a total order without
a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import scratch_path


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their 1-based position in ``rank_col``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of every group in ``order``, ranked from 1 within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def sequential_index(
    df: DataFrame, order: Sequence[Column], id_col: str, start: int = 0, partitions: int | None = None
) -> DataFrame:
    """Every row of ``df`` with its position in ``order`` (from ``start``).

    The rows are range-partitioned and sorted; each row takes its position
    inside its partition from ``monotonically_increasing_id`` and adds the
    number of rows in earlier partitions (a table of one row per partition,
    broadcast - its size is bounded by the partition count, not the data).
    The sorted, numbered table is written as Parquet into the session's
    checkpoint folder before the offsets are counted, so both reads see the
    same numbering even when tasks are retried on other executors.  ``order``
    must be a total order for the positions to be deterministic.
    """
    spark = df.sparkSession
    n = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered_path = scratch_path(spark, "sequential_index")
    ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).write.parquet(numbered_path)
    local = spark.read.parquet(numbered_path)
    per_part = local.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    bounds = per_part.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_off"))
    numbered = local.join(F.broadcast(bounds), "_part")
    position = F.col("_off") + F.col("_mono") - F.col("_first") + F.lit(start)
    return numbered.select(*df.columns, position.cast("long").alias(id_col))


def maximum_before(df: DataFrame, key: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``(key, out)``: the greatest ``value`` of all rows with a smaller ``key``, whose values are unique.

    Each range of keys has a running maximum of its own, which is compared with
    that of all earlier ranges (one row per partition, broadcast).  The ranges are
    stored first, so that both reads see the same ones.
    """
    spark = df.sparkSession
    n = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "maximum_before")
    df.select(key, value).repartitionByRange(n, key).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_part").agg(F.max(value).alias("_max")).select("_part", F.max("_max").over(earlier).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.withColumn("_running", F.max(value).over(inside)).join(F.broadcast(ranges), "_part")
    return running.select(key, F.greatest("_running", "_before").alias(out))


def dense_index(df: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """``(key, id)``: distinct values of ``key`` numbered 0, 1, ... in code-point order."""
    return sequential_index(df.select(key).distinct(), [F.asc(key)], id_col)
