"""A table kept as numbered Parquet versions under one folder.

Each write adds partition ``version=<n+1>``; readers see the highest version.
A version appears only when its write job commits, so a failed or repeated
apply never leaves a half-written table behind, and earlier versions stay
readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Errors of reading a folder that is missing or empty.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def latest_version(spark: SparkSession, path: str) -> int:
    """The highest committed version number, 0 when there is none."""
    try:
        row = spark.read.parquet(path).agg(F.max("version")).first()
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_STORED:
            raise
        return 0
    return int(row[0]) if row and row[0] is not None else 0


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the highest version (partition pruned to that folder)."""
    v = latest_version(spark, path)
    return spark.read.parquet(path).where(F.col("version") == v).drop("version")


def write_version(df: DataFrame, path: str) -> int:
    """Store ``df`` as the next version; returns its number."""
    v = latest_version(df.sparkSession, path) + 1
    df.withColumn("version", F.lit(v)).write.mode("append").partitionBy("version").parquet(path)
    return v
