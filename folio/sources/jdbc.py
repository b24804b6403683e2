"""Relational database source and sink over JDBC.

The sink drops and re-creates the table and bulk-loads it with batched
inserts from every partition in parallel; errors propagate and fail the job.
The source reads a table or query, split into parallel reads by a numeric
column or explicit predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: dict | None = None,
    batch_size: int = 10_000,
) -> None:
    """Drop, create and load ``table`` (``mode=overwrite`` without truncate)."""
    writer = df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    predicates: Sequence[str] | None = None,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table or ``(query) alias`` as a frame, read in parallel when split."""
    props = properties or {}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if column:
        return spark.read.jdbc(
            url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
