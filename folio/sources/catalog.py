"""Catalog tables and views for SQL over the corpus.

Tables are written as Parquet through ``saveAsTable``.  With ``location`` the
table's files live there (an external table over our own copy); without it
they go to the session's warehouse.  Inputs are only read, never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(spark: SparkSession, name: str) -> str:
    """``database.name`` in the current database, so a temporary view of the
    same name never shadows the catalog table."""
    if "." in name:
        return name
    return f"{_quote_ident(spark.catalog.currentDatabase())}.{_quote_ident(name)}"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name, never a temporary view of that name."""
    return spark.table(qualified(spark, name))


def save_table(df: DataFrame, name: str, location: str | None = None, partition_by: list[str] | None = None) -> None:
    """Drop ``name`` if it exists, then store ``df`` under it (overwrite)."""
    spark = df.sparkSession
    name = qualified(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def create_corpus_tables(meta: DataFrame, authors: DataFrame, words: DataFrame) -> None:
    """Replace the managed catalog tables ``paper_meta``, ``authors`` and ``words``, which hold copies of the rows."""
    for name, df in (("paper_meta", meta), ("authors", authors), ("words", words)):
        save_table(df, name)


def overwrite_subject_partition(spark: SparkSession, table: str, subject: str, rows: DataFrame) -> None:
    """Replace the ``subject`` partition of a subject-partitioned metadata table
    with ``rows`` of that subject; every other partition is left untouched.

    A static partition spec makes the overwrite touch exactly one partition,
    and an empty input empties it.
    """
    view = "_folio_partition_rows"
    rows.where(F.col("subject") == subject).select("paper_id", "dt", "title").createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {qualified(spark, table)} PARTITION (subject = {_quote_literal(subject)}) "
        f"SELECT paper_id, dt, title FROM {view}"
    )
    spark.catalog.dropTempView(view)


def materialize_long_table(df: DataFrame, list_column: str, item_column: str, name: str,
                           location: str | None = None) -> None:
    """Store the exploded form ``(paper_id, <item_column>)`` of a list table."""
    long = df.select("paper_id", F.explode(list_column).alias(item_column))
    save_table(long, name, location)


def register_corpus_views(
    meta: DataFrame, authors: DataFrame, words: DataFrame, cache: bool = False
) -> DataFrame:
    """Expose ``meta``, ``authors``, ``words`` and the long views
    ``paper_authors`` and ``paper_words`` to ad-hoc SQL.

    With ``cache=True`` the three tables are persisted (memory, spilling to
    disk).  Returns ``(view, rows)``, the row count of every view.
    """
    if cache:
        meta, authors, words = meta.persist(), authors.persist(), words.persist()
    views = {
        "meta": meta,
        "authors": authors,
        "words": words,
        "paper_authors": authors.select("paper_id", F.explode("authors").alias("author")),
        "paper_words": words.select("paper_id", F.explode("words").alias("word")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("view"), "rows") for name, df in views.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
