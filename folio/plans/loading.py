"""Jobs over the delimited corpus files under ``root``: parsing, cleaning,
catalog tables, bulk loads and corpus summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import corpus, listings, loading
from folio.operators import questions as q_ops
from folio.session import scratch_path
from folio.sources import catalog, jdbc, lines, tables

# Session setting naming the database that bulk loads go to.
JDBC_URL_CONF = "spark.folio.jdbc.url"


def parse_meta_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The metadata shards as a typed table (paper_id, subject, dt, title).

    With ``strict`` a short line or a bad date fails the job."""
    return lines.parse_meta_lines(tables.table(spark, root, "meta_lines"), strict)


def parse_author_lines(spark: SparkSession, root: str) -> DataFrame:
    """The author list file as (paper_id, ordered author names)."""
    return tables.authors(spark, root)


def parse_word_lines(spark: SparkSession, root: str) -> DataFrame:
    """The word-bag file as (paper_id, ordered tokens)."""
    return tables.words(spark, root)


def sanitize_meta(spark: SparkSession, root: str) -> DataFrame:
    """Metadata cleaned for a relational bulk load: trimmed ids, titles without backslashes or bars."""
    return loading.sanitize_meta(tables.meta(spark, root))


def sanitize_author_lists(spark: SparkSession, root: str) -> DataFrame:
    """Author lists cleaned for array literals: no colons, backslashes, quotes or empty names."""
    return loading.sanitize_list(tables.authors(spark, root), "authors")


def _load(spark: SparkSession, df: DataFrame, table: str, column_types: str, name: str) -> DataFrame:
    """Drop, create and bulk-load ``table`` and read it back.

    The database is the one named by ``spark.folio.jdbc.url``.  Without one
    the rows are staged as a Parquet table in the checkpoint folder and
    read back from there, so the job still runs end to end.
    """
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        jdbc.write_jdbc_table(df, url, table, column_types)
        return jdbc.read_jdbc_table(spark, url, table)
    staged = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(staged)
    return spark.read.parquet(staged)


def bulk_load_meta(spark: SparkSession, root: str) -> DataFrame:
    """Replace table ``paper_meta(url, subject, dt, title)`` with the sanitised
    metadata; returns the rows read back after the load."""
    rows = loading.sanitize_meta(tables.meta(spark, root)).withColumnRenamed("paper_id", "url")
    loaded = _load(spark, rows, "paper_meta", "url VARCHAR(1024), subject VARCHAR(256), title VARCHAR(32000)",
                   "paper_meta")
    return loaded.select(F.col("url").alias("paper_id"), "subject", F.col("dt").cast("date"), "title")


def _bulk_lists(spark: SparkSession, df: DataFrame, column: str, table: str, output: str | None) -> DataFrame:
    literal = f"{column}_literal"
    literals = loading.list_literals(df, column, literal)
    out = output or scratch_path(spark, f"{table}_bulk")
    loading.bulk_text_lines(literals, literal).write.mode("overwrite").text(out)
    rows = literals.select(F.col("paper_id").alias("url"), F.col(literal).alias(column))
    loaded = _load(spark, rows, table, f"url VARCHAR(1024), {column} CLOB", table)
    return loaded.select(F.col("url").alias("paper_id"), F.col(column).alias(literal))


def bulk_load_author_lists(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Bulk-load text ``paper_id:{"a","b"}`` and table ``authors(url, authors)``."""
    clean = loading.sanitize_list(tables.authors(spark, root), "authors")
    return _bulk_lists(spark, clean, "authors", "authors", output)


def bulk_load_word_lists(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Bulk-load text ``paper_id:{"w","v"}`` and table ``words(url, words)``."""
    clean = loading.sanitize_list(tables.words(spark, root), "words")
    return _bulk_lists(spark, clean, "words", "words", output)


def create_corpus_tables(spark: SparkSession, root: str) -> DataFrame:
    """Managed catalog tables ``paper_meta``, ``authors`` and ``words``; returns ``paper_meta``."""
    corpus_tables = tables.Corpus.load(spark, root)
    catalog.create_corpus_tables(corpus_tables.meta, corpus_tables.authors, corpus_tables.words)
    return catalog.read_table(spark, "paper_meta")


def overwrite_subject_partition(spark: SparkSession, root: str, subject: str = "cs",
                                location: str | None = None) -> DataFrame:
    """Build the subject-partitioned metadata table from the landed rows, then
    replace the ``subject`` partition with the parsed metadata shard rows."""
    table = "paper_meta_by_subject"
    initial = corpus.extract_meta(tables.table(spark, root, "raw_papers")).select("paper_id", "dt", "title", "subject")
    catalog.save_table(initial, table, location or scratch_path(spark, table), partition_by=["subject"])
    catalog.overwrite_subject_partition(spark, table, subject, tables.meta(spark, root))
    return catalog.read_table(spark, table).select("paper_id", "subject", "dt", "title")


def materialize_paper_authors(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the long author table (one row per author occurrence) as catalog table ``paper_authors``."""
    catalog.materialize_long_table(tables.authors(spark, root), "authors", "author", "paper_authors",
                                   location or scratch_path(spark, "paper_authors"))
    return catalog.read_table(spark, "paper_authors")


def materialize_paper_words(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the long word table (one row per token occurrence) as catalog table ``paper_words``."""
    catalog.materialize_long_table(tables.words(spark, root), "words", "word", "paper_words",
                                   location or scratch_path(spark, "paper_words"))
    return catalog.read_table(spark, "paper_words")


def register_corpus_views(spark: SparkSession, root: str, cache: bool = False) -> DataFrame:
    """Views ``meta``, ``authors``, ``words``, ``paper_authors``, ``paper_words``;
    returns the row count of each."""
    c = tables.Corpus.load(spark, root)
    return catalog.register_corpus_views(c.meta, c.authors, c.words, cache)


def papers_per_subject_year(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings and distinct papers per (subject, year of dt)."""
    meta = tables.meta(spark, root)
    return meta.groupBy("subject", F.year("dt").alias("year")).agg(
        F.count("*").alias("rows"), F.count_distinct("paper_id").alias("papers")
    )


def _subject_ids(meta: DataFrame) -> DataFrame:
    return meta.where(F.col("subject").isNotNull()).select("paper_id", "subject").distinct()


def approx_distinct_authors_by_subject(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per subject (one
    mergeable sketch per subject, built map-side)."""
    ids = _subject_ids(tables.meta(spark, root))
    rows = ids.join(tables.authors(spark, root), "paper_id", "left")
    names = rows.select("subject", F.explode_outer("authors").alias("author"))
    return names.groupBy("subject").agg(F.approx_count_distinct("author", rsd).alias("authors"))


def approx_distinct_words_by_subject(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size per subject."""
    ids = _subject_ids(tables.meta(spark, root))
    rows = ids.join(tables.words(spark, root), "paper_id", "left")
    toks = rows.select("subject", F.explode_outer("words").alias("word"))
    return toks.groupBy("subject").agg(F.approx_count_distinct("word", rsd).alias("words"))


def consolidate_corpus(
    spark: SparkSession, root: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """One record per paper from the three corpus files, with what each paper lacks.

    The records are stored as the table ``output``.  Metadata lines that lack a
    field go to the table ``quarantine`` with the name of their file."""
    short = listings.short_meta_lines(tables.table(spark, root, "meta_lines"))
    short.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "short_meta_lines"))
    corpus_tables = tables.Corpus.load(spark, root)
    path = output or scratch_path(spark, "consolidated")
    listings.consolidated(corpus_tables.meta, corpus_tables.authors, corpus_tables.words).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_meta_file(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Parse metadata shards stored as text files."""
    return lines.parse_meta_lines(lines.read_lines(spark, path), strict)


# Reference SQL (DuckDB, over the raw line tables): rows of every view.
REGISTER_CORPUS_VIEWS_SQL = q_ops.CORPUS_VIEWS_SQL + """
SELECT 'meta' AS view, count(*)::BIGINT AS rows FROM meta
UNION ALL SELECT 'authors', count(*) FROM authors
UNION ALL SELECT 'words', count(*) FROM words
UNION ALL SELECT 'paper_authors', count(*) FROM paper_authors
UNION ALL SELECT 'paper_words', count(*) FROM paper_words
"""
