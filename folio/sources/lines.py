"""Readers for the three delimited corpus files.

* metadata shards: ``paper_id PIPE subject PIPE date PIPE title``
* author list file: ``paper_id:name PIPE name ...``
* word-bag file:    ``paper_id:word PIPE word ...``

Each reader takes a DataFrame of raw lines in a ``value`` column (as produced
by ``spark.read.text`` or by a Parquet table of landed lines) so the parse is
one narrow ``select``: no shuffle, pushed-down projection, built-in
expressions only.  Dirty lines are tolerated: byte-order marks anywhere,
edge white space and carriage returns, ``https://`` ids, vertical bars in
titles, short lines and bad dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import text


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a text file or folder, or of a Parquet table with ``value``."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    # Carriage returns inside a title do not end a line.
    return spark.read.text(path, lineSep="\n")


def _clean(lines: DataFrame) -> DataFrame:
    return lines.select(text.clean_line("value").alias("t")).where(F.col("t") != "")


def parse_list_lines(lines: DataFrame, column: str, keep_empty: bool = False) -> DataFrame:
    """Parse ``id:item PIPE item`` lines into ``(paper_id, <column> array<string>)``.

    One leading web scheme is removed, then the line splits at its first
    colon, so colons inside names survive.  Items are kept exactly as
    written, empty ones included; a line with nothing after the colon gives
    an empty list (``keep_empty=True`` gives ``[""]`` instead, the historical
    reading).
    """
    t = text.strip_scheme("t")
    parts = F.split(t, ":", 2)
    rest = F.coalesce(F.get(parts, 1), F.lit(""))
    items = F.split(rest, r"\|", -1) if keep_empty else text.split_items(rest)
    return _clean(lines).select(F.get(parts, 0).alias("paper_id"), items.alias(column))


def parse_author_lines(lines: DataFrame) -> DataFrame:
    """``(paper_id, authors)`` from the author list file, one row per line."""
    return parse_list_lines(lines, "authors")


def parse_word_lines(lines: DataFrame) -> DataFrame:
    """``(paper_id, words)`` from the word-bag file, one row per line."""
    return parse_list_lines(lines, "words")


def parse_meta_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(paper_id, subject, dt date, title)`` from metadata shard lines.

    A line splits into at most four fields, so a vertical bar inside a title
    stays in the title.  Missing fields and unreadable dates become NULL.
    With ``strict=True`` a short line or a bad date fails the job.
    """
    f = F.split(F.col("t"), r"\|", 4)
    dt = text.parse_date(F.get(f, 2))
    out = _clean(lines).select(
        text.strip_scheme(text.trim_ws(F.get(f, 0))).alias("paper_id"),
        F.get(f, 1).alias("subject"),
        dt.alias("dt"),
        F.get(f, 3).alias("title"),
        F.size(f).alias("_fields"),
    )
    if strict:
        # A filter cannot be pruned away, so every row passes the check.
        bad = (F.col("_fields") < 4) | F.col("dt").isNull()
        message = F.concat(F.lit("malformed metadata line for id "), F.col("paper_id"))
        out = out.where(F.when(bad, F.raise_error(message)).isNull())
    return out.select("paper_id", "subject", "dt", "title")


def meta_line_text():
    """The metadata shard line of a row: ``paper_id|subject|dt|title``."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("paper_id", "subject", "dt", "title")]
    return F.concat_ws("|", *fields)


def format_meta_line(meta: DataFrame) -> DataFrame:
    """The metadata shard text form, one ``value`` per row, no byte-order mark."""
    return meta.select(meta_line_text().alias("value"))


def format_list_line(df: DataFrame, column: str) -> DataFrame:
    """The ``id:item PIPE item`` text form of a list table."""
    return df.select(
        F.concat(F.col("paper_id"), F.lit(":"), F.array_join(F.col(column), "|")).alias("value")
    )


# DuckDB statements that state the three parses above; each reads the raw
# line table of the same name and is used as a sub-query by the reference SQL
# of the questions.
PARSED_LIST_LINES_SQL = r"""
SELECT paper_id,
       CASE WHEN rest = '' THEN []::VARCHAR[] ELSE string_split(rest, '|') END AS {column}
FROM (
  SELECT CASE WHEN strpos(t, ':') > 0 THEN substr(t, 1, strpos(t, ':') - 1) ELSE t END AS paper_id,
         CASE WHEN strpos(t, ':') > 0 THEN substr(t, strpos(t, ':') + 1) ELSE '' END AS rest
  FROM (
    SELECT regexp_replace(t0, '^https?://', '') AS t
    FROM (
      SELECT regexp_replace(replace(value, chr(65279), ''),
                            '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t0
      FROM {table}
    ) WHERE t0 <> ''
  )
)
"""

PARSED_AUTHOR_LINES_SQL = PARSED_LIST_LINES_SQL.format(column="authors", table="author_lines")
PARSED_WORD_LINES_SQL = PARSED_LIST_LINES_SQL.format(column="words", table="word_lines")

PARSED_META_LINES_SQL = r"""
SELECT regexp_replace(regexp_replace(f[1], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
                      '^https?://', '') AS paper_id,
       f[2] AS subject,
       CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(f[3] AS DATE) END AS dt,
       CASE WHEN len(f) >= 4 THEN array_to_string(f[4:], '|') END AS title
FROM (
  SELECT string_split(t0, '|') AS f
  FROM (
    SELECT regexp_replace(replace(value, chr(65279), ''),
                          '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t0
    FROM meta_lines
  ) WHERE t0 <> ''
)
"""
