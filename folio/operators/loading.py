"""Preparing corpus tables for a relational bulk load.

Array literals ``{"a","b"}`` break on colons, backslashes and double quotes,
and delimited metadata breaks on vertical bars, so those characters are
removed first.  All steps are narrow column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import text
from folio.operators.questions import CORPUS_VIEWS_SQL

# Characters removed from list items: colon, backslash, double quote.
LIST_ITEM_BREAKERS = ':\\"'
# Characters removed from titles: backslash, vertical bar.
TITLE_BREAKERS = "\\|"


def sanitize_list(df: DataFrame, column: str) -> DataFrame:
    """Each item loses every colon, backslash and double quote; items left
    empty are dropped; order, repeats, spaces and case are kept."""
    cleaned = F.transform(column, lambda x: text.strip_chars(x, LIST_ITEM_BREAKERS))
    return df.select("paper_id", F.filter(cleaned, lambda x: x != "").alias(column))


def sanitize_meta(meta: DataFrame) -> DataFrame:
    """Ids trimmed of edge white space; titles without backslashes and bars."""
    return meta.select(
        text.trim_ws("paper_id").alias("paper_id"),
        "subject",
        "dt",
        text.strip_chars("title", TITLE_BREAKERS).alias("title"),
    )


def list_literals(df: DataFrame, column: str, literal_column: str) -> DataFrame:
    """``(paper_id, <literal_column>)``: the list as a bulk-load array literal."""
    return df.select("paper_id", text.array_literal(column).alias(literal_column))


def bulk_text_lines(literals: DataFrame, literal_column: str) -> DataFrame:
    """``paper_id:{...}`` text lines of the bulk-load file."""
    return literals.select(F.concat(F.col("paper_id"), F.lit(":"), F.col(literal_column)).alias("value"))


# --------------------------------------------------------------------------
# reference SQL (DuckDB, over the raw line tables)

_SANITIZED_AUTHORS = """
  SELECT paper_id,
         list_filter(list_transform(authors, lambda x: replace(replace(replace(x, ':', ''), '\\', ''), '"', '')),
                     lambda x: x <> '') AS authors
  FROM authors
"""

SANITIZE_AUTHOR_LISTS_SQL = CORPUS_VIEWS_SQL + f"SELECT paper_id, authors FROM ({_SANITIZED_AUTHORS})"

_SANITIZED_META = r"""
  SELECT regexp_replace(paper_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS paper_id,
         subject, dt, replace(replace(title, '\', ''), '|', '') AS title
  FROM meta
"""

SANITIZE_META_SQL = CORPUS_VIEWS_SQL + f"SELECT paper_id, subject, dt, title FROM ({_SANITIZED_META})"

BULK_LOAD_META_SQL = SANITIZE_META_SQL

BULK_LOAD_AUTHOR_LISTS_SQL = CORPUS_VIEWS_SQL + f"""
SELECT paper_id, '{{' || array_to_string(list_transform(authors, lambda x: '"' || x || '"'), ',') || '}}'
       AS authors_literal
FROM ({_SANITIZED_AUTHORS})
"""

BULK_LOAD_WORD_LISTS_SQL = CORPUS_VIEWS_SQL + """
SELECT paper_id, '{' || array_to_string(list_transform(
         list_filter(list_transform(words, lambda x: replace(replace(replace(x, ':', ''), '\\', ''), '"', '')),
                     lambda x: x <> ''), lambda x: '"' || x || '"'), ',') || '}' AS words_literal
FROM words
"""

PAPERS_PER_SUBJECT_YEAR_SQL = CORPUS_VIEWS_SQL + """
SELECT subject, year(dt)::INTEGER AS year, count(*)::BIGINT AS rows, count(DISTINCT paper_id)::BIGINT AS papers
FROM meta GROUP BY subject, year(dt)
"""
