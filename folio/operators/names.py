"""Author names as persons: different spellings of one name brought together."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from folio.functions import text
from folio.operators.questions import CORPUS_VIEWS_SQL, author_paper_counts

_LETTER_ALONE = r"^\p{L}\.?$"


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC, in which a letter and its accent are one character where possible."""
    return names.str.normalize("NFC")


def split_names(names: DataFrame) -> DataFrame:
    """``names`` with ``family`` and ``given``: lower-case, with single spaces; names of white space alone are left out.

    The family name stands before the first comma, or else is the last word.
    """
    plain = text.trim_ws(F.regexp_replace(F.lower(composed("author")), r"[ \t\n\r\f\x0B]+", " "))
    names = names.withColumn("_name", plain).where("_name <> ''")
    comma, family = F.instr("_name", ","), F.substring_index("_name", " ", -1)
    before = F.substring_index("_name", ",", 1)
    after = F.expr("substring(_name, instr(_name, ',') + 1)")
    rest = F.expr("left(_name, length(_name) - length(substring_index(_name, ' ', -1)))")
    return names.select(
        "*", F.trim(F.when(comma > 0, before).otherwise(family)).alias("family"), F.trim(F.when(comma > 0, after).otherwise(rest)).alias("given")
    ).drop("_name")


def resolve_author_names(authors: DataFrame) -> DataFrame:
    """``(author, person, occurrences)``: for each stored name the person's most frequent name, and how often all its names occur.

    Names with the same parts are one person.  A given name of one letter joins
    the person of that family whose longer given name starts with the letter, if
    there is exactly one; otherwise all such initials are a person of their own.
    """
    names = split_names(author_paper_counts(authors))
    initial = F.col("given").rlike(_LETTER_ALONE)
    names = names.withColumn("initial", initial).withColumn("letter", F.substring("given", 1, 1))
    whole = names.where((~F.col("initial")) & (F.length("given") > 1)).groupBy("family", "letter")
    only = whole.agg(F.min("given").alias("_one"), F.max("given").alias("_other")).where("_one = _other").select("family", "letter", "_one", F.lit(True).alias("initial"))
    named = names.join(only, ["family", "letter", "initial"], "left")
    given = F.when(F.col("initial"), F.coalesce("_one", "letter")).otherwise(F.col("given"))
    person = Window.partitionBy("family", "_given")
    best = F.first("author").over(person.orderBy(F.desc("cnt"), "author"))
    return named.withColumn("_given", given).select("author", best.alias("person"), F.sum("cnt").over(person).alias("occurrences"))


# Reference SQL (DuckDB, over the raw line tables).
RESOLVED_AUTHOR_NAMES_SQL = CORPUS_VIEWS_SQL + r"""
, plain AS (SELECT author, count(*) AS cnt, trim(regexp_replace(lower(nfc_normalize(author)), '[ \t\n\r\f\x0B]+', ' ', 'g')) AS name
            FROM paper_authors GROUP BY author),
  parts AS (SELECT author, cnt,
                   trim(CASE WHEN contains(name, ',') THEN split_part(name, ',', 1) ELSE split_part(name, ' ', -1) END) AS family,
                   trim(CASE WHEN contains(name, ',') THEN substr(name, strpos(name, ',') + 1)
                             ELSE left(name, length(name) - length(split_part(name, ' ', -1))) END) AS given
            FROM plain WHERE name <> ''),
  whole AS (SELECT DISTINCT family, given FROM parts WHERE length(given) > 1 AND NOT regexp_full_match(given, '\p{L}\.?')),
  named AS (SELECT author, cnt, family,
                   CASE WHEN NOT regexp_full_match(given, '\p{L}\.?') THEN given
                        WHEN (SELECT count(*) FROM whole w WHERE w.family = p.family AND left(w.given, 1) = left(p.given, 1)) = 1
                        THEN (SELECT min(w.given) FROM whole w WHERE w.family = p.family AND left(w.given, 1) = left(p.given, 1))
                        ELSE left(given, 1) END AS given
            FROM parts p)
SELECT author, first_value(author) OVER (PARTITION BY family, given ORDER BY cnt DESC, author) AS person,
       (sum(cnt) OVER (PARTITION BY family, given))::BIGINT AS occurrences
FROM named
"""
