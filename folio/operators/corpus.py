"""Landed paper records: derive the corpus tables, de-duplicate, report
quality, and merge harvest increments.

``raw`` is the landed JSON-lines table: ``source_file`` (``<area>/<file>``)
and six ``array<string>`` fields ``title abstract date subject url authors``.
A record's paper id is its first URL with one web scheme removed, and its
subject area is the folder of ``source_file``.  Rows without a first URL have
no id and are left out of every derived table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import text
from folio.sources.lines import PARSED_META_LINES_SQL

RAW_FIELDS = ("title", "abstract", "date", "subject", "url", "authors")
RAW_COLUMNS = ("source_file", *RAW_FIELDS)


def with_paper_id(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``paper_id`` and ``category``, rows without a first URL removed."""
    return raw.where(text.first_item("url").isNotNull()).select(
        text.paper_id_from_url("url").alias("paper_id"),
        text.subject_from_path("source_file").alias("category"),
        *RAW_COLUMNS,
    )


def extract_meta(raw: DataFrame) -> DataFrame:
    """``(paper_id, subject, dt, title)``: first date and first title (line
    feeds deleted) of every landed row; nothing is de-duplicated."""
    return with_paper_id(raw).select(
        "paper_id",
        F.col("category").alias("subject"),
        text.parse_date(text.first_item("date")).alias("dt"),
        text.clean_title(text.first_item("title")).alias("title"),
    )


def extract_authors(raw: DataFrame) -> DataFrame:
    """``(paper_id, authors)``: the list exactly as landed, NULL as empty."""
    return with_paper_id(raw).select(
        "paper_id", F.coalesce("authors", F.array().cast("array<string>")).alias("authors")
    )


def stop_word_list(stop_words: DataFrame | Iterable[str]) -> list[str]:
    """The stop list, a fixed table of one language's function words, as Python strings."""
    if isinstance(stop_words, DataFrame):
        return sorted(r.word for r in stop_words.select("word").where("word is not null").distinct().collect())
    return sorted(set(stop_words))


def extract_words(raw: DataFrame, stop_words: DataFrame | Iterable[str], min_length: int = 4) -> DataFrame:
    """``(paper_id, words)``: the first abstract tokenised into its ordered bag."""
    stops = stop_word_list(stop_words)
    return with_paper_id(raw).select(
        "paper_id", text.abstract_tokens(text.first_item("abstract"), stops, min_length).alias("words")
    )


def _whole_row():
    return F.struct(*[F.col(c) for c in RAW_COLUMNS])


def _row_fingerprint():
    """A SHA-256 fingerprint of a whole landed row.  Counting distinct rows by
    fingerprint moves a few bytes per row through the shuffle instead of whole
    abstracts.  The row is written as JSON with its nulls, so a missing list
    differs from an empty one and list boundaries count."""
    return F.sha2(F.to_json(_whole_row(), {"ignoreNullFields": "false"}), 256)


def dedupe_raw_papers(raw: DataFrame) -> DataFrame:
    """One landed row per (paper_id, category): the greatest row comparing
    source_file, then title, abstract, date, subject, url, authors (lists
    element by element, NULL lowest).  A max aggregate, so a paper repeated
    many times collapses map-side before the shuffle."""
    best = with_paper_id(raw).groupBy("paper_id", "category").agg(F.max(_whole_row()).alias("_r"))
    return best.select("paper_id", "category", *[F.col(f"_r.{c}").alias(c) for c in RAW_COLUMNS])


def duplicate_listings_report(raw: DataFrame) -> DataFrame:
    """Papers stored more than once: ``(paper_id, rows, categories, files,
    exact_repeats)``.  Identical rows are counted first, by row fingerprint,
    so exact repeats of a hot paper collapse map-side before the per-paper
    step and no abstract crosses the shuffle."""
    keyed = with_paper_id(raw).select("paper_id", "category", "source_file", _row_fingerprint().alias("_k"))
    copies = keyed.groupBy("paper_id", "category", "source_file", "_k").agg(F.count("*").alias("c"))
    per_paper = copies.groupBy("paper_id").agg(
        F.sum("c").alias("rows"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.count_distinct("source_file").alias("files"),
        F.count("*").alias("_distinct"),
    )
    return per_paper.where(F.col("rows") >= 2).select(
        "paper_id", "rows", "categories", "files", (F.col("rows") - F.col("_distinct")).alias("exact_repeats")
    )


def raw_papers_quality_report(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, rows lacking a URL, title, abstract or valid first
    date, rows with an https id, and exact repeats.  The per-row checks are
    evaluated before the shuffle; identical rows are counted by fingerprint."""
    def empty(c: str):
        return F.col(c).isNull() | (F.size(c) == 0)

    flags = {
        "no_url": empty("url"),
        "no_title": empty("title"),
        "no_abstract": empty("abstract"),
        "bad_date": empty("date") | text.parse_date(text.first_item("date")).isNull(),
        "https_ids": F.coalesce(text.first_item("url").startswith("https://"), F.lit(False)),
    }
    flagged = raw.select(
        "source_file", _row_fingerprint().alias("_k"), *[cond.alias(name) for name, cond in flags.items()]
    )
    copies = flagged.groupBy("source_file", "_k", *flags.keys()).agg(F.count("*").alias("c"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("c").alias("rows"),
        *[F.sum(F.when(F.col(name), F.col("c")).otherwise(0)).alias(name) for name in flags],
        F.count("*").alias("_distinct"),
    )
    return per_file.select(
        "source_file", "rows", *flags.keys(), (F.col("rows") - F.col("_distinct")).alias("repeated")
    )


# --------------------------------------------------------------------------
# harvest increments


def record_paper_id(identifier) -> F.Column:
    """A harvest identifier ``oai:<namespace>:<id>`` reduced to ``<id>``."""
    return F.regexp_replace(identifier, r"^oai:[^:]*:", "")


def record_landed_id(identifier) -> F.Column:
    """A harvest identifier ``oai:<host>:<id>`` in the landed id form
    ``<host>/abs/<id>``, the key the landed archive uses for the same paper."""
    return F.regexp_replace(identifier, r"^oai:([^:]*):", "$1/abs/")


def _versions(records: DataFrame, to_id) -> DataFrame:
    """``(paper_id, state)`` of every record; the greatest version of a paper is the current one.

    Order: latest datestamp, then latest response time; at a full tie a
    deletion wins, otherwise the greatest first title.
    """
    dc = F.col("metadata.`oai_dc:dc`")
    return records.select(
        to_id(F.col("header.identifier")).alias("paper_id"),
        F.struct(
            text.parse_date(F.col("header.datestamp")).alias("datestamp"),
            F.col("response_date").alias("response_date"),
            F.coalesce(F.col("header._status") == "deleted", F.lit(False)).alias("deleted"),
            text.first_item(dc.getField("dc:title")).alias("title"),
            F.col("metadata").isNull().alias("no_metadata"),
            F.col("header.setSpec").alias("sets"),
            F.coalesce(dc.getField("dc:creator"), F.array().cast("array<string>")).alias("authors"),
            text.parse_date(text.first_item(dc.getField("dc:date"))).alias("first_date"),
        ).alias("state"),
    )


def winning_records(records: DataFrame) -> DataFrame:
    """The winning harvest record per paper id: ``(paper_id, removed,
    datestamp, sets, title, authors, first_date)``, where ``removed`` marks a
    deletion or a record without metadata."""
    best = _versions(records, record_paper_id).groupBy("paper_id").agg(F.max("state").alias("w"))
    return best.select(
        "paper_id",
        (F.col("w.deleted") | F.col("w.no_metadata")).alias("removed"),
        F.col("w.datestamp").alias("datestamp"),
        F.col("w.sets").alias("sets"),
        F.col("w.title").alias("title"),
        F.col("w.authors").alias("authors"),
        F.col("w.first_date").alias("first_date"),
    )


def landed_papers_table(raw: DataFrame) -> DataFrame:
    """The papers table ``(paper_id, state, origin)`` from the landed archive:
    per paper id the row with the greatest source_file (remaining fields break
    ties), as a version older than any harvest record."""
    best = with_paper_id(raw).groupBy("paper_id").agg(F.max(_whole_row()).alias("_r"))
    state = F.struct(
        F.lit(None).cast("date").alias("datestamp"),
        F.lit(None).cast("timestamp").alias("response_date"),
        F.lit(False).alias("deleted"),
        text.first_item("_r.title").alias("title"),
        F.lit(False).alias("no_metadata"),
        F.lit(None).cast("array<string>").alias("sets"),
        F.coalesce("_r.authors", F.array().cast("array<string>")).alias("authors"),
        text.parse_date(text.first_item("_r.date")).alias("first_date"),
    )
    return best.select("paper_id", state.alias("state"), F.lit("landed").alias("origin"))


def merge_increment(papers: DataFrame, records: DataFrame) -> DataFrame:
    """A papers table after a harvest batch: each paper keeps its greatest state.

    Deletions stay in the table as versions, so neither an older record that
    arrives late nor the same batch once more changes a paper.
    """
    harvested = _versions(records, record_landed_id).withColumn("origin", F.lit("harvest"))
    best = papers.unionByName(harvested).groupBy("paper_id").agg(F.max(F.struct("state", "origin")).alias("_b"))
    return best.select("paper_id", "_b.state", "_b.origin")


def live_papers(papers: DataFrame) -> DataFrame:
    """``(paper_id, title, authors, first_date, origin)`` of the papers that are not deleted."""
    live = papers.where(~F.col("state.deleted") & ~F.col("state.no_metadata"))
    return live.select("paper_id", "state.title", "state.authors", "state.first_date", "origin")


# --------------------------------------------------------------------------
# reference SQL (DuckDB, over the landed and harvested tables)

_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END"

_LANDED = """
  SELECT regexp_replace(url[1], '^https?://', '') AS paper_id, split_part(source_file, '/', 1) AS category,
         source_file, title, abstract, date, subject, url, authors
  FROM raw_papers WHERE url[1] IS NOT NULL
"""

EXTRACT_META_SQL = f"""
SELECT paper_id, category AS subject, {_DATE.format(x="date[1]")} AS dt,
       replace(title[1], chr(10), '') AS title
FROM ({_LANDED})
"""

EXTRACT_AUTHORS_SQL = f"""
SELECT paper_id, coalesce(authors, []::VARCHAR[]) AS authors FROM ({_LANDED})
"""

EXTRACT_WORDS_SQL = rf"""
SELECT paper_id,
       list_filter(
         list_transform(
           regexp_extract_all(
             regexp_replace(regexp_replace(coalesce(abstract[1], ''), '\\\\n', ' ', 'g'),
                            '\$[^$\n]*\$', ' ', 'g'),
             '[A-Za-z_]+'),
           lambda x: lower(x)),
         lambda x: length(x) >= 4 AND NOT list_contains(s.sw, x)) AS words
FROM ({_LANDED}) l, (SELECT list(word) AS sw FROM stop_words) s
"""

_RANKED_LANDED = f"""
  SELECT *, row_number() OVER (
           PARTITION BY paper_id{{by}}
           ORDER BY source_file DESC, title DESC NULLS LAST, abstract DESC NULLS LAST, date DESC NULLS LAST,
                    subject DESC NULLS LAST, url DESC NULLS LAST, authors DESC NULLS LAST) AS rn
  FROM ({_LANDED})
"""

DEDUPE_RAW_PAPERS_SQL = f"""
SELECT paper_id, category, source_file, title, abstract, date, subject, url, authors
FROM ({_RANKED_LANDED.format(by=", category")}) WHERE rn = 1
"""

DUPLICATE_LISTINGS_REPORT_SQL = f"""
SELECT paper_id, sum(c)::BIGINT AS rows, list_sort(list_distinct(list(category))) AS categories,
       count(DISTINCT source_file)::BIGINT AS files, (sum(c) - count(*))::BIGINT AS exact_repeats
FROM (SELECT paper_id, category, source_file, title, abstract, date, subject, url, authors, count(*) AS c
      FROM ({_LANDED}) GROUP BY ALL)
GROUP BY paper_id HAVING sum(c) >= 2
"""

RAW_PAPERS_QUALITY_REPORT_SQL = f"""
SELECT source_file, sum(c)::BIGINT AS rows,
       sum(CASE WHEN url IS NULL OR len(url) = 0 THEN c ELSE 0 END)::BIGINT AS no_url,
       sum(CASE WHEN title IS NULL OR len(title) = 0 THEN c ELSE 0 END)::BIGINT AS no_title,
       sum(CASE WHEN abstract IS NULL OR len(abstract) = 0 THEN c ELSE 0 END)::BIGINT AS no_abstract,
       sum(CASE WHEN date IS NULL OR len(date) = 0 OR {_DATE.format(x="date[1]")} IS NULL
                THEN c ELSE 0 END)::BIGINT AS bad_date,
       sum(CASE WHEN coalesce(starts_with(url[1], 'https://'), false) THEN c ELSE 0 END)::BIGINT AS https_ids,
       (sum(c) - count(*))::BIGINT AS repeated
FROM (SELECT source_file, title, abstract, date, subject, url, authors, count(*) AS c
      FROM raw_papers GROUP BY ALL)
GROUP BY source_file
"""

HARVEST_TO_JSON_SQL = f"""
SELECT a.area AS category, w.request_from AS window_from, w.request_until AS window_until,
       coalesce(r.metadata."oai_dc:dc"."dc:title", []::VARCHAR[]) AS title,
       coalesce(r.metadata."oai_dc:dc"."dc:description", []::VARCHAR[]) AS abstract,
       coalesce(r.metadata."oai_dc:dc"."dc:date", []::VARCHAR[]) AS date,
       coalesce(r.metadata."oai_dc:dc"."dc:subject", []::VARCHAR[]) AS subject,
       coalesce(r.metadata."oai_dc:dc"."dc:identifier", []::VARCHAR[]) AS url,
       coalesce(r.metadata."oai_dc:dc"."dc:creator", []::VARCHAR[]) AS authors
FROM oai_records r,
     (SELECT unnest(['cs', 'math', 'physics', 'q-bio', 'q-fin', 'stat']) AS area) a,
     (SELECT DISTINCT request_from, request_until FROM oai_records) w
WHERE r.metadata IS NOT NULL
  AND len(list_filter(coalesce(r.header.setSpec, []::VARCHAR[]),
                      lambda s: s = a.area OR starts_with(s, a.area || ':'))) > 0
  AND {_DATE.format(x="r.header.datestamp")} BETWEEN w.request_from AND w.request_until
"""

MERGE_HARVEST_INCREMENT_SQL = f"""
WITH base AS (SELECT * FROM ({_RANKED_LANDED.format(by="")}) WHERE rn = 1),
rec AS (
  SELECT regexp_replace(header.identifier, '^oai:([^:]*):', '\\1/abs/') AS paper_id,
         {_DATE.format(x="header.datestamp")} AS ds, response_date,
         coalesce(header._status = 'deleted', false) AS deleted,
         metadata."oai_dc:dc"."dc:title"[1] AS t, metadata IS NULL AS nm,
         coalesce(metadata."oai_dc:dc"."dc:creator", []::VARCHAR[]) AS a,
         {_DATE.format(x='metadata."oai_dc:dc"."dc:date"[1]')} AS fd
  FROM oai_records),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paper_id
          ORDER BY ds DESC NULLS LAST, response_date DESC, deleted DESC, t DESC NULLS LAST, nm DESC) AS rn2
        FROM rec) WHERE rn2 = 1)
SELECT coalesce(w.paper_id, b.paper_id) AS paper_id,
       CASE WHEN w.paper_id IS NOT NULL THEN w.t ELSE b.title[1] END AS title,
       CASE WHEN w.paper_id IS NOT NULL THEN w.a ELSE coalesce(b.authors, []::VARCHAR[]) END AS authors,
       CASE WHEN w.paper_id IS NOT NULL THEN w.fd ELSE {_DATE.format(x="b.date[1]")} END AS first_date,
       CASE WHEN w.paper_id IS NOT NULL THEN 'harvest' ELSE 'landed' END AS origin
FROM base b FULL OUTER JOIN win w ON b.paper_id = w.paper_id
WHERE NOT coalesce(w.deleted OR w.nm, false)
"""

OVERWRITE_SUBJECT_PARTITION_SQL = f"""
WITH meta AS ({PARSED_META_LINES_SQL})
SELECT paper_id, category AS subject, {_DATE.format(x="date[1]")} AS dt,
       replace(title[1], chr(10), '') AS title
FROM ({_LANDED}) WHERE category IS DISTINCT FROM 'cs'
UNION ALL
SELECT paper_id, subject, dt, title FROM meta WHERE subject = 'cs'
"""
