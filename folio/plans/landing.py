"""Jobs over the landed archive and the harvest batch under ``root``
(``raw_papers``, ``oai_records``, ``stop_words``)."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import corpus, history
from folio.plans import questions
from folio.session import scratch_path, stored
from folio.sources import harvest, responses, sinks, tables, versioned


def _landed(spark: SparkSession, root: str, archive: str | None) -> DataFrame:
    """The landed rows: the JSON files under ``archive``, or else the table ``raw_papers``."""
    return harvest.read_landed_json(spark, archive) if archive else tables.table(spark, root, "raw_papers")


def extract_meta(spark: SparkSession, root: str, output: str | None = None, archive: str | None = None) -> DataFrame:
    """Metadata table from the landed rows, written as ``paper_id|subject|dt|title``
    shards in one folder per subject under ``output``."""
    meta = stored(corpus.extract_meta(_landed(spark, root, archive)), "extracted")
    sinks.write_meta_table(meta, output or scratch_path(spark, "paper_meta"))
    return meta


def extract_authors(spark: SparkSession, root: str, output: str | None = None, archive: str | None = None) -> DataFrame:
    """Author lists from the landed rows, appended as ``paper_id:name|name`` lines."""
    authors = stored(corpus.extract_authors(_landed(spark, root, archive)), "extracted")
    sinks.write_list_table(authors, output or scratch_path(spark, "authors"), "authors", mode="append")
    return authors


def extract_words(spark: SparkSession, root: str, output: str | None = None, archive: str | None = None) -> DataFrame:
    """Word bags from the landed abstracts, written (replacing earlier content)
    as ``paper_id:word|word`` lines."""
    words = stored(corpus.extract_words(_landed(spark, root, archive), tables.stop_words(spark, root)), "extracted")
    sinks.write_list_table(words, output or scratch_path(spark, "words"), "words", mode="overwrite")
    return words


def dedupe_raw_papers(spark: SparkSession, root: str) -> DataFrame:
    """One landed row per (paper, subject area): repeats from overlapping windows and repeated lines removed."""
    return corpus.dedupe_raw_papers(tables.table(spark, root, "raw_papers"))


def duplicate_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """Papers stored more than once, with their row, category, file and exact-repeat counts."""
    return corpus.duplicate_listings_report(tables.table(spark, root, "raw_papers"))


def raw_papers_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows lacking an id, title, abstract or valid date, https ids and repeats."""
    return corpus.raw_papers_quality_report(tables.table(spark, root, "raw_papers"))


def harvest_to_json(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    areas: Sequence[str] = harvest.AREAS,
    windows: Sequence[tuple] | None = None,
) -> DataFrame:
    """Harvest batch to landed JSON lines, one folder per area and window;
    returns the archive as read back from the files.

    ``windows`` holds pairs of dates; without it every window that the batch
    was requested for is written.  A window's earlier rows are replaced, also
    when it has no records any more."""
    records = tables.table(spark, root, "oai_records")
    wanted = harvest.default_windows(records) if windows is None else harvest.windows_frame(spark, windows)
    rows = harvest.harvest_rows(records, areas, wanted)
    out = output or scratch_path(spark, "landed")
    harvest.write_paper_json(rows, out, areas, wanted)
    return rows.limit(0) if wanted.isEmpty() else harvest.read_paper_json(spark, out, areas)


def harvest_to_answers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """A harvest batch all the way: landed as JSON lines, turned into the three
    corpus files, and asked the five questions.

    Each step reads what the one before wrote.  All files of a run lie in a new
    folder under ``output``, so nothing of an earlier run takes part."""
    base = f"{output.rstrip('/')}/{uuid.uuid4().hex}" if output else scratch_path(spark, "answers")
    harvest_to_json(spark, root, f"{base}/landed")
    extract_meta(spark, root, f"{base}/{tables.META_FILES}", f"{base}/landed")
    extract_authors(spark, root, f"{base}/{tables.AUTHOR_FILES}", f"{base}/landed")
    extract_words(spark, root, f"{base}/{tables.WORD_FILES}", f"{base}/landed")
    return questions.answer(tables.Corpus.read_files(spark, base))


def ingest_oai_responses(
    spark: SparkSession, root: str, files: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The records of the saved response pages, one row for each record element.

    Pages come from the table ``oai_responses``, or from XML files under
    ``files``.  The names of damaged pages go to the table ``quarantine``, to
    be requested again; such pages give no records."""
    saved = responses.read_response_files(spark, files) if files else tables.table(spark, root, "oai_responses")
    pages = stored(responses.parse_pages(saved), "response_pages")
    damaged = pages.where("damaged").select("response_file").distinct()
    damaged.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "damaged_responses"))
    return responses.page_records(pages)


def merge_harvest_increment(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Load the landed archive into a versioned papers table, apply the
    harvest batch as upserts and deletions, and return the current table."""
    path = table_path or scratch_path(spark, "papers")
    if versioned.latest_version(spark, path) == 0:
        versioned.write_version(corpus.landed_papers_table(tables.table(spark, root, "raw_papers")), path)
    apply_harvest_increment(spark, path, tables.table(spark, root, "oai_records"))
    return merged_papers(spark, path)


def merged_papers(spark: SparkSession, table_path: str) -> DataFrame:
    """The live papers of a table that harvest batches were merged into."""
    return corpus.live_papers(versioned.read_current(spark, table_path))


def apply_harvest_increment(spark: SparkSession, table_path: str, records: DataFrame) -> int:
    """Merge ``records`` into the versioned papers table; returns the new version."""
    current = versioned.read_current(spark, table_path)
    return versioned.write_version(corpus.merge_increment(current, records), table_path)


def paper_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Every version of each paper with the days on which it was current.

    The history is kept as a versioned table in ``table_path``; a second run
    adds the records under ``root`` to it."""
    path = table_path or scratch_path(spark, "paper_history")
    if versioned.latest_version(spark, path) == 0:
        versioned.write_version(history.landed_changes(tables.table(spark, root, "raw_papers")), path)
    pages = responses.parse_pages(tables.table(spark, root, "oai_responses"))
    records = history.harvested_changes(tables.table(spark, root, "oai_records")).unionByName(responses.page_versions(pages))
    versioned.write_version(history.add_changes(versioned.read_current(spark, path), records), path)
    return history.paper_versions(versioned.read_current(spark, path))


def plan_reharvest(spark: SparkSession, root: str, first: datetime.date | None = None, last: datetime.date | None = None) -> DataFrame:
    """The days from ``first`` to ``last`` that no harvest has covered completely, as windows to request next."""
    asked = tables.table(spark, root, "oai_records").selectExpr("request_set as area", "request_from as first", "request_until as last").distinct()
    complete = responses.complete_requests(responses.parse_pages(tables.table(spark, root, "oai_responses")))
    windows = history.landed_windows(tables.table(spark, root, "raw_papers")).unionByName(asked).unionByName(complete)
    areas = tables.table(spark, root, "oai_sets").where("parent_spec is null").select(F.col("set_spec").alias("area"))
    return history.harvest_gaps(stored(windows, "harvest_windows"), areas, first, last)
