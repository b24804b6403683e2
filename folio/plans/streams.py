"""Streaming jobs run to completion over the harvest records stored in
``root`` (``oai_records.parquet`` read as a file stream), each returning the
state its sink holds afterwards.  Sinks and checkpoints go to fresh folders
under the session's checkpoint folder unless given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators.corpus import stop_word_list
from folio.session import scratch_path
from folio.sources import tables
from folio.streaming import harvest_stream as hs

RECORDS_FILE = "oai_records.parquet"


def _records(spark: SparkSession, root: str) -> DataFrame:
    """The stored records as a stream, whether the table is one file or a folder of part files."""
    stored = tables.table(spark, root, "oai_records")
    if any(f.endswith(f"/{RECORDS_FILE}") for f in stored.inputFiles()):
        return hs.read_record_stream(spark, root, stored.schema, file_glob=RECORDS_FILE)
    return hs.read_record_stream(spark, f"{root.rstrip('/')}/{RECORDS_FILE}", stored.schema)


def stream_harvest_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Current papers kept from the record stream: newer versions replace older, deletions remove."""
    out = output or scratch_path(spark, "stream_papers")
    hs.start_harvest_upsert(_records(spark, root), f"{out}/papers", f"{out}/checkpoint").awaitTermination()
    return hs.current_papers(spark, f"{out}/papers")


def stream_author_paper_counts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Live papers per author name from the record stream, retracting superseded versions."""
    out = output or scratch_path(spark, "stream_authors")
    q = hs.start_harvest_upsert(
        _records(spark, root), f"{out}/papers", f"{out}/checkpoint", author_counts_path=f"{out}/authors"
    )
    q.awaitTermination()
    return hs.author_paper_counts(spark, f"{out}/authors")


def stream_daily_new_papers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct papers per datestamp day and area from the record stream, late records dropped."""
    out = output or scratch_path(spark, "stream_daily")
    q = hs.start_daily_new_papers(
        _records(spark, root), f"{out}/seen", f"{out}/progress", f"{out}/checkpoint", emitted_path=f"{out}/emitted"
    )
    q.awaitTermination()
    return hs.daily_new_papers(spark, f"{out}/seen")


def stream_subject_word_counts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Running word counts per area over the abstracts in the record stream."""
    out = output or scratch_path(spark, "stream_words")
    stops = stop_word_list(tables.stop_words(spark, root))
    q = hs.start_subject_word_counts(_records(spark, root), stops, f"{out}/counts", f"{out}/checkpoint")
    q.awaitTermination()
    return hs.subject_word_counts(spark, f"{out}/counts")


def closed_daily_new_papers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The daily counts as the stream emits them: only days that fell more than
    the allowed lateness behind the newest datestamp, each emitted once."""
    out = output or scratch_path(spark, "stream_daily_closed")
    q = hs.start_daily_new_papers(
        _records(spark, root), f"{out}/seen", f"{out}/progress", f"{out}/checkpoint", emitted_path=f"{out}/emitted"
    )
    q.awaitTermination()
    return hs.emitted_daily_counts(spark, f"{out}/emitted")
