"""What the harvest has covered, and how each paper changed over time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import text
from folio.operators.corpus import landed_papers_table, record_landed_id

_STATE = ["served", "removed", "title", "authors"]


def landed_changes(raw: DataFrame) -> DataFrame:
    """``(paper_id, datestamp, state)``: each paper as landed, before any dated change."""
    landed = landed_papers_table(raw)
    state = F.struct(F.lit(None).cast("timestamp").alias("served"), F.lit(False).alias("removed"), "state.title", "state.authors")
    return landed.select("paper_id", F.lit(None).cast("date").alias("datestamp"), state.alias("state"))


def harvested_changes(records: DataFrame) -> DataFrame:
    """``(identifier, datestamp, served, removed, title, authors)`` of harvest records."""
    dc = F.col("metadata.`oai_dc:dc`")
    return records.select(
        F.col("header.identifier").alias("identifier"),
        text.parse_date(F.col("header.datestamp")).alias("datestamp"),
        F.col("response_date").alias("served"),
        (F.coalesce(F.col("header._status") == "deleted", F.lit(False)) | F.col("metadata").isNull()).alias("removed"),
        text.first_item(dc.getField("dc:title")).alias("title"),
        F.coalesce(dc.getField("dc:creator"), F.array().cast("array<string>")).alias("authors"),
    )


def add_changes(history: DataFrame, records: DataFrame) -> DataFrame:
    """A stored history with further records, in whatever order they arrive.

    Of a paper's records with one datestamp the last served counts, then a
    deletion, then the greatest title and author list; records without an
    identifier or a valid datestamp do not.  Records added again change nothing.
    """
    new = records.where("identifier is not null and datestamp is not null").select(
        record_landed_id(F.col("identifier")).alias("paper_id"), "datestamp", F.struct(*_STATE).alias("state")
    )
    return history.unionByName(new).groupBy("paper_id", "datestamp").agg(F.max("state").alias("state"))


def paper_versions(history: DataFrame) -> DataFrame:
    """``(paper_id, version, valid_from, valid_to, title, authors)``: the days on which each version was current.

    ``valid_to`` is the day of the next change, a deletion included, and not
    part of the version; null ends are open.
    """
    paper = Window.partitionBy("paper_id").orderBy(F.asc_nulls_first("datestamp"))
    dated = history.select(
        "paper_id",
        F.sum(F.when(~F.col("state.removed"), 1)).over(paper).cast("int").alias("version"),
        F.col("datestamp").alias("valid_from"),
        F.lead("datestamp").over(paper).alias("valid_to"),
        "state",
    )
    return dated.where(~F.col("state.removed")).select("paper_id", "version", "valid_from", "valid_to", "state.title", "state.authors")


def landed_windows(raw: DataFrame) -> DataFrame:
    """``(area, first, last)``: the harvest windows that the landed files are named after."""
    named = r"^([^/]+)/.*_([0-9-]{10})_([0-9-]{10})\.json$"
    part = [F.regexp_extract("source_file", named, i) for i in (1, 2, 3)]
    return raw.select("source_file").distinct().select(part[0].alias("area"), text.parse_date(part[1]).alias("first"), text.parse_date(part[2]).alias("last"))


def harvest_gaps(windows: DataFrame, areas: DataFrame, first: datetime.date | None = None, last: datetime.date | None = None) -> DataFrame:
    """``(area, gap_from, gap_until)``: the longest runs of days that no window of an area holds.

    ``windows`` are ``(area, first, last)`` with both days included; windows with
    a missing day, reversed days or an area not in ``areas`` (``area``) do not
    count.  Days before ``first`` or after ``last`` are left out; by default these
    are the first and last day of all windows.
    """
    windows = windows.where("first <= last").join(F.broadcast(areas), "area", "left_semi").distinct()
    bounds = windows.agg(F.min("first"), F.max("last")).first()
    first, last = (F.lit(day or found).cast("date") for day, found in zip((first, last), bounds, strict=True))
    inside = windows.select("area", F.greatest("first", first).alias("first"), F.least("last", last).alias("last")).where("first <= last")
    # A day before and a day after the whole time, between which every area's gaps lie.
    edges = areas.where(first <= last).select("area", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("first"))
    earlier = Window.partitionBy("area").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = inside.unionByName(edges.withColumn("last", F.col("first"))).withColumn("gap_from", F.date_add(F.max("last").over(earlier), 1))
    return covered.select("area", "gap_from", F.date_sub("first", 1).alias("gap_until")).where("gap_from <= gap_until")
