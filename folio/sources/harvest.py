"""Harvested records and landed JSON lines.

* ``read_oai_records``: ListRecords responses stored as XML, one row per
  ``record`` element with the nested OAI header and Dublin Core metadata.
* ``harvest_rows``: records selected per subject area and harvest window,
  projected to the six paper fields.
* ``write_paper_json`` / ``read_paper_json``: the landed archive, one folder
  per area and harvest window, rewritten window by window.
* ``read_landed_json``: plain ``<root>/<area>/*.json`` files, tagged with the
  relative file name.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import text
from folio.operators.corpus import RAW_FIELDS
from folio.session import scratch_path

AREAS = ("cs", "math", "physics", "q-bio", "q-fin", "stat")

_STRINGS = T.ArrayType(T.StringType())

HEADER = T.StructType(
    [
        T.StructField("_status", T.StringType()),
        T.StructField("identifier", T.StringType()),
        T.StructField("datestamp", T.StringType()),
        T.StructField("setSpec", _STRINGS),
    ]
)

DUBLIN_CORE = T.StructType(
    [
        T.StructField("dc:title", _STRINGS),
        T.StructField("dc:creator", _STRINGS),
        T.StructField("dc:subject", _STRINGS),
        T.StructField("dc:description", _STRINGS),
        T.StructField("dc:date", _STRINGS),
        T.StructField("dc:identifier", _STRINGS),
    ]
)

RECORD = T.StructType(
    [
        T.StructField("header", HEADER),
        T.StructField("metadata", T.StructType([T.StructField("oai_dc:dc", DUBLIN_CORE)])),
    ]
)

PAPER_FIELDS = T.StructType([T.StructField(f, _STRINGS) for f in RAW_FIELDS])

# Dublin Core element behind each paper field.
DC_FIELD = {
    "title": "dc:title",
    "abstract": "dc:description",
    "date": "dc:date",
    "subject": "dc:subject",
    "url": "dc:identifier",
    "authors": "dc:creator",
}


def read_oai_records(spark: SparkSession, path: str) -> DataFrame:
    """``(header, metadata)`` rows from stored ListRecords XML responses."""
    return spark.read.format("xml").option("rowTag", "record").schema(RECORD).load(path)


def read_landed_json(spark: SparkSession, root: str, areas: Sequence[str] = AREAS) -> DataFrame:
    """``(source_file, title, abstract, date, subject, url, authors)`` from
    ``<root>/<area>/*.json``; ``source_file`` is ``<area>/<name>.json``, which may
    be one file or a folder of parts.  Areas without a folder have no rows."""
    df = spark.read.schema(PAPER_FIELDS).json(f"{root.rstrip('/')}/{{{','.join(areas)}}}/*.json")
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+\.json)(?:/part-[^/]*)?$", 1)
    return df.select(rel.alias("source_file"), *RAW_FIELDS)


def default_windows(records: DataFrame) -> DataFrame:
    """Every distinct requested window ``(window_from, window_until)``."""
    return records.select(
        F.col("request_from").alias("window_from"), F.col("request_until").alias("window_until")
    ).distinct()


def windows_frame(spark: SparkSession, windows: Sequence[tuple]) -> DataFrame:
    """Explicit harvest windows as a frame of dates."""
    return spark.createDataFrame(list(windows), "window_from date, window_until date")


def harvest_rows(
    records: DataFrame, areas: Sequence[str] = AREAS, windows: DataFrame | None = None
) -> DataFrame:
    """One row per record, area and window where a ``setSpec`` item is the area
    or one of its ``area:child`` sets and the datestamp lies in the window
    (both bounds inclusive).  Records without metadata are dropped.

    The window condition is a range join; it is run as an equi-join on the
    datestamp day against the windows expanded to their days.  A window whose
    end lies before its start holds no record.
    """
    windows = windows if windows is not None else default_windows(records)
    days = windows.where("window_from <= window_until").select(
        "window_from", "window_until", F.explode(F.sequence("window_from", "window_until")).alias("_day")
    )
    dc = F.col("metadata.`oai_dc:dc`")
    area_list = F.array(*[F.lit(a) for a in areas])
    recs = records.where(F.col("metadata").isNotNull()).select(
        text.parse_date(F.col("header.datestamp")).alias("_day"),
        F.col("header.setSpec").alias("_sets"),
        *[F.coalesce(dc.getField(DC_FIELD[f]), F.array().cast("array<string>")).alias(f) for f in RAW_FIELDS],
    )
    matched = recs.select(
        "*",
        F.explode(
            F.filter(
                area_list,
                lambda a: F.exists(
                    F.coalesce("_sets", F.array().cast("array<string>")),
                    lambda s: (s == a) | s.startswith(F.concat(a, F.lit(":"))),
                ),
            )
        ).alias("category"),
    )
    return matched.join(days, "_day").select("category", "window_from", "window_until", *RAW_FIELDS)


def write_paper_json(rows: DataFrame, root: str, areas: Sequence[str], windows: DataFrame) -> None:
    """Write JSON lines under ``<root>/<area>/log_<area>_<from>_<until>.json/``, a folder of parts.

    Each area and window replaces what it held before, also if it has no rows
    any more, and leaves all others as they were.  The rows are first stored by
    area and window, so every folder is written from its own rows alone, several
    at a time.  There is one small job for each, as many as were requested from
    the archive.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "landing")
    keys = ["category", "window_from", "window_until"]
    rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)

    def write(area: str, since: date, until: date) -> None:
        part = staged.where((F.col("category") == area) & (F.col("window_from") == since) & (F.col("window_until") == until))
        part.select(*RAW_FIELDS).write.mode("overwrite").json(f"{root.rstrip('/')}/{area}/log_{area}_{since}_{until}.json")

    wanted = windows.where("window_from <= window_until").distinct().collect()
    with ThreadPoolExecutor(8) as pool:
        for done in [pool.submit(write, area, *window) for area in areas for window in wanted]:
            done.result()


def read_paper_json(spark: SparkSession, root: str, areas: Sequence[str] = AREAS) -> DataFrame:
    """The landed archive written by ``write_paper_json``, with area and window from the names."""
    landed = read_landed_json(spark, root, areas)

    def name(part: int) -> Column:
        return F.regexp_extract("source_file", r"^(.*)/log_.*_([0-9-]{10})_([0-9-]{10})\.json$", part)

    return landed.select(
        name(1).alias("category"), name(2).cast("date").alias("window_from"), name(3).cast("date").alias("window_until"), *RAW_FIELDS
    )
