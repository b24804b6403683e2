"""Structured Streaming jobs over harvest records arriving as files.

* ``start_harvest_upsert``: keeps the current papers table.  A streaming
  aggregation holds, per paper id, the winning record so far (latest
  datestamp, then latest response time, a deletion winning a full tie, then
  the greatest first title) in the checkpointed state store, so a late,
  older record never replaces a newer one.  Each micro-batch's changed
  winners are applied to a changelog table; optionally the job also keeps
  per-author paper counts, retracting what a superseded or deleted version
  contributed.
* ``start_daily_new_papers``: counts distinct papers per datestamp day and
  area, ignoring records more than the allowed lateness older than the
  greatest datestamp seen at an earlier response time.
* ``start_subject_word_counts``: running word counts per area over abstracts.

All sinks are ``foreachBatch`` writers into batch-keyed changelog partitions
(see ``folio.streaming.changelog``), so a restart from the checkpoint neither
loses nor double-applies a micro-batch.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folio.functions import text
from folio.operators import corpus
from folio.operators.ranking import maximum_before
from folio.streaming import changelog


def read_record_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Harvest records as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, mode: str, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _areas(sets) -> F.Column:
    """Distinct top-level areas of a record's set specs (part before ':')."""
    items = F.coalesce(sets, F.array().cast("array<string>"))
    return F.array_distinct(F.transform(items, lambda s: F.substring_index(s, ":", 1)))


def _counted(records: DataFrame) -> F.Column:
    """Records that carry metadata and are not deletions."""
    return F.col("metadata").isNotNull() & ~F.coalesce(F.col("header._status") == "deleted", F.lit(False))


# --------------------------------------------------------------------------
# current papers and author counts


def start_harvest_upsert(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    author_counts_path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply every micro-batch as upserts and deletions on the papers changelog."""
    winners = corpus.winning_records(records)
    spark = records.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if author_counts_path:
            _author_deltas(spark, batch, table_path, author_counts_path, batch_id)
        changelog.write_batch(batch, table_path, batch_id, sort_by=["paper_id"])

    return _start(winners, "update", apply, checkpoint, available_now)


def _author_deltas(spark: SparkSession, batch: DataFrame, table_path: str, out: str, batch_id: int) -> None:
    """+1 for every name on a changed paper's new winner, -1 for every name on
    its previous winner (each name once per paper), summed per name."""
    def names(df: DataFrame, sign: int) -> DataFrame:
        return df.where(~F.col("removed")).select(
            F.explode(F.array_distinct("authors")).alias("author"), F.lit(sign).cast("long").alias("d")
        )

    deltas = names(batch, 1)
    log = changelog.read_log(spark, table_path, before=batch_id)
    if log is not None:
        changed = batch.select("paper_id")
        previous = changelog.latest(log.join(changed, "paper_id", "left_semi"), ["paper_id"])
        deltas = deltas.unionByName(names(previous, -1))
    summed = deltas.groupBy("author").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    changelog.write_batch(summed, out, batch_id)


def current_papers(spark: SparkSession, table_path: str) -> DataFrame:
    """``(paper_id, datestamp, sets, title, authors, first_date)`` of live papers."""
    log = changelog.read_log(spark, table_path)
    cols = "paper_id string, datestamp date, sets array<string>, title string, authors array<string>, first_date date"
    if log is None:
        return spark.createDataFrame([], cols)
    cur = changelog.latest(log, ["paper_id"])
    return cur.where(~F.col("removed")).select("paper_id", "datestamp", "sets", "title", "authors", "first_date")


def author_paper_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """``(author, papers)``: live papers listing each name."""
    log = changelog.read_log(spark, counts_path)
    if log is None:
        return spark.createDataFrame([], "author string, papers bigint")
    return log.groupBy("author").agg(F.sum("d").alias("papers")).where(F.col("papers") > 0)


# --------------------------------------------------------------------------
# daily new papers with allowed lateness


def _served_before(times: DataFrame, known: DataFrame) -> DataFrame:
    """``(response_date, before)``: the greatest datestamp in ``known`` served before each of ``times``.

    All that was served before the first of ``times`` counts as one response."""
    first = times.agg(F.min("response_date")).scalar()
    at = F.when(F.col("response_date") < first, first - F.expr("interval 1 microsecond")).otherwise(F.col("response_date"))
    merged = known.groupBy(at.alias("response_date")).agg(F.max("max_day").alias("max_day"))
    return maximum_before(merged, "response_date", "max_day", "before")


def _horizon(times: DataFrame) -> datetime.date | None:
    """The greatest datestamp served before the latest response time, whose records may still be arriving."""
    latest = times.agg(F.max("response_date")).scalar()
    return times.where(F.col("response_date") < latest).agg(F.max("max_day")).first()[0]


def start_daily_new_papers(
    records: DataFrame,
    seen_path: str,
    progress_path: str,
    checkpoint: str,
    lateness_days: int = 7,
    available_now: bool = True,
    emitted_path: str | None = None,
) -> StreamingQuery:
    """Log the (day, area, identifier) of every counted, on-time record.

    A record is late when its datestamp is more than ``lateness_days`` before
    the greatest datestamp among records served strictly earlier.  A progress
    log keeps the greatest datestamp of each response time, so the records of
    one response are judged alike in one micro-batch or in several.

    With ``emitted_path`` every micro-batch also emits the final counts of
    the days it closes: days that fall more than the allowed lateness behind
    the greatest datestamp served before the latest response time, and so can
    receive no more records.
    """
    spark = records.sparkSession
    prepared = records.select(
        "response_date",
        text.parse_date(F.col("header.datestamp")).alias("day"),
        F.col("header.identifier").alias("identifier"),
        _areas(F.col("header.setSpec")).alias("areas"),
        _counted(records).alias("counted"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        times = batch.groupBy("response_date").agg(F.max("day").alias("max_day"))
        log = changelog.read_log(spark, progress_path, before=batch_id)
        known = times if log is None else times.unionByName(log.drop("batch_id"))
        late = F.coalesce(F.col("day") < F.date_sub("before", lateness_days), F.lit(False))
        kept = batch.where("counted").join(_served_before(times, known), "response_date").where(~late)
        kept = kept.select("day", F.explode("areas").alias("area"), "identifier").distinct()
        changelog.write_batch(kept, seen_path, batch_id)
        if emitted_path:
            horizon = _horizon(known)
            if horizon is not None:
                closes = F.col("day") < F.date_sub(F.lit(horizon), lateness_days)
                prior = None if log is None else _horizon(log)
                if prior is not None:
                    closes = closes & (F.col("day") >= F.date_sub(F.lit(prior), lateness_days))
                seen = changelog.read_log(spark, seen_path, before=batch_id + 1)
                final = seen.where(closes).select("day", "area", "identifier").distinct()
                final = final.groupBy("day", "area").agg(F.count("*").alias("papers"))
                changelog.write_batch(final, emitted_path, batch_id)
        changelog.write_batch(times, progress_path, batch_id)
        batch.unpersist()

    return _start(prepared, "append", apply, checkpoint, available_now)


def emitted_daily_counts(spark: SparkSession, emitted_path: str) -> DataFrame:
    """``(day, area, papers)`` as emitted once each day closed."""
    log = changelog.read_log(spark, emitted_path)
    if log is None:
        return spark.createDataFrame([], "day date, area string, papers bigint")
    return log.select("day", "area", "papers")


def daily_new_papers(
    spark: SparkSession, seen_path: str, progress_path: str | None = None, lateness_days: int = 7
) -> DataFrame:
    """``(day, area, papers)``: distinct identifiers per day and area.  With
    ``progress_path`` only days the allowed lateness has passed are given."""
    log = changelog.read_log(spark, seen_path)
    if log is None:
        return spark.createDataFrame([], "day date, area string, papers bigint")
    counts = log.select("day", "area", "identifier").distinct().groupBy("day", "area").agg(
        F.count("*").alias("papers")
    )
    if progress_path:
        progress = changelog.read_log(spark, progress_path)
        if progress is not None:
            counts = counts.where(F.col("day") < F.date_sub(F.lit(_horizon(progress)).cast("date"), lateness_days))
    return counts


# --------------------------------------------------------------------------
# running word counts per area


def start_subject_word_counts(
    records: DataFrame,
    stop_words: Iterable[str],
    counts_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running (area, word) counts: a streaming aggregation whose updated
    groups are applied to a changelog every micro-batch."""
    stops = sorted(set(stop_words))
    dc = F.col("metadata.`oai_dc:dc`")
    tokens = records.where(_counted(records)).select(
        F.explode(_areas(F.col("header.setSpec"))).alias("area"),
        text.abstract_tokens(text.first_item(dc.getField("dc:description")), stops).alias("words"),
    )
    counts = tokens.select("area", F.explode("words").alias("word")).groupBy("area", "word").agg(
        F.count("*").alias("cnt")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, counts_path, batch_id)

    return _start(counts, "update", apply, checkpoint, available_now)


def subject_word_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """``(area, word, cnt)``: the latest running count of every pair."""
    log = changelog.read_log(spark, counts_path)
    if log is None:
        return spark.createDataFrame([], "area string, word string, cnt bigint")
    return changelog.latest(log, ["area", "word"]).select("area", "word", "cnt")


# --------------------------------------------------------------------------
# reference SQL (DuckDB, over the stored record table read as one batch)

_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END"

_WINNERS = f"""
  SELECT * FROM (
    SELECT regexp_replace(header.identifier, '^oai:[^:]*:', '') AS paper_id,
           {_DATE.format(x="header.datestamp")} AS datestamp, response_date,
           coalesce(header._status = 'deleted', false) AS deleted, metadata IS NULL AS nm,
           header.setSpec AS sets, metadata."oai_dc:dc"."dc:title"[1] AS title,
           coalesce(metadata."oai_dc:dc"."dc:creator", []::VARCHAR[]) AS authors,
           {_DATE.format(x='metadata."oai_dc:dc"."dc:date"[1]')} AS first_date,
           row_number() OVER (PARTITION BY regexp_replace(header.identifier, '^oai:[^:]*:', '')
             ORDER BY {_DATE.format(x="header.datestamp")} DESC NULLS LAST, response_date DESC,
                      coalesce(header._status = 'deleted', false) DESC,
                      metadata."oai_dc:dc"."dc:title"[1] DESC NULLS LAST, metadata IS NULL DESC) AS rn
    FROM oai_records
  ) WHERE rn = 1 AND NOT deleted AND NOT nm
"""

STREAM_HARVEST_UPSERT_SQL = f"""
SELECT paper_id, datestamp, sets, title, authors, first_date FROM ({_WINNERS})
"""

STREAM_AUTHOR_PAPER_COUNTS_SQL = f"""
SELECT author, count(DISTINCT paper_id)::BIGINT AS papers
FROM (SELECT paper_id, unnest(authors) AS author FROM ({_WINNERS}))
GROUP BY author
"""

STREAM_DAILY_NEW_PAPERS_SQL = f"""
WITH r AS (
  SELECT response_date, {_DATE.format(x="header.datestamp")} AS day, header.identifier AS identifier,
         list_distinct(list_transform(coalesce(header.setSpec, []::VARCHAR[]),
                                      lambda s: split_part(s, ':', 1))) AS areas,
         metadata IS NOT NULL AND NOT coalesce(header._status = 'deleted', false) AS counted
  FROM oai_records),
t AS (SELECT response_date, max(day) AS m FROM r GROUP BY response_date),
lim AS (SELECT response_date,
               max(m) OVER (ORDER BY response_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
        FROM t)
SELECT day, area, count(DISTINCT identifier)::BIGINT AS papers
FROM (SELECT r.day, unnest(r.areas) AS area, r.identifier
      FROM r JOIN lim ON r.response_date = lim.response_date
      WHERE r.counted AND NOT coalesce(r.day < lim.before - INTERVAL 7 DAY, false))
GROUP BY day, area
"""

CLOSED_DAILY_NEW_PAPERS_SQL = STREAM_DAILY_NEW_PAPERS_SQL.replace(
    "GROUP BY day, area",
    """WHERE day < (SELECT max(before) FROM lim) - INTERVAL 7 DAY
GROUP BY day, area""",
)

STREAM_SUBJECT_WORD_COUNTS_SQL = r"""
SELECT area, word, count(*)::BIGINT AS cnt FROM (
  SELECT area, unnest(words) AS word FROM (SELECT unnest(areas) AS area, words FROM (
    SELECT list_distinct(list_transform(coalesce(header.setSpec, []::VARCHAR[]),
                                        lambda s: split_part(s, ':', 1))) AS areas,
           list_filter(
             list_transform(
               regexp_extract_all(
                 regexp_replace(regexp_replace(coalesce(metadata."oai_dc:dc"."dc:description"[1], ''),
                                               '\\\\n', ' ', 'g'),
                                '\$[^$\n]*\$', ' ', 'g'),
                 '[A-Za-z_]+'),
               lambda x: lower(x)),
             lambda x: length(x) >= 4 AND NOT list_contains(s.sw, x)) AS words
    FROM oai_records, (SELECT list(word) AS sw FROM stop_words) s
    WHERE metadata IS NOT NULL AND NOT coalesce(header._status = 'deleted', false)
  ))
)
GROUP BY area, word
"""
