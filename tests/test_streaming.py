"""Streaming jobs: a stop and restart from the checkpoint gives the same
state as one uninterrupted run, and both equal the batch computation."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from folio.operators import corpus
from folio.operators.corpus import stop_word_list
from folio.sources import tables
from folio.streaming import harvest_stream as hs

from conftest import rows


def split_records(spark, sf001, folder):
    """The stored records cut into two arrival files at a response time."""
    recs = tables.table(spark, sf001, "oai_records")
    times = sorted(r.response_date for r in recs.select("response_date").distinct().collect())
    mid = times[len(times) // 2]
    recs.where(F.col("response_date") < mid).write.parquet(f"{folder}/part1")
    recs.where(F.col("response_date") >= mid).write.parquet(f"{folder}/part2")
    return recs, recs.schema


def stream_of(spark, schema, folder):
    return hs.read_record_stream(spark, folder, schema, file_glob="*.parquet", max_files_per_trigger=1)


def test_upsert_and_author_counts_survive_restart(spark, sf001, tmp_path):
    landing = tmp_path / "arrivals"
    landing.mkdir()
    recs, schema = split_records(spark, sf001, str(tmp_path / "split"))
    out = str(tmp_path / "out")
    # First arrival file only, then stop.
    src = tmp_path / "split" / "part1"
    for f in src.glob("*.parquet"):
        (landing / f"a-{f.name}").write_bytes(f.read_bytes())
    hs.start_harvest_upsert(stream_of(spark, schema, str(landing)), f"{out}/papers", f"{out}/cp",
                            f"{out}/authors").awaitTermination()
    # Second arrival file, restart from the same checkpoint.
    for f in (tmp_path / "split" / "part2").glob("*.parquet"):
        (landing / f"b-{f.name}").write_bytes(f.read_bytes())
    hs.start_harvest_upsert(stream_of(spark, schema, str(landing)), f"{out}/papers", f"{out}/cp",
                            f"{out}/authors").awaitTermination()
    # A third run with nothing new must change nothing.
    hs.start_harvest_upsert(stream_of(spark, schema, str(landing)), f"{out}/papers", f"{out}/cp",
                            f"{out}/authors").awaitTermination()
    winners = corpus.winning_records(recs).where(~F.col("removed"))
    expected = winners.select("paper_id", "datestamp", "sets", "title", "authors", "first_date")
    assert rows(hs.current_papers(spark, f"{out}/papers")) == rows(expected)
    exp_counts = (
        winners.select("paper_id", F.explode(F.array_distinct("authors")).alias("author"))
        .groupBy("author").agg(F.count("*").alias("papers"))
    )
    assert rows(hs.author_paper_counts(spark, f"{out}/authors")) == rows(exp_counts)


def test_word_counts_survive_restart(spark, sf001, tmp_path):
    landing = tmp_path / "arrivals"
    landing.mkdir()
    recs, schema = split_records(spark, sf001, str(tmp_path / "split"))
    stops = stop_word_list(tables.stop_words(spark, sf001))
    out = str(tmp_path / "out")
    for part in ("part1", "part2"):
        for f in (tmp_path / "split" / part).glob("*.parquet"):
            (landing / f"{part}-{f.name}").write_bytes(f.read_bytes())
        hs.start_subject_word_counts(stream_of(spark, schema, str(landing)), stops, f"{out}/counts",
                                     f"{out}/cp").awaitTermination()
    one_run = str(tmp_path / "one")
    hs.start_subject_word_counts(stream_of(spark, schema, str(landing)), stops, f"{one_run}/counts",
                                 f"{one_run}/cp").awaitTermination()
    assert rows(hs.subject_word_counts(spark, f"{out}/counts")) == rows(
        hs.subject_word_counts(spark, f"{one_run}/counts")
    )


def test_daily_counts_drop_late_records(spark, tmp_path):
    # Records made up for the test: the third arrives after a much newer one.
    base = "oai:example.org:"
    data = [
        ("2016-02-01 00:00:00", base + "a", "2016-01-20", ["math"]),
        ("2016-02-02 00:00:00", base + "b", "2016-01-30", ["math", "physics:hep-th"]),
        ("2016-02-03 00:00:00", base + "c", "2016-01-22", ["math"]),
        ("2016-02-03 00:00:00", base + "d", "2016-01-23", ["cs"]),
        ("2016-02-04 00:00:00", base + "b", "2016-01-30", ["math", "physics:hep-th"]),
    ]
    df = spark.createDataFrame(
        [(t, {"_status": None, "identifier": i, "datestamp": d, "setSpec": s}, {"x": 1}) for t, i, d, s in data],
        "response_date string, header struct<_status:string,identifier:string,datestamp:string,"
        "setSpec:array<string>>, metadata struct<x:int>",
    ).withColumn("response_date", F.to_timestamp("response_date"))
    folder = tmp_path / "arrivals"
    df.coalesce(1).write.parquet(str(folder))
    out = str(tmp_path / "out")
    hs.start_daily_new_papers(
        hs.read_record_stream(spark, str(folder), df.schema), f"{out}/seen", f"{out}/progress", f"{out}/cp",
        emitted_path=f"{out}/emitted",
    ).awaitTermination()
    # Days more than seven days behind the newest datestamp are final.
    assert rows(hs.emitted_daily_counts(spark, f"{out}/emitted")) == [(dt.date(2016, 1, 20), "math", 1)]
    got = rows(hs.daily_new_papers(spark, f"{out}/seen"))
    assert got == [
        (dt.date(2016, 1, 20), "math", 1),
        (dt.date(2016, 1, 23), "cs", 1),
        (dt.date(2016, 1, 30), "math", 1),
        (dt.date(2016, 1, 30), "physics", 1),
    ]


def test_daily_counts_are_the_same_in_one_and_many_micro_batches(spark, tmp_path):
    # Records made up for the test: "old" is late behind the first response, "b" and "c" belong to one response.
    data = [("01", "a", "2016-01-20"), ("02", "b", "2016-03-01"), ("02", "c", "2016-01-21"), ("03", "old", "2016-01-22"), ("04", "d", "2016-03-02")]
    schema = "response_date timestamp, header struct<_status:string,identifier:string,datestamp:string,setSpec:array<string>>, metadata struct<x:int>"
    folder = tmp_path / "arrivals"
    folder.mkdir()
    for i, (day, name, stamp) in enumerate(data):
        row = (dt.datetime(2016, 4, int(day)), (None, name, stamp, ["math"]), (1,))
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        file = next((tmp_path / f"part{i}").glob("*.parquet")).rename(folder / f"{i}.parquet")
        os.utime(file, (1_000_000 + 10 * i,) * 2)
    found = []
    for files in (None, 1):
        out = str(tmp_path / f"out{files}")
        records = hs.read_record_stream(spark, str(folder), spark.createDataFrame([], schema).schema, max_files_per_trigger=files)
        hs.start_daily_new_papers(records, f"{out}/seen", f"{out}/progress", f"{out}/cp", emitted_path=f"{out}/emitted").awaitTermination()
        found.append((rows(hs.daily_new_papers(spark, f"{out}/seen")), rows(hs.emitted_daily_counts(spark, f"{out}/emitted"))))
    closed = [(dt.date(2016, 1, 20), "math", 1), (dt.date(2016, 1, 21), "math", 1)]
    assert found[0] == found[1] == ([*closed, (dt.date(2016, 3, 1), "math", 1), (dt.date(2016, 3, 2), "math", 1)], closed)


def test_changelog_replay_rewrites_only_its_batch(spark, tmp_path):
    from folio.streaming import changelog

    path = str(tmp_path / "log")
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long")
    second = spark.createDataFrame([("a", 2)], "k string, v long")
    changelog.write_batch(first, path, 0)
    changelog.write_batch(second, path, 1)
    # A micro-batch re-run after a failure writes the same rows again.
    changelog.write_batch(second, path, 1)
    log = changelog.read_log(spark, path)
    assert log.count() == 3
    assert rows(changelog.latest(log, ["k"])) == [("a", 2), ("b", 1)]
    assert changelog.read_log(spark, path, before=1).count() == 2
    assert changelog.read_log(spark, str(tmp_path / "missing")) is None
