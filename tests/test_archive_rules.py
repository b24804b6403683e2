"""Archive reports, harvest windows, streams over folders, and released caches."""

from __future__ import annotations

from datetime import date

from folio.operators import corpus
from folio.plans import questions, streams
from folio.sources import harvest

RAW = "source_file string, title array<string>, abstract array<string>, date array<string>, subject array<string>, url array<string>, authors array<string>"


def test_missing_and_empty_lists_are_no_exact_repeats(spark):
    url = ["http://example.org/abs/1001.0000001"]
    rows = [
        ("cs/log.json", ["t"], None, [], [], url, ["a"]),
        ("cs/log.json", ["t"], [], [], [], url, ["a"]),
        ("cs/log.json", ["t", "x"], ["y"], [], [], url, ["a"]),
        ("cs/log.json", ["t"], ["x", "y"], [], [], url, ["a"]),
        ("cs/log.json", ["t"], ["x", "y"], [], [], url, ["a"]),
    ]
    report = corpus.duplicate_listings_report(spark.createDataFrame(rows, RAW)).collect()
    assert [(r.rows, r.exact_repeats) for r in report] == [(5, 1)]


def test_a_window_that_ends_before_it_starts_is_empty(spark, sf001):
    records = spark.read.parquet(f"{sf001}/oai_records.parquet")
    backwards = harvest.windows_frame(spark, [(date(2016, 3, 20), date(2016, 3, 10))])
    forwards = harvest.windows_frame(spark, [(date(2016, 3, 10), date(2016, 3, 20))])
    assert harvest.harvest_rows(records, windows=backwards).count() == 0
    assert harvest.harvest_rows(records, windows=forwards).count() > 0


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/oai_records.parquet").repartition(2).write.parquet(f"{tmp_path}/oai_records.parquet")
    from_file = streams.stream_harvest_upsert(spark, sf0001).count()
    assert streams.stream_harvest_upsert(spark, str(tmp_path)).count() == from_file > 0


def test_the_suite_leaves_no_cached_table(spark, sf0001):
    questions.question_suite(spark, sf0001)
    assert "InMemoryTableScan" not in questions.corpus_size(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
