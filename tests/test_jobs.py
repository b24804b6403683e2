"""Side effects of the file-writing jobs, on the stored tables and on rows the
tests build."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from folio.operators import corpus
from folio.plans import landing, questions
from folio.plans import loading as loading_jobs
from folio.sources import harvest, lines, tables

from conftest import rows


def test_corpus_views_answer_sql(spark, sf0001):
    counts = dict(rows(loading_jobs.register_corpus_views(spark, sf0001, cache=True)))
    assert counts["meta"] == tables.meta(spark, sf0001).count()
    top = spark.sql(
        "SELECT word, count(*) AS cnt FROM meta JOIN paper_words USING (paper_id) "
        "WHERE subject = 'math' GROUP BY word ORDER BY cnt DESC, word LIMIT 3"
    ).collect()
    expected = questions.top_words_in_subject(spark, sf0001, "math", 3).orderBy("rank").collect()
    assert [(r.word, r.cnt) for r in top] == [(r.word, r.cnt) for r in expected]


def test_overlapping_windows_repeat_a_record(spark):
    # Records made up for the test.
    dc = "struct<`dc:title`:array<string>,`dc:creator`:array<string>,`dc:subject`:array<string>," \
         "`dc:description`:array<string>,`dc:date`:array<string>,`dc:identifier`:array<string>>"
    schema = (
        "header struct<_status:string,identifier:string,datestamp:string,setSpec:array<string>>, "
        f"metadata struct<`oai_dc:dc`:{dc}>"
    )
    meta = {"oai_dc:dc": {"dc:title": ["T"], "dc:creator": None, "dc:subject": [], "dc:description": ["a"],
                          "dc:date": ["2009-04-01"], "dc:identifier": ["http://example.org/abs/p1"]}}
    recs = spark.createDataFrame(
        [
            ({"_status": None, "identifier": "oai:example.org:p1", "datestamp": "2009-04-01",
              "setSpec": ["physics:hep-th"]}, meta),
            ({"_status": "deleted", "identifier": "oai:example.org:p2", "datestamp": "2009-04-01",
              "setSpec": ["physics"]}, None),
            ({"_status": None, "identifier": "oai:example.org:p3", "datestamp": "2009-04-01",
              "setSpec": ["physicsx"]}, meta),
        ],
        schema,
    )
    windows = harvest.windows_frame(
        spark,
        [(datetime.date(2009, 1, 1), datetime.date(2009, 4, 1)), (datetime.date(2009, 4, 1), datetime.date(2009, 9, 1))],
    )
    got = harvest.harvest_rows(recs, ["physics", "math"], windows).collect()
    assert sorted((r.category, str(r.window_from)) for r in got) == [
        ("physics", "2009-01-01"), ("physics", "2009-04-01"),
    ]
    assert all(r.authors == [] and r.abstract == ["a"] for r in got)


def test_extract_jobs_write_their_files(spark, sf0001, tmp_path):
    meta_out = str(tmp_path / "meta")
    meta = landing.extract_meta(spark, sf0001, meta_out)
    written = spark.read.text(meta_out)
    assert written.where(F.col("value").contains("\ufeff")).count() == 0
    areas = {r.area for r in written.select("area").distinct().collect()}
    assert areas == {r.subject for r in meta.select("subject").distinct().collect()}
    back = lines.parse_meta_lines(written.select("value"))
    assert rows(back) == rows(meta.withColumn("title", F.coalesce("title", F.lit(""))))

    words_out = str(tmp_path / "words")
    first = rows(landing.extract_words(spark, sf0001, words_out))
    landing.extract_words(spark, sf0001, words_out)
    assert rows(lines.parse_word_lines(spark.read.text(words_out))) == first

    authors_out = str(tmp_path / "authors")
    landing.extract_authors(spark, sf0001, authors_out)
    landing.extract_authors(spark, sf0001, authors_out)
    raw = tables.table(spark, sf0001, "raw_papers")
    assert spark.read.text(authors_out).count() == 2 * corpus.extract_authors(raw).count()


def test_bulk_load_text_file(spark, sf0001, tmp_path):
    out = str(tmp_path / "bulk")
    loaded = loading_jobs.bulk_load_author_lists(spark, sf0001, out)
    expected = sorted(f"{r.paper_id}:{r.authors_literal}" for r in loaded.collect())
    assert sorted(r.value for r in spark.read.text(out).collect()) == expected
    assert all(r.authors_literal.startswith("{") and r.authors_literal.endswith("}") for r in loaded.collect())
