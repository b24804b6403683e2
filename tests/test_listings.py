"""Papers, names and words brought together from the corpus files, by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from folio.operators import names
from folio.operators.corpus import extract_authors, extract_meta, extract_words
from folio.plans import landing, loading, questions
from folio.sources import harvest, tables

META = "paper_id string, subject string, dt date, title string"
DAY = datetime.date


def _lines(spark, root, meta=(), authors=(), words=()):
    spark.createDataFrame([("cs-01.txt", m) for m in meta], "file string, value string").write.parquet(f"{root}/meta_lines.parquet")
    for name, rows in (("author_lines", authors), ("word_lines", words)):
        spark.createDataFrame([(r,) for r in rows], "value string").write.parquet(f"{root}/{name}.parquet")


def test_one_record_per_paper(spark, tmp_path):
    meta = ["p1|math|2010-01-02|B", "p1|cs|2009-01-02|A|x", "p1|cs|soon|A", "p2|cs", "|cs|2010-01-01|no id", "﻿p4|stat||"]
    _lines(spark, tmp_path, meta, ["p1:Ann|Bo", "p1:Ann", "p2:", "p2:"], ["p3:word", "p3:word"])
    got = loading.consolidate_corpus(spark, str(tmp_path), quarantine=f"{tmp_path}/short").collect()
    assert {r.paper_id: tuple(r)[1:] for r in got} == {
        "p1": (["cs", "math"], DAY(2009, 1, 2), "B", ["Ann", "Bo"], None, ["words"]),
        "p2": ([], None, None, [], None, ["meta", "words"]),
        "p3": ([], None, None, None, ["word"], ["meta", "authors"]),
        "p4": (["stat"], None, "", None, None, ["authors", "words"]),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/short").collect()] == [("cs-01.txt", "p2|cs")]


def test_persons(spark):
    # Made-up names: accents composed and decomposed, initials with and without a match.
    lists = [["Doe, Jané", "DOE,  Jané"], ["Doe, Jané", "J. Doe", "Doe, J"], ["Roe, Al", "Roe, Ada", "Roe, A.", "A Roe"], ["Solo", " ", "X. Moe", "Moe,\tX"]]
    table = spark.createDataFrame([(str(i), n) for i, n in enumerate(lists)], "paper_id string, authors array<string>")
    got = {r.author: (r.person, r.occurrences) for r in names.resolve_author_names(table).collect()}
    jane, alone = ("Doe, Jané", 5), ("A Roe", 2)
    assert got == {
        "Doe, Jané": jane, "DOE,  Jané": jane, "J. Doe": jane, "Doe, J": jane, "Roe, Al": ("Roe, Al", 1), "Roe, Ada": ("Roe, Ada", 1),
        "Roe, A.": alone, "A Roe": alone, "Solo": ("Solo", 1), "X. Moe": ("Moe,\tX", 2), "Moe,\tX": ("Moe,\tX", 2),
    }


@pytest.mark.parametrize("subjects", [["cs"], ["cs", "math"]])
def test_prediction_with_little_to_learn(spark, tmp_path, subjects):
    _lines(spark, tmp_path, [f"p1|{s}|2010-01-01|t" for s in subjects] + ["p2|math|2016-01-01|t", "p3||2016-01-01"], words=["p1:word", "p2:other", "p3:", "p4:word"])
    got = questions.predict_subjects(spark, str(tmp_path)).collect()
    want = ("cs", 1.0) if len(subjects) == 1 else (None, None)
    assert [(r.paper_id, r.subjects, (r.predicted, r.confidence)) for r in got] == [("p2", ["math"], want)]


def test_a_batch_from_harvest_to_answers(spark, sf001, tmp_path):
    got = landing.harvest_to_answers(spark, sf001, str(tmp_path)).collect()
    assert sorted(map(str, landing.harvest_to_answers(spark, sf001, str(tmp_path)).collect())) == sorted(map(str, got))
    records = tables.table(spark, sf001, "oai_records")
    landed = harvest.harvest_rows(records).withColumn("source_file", F.concat("category", F.lit("/x.json"))).cache()
    corpus = tables.Corpus(extract_meta(landed), extract_authors(landed), extract_words(landed, tables.stop_words(spark, sf001)))
    assert sorted(map(str, questions.answer(corpus).collect())) == sorted(map(str, got))
    assert {r.question for r in got} == {"q1", "q2", "q3", "q4", "q5"}
