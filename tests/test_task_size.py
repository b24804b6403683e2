"""Large inputs are counted in more tasks, with the same results."""

from __future__ import annotations

import pytest
from conftest import rows

from folio.operators import pairs
from folio.operators import questions as q
from folio.operators import search
from folio.plans import questions

ANSWERS = ["author_top_words", "author_word_squared_counts", "lowest_author_words_squared", "question_suite", "top_author_words", "paper_keywords", "search_papers"]
LISTED = ["rising_words"]

BAGS = [("p", ["x", "y", "x"]), ("q", ["x", "z"]), ("p", ["y"])]


def test_words_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ITEMS_PER_TASK", 1)
    counts = q.term_frequency(spark.createDataFrame(BAGS, "paper_id string, words array<string>"))
    assert counts.rdd.getNumPartitions() == 6
    assert rows(counts) == [("p", "x", 2), ("p", "y", 2), ("q", "x", 1), ("q", "z", 1)]


def test_two_million_words_take_eight_tasks(spark):
    bags = spark.range(16).selectExpr("string(id) AS paper_id", "array_repeat('w', 125000) AS words")
    assert pairs.by_paper(bags, "words").rdd.getNumPartitions() == 8


def test_the_word_index_is_sorted_in_tasks_of_bounded_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(pairs, "ITEMS_PER_TASK", 1)
    meta = spark.createDataFrame([("p", "One")], "paper_id string, title string")
    search.write_index(spark.createDataFrame(BAGS, "paper_id string, words array<string>"), meta, str(tmp_path))
    assert len(list((tmp_path / "words").glob("*.parquet"))) > 1


@pytest.mark.parametrize("name", ANSWERS + LISTED)
def test_answers_do_not_depend_on_the_size_of_tasks(spark, sf0001, monkeypatch, name):
    expected = rows(getattr(questions, name)(spark, sf0001))
    monkeypatch.setattr(pairs, "ITEMS_PER_TASK", 500)
    assert rows(getattr(questions, name)(spark, sf0001)) == expected
