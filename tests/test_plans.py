"""Physical plan checks: built-in expressions only, pruned scans, no
Cartesian products, bounded top-k operators."""

from __future__ import annotations

import pytest

from folio.plans import graphs, landing, questions


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        questions.top_words_in_subject, questions.top_words_by_subject, questions.top_author_words,
        questions.lowest_tfidf, questions.paper_keywords, graphs.similarity_edges,
        graphs.similar_papers_above_threshold, graphs.approx_similar_papers, graphs.coauthor_edges,
        landing.dedupe_raw_papers, landing.raw_papers_quality_report,
    ],
)
def test_no_python_and_no_cartesian(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = questions.top_words_in_subject(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_is_limited_before_shuffle(spark, sf0001):
    df = questions.top_words_by_subject(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
