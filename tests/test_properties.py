"""Properties: results do not depend on partitioning, and term statistics
agree with a direct count on random bags."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from folio.operators import questions as q
from folio.operators import tfidf as t
from folio.plans import graphs, questions

from conftest import rows

JOBS = [
    questions.top_words_by_subject,
    questions.author_top_words,
    questions.tfidf_scores,
    graphs.ranked_coauthor_edges,
    graphs.author_vertices,
    graphs.similarity_edges,
    graphs.similar_papers_above_threshold,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows(job(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


words_st = st.lists(st.sampled_from(["alpha", "beta", "gamma", "delta", "omega"]), max_size=6)
bags_st = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", "p4"]), words_st), min_size=1, max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bags=bags_st)
def test_term_statistics(spark, bags):
    df = spark.createDataFrame(bags, "paper_id string, words array<string>")
    tf = Counter()
    for pid, ws in bags:
        for w in ws:
            tf[(pid, w)] += 1
    assert dict(((r.paper_id, r.word), r.tf) for r in q.term_frequency(df).collect()) == dict(tf)
    freq = Counter(w for _, ws in bags for w in ws)
    expected = {(w, round(n * math.log2(len(bags) / freq[w]), 6)) for (_, w), n in tf.items()}
    got = {(r.word, r.tfidf) for r in t.tfidf_scores(df).collect()}
    assert {(w, round(s, 6)) for w, s in got} == {(w, round(s, 6)) for w, s in expected}
