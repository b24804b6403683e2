"""The questions on a six-row corpus, made up for the test and small enough
to check by hand.

p2 is cross-listed (math and stat), so its author and word lines are stored
twice; p3 has the same word set as p1; p5 has an empty bag and a repeated
author.
"""

from __future__ import annotations

import pytest

from folio.operators import graph as g
from folio.operators import questions as q
from folio.operators import tfidf as t
from folio.sources import lines

from conftest import rows

META = [
    "example.org/abs/p1|math|2009-04-01|Graph spectra",
    "example.org/abs/p2|math|2009-05-01|Random graphs",
    "example.org/abs/p2|stat|2009-05-01|Random graphs",
    "example.org/abs/p3|math|2010-01-01|Laplacians",
    "example.org/abs/p4|cs|2011-01-01|Nets",
    "example.org/abs/p5|math|2012-01-01|On it",
]
AUTHORS = [
    "example.org/abs/p1:Ada|Bo|Cy",
    "example.org/abs/p2:Bo|Ada",
    "example.org/abs/p2:Bo|Ada",
    "example.org/abs/p3:Cy",
    "example.org/abs/p4:Ada|Bo",
    "example.org/abs/p5:Di|Di",
]
WORDS = [
    "example.org/abs/p1:graph|spectra|graph|laplacian",
    "example.org/abs/p2:random|graph|spectra|walks",
    "example.org/abs/p2:random|graph|spectra|walks",
    "example.org/abs/p3:laplacian|spectra|graph",
    "example.org/abs/p4:schr|dinger|neural_nets|word",
    "example.org/abs/p5:",
]


@pytest.fixture(scope="module")
def corpus(spark):
    def frame(values):
        return spark.createDataFrame([(v,) for v in values], "value string")

    return (
        lines.parse_meta_lines(frame(META)),
        lines.parse_author_lines(frame(AUTHORS)),
        lines.parse_word_lines(frame(WORDS)),
    )


def p(x):
    return f"example.org/abs/{x}"


def test_q1_top_words(corpus):
    meta, _, words = corpus
    got = rows(q.top_words_in_subject(meta, words, "math", 5), "rank", "word", "cnt")
    assert got == [(1, "graph", 5), (2, "spectra", 4), (3, "laplacian", 2), (4, "random", 2), (5, "walks", 2)]
    by_subject = rows(q.top_words_by_subject(meta, words, 1), "subject", "rank", "word", "cnt")
    assert by_subject == [("cs", 1, "dinger", 1), ("math", 1, "graph", 5), ("stat", 1, "graph", 2)]


def test_q2_q3_authors(corpus):
    _, authors, _ = corpus
    assert rows(q.author_paper_counts(authors)) == [("Ada", 4), ("Bo", 4), ("Cy", 2), ("Di", 2)]
    assert rows(q.most_active_authors(authors, 2), "rank", "author") == [(1, "Ada"), (2, "Bo")]
    assert q.avg_authors_per_paper(authors).first().avg_authors == pytest.approx(2.0)
    assert sorted(r.num_authors for r in q.authors_per_paper(authors).collect()) == [1, 2, 2, 2, 2, 3]


def test_q4_author_words(corpus):
    _, authors, words = corpus
    got = rows(q.author_word_counts(authors, words, 4))
    assert got == [("Ada", "graph", 6), ("Ada", "spectra", 5), ("Bo", "graph", 6), ("Bo", "spectra", 5)]
    sq = rows(q.author_word_squared_counts(authors, words, 4))
    assert [r[2] for r in sq] == [36, 25, 36, 25]
    top = rows(q.top_author_words(authors, words, 4, 3), "rank", "author", "word", "cnt")
    assert top == [(1, "Ada", "graph", 6), (2, "Bo", "graph", 6), (3, "Ada", "spectra", 5)]
    low = rows(q.lowest_author_words_squared(authors, words, 4, 2), "rank", "author", "word", "cnt_sq")
    assert low == [(1, "Ada", "spectra", 25), (2, "Bo", "spectra", 25)]


def test_window_counts_equal_squares(corpus):
    """Summing the per-occurrence window count over a pair's occurrences gives
    the count squared."""
    _, authors, words = corpus
    win = q.author_word_window_counts(authors, words)
    totals = {(r.author, r.word): r.cnt for r in q.author_word_totals(authors, words).collect()}
    summed = {}
    for r in win.collect():
        summed[(r.author, r.word)] = summed.get((r.author, r.word), 0) + r.cnt
        assert r.cnt == totals[(r.author, r.word)]
    assert summed == {k: v * v for k, v in totals.items()}


def test_q5_tfidf(corpus):
    _, _, words = corpus
    got = rows(t.tfidf_scores(words))
    expected = [
        ("dinger", 2.584963), ("graph", 0.263034), ("graph", 0.526069), ("laplacian", 1.584963),
        ("neural_nets", 2.584963), ("random", 3.169925), ("schr", 2.584963), ("spectra", 0.584963),
        ("spectra", 1.169925), ("walks", 3.169925), ("word", 2.584963),
    ]
    assert got == expected
    assert rows(t.lowest_tfidf(words, 1), "rank", "word") == [(1, "graph")]
    assert rows(t.top_tfidf(words, 1), "rank", "word") == [(1, "random")]
    assert t.corpus_size(words).first().n == 6


def test_textbook_tfidf(corpus):
    _, _, words = corpus
    scores = {r.word: r.score for r in t.paper_tfidf(words).where(f"paper_id = '{p('p1')}'").collect()}
    assert scores == pytest.approx({"graph": 1.473931, "laplacian": 1.321928, "spectra": 0.736966}, abs=1e-6)
    kw = rows(t.paper_keywords(words, 1).where(f"paper_id = '{p('p1')}'"), "rank", "word")
    assert kw == [(1, "graph")]


def test_coauthor_graph(corpus):
    _, authors, _ = corpus
    edges = rows(g.coauthor_edges(authors))
    assert edges == [("Ada", "Bo", 2), ("Ada", "Cy", 1), ("Bo", "Ada", 2), ("Bo", "Cy", 1), ("Di", "Di", 1)]
    und = rows(g.coauthor_edges(authors, undirected=True))
    assert und == [("Ada", "Bo", 4), ("Ada", "Cy", 1), ("Bo", "Cy", 1), ("Di", "Di", 1)]
    counts = rows(g.collaborator_counts(g.coauthor_edges(authors)))
    assert counts == [("Ada", 2, 5), ("Bo", 2, 5), ("Cy", 2, 2), ("Di", 0, 1)]


def test_similarity_edges(corpus):
    meta, _, words = corpus
    bags = g.subject_word_bags(meta, words, "math")
    got = rows(g.similarity_edges(bags))
    assert got == [
        (p("p1"), p("p2"), 0.4), (p("p2"), p("p1"), 0.4), (p("p2"), p("p3"), 0.4), (p("p3"), p("p2"), 0.4),
    ]


def test_document_frequency_and_dedupe(corpus):
    meta, authors, words = corpus
    from folio.sources.tables import Corpus

    once = Corpus(meta, authors, words).deduplicated()
    assert once.words.count() == 5 and once.authors.count() == 5 and once.meta.count() == 6
    assert rows(q.author_paper_counts(once.authors)) == [("Ada", 3), ("Bo", 3), ("Cy", 2), ("Di", 2)]
    scores = dict(rows(t.tfidf_scores(once.words, frequency="document").where("word = 'laplacian'")))
    assert scores == {"laplacian": pytest.approx(1.321928)}


def test_window_counts_chunked(corpus):
    _, authors, words = corpus
    whole = rows(q.author_word_window_counts(authors, words))
    assert rows(q.author_word_window_counts(authors, words, max_rows_per_chunk=1)) == whole
    assert rows(q.author_word_window_counts(authors, words, max_rows_per_chunk=3)) == whole


def test_author_words_are_counted_where_they_are_built(spark):
    authors = spark.createDataFrame([("p", ["a", "b", "a"]), ("q", ["a"]), ("r", ["c"])], "paper_id string, authors array<string>")
    words = spark.createDataFrame([("p", ["x", "y", "x"]), ("q", ["x"]), ("p", ["y"])], "paper_id string, words array<string>")
    totals = q.author_word_totals(authors, words)
    assert "hashpartitioning(author" not in totals._jdf.queryExecution().executedPlan().toString()
    assert rows(totals) == [("a", "x", 5), ("a", "y", 4), ("b", "x", 2), ("b", "y", 2)]


def test_window_counts_take_no_second_shuffle(spark):
    authors = spark.createDataFrame([("p", ["a", "a"]), ("q", ["a"])], "paper_id string, authors array<string>")
    words = spark.createDataFrame([("p", ["x"]), ("q", ["x", "y"])], "paper_id string, words array<string>")
    counts = q.author_word_window_counts(authors, words)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows(counts) == [("p", "a", "x", 3), ("p", "a", "x", 3), ("q", "a", "x", 3), ("q", "a", "y", 1)]
