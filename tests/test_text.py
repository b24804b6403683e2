"""Tokeniser and line-parser cases, each on rows the test builds."""

from __future__ import annotations

import datetime

import pytest

from folio.functions import text
from folio.sources import lines

STOPS = ["doesn", "these", "with", "that"]


def tokens(spark, s):
    df = spark.createDataFrame([(s,)], "t string")
    return df.select(text.abstract_tokens("t", STOPS).alias("w")).first().w


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("keep $hidden$ kept", ["keep", "kept"]),
        ("$$display$$", ["display"]),
        ("$alpha\nbeta$", ["alpha", "beta"]),
        (r"first\\nsecond", ["first", "second"]),
        (r"first\nsecond", ["first", "nsecond"]),
        ("doesn't would these", ["would"]),
        ("Random graph spectra with 3D walks", ["random", "graph", "spectra", "walks"]),
        ("Schrödinger neural_nets word2vec", ["schr", "dinger", "neural_nets", "word"]),
        ("Graph spectra: the graph $x^2$ Laplacian.", ["graph", "spectra", "graph", "laplacian"]),
        ("", []),
        (None, []),
    ],
)
def test_abstract_tokens(spark, raw, expected):
    assert tokens(spark, raw) == expected


def test_author_lines(spark):
    # Dirty lines made up for the test.
    raw = [
        ("example.org/abs/p1:Ada|Bo|Cy",),
        ("\ufeffhttps://example.org/abs/p2:Team: Alpha|Bo \r",),
        ("  example.org/abs/p3:",),
        ("example.org/abs/p4:|A||B|",),
        ("   \r",),
        ("example.org/abs/p5",),
    ]
    df = lines.parse_author_lines(spark.createDataFrame(raw, "value string"))
    got = [(r.paper_id, r.authors) for r in df.collect()]
    assert got == [
        ("example.org/abs/p1", ["Ada", "Bo", "Cy"]),
        ("example.org/abs/p2", ["Team: Alpha", "Bo"]),
        ("example.org/abs/p3", []),
        ("example.org/abs/p4", ["", "A", "", "B", ""]),
        ("example.org/abs/p5", []),
    ]
    keep = lines.parse_list_lines(spark.createDataFrame([("p1:",)], "value string"), "authors", keep_empty=True)
    assert keep.first().authors == [""]


def test_meta_lines(spark):
    # Dirty lines made up for the test.
    raw = [
        ("p1|cs|2009-04-01|On |x| norms",),
        ("\ufeffp2|cs|2009-04-01|T",),
        ("  http://p3 |cs|soon",),
        ("p4|math|2009-13-01|",),
        ("p5|math|2009/01/02|Slashed\r",),
        ("p6|stat|2009-02-30|Bad day",),
    ]
    df = lines.parse_meta_lines(spark.createDataFrame(raw, "value string"))
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("p1", "cs", datetime.date(2009, 4, 1), "On |x| norms"),
        ("p2", "cs", datetime.date(2009, 4, 1), "T"),
        ("p3", "cs", None, None),
        ("p4", "math", None, ""),
        ("p5", "math", None, "Slashed"),
        ("p6", "stat", None, "Bad day"),
    ]
    strict = lines.parse_meta_lines(spark.createDataFrame(raw[:1] + raw[2:3], "value string"), strict=True)
    with pytest.raises(Exception, match="malformed metadata line"):
        strict.collect()
    ok = lines.parse_meta_lines(spark.createDataFrame(raw[:2], "value string"), strict=True)
    assert ok.count() == 2


def test_parse_is_narrow(spark, sf001):
    """Parsing is one projection over the scan: no shuffle, no Python."""
    from folio.sources import tables

    plan = tables.words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_stop_list_is_distinct_and_sorted(spark):
    from folio.operators import corpus

    stops = spark.createDataFrame([("beta",), ("alpha",), (None,), ("beta",)], "word string")
    assert corpus.stop_word_list(stops) == ["alpha", "beta"]
