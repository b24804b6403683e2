"""Periodic runs against a comparison of all words at all distances."""

from __future__ import annotations

import random

from folio.llm import periodic_runs

DOCS = "doc_id long, text string, runs int"


def _plain(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end > at and end + lag - at >= max(6, 4 * lag):
                found.setdefault((at, end + lag - at), lag)
            at = max(end, at + 1)
    kept = [True] * len(words)
    for (start, length), lag in found.items():
        kept[start + lag : start + length] = [False] * (length - lag)
    return sorted((s, n, p) for (s, n), p in found.items()), " ".join(w for w, k in zip(words, kept) if k)


def _texts():
    rng = random.Random(11)
    yield from ([], ["a"] * 5, ["a"] * 6, ["a"] * 5000, list("ab") * 4, list("aab") * 40 + list("aab")[:2] + ["c"])
    for _ in range(250):
        words = []
        while len(words) < rng.choice([20, 300, 2500]):
            part = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.choice([1, 2, 7, 8, 9, 15, 16, 17, 32, 33, 60, 64, 65, 100]))]
            words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[: rng.randrange(len(part) + 1)]
        yield words


def test_runs_equal_plain_loops(spark):
    texts = list(_texts())
    docs = spark.createDataFrame([(i, " \n".join(t), 0) for i, t in enumerate(texts)], DOCS).repartition(4)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.detect(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [_plain(t) for t in texts]


def test_report_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "x " * 7 + "y y y y y y y"), (4, "x " * 7 + "y y y y y y y"), (None, "a b")]
    got = periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 6
    by_id = {r.doc_id: r for r in got}
    assert len({by_id[i].collapsed_sha256 for i in (1, 2, 3)}) == 1 and by_id[1].n_runs == 0 and by_id[1].start is None
    assert by_id[4][1:6] == (2, 0, 7, 1, 7000)
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
