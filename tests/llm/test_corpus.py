"""Operators that compare documents, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from folio.llm.near_duplicates import one_of_each, similar_documents
from folio.llm.repeated_passages import remove_repeated_passages
from folio.llm.suffix_buckets import remove_repeated_bytes


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, copies, edits, periodic and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    passage = [word() for _ in range(70)]
    found = [None, "", " \n", "one", "one two", "ab " * 400]
    for k in range(25):
        own = [word() for _ in range(rng.randrange(5, 300))]
        at = rng.randrange(len(own))
        found.append(" ".join(own[:at] + passage[rng.randrange(20) :] + own[at:] if k % 3 == 0 else own))
    for k in range(8):
        edited = found[8].split()
        for _ in range(k):
            edited[rng.randrange(len(edited))] = word()
        found.append(" ".join(edited))
    return [*found, found[10], found[10]]


def _cut(items, gone):
    return [x for x, out in zip(items, gone, strict=True) if not out]


@pytest.mark.parametrize("kind", ["bytes", "words"])
def test_repeats_equal_brute_force(spark, texts, kind):
    size = 60 if kind == "bytes" else 10
    split = [(t or "").encode() if kind == "bytes" else (t or "").encode().split() for t in texts]
    windows = [[x[p : p + size] if kind == "bytes" else tuple(x[p : p + size]) for p in range(len(x) - size + 1)] for x in split]
    counts, first = Counter(w for ws in windows for w in ws), {}
    for i, ws in enumerate(windows):
        for w in ws:
            first.setdefault(w, i)
    want = {}
    for i, (x, ws) in enumerate(zip(split, windows, strict=True)):
        gone = [False] * len(x)
        for p, w in enumerate(ws):
            if counts[w] > 1 if kind == "bytes" else first[w] < i:
                gone[p : p + size] = [True] * size
        kept = bytes(_cut(x, gone)) if kind == "bytes" else b" ".join(_cut(x, gone))
        want[i] = (len(x), sum(gone), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = remove_repeated_bytes(docs, size, 40) if kind == "bytes" else remove_repeated_passages(docs, size)
    assert {r.doc_id: (r.n_items, r.n_removed, r.kept_sha256) for r in found.collect()} == want
    assert sum(n > 0 for _, n, _ in want.values()) > 5


def test_groups_equal_brute_force(spark, texts):
    sets = []
    for t in texts:
        words = (t or "").split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 3, 80).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert sorted(r.doc_id for r in one_of_each(docs, 3, 80).collect()) == sorted(set(group))
