"""Similarity joins against brute force on random bags the test builds.

Every pair is compared directly in Python; the Spark results must agree
whatever the block size used to split large word groups.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folio.operators import graph as g
from folio.operators.pairs import pairs_sharing_key

VOCAB = [f"w{i:02d}" for i in range(30)]


def random_bags(seed: int, n: int = 40):
    rnd = random.Random(seed)
    bags = []
    for i in range(n):
        size = rnd.choice([0, 1, 3, 5, 8, 12])
        # Skewed vocabulary: low-numbered words are very common.
        words = [VOCAB[min(int(rnd.expovariate(0.25)), 29)] for _ in range(size)]
        bags.append((f"p{i:03d}", words))
    # Near and exact copies, and a repeated row.
    bags.append(("p900", list(bags[5][1]) + ["w29"]))
    bags.append(("p901", list(bags[7][1])))
    bags.append(bags[3])
    return bags


def brute_force(bags):
    sets = {}
    for pid, ws in bags:
        sets.setdefault(pid, set()).update(ws)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if not sa and not sb:
            continue
        out[(a, b)] = len(sa & sb) / len(sa | sb)
    return sets, out


@pytest.mark.parametrize("seed, block", [(1, 2), (2, 3), (3, 4096)])
def test_similarity_edges_match_all_pairs(spark, seed, block):
    bags = random_bags(seed)
    _, pairs = brute_force(bags)
    expected = set()
    for (a, b), j in pairs.items():
        if 0 < j < 1:
            expected.add((a, b, round(j, 9)))
            expected.add((b, a, round(j, 9)))
    df = spark.createDataFrame(bags, "paper_id string, words array<string>")
    got = {(r.src, r.dst, round(r.weight, 9)) for r in g.similarity_edges(df, block_size=block).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "seed, threshold, block",
    [(4, 0.5, 2), (5, 0.3, 4096), (6, 0.8, 3), (8, 0.4, 5), (9, 0.6, 4096), (10, 0.9, 2), (11, 1.0, 3)],
)
def test_threshold_pairs_are_exact(spark, seed, threshold, block):
    bags = random_bags(seed)
    sets, pairs = brute_force(bags)
    expected = {
        (a, b, round(j, 9)) for (a, b), j in pairs.items() if j >= threshold and sets[a] and sets[b]
    }
    df = spark.createDataFrame(bags, "paper_id string, words array<string>")
    got = {(r.src, r.dst, round(r.weight, 9)) for r in g.similar_pairs_above(df, threshold, block).collect()}
    assert got == expected


def test_approx_pairs_recall_and_precision(spark):
    bags = random_bags(7, n=60)
    sets, pairs = brute_force(bags)
    df = spark.createDataFrame(bags, "paper_id string, words array<string>")
    got = {(r.src, r.dst): r.weight for r in g.approx_similar_pairs(df, 0.5, block_size=3).collect()}
    for (a, b), w in got.items():
        assert a < b
        assert w == pytest.approx(pairs[(a, b)])
        assert w >= 0.4
    strong = [k for k, j in pairs.items() if j >= 0.6 and sets[k[0]] and sets[k[1]]]
    found = sum(1 for k in strong if k in got)
    assert strong and found >= 0.95 * len(strong)


def test_pairs_sharing_key_counts(spark):
    """Each unordered pair of distinct items in a group appears exactly once."""
    postings = [("k1", f"i{i}") for i in range(25)] + [("k2", "a"), ("k2", "b"), ("k3", "solo")]
    df = spark.createDataFrame(postings, "key string, item string")
    for block in (1, 4, 100):
        got = [(r.key, r.src, r.dst) for r in pairs_sharing_key(df, ["key"], "item", (), block).collect()]
        assert len(got) == len(set(got)) == 25 * 24 // 2 + 1
        assert all(s < d for _, s, d in got)


@pytest.mark.parametrize("max_pairs", [1, 3, 250_000])
def test_coauthor_pairs_any_range_size(spark, max_pairs):
    lists = [("p1", [f"a{i}" for i in range(9)]), ("p2", ["x", "x"]), ("p3", ["solo"]), ("p4", []),
             ("p1", [f"a{i}" for i in range(9)])]
    df = spark.createDataFrame(lists, "paper_id string, authors array<string>")
    got = sorted(tuple(r) for r in g.coauthor_pairs(df, max_pairs).collect())
    expected = sorted(
        (pid, a[i], a[j]) for pid, a in lists for i in range(len(a)) for j in range(i + 1, len(a))
    )
    assert got == expected


def test_edges_of_long_lists_are_counted_without_moving_their_pairs(spark):
    names = [f"n{i % 90}" for i in range(100)]
    lists = spark.createDataFrame([("p", names), ("q", names[:3]), ("r", ["n1"]), ("s", [])], "paper_id string, authors array<string>")
    for undirected in (False, True):
        edges = g.coauthor_edges(lists, undirected)
        assert "hashpartitioning(src" not in edges._jdf.queryExecution().executedPlan().toString()
        pairs = [p for n in (names, names[:3]) for p in itertools.combinations(sorted(n) if undirected else n, 2)]
        assert {(e.src, e.dst): e.weight for e in edges.collect()} == Counter(pairs)


def test_encoded_edges_keep_the_order_of_lists(spark):
    lists = spark.createDataFrame([("p", ["b", "a", "b"]), ("p", ["c", "a"]), ("q", ["a"])], "paper_id string, authors array<string>")
    edges = g.encoded_coauthor_edges(lists, g.author_vertices(lists))
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") > plan.index("direct_shuffle_partition_id")  # names are replaced before pairs are built
    assert sorted(map(tuple, edges.collect())) == [(0, 1, 1), (1, 0, 1), (1, 1, 1), (2, 0, 1)]


def test_collaborators_are_summed_from_merged_edges(spark):
    lists = spark.createDataFrame([("p", ["b", "a", "b"]), ("p", ["a", "b"]), ("q", ["d", "d"])], "paper_id string, authors array<string>")
    counts = g.collaborator_counts(g.coauthor_edges(lists, undirected=True), undirected=True)
    assert "hashpartitioning(author" in (plan := counts._jdf.queryExecution().executedPlan().toString()) and "other#" not in plan.split("hashpartitioning(")[1].split(")")[0]
    assert sorted(map(tuple, counts.collect())) == [("a", 1, 3), ("b", 1, 4), ("d", 0, 1)]


def test_dissimilar_pairs_are_dropped_by_their_sketches(spark):
    bags = [("a", [f"x{i}" for i in range(50)]), ("b", [f"x{i}" for i in range(10, 60)]), ("c", ["x0"] + [f"y{i}" for i in range(49)])]
    sets = g._sketched_sets(spark.createDataFrame(bags, "paper_id string, words array<string>"))
    src, dst = [sets.select(*[F.col(c).alias(f"{end}_{c}") for c in ("paper_id", "n", "sketch")]) for end in ("src", "dst")]
    left = src.crossJoin(dst).where("src_paper_id < dst_paper_id").where(g._sketches_agree(0.5))
    assert [(r.src_paper_id, r.dst_paper_id) for r in left.collect()] == [("a", "b")]


def carried_by(monkeypatch, job, spark):
    carried = []

    def pairs(postings, keys, item, carry, block_size):
        carried.append(carry)
        return pairs_sharing_key(postings, keys, item, carry, block_size)

    monkeypatch.setattr(g, "pairs_sharing_key", pairs)
    bags = [("a", ["x", "y", "z"]), ("b", ["x", "y", "z", "v"]), ("c", ["w"])]
    links = job(spark.createDataFrame(bags, "paper_id string, words array<string>")).collect()
    assert [tuple(r) for r in links] == [("a", "b", 0.75)]
    return carried


def test_buckets_carry_sketches_and_not_whole_signatures(spark, monkeypatch):
    assert carried_by(monkeypatch, g.approx_similar_pairs, spark) == [["n", "sketch"]]


def test_groups_are_linked_by_pairs_with_sketches(spark, monkeypatch):
    assert carried_by(monkeypatch, g.similar_links, spark) == [["n", "pos", "sketch"]]


def test_papers_of_a_word_in_eight_thousand_are_shuffled_once(spark, monkeypatch):
    sizes = []

    def pairs(postings, keys, item, carry, block_size):
        sizes.append(block_size)
        return pairs_sharing_key(postings, keys, item, carry, block_size)

    monkeypatch.setattr(g, "pairs_sharing_key", pairs)
    bags = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x", "y"])], "paper_id string, words array<string>")
    assert [tuple(r) for r in g.similar_pairs_above(bags).collect()] == [("a", "b", 1.0)]
    assert min(sizes) >= 8000
