"""Distributed numbering and ranking against a Python sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from folio.operators.graph import ranked_edges
from folio.operators.ranking import dense_index, maximum_before, sequential_index, top_k, top_k_per_group


def test_dense_index_is_code_point_order(spark):
    names = ["b", "a", "Á", "Á", "", "z", "a", "é", "é", "B"]
    df = spark.createDataFrame([(n,) for n in names], "author string")
    got = {r.author: r.id for r in dense_index(df, "author").collect()}
    expected = {n: i for i, n in enumerate(sorted(set(names)))}
    assert got == expected


def test_sequential_index_many_partitions(spark):
    rnd = random.Random(3)
    data = [(f"s{rnd.randint(0, 50)}", f"d{i}", rnd.randint(1, 5)) for i in range(500)]
    df = spark.createDataFrame(data, "src string, dst string, weight long")
    order = [F.desc("weight"), F.asc("src"), F.asc("dst")]
    got = sorted((r.rank, r.src, r.dst) for r in sequential_index(df, order, "rank", 1, partitions=7).collect())
    expected = sorted(data, key=lambda r: (-r[2], r[0], r[1]))
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == [(e[0], e[1]) for e in expected]


def test_top_k_and_per_group(spark):
    data = [("x", f"w{i}", i % 7) for i in range(40)] + [("y", "only", 1)]
    df = spark.createDataFrame(data, "g string, w string, c long")
    top = [(r.rank, r.w) for r in top_k(df, [F.desc("c"), F.asc("w")], 3).orderBy("rank").collect()]
    assert top == [(1, "w13"), (2, "w20"), (3, "w27")]
    per = top_k_per_group(df, ["g"], [F.desc("c"), F.asc("w")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.w) for r in per] == [("x", 1, "w13"), ("x", 2, "w20"), ("y", 1, "only")]


def test_maximum_before_runs_in_ranges(spark):
    values = [(k, (k * 37) % 101 if k % 5 else None) for k in range(200)]
    found = maximum_before(spark.createDataFrame(values, "k int, v int"), "k", "v", "m", partitions=7)
    want = {k: max((v for _, v in values[:k] if v is not None), default=None) for k, _ in values}
    assert {r.k: r.m for r in found.collect()} == want


def test_edges_are_computed_once_for_their_ranks(spark):
    seen = spark.sparkContext.accumulator(0)

    def weigh(weight):
        seen.add(1)
        return weight

    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 3), ("a", "a", 1)], "src string, dst string, weight long")
    edges = edges.withColumn("weight", F.udf(weigh, "long").asNondeterministic()("weight"))
    assert sorted(map(tuple, ranked_edges(edges).collect())) == [("a", "a", 1, 2), ("a", "b", 1, 3), ("b", "a", 3, 1)]
    assert seen.value == 3
