"""Connected components against a union-find over the same edges."""

from __future__ import annotations

from folio.operators import graph as g
from folio.plans import graphs
from folio.sources import tables


def union_find(names, pairs):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_path_and_star(spark):
    # Names made up for the test: a path, a pair with a self loop, a star.
    pairs = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("y", "y"), ("hub", "z1"), ("z2", "hub")]
    names = sorted({n for p in pairs for n in p} | {"lonely"})
    edges = spark.createDataFrame(pairs, "src string, dst string")
    verts = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.component for r in g.connected_components(edges, verts).collect()}
    assert got == union_find(names, pairs)


def test_coauthor_components_match_union_find(spark, sf001):
    got = {r.author: (r.component, r.size) for r in graphs.coauthor_components(spark, sf001).collect()}
    authors = tables.authors(spark, sf001).collect()
    names = sorted({n for r in authors for n in r.authors})
    pairs = [(a[i], a[j]) for r in authors for a in [r.authors] for i in range(len(a)) for j in range(i + 1, len(a))]
    expected = union_find(names, pairs)
    assert {n: c for n, (c, _) in got.items()} == expected
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[c] for c, size in got.values())
