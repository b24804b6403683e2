"""Influence scores against the solution of the linear equations."""

from __future__ import annotations

import numpy as np

from folio.operators.graph import coauthor_edges
from folio.operators.influence import influence, list_influence
from folio.sources import tables

EDGES = "src string, dst string, weight long"


def _solved(edges):
    names = sorted({name for e in edges for name in e[:2]})
    weights = np.zeros((len(names),) * 2)
    for a, b, weight in edges:
        weights[names.index(a), names.index(b)] = weights[names.index(b), names.index(a)] = weight
    shares = weights / weights.sum(axis=0)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * shares, np.full(len(names), 0.15 / len(names))), strict=True))


def _close(got, expected):
    assert got.keys() == expected.keys() and abs(sum(got.values()) - 1) < 1e-3
    assert all(abs(got[name] / score - 1) < 1e-3 for name, score in expected.items())


def test_scores_solve_the_equations(spark, sf0001):
    edges = coauthor_edges(tables.authors(spark, sf0001).limit(60), undirected=True).where("src <> dst")
    _close(dict(influence(edges).collect()), _solved([tuple(e) for e in edges.collect()]))


def test_star_with_a_loop_and_an_empty_name(spark):
    edges = [("", "hub", 1), ("b", "hub", 3), ("hub", "hub", 50), ("alone", "alone", 2), ("x", "y", 1)]
    linked = [e for e in edges if e[0] != e[1]]
    _close(dict(influence(spark.createDataFrame(edges, EDGES)).collect()), _solved(linked))
    assert influence(spark.createDataFrame([("a", "a", 1)], EDGES)).count() == 0


def test_scores_from_lists_equal_those_from_edges(spark):
    lists = [["a", "b", "a", ""], ["b", "c"], ["d", "d"], ["e"], [], ["x", "y", "z"], ["b", "c"]]
    authors = spark.createDataFrame([("p", names) for names in lists], "paper_id string, authors array<string>")
    linked = [tuple(e) for e in coauthor_edges(authors, undirected=True).where("src <> dst").collect()]
    _close(dict(list_influence(authors).collect()), _solved(linked))
