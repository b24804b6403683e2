"""Distances in the co-author network against a plain breadth-first search."""

from __future__ import annotations

import random

import pytest

from folio.operators.paths import collaboration_distance
from folio.plans import graphs

LISTS = "paper_id string, authors array<string>"


def _plain(lists, start):
    linked = {}
    for names in lists:
        for name in names:
            linked.setdefault(name, set()).update(set(names) - {name})
    found = {start: (0, None)} if start in linked else {}
    step = list(found)
    while step:
        after = {new for name in step for new in linked[name]} - set(found)
        distance = found[step[0]][0]
        found |= {new: (distance + 1, min(near for near in linked[new] if found.get(near, (None,))[0] == distance)) for new in after}
        step = list(after)
    return sorted((name, *rest) for name, rest in found.items())


@pytest.mark.parametrize("start", ["n0", "", "alone", "n3", "nobody"])
def test_distances_equal_a_plain_search(spark, start):
    rng = random.Random(4)
    lists = [[f"n{rng.randrange(i, i + 9)}" for _ in range(rng.randrange(5))] for i in range(60) for _ in range(2)]
    lists += [["", "n50", "N50"], ["alone"], ["alone", "alone"], [], lists[3], lists[3][::-1]]
    table = spark.createDataFrame([(str(i), names) for i, names in enumerate(lists)], LISTS)
    assert sorted(tuple(r) for r in collaboration_distance(table, start).collect()) == _plain(lists, start)


def test_a_chain_is_followed_to_its_end(spark):
    chain = spark.createDataFrame([(str(i), [f"{i:02}", f"{i + 1:02}"]) for i in range(12)], LISTS)
    assert sorted(r.distance for r in collaboration_distance(chain, "00").collect()) == list(range(13))


def test_the_most_active_author_is_the_default(spark, sf0001):
    start = graphs.collaboration_distance(spark, sf0001).where("distance = 0").first().author
    names = spark.read.parquet(f"{sf0001}/author_lines.parquet")
    assert names.where(names.value.contains(start)).count() > 1
