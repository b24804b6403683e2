"""How central each vertex of a weighted, undirected graph is (PageRank)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.graph import encode_edges
from folio.operators.lists_graph import list_members, neighbour_sums
from folio.operators.ranking import dense_index
from folio.session import stored

#: The share of a score that comes from the vertex's neighbours.
DAMPING = 0.85


def influence(edges: DataFrame, damping: float = DAMPING, tolerance: float = 5e-4, max_steps: int = 200) -> DataFrame:
    """``(name, score)`` for every vertex of ``edges`` (``src, dst, weight``, each pair once); self loops do not count.

    A score is ``(1 - damping) / n`` plus ``damping`` times the neighbours'
    scores, which each vertex shares out by the weights of its edges.  Every
    score is within ``tolerance`` of the solution, as a share of itself.
    """
    edges = edges.where("src <> dst")
    names = stored(dense_index(edges.select(F.explode(F.array("src", "dst")).alias("name")), "name"), "influence")
    one_way = encode_edges(edges, names, "name")
    links = stored(one_way.union(one_way.select("dst_id", "src_id", "weight")).toDF("src", "dst", "weight"), "influence")

    def given(values: DataFrame) -> DataFrame:
        reached = links.join(values.select(F.col("id").alias("src"), "value"), "src")
        return reached.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("weight") * F.col("value")).alias("got"))

    return _scores(names, given, damping, tolerance, max_steps)


def list_influence(authors: DataFrame, damping: float = DAMPING, tolerance: float = 5e-4, max_steps: int = 200) -> DataFrame:
    """``influence`` of the undirected co-author graph, from its lists: a round takes a row for each name of a list, not for each edge."""
    members, names = list_members(authors)
    return _scores(names, lambda values: neighbour_sums(members, values.select("id", "value")).select("id", "got"), damping, tolerance, max_steps)


def _scores(names: DataFrame, given: Callable[[DataFrame], DataFrame], damping: float, tolerance: float, max_steps: int) -> DataFrame:
    """The scores of ``names``; ``given`` adds up the neighbours' values by the weights of the edges.

    In an undirected graph the shares of all edge weights are the solution
    without damping.  The search starts there and takes Chebyshev steps, which
    need about a quarter of the rounds of plain iteration.
    """
    strength = stored(given(names.select("id", F.lit(1.0).alias("value"))).select("id", F.col("got").alias("strength")), "influence")
    n, total = strength.agg(F.count("*"), F.sum("strength")).first()
    if not n:
        return names.select("name", F.lit(0.0).alias("score"))
    # ``value`` is score / strength: what a vertex gives for each unit of weight.
    state = strength.select("id", "strength", F.lit(1 / total).alias("value"), F.lit(0.0).alias("last"))
    step = 1.0
    for _ in range(max_steps):
        new = ((1 - damping) / n + damping * F.col("got")) / F.col("strength")
        moved = state.join(given(state), "id").select(
            "id", "strength", (step * (new - F.col("last")) + F.col("last")).alias("value"), F.col("value").alias("last"), F.abs(new - F.col("value")).alias("gap")
        )
        moved = stored(moved, "influence")
        # No value is further from the solution than the greatest gap over (1 - damping).
        gap, least = moved.agg(F.max("gap"), F.min("last")).first()
        if gap <= tolerance * (1 - damping) * least:
            state = moved.withColumn("value", F.col("last"))
            break
        state = moved.drop("gap")
        step = 1 / (1 - damping**2 / 2) if step == 1.0 else 1 / (1 - damping**2 * step / 4)
    else:
        raise RuntimeError(f"no solution within {tolerance} after {max_steps} steps")
    return state.join(names, "id").select("name", (F.col("value") * F.col("strength")).alias("score"))
