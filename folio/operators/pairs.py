"""Skew-safe enumeration of item pairs that share a key.

Similarity joins (papers sharing a word, papers sharing a MinHash band) need
every pair of items inside a key group.  A plain self-join sends a whole
group to one task, and a word or band held by a third of all papers would
then build a quadratic number of pairs in that single task.

Here each group is cut into ceil(g / block_size) blocks of about
``block_size`` items each (by a hash of the item) and every pair of blocks
(i <= j) of a group becomes its own join key, so one join key yields about
``block_size`` x ``block_size`` pairs however large the group is.  Small groups have one block and are not replicated at all; a group of
g items is replicated about g / block_size times.  Each unordered pair of
distinct items is produced exactly once per shared key, as ``src < dst``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.skew import attach
from folio.session import stored

DEFAULT_BLOCK_SIZE = 1024

#: About so many pairs are built and counted by one task of ``in_tiles``.
PAIRS_PER_TILE = 2_000_000

#: About so many words or names are counted or sorted by one task.
ITEMS_PER_TASK = 250_000


def shuffle_partitions(spark) -> int:
    """The session's configured shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the configured shuffle partitions.

    Used on compact rows right before a step that multiplies them (pair
    generation): adaptive execution sizes partitions by the bytes it has
    seen, not by the fan-out to come, and would otherwise merge the small
    input into a handful of tasks.  An explicit partition count is kept.
    """
    return df.repartition(partitions or shuffle_partitions(df.sparkSession))


def tasks_for(spark, items: int | float) -> int:
    """How many tasks count or sort so many items, about ``ITEMS_PER_TASK`` each."""
    return max(ceil(items / ITEMS_PER_TASK), shuffle_partitions(spark))


def by_paper(bags: DataFrame, items: str) -> DataFrame:
    """``bags`` with all rows of a paper in one partition, before their ``items`` become rows.

    The number of partitions follows from the number of items, so a task counts
    about ``ITEMS_PER_TASK`` of them at any size of the corpus, and grouping them
    by paper needs no further shuffle.
    """
    total = bags.agg(F.sum(F.size(items).cast("long"))).first()[0] or 0
    return bags.repartition(tasks_for(bags.sparkSession, total), "paper_id")


def in_tiles(rows: DataFrame, left: str, right: str, pairs: Column, useful: Column | None = None) -> DataFrame:
    """``rows`` cut up so that equal (left, right) pairs of names meet in one partition before they are built.

    ``left`` and ``right`` are arrays of structs with a field ``name``.  Both kinds
    of names are dealt into parts by hash, and each pair of parts is a ``tile`` with
    a partition of its own.  A row goes to the tiles of its names, with only these
    names.  So a list of n names moves a few times n names and not n * n pairs, and
    pairs grouped by ``tile`` and their names need no further shuffle.  ``pairs`` is
    the number of pairs of a row; their sum sets the number of tiles.  ``useful``
    tells which of the cut rows have any pair that counts.
    """
    total = rows.agg(F.sum(pairs)).first()[0] or 0
    side = ceil(sqrt(max(total / PAIRS_PER_TILE, shuffle_partitions(rows.sparkSession))))

    def dealt(names: str) -> Column:
        return F.transform(names, lambda x: F.struct(F.pmod(F.xxhash64(x["name"]), F.lit(side)).cast("int").alias("part"), x.alias("item")))

    def parts(names: str) -> Column:
        numbers = F.array_distinct(F.transform(names, lambda x: x["part"]))
        return F.transform(
            numbers, lambda n: F.struct(n.alias("part"), F.transform(F.filter(names, lambda x: x["part"] == n), lambda x: x["item"]).alias("names"))
        )

    others = [c for c in rows.columns if c not in (left, right)]
    rows = rows.select(*others, dealt(left).alias("_l"), dealt(right).alias("_r"))
    rows = rows.select(*others, parts("_l").alias("_l"), parts("_r").alias("_r"))
    rows = rows.select(*others, F.explode("_l").alias("_l"), "_r").select(*others, "_l", F.explode("_r").alias("_r"))
    tile = F.col("_l.part") * side + F.col("_r.part")
    cut = rows.select(*others, tile.alias("tile"), F.col("_l.names").alias(left), F.col("_r.names").alias(right))
    return (cut if useful is None else cut.where(useful)).repartitionById(side * side, "tile")


def pairs_sharing_key(
    postings: DataFrame,
    keys: Sequence[str],
    item: str,
    carry: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """``(src, dst, src_<c>, dst_<c> ...)`` for every pair of distinct items
    sharing a key; ``postings`` must hold each (keys, item) once.

    Both sides are hash-partitioned on the block-pair key with the session's
    full shuffle parallelism, so the pair fan-out is spread over every task
    (about ``block_size`` squared pairs per block pair).

    ``carry`` columns travel with the item (for example its set size), so no
    lookup join is needed on the pair table afterwards.
    """
    keys = list(keys)
    sizes = stored(postings.groupBy(*keys).agg(F.count("*").alias("_g")).where("_g > 1"), "pairs")
    nb = F.ceil(F.col("_g") / F.lit(block_size)).cast("int")
    p = attach(postings, sizes, keys, "_g", [item]).select(
        *keys,
        item,
        *carry,
        nb.alias("_nb"),
    )
    p = p.withColumn("_b", F.pmod(F.xxhash64(item), F.col("_nb")).cast("int"))
    n = shuffle_partitions(postings.sparkSession)
    left = p.select(
        *keys,
        F.col(item).alias("_l"),
        *[F.col(c).alias(f"_l_{c}") for c in carry],
        F.col("_b").alias("_i"),
        F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("_j"),
    )
    right = p.select(
        *keys,
        F.col(item).alias("_r"),
        *[F.col(c).alias(f"_r_{c}") for c in carry],
        F.col("_b").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_i"),
    )
    join_keys = [*keys, "_i", "_j"]
    left = left.repartition(n, *join_keys)
    right = right.repartition(n, *join_keys)
    joined = left.join(right, join_keys).where(
        (F.col("_i") < F.col("_j")) | (F.col("_l") < F.col("_r"))
    )
    swap = F.col("_l") > F.col("_r")
    out = [
        F.when(swap, F.col("_r")).otherwise(F.col("_l")).alias("src"),
        F.when(swap, F.col("_l")).otherwise(F.col("_r")).alias("dst"),
    ]
    for c in carry:
        out.append(F.when(swap, F.col(f"_r_{c}")).otherwise(F.col(f"_l_{c}")).alias(f"src_{c}"))
        out.append(F.when(swap, F.col(f"_l_{c}")).otherwise(F.col(f"_r_{c}")).alias(f"dst_{c}"))
    return joined.select(*keys, *out)
