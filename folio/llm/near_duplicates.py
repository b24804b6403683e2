"""Documents whose n-gram sets are nearly equal, by a vertically partitioned join.

All n-grams have one global order: by hash, those found in very many documents
last.  Two sets that are similar enough share one of their first n-grams, so only
these are indexed.  The overlap of a candidate pair is counted by fragments: the
order is cut into ranges, the overlap within each range is counted on its own,
and the counts are summed for each pair.

Passages that very many documents share would still bring all of these together.
Sets that have their first n-grams in such large groups are therefore put in order
again, by how many of them hold each n-gram, and now share one of their rarest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import LOWER_WORD_KEYS, Texts, Words, doubled, mix, slices
from folio.operators.graph import connected_components
from folio.operators.pairs import pairs_sharing_key
from folio.operators.skew import attach
from folio.session import stored

FRAGMENTS = 8
#: N-grams found in more than one of so many documents come last in the global order.
COMMON_SHARE = 500
#: One more n-gram is indexed for every so many, and two similar sets share as many more.
SPARE = 20
#: In larger groups of sets with a common n-gram, pairs are found by their rarest n-grams.
LARGE_GROUP = 32
#: 64-bit words in the parity sketch of a set.
SKETCH_WORDS = 8
#: The same in the shorter sketch that travels with each n-gram.
FOLDED_WORDS = 2


def gram_sets(column: pa.Array, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in the global order, and the bounds of each text's set.

    A text with fewer words than ``size`` has one n-gram, all its words.
    """
    words = Words(Texts(column), LOWER_WORD_KEYS)
    at, grams = words.windows(size)
    rows = words.row[at]
    for n in range(1, size):
        short = np.flatnonzero(words.count == n)
        if len(short):
            rows = np.concatenate([rows, short])
            grams = np.concatenate([grams, mix(doubled(words.hash, n)[words.bounds[short]], n)])
    late = np.isin(grams, common)
    order = np.lexsort([grams, late, rows])
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    rows, grams = rows[new], grams[new]
    return grams, np.searchsorted(rows, np.arange(len(column) + 1))


def common_grams(docs: DataFrame, size: int) -> np.ndarray:
    """N-grams of very many documents, counted over all texts.

    Each batch reports those that are common in it, so the list is bounded by the
    mean size of a text, not by the number of texts.  The order may put any
    n-grams last without changing the result; it only saves candidates.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, _ = gram_sets(part.column("text"), size, np.zeros(0, np.uint64))
            found, n = np.unique(grams, return_counts=True)
            often = n * COMMON_SHARE > 2 * part.num_rows + 2 * COMMON_SHARE
            yield pa.record_batch({"gram": np.append(found[often].view(np.int64), 0), "n": np.append(n[often], part.num_rows)})

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "near-duplicates")
    total = counts.where("gram = 0").agg(F.sum("n")).scalar()
    return np.sort(counts.where((F.col("n") * COMMON_SHARE > total) & (F.col("gram") != 0)).toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def parity_sketches(grams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, bits that tell whether an odd number of its n-grams falls on them.

    Two sketches differ in at most as many bits as the sets differ in n-grams, so
    sketches that differ too much prove a pair dissimilar.
    """
    place = mix(grams, 2)
    word, bit = place >> np.uint64(61), np.uint64(1) << (place & np.uint64(63))
    found = np.empty((len(bounds) - 1, SKETCH_WORDS), np.uint64)
    for k in range(SKETCH_WORDS):
        sums = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.where(word == k, bit, np.uint64(0)))])
        found[:, k] = sums[bounds[1:]] ^ sums[bounds[:-1]]
    offsets = np.arange(len(bounds), dtype=np.int32) * SKETCH_WORDS
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().view(np.int64)))


def _sets(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Size, hash, sketch and first n-grams of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, bounds = gram_sets(part.column("text"), size, common)
            n = np.diff(bounds)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams, 1), dtype=np.uint64)])
            whole = mix(sums[bounds[1:]] - sums[bounds[:-1]], n.astype(np.uint64)).view(np.int64)
            first = np.minimum(n, n - -(-percent * n // 100) + 1 + n // SPARE)
            ends = np.concatenate([[0], np.cumsum(first)])
            place = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], first)
            yield pa.record_batch({
                "key": part.column("key"), "doc_id": part.column("doc_id"), "n": n, "whole": whole,
                "sketch": parity_sketches(grams, bounds),
                "first": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[place].view(np.int64))),
            })

    return docs.mapInArrow(run, "key long, doc_id long, n long, whole long, sketch array<long>, first array<long>")


def _fragments(texts: DataFrame, size: int, common: np.ndarray) -> DataFrame:
    """The n-grams of each set, cut into ranges of the global order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, bounds = gram_sets(part.column("text"), size, common)
            rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            fragment = (grams >> np.uint64(61)).astype(np.int64)
            order = np.lexsort([grams, fragment, rows])
            rows, fragment, grams = rows[order], fragment[order], grams[order]
            starts = np.flatnonzero(np.diff(rows * FRAGMENTS + fragment, prepend=-1))
            yield pa.record_batch({
                "whole": part.column("whole").take(pa.array(rows[starts])),
                "fragment": fragment[starts].astype(np.int32),
                "grams": pa.ListArray.from_arrays(pa.array(np.append(starts, len(grams)), pa.int32()), pa.array(grams.view(np.int64))),
            })

    return texts.mapInArrow(run, "whole long, fragment int, grams array<long>")


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst, src_n, dst_n)`` that are similar enough: partial overlaps, summed."""
    left = fragments.select(F.col("whole").alias("src"), "fragment", F.col("grams").alias("_a"))
    right = fragments.select(F.col("whole").alias("dst"), "fragment", F.col("grams").alias("_b"))
    parts = pairs.join(left, "src").join(right, ["dst", "fragment"])
    # A text stored twice has its fragments twice.
    parts = parts.groupBy("src", "dst", "src_n", "dst_n", "fragment").agg(F.max(F.size(F.array_intersect("_a", "_b"))).alias("both"))
    both = parts.groupBy("src", "dst", "src_n", "dst_n").agg(F.sum("both").alias("both"))
    return both.where(100 * F.col("both") >= percent * (F.col("src_n") + F.col("dst_n") - F.col("both"))).select("src", "dst")


def _may_match(a: str, b: str, shared: str, percent: int) -> Column:
    small, large = F.least(a, b), F.greatest(a, b)
    return (100 * small >= percent * large) & (F.col(shared) > F.floor(small / SPARE))


def _folded(sketch: str) -> Column:
    """The sketch with a quarter of the bits."""
    words = [F.col(sketch)[k] for k in range(SKETCH_WORDS)]
    return F.array(*(reduce(Column.bitwiseXOR, words[k::FOLDED_WORDS]) for k in range(FOLDED_WORDS)))


def _sketches_agree(percent: int, words: int) -> Column:
    """False only for pairs whose sketches prove that they differ in too many n-grams."""
    apart = sum(F.bit_count(F.col("src_sketch")[k].bitwiseXOR(F.col("dst_sketch")[k])) for k in range(words))
    return apart * (100 + percent) <= (100 - percent) * (F.col("src_n") + F.col("dst_n"))


def _rarest(sets: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """``sets`` with each of their rarest n-grams, of which similar sets share one.

    All n-grams of these sets are counted, and those of one set alone left out."""
    grams = fragments.dropDuplicates(["whole", "fragment"]).join(sets.select("whole"), "whole")
    grams = stored(grams.select("whole", F.explode("grams").alias("gram")), "near-duplicates")
    counts = stored(grams.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1"), "near-duplicates")
    ordered = attach(grams, counts, ["gram"], "size", ["whole"]).groupBy("whole").agg(F.sort_array(F.collect_list(F.struct("size", "gram"))).alias("grams"))
    alone = F.col("n") - F.size("grams")
    first = F.floor(F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone).cast("int")
    return sets.join(ordered, "whole").where(first > 0).select(*sets.columns, F.explode(F.slice("grams", 1, F.greatest(first, F.lit(1)))["gram"]).alias("gram"))


def _between(entries: DataFrame, key: str) -> DataFrame:
    """The entries whose key is found in more than one component, with the ``size`` of its group."""
    groups = entries.groupBy(key).agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    groups = stored(groups.where("low < high").select(key, "size"), "near-duplicates")
    return attach(entries, groups, [key], "size", ["whole"]).select(*entries.columns, "size")


def _meetings(entries: DataFrame, key: str, percent: int) -> DataFrame:
    """``(src, dst, src_n, dst_n, c)``: how many keys each two sets of different components share,
    if their sizes and short sketches leave open whether they are similar."""
    pairs = pairs_sharing_key(entries, [key], "whole", ["n", "component", "sketch"]).where(
        (F.col("src_component") != F.col("dst_component"))
        & (100 * F.least("src_n", "dst_n") >= percent * F.greatest("src_n", "dst_n"))
        & _sketches_agree(percent, FOLDED_WORDS)
    )
    return pairs.groupBy("src", "dst", "src_n", "dst_n").agg(F.count("*").alias("c"))


def _sketched(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sketches leave open whether they are similar."""
    for end in ["src", "dst"]:
        pairs = pairs.join(sets.select(F.col("whole").alias(end), F.col("sketch").alias(f"{end}_sketch")), end)
    return pairs.where(_sketches_agree(percent, SKETCH_WORDS)).drop("src_sketch", "dst_sketch")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each document.

    Words are taken in lower case (A-Z).  Two documents are linked if
    100 * intersection >= ``percent`` * union of their sets of ``size`` words in
    a row; ``component_id`` is the smallest id that links lead to.  Texts without
    words are linked with nothing.  Documents without an id take part in links.

    Equal sets count once.  Within large groups of near copies not every pair is
    compared: each set is first compared with the one that shares most with
    others, and after that only pairs that are not yet connected are.  Pairs whose
    parity sketches differ in more bits than similar sets can are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    common = common_grams(docs, size)
    known = stored(_sets(docs, size, percent, common), "near-duplicates")
    grams = known.where("n > 0").select("whole", F.explode("first").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("size"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    shared = stored(shared.where("low < high").select("gram", "size"), "near-duplicates")
    grams = attach(grams, shared, ["gram"], "size", ["whole"])
    ranks = grams.groupBy("whole").agg(F.collect_set("gram").alias("grams")).withColumn("k", F.size("grams"))
    ranks = ranks.join(known.select("whole", "n", "key", "sketch").dropDuplicates(["whole"]), "whole")
    ranks = stored(ranks.where(F.col("k") > F.floor(F.col("n") / SPARE)), "near-duplicates")
    texts = docs.join(ranks.select("key", "whole"), "key")
    fragments = stored(_fragments(texts, size, common), "near-duplicates")

    entries = ranks.select("whole", "n", (F.col("k") / F.col("n")).alias("share"), F.explode("grams").alias("gram"))
    heads = entries.groupBy("gram").agg(F.count("*").alias("size"), F.max(F.struct("share", "whole", "n")).alias("head")).where("size > 1")
    heads = stored(heads, "near-duplicates")
    stars = attach(entries, heads, ["gram"], "size", ["whole"]).where(F.col("whole") != F.col("head.whole"))
    stars = stars.groupBy(F.col("head.whole").alias("src"), F.col("head.n").alias("src_n"), F.col("whole").alias("dst"), F.col("n").alias("dst_n")).agg(F.count("*").alias("c"))
    stars = stars.where(_may_match("src_n", "dst_n", "c", percent)).drop("c")
    links = stored(_similar(_sketched(stars, ranks, percent), fragments, percent), "near-duplicates")
    names = ranks.select(F.col("whole").alias("name"))
    labels = connected_components(links, names)

    entries = entries.join(labels.withColumnRenamed("name", "whole"), "whole").select("whole", "n", "component", "gram")
    open_ = _between(entries, "gram")
    open_ = stored(open_.join(ranks.select("whole", _folded("sketch").alias("sketch")), "whole"), "near-duplicates")
    # Two similar sets share half of the n-grams that they must share in small groups, or else half of them in large ones.
    pairs = _meetings(open_.where(F.col("size") <= LARGE_GROUP), "gram", percent)
    pairs = pairs.where(2 * F.col("c") > F.floor(F.least("src_n", "dst_n") / SPARE)).drop("c")
    crowded = open_.where(F.col("size") > LARGE_GROUP).groupBy("whole", "n", "component", "sketch").agg(F.count("*").alias("c"))
    crowded = crowded.where(2 * F.col("c") > F.floor(F.col("n") * percent / (100 * SPARE))).drop("c")
    pairs = pairs.unionByName(_meetings(_between(_rarest(crowded, fragments, percent), "gram"), "gram", percent).drop("c")).distinct()
    more = _similar(_sketched(pairs, ranks, percent), fragments, percent)
    labels = connected_components(links.unionByName(stored(more, "near-duplicates")), names)

    groups = known.where("n > 0").groupBy("whole").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least"))
    groups = groups.join(labels.withColumnRenamed("name", "whole"), "whole", "left").withColumn("component", F.coalesce("component", "whole"))
    least = groups.groupBy("component").agg(F.count("*").alias("sets"), F.min("least").alias("component_id"))
    groups = stored(attach(groups, stored(least, "near-duplicates"), ["component"], "sets", ["whole"]).where("copies > 1 or sets > 1").select("whole", "copies", "component_id"), "near-duplicates")
    found = attach(known.select("doc_id", "n", "whole"), groups, ["whole"], "copies", ["doc_id"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest id of their group, with unchanged columns; exact repeats of a row go too."""
    groups = similar_documents(docs, size, percent)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document that shares nine tenths of its three-word shingles with others."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
