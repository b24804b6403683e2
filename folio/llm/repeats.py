"""Windows of text that stand elsewhere too, without a row for each window.

A text of n items (bytes or words) has almost n windows of a given size, too
many to shuffle.  Consecutive windows that share their smallest inner n-gram
hash therefore travel as one run.  Equal windows always have the same smallest
n-gram, the run's *bucket*:

* a bucket with one run in the whole corpus holds no repeated window;
* a run whose windows all equal those of another run repeats as a whole;
* only the runs that share a bucket but differ, at the edges of copied
  passages, are taken apart into windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.batches import BYTE_KEYS, Texts, Words, doubled, mix, slices
from folio.operators.skew import attach
from folio.session import stored

_STEP = 0xD6E8FEB86659FD93
_BACK = pow(_STEP, -1, 1 << 64)


def smallest(ids: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive identifiers."""
    h = 1
    while 2 * h <= size:
        ids, h = np.minimum(ids[:-h], ids[h:]), 2 * h
    return np.minimum(ids[: -(size - h)], ids[size - h :]) if h < size else ids


def window_ids(ids: np.ndarray, size: int, gram: int) -> np.ndarray:
    """Identifiers of all windows, made from those of the n-grams at their two ends, which meet or overlap."""
    grams = doubled(ids, gram)
    return mix(grams[: len(ids) - size + 1], grams[size - gram :])


class Runs:
    """The runs of equal bucket among the windows of a batch of texts.

    ``ids`` are hashes of single items and ``bounds`` where each text's items
    begin.  For each run: ``row``, ``start`` (within the text), ``length`` in
    windows, ``bucket`` and ``whole``, a hash of all its windows.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, size: int, gram: int):
        empty = np.zeros(0, np.int64)
        self.first = self.row = self.start = self.length = empty
        self.bucket = self.whole = self.windows = empty.astype(np.uint64)
        if len(ids) < size:
            return
        grams = doubled(ids, gram)
        self.windows = mix(grams[: len(ids) - size + 1], grams[size - gram :])
        bucket = smallest(grams, size - gram + 1)
        n = np.maximum(np.diff(bounds) - size + 1, 0)
        begins = np.zeros(len(self.windows) + 1, bool)
        # A run ends where its smallest n-gram leaves the window, so equal windows never share a run.
        begins[1:-1] = (bucket[1:] != bucket[:-1]) | (grams[: len(bucket) - 1] == bucket[:-1])
        begins[np.minimum(bounds[:-1], len(self.windows))] = True
        ends = np.minimum(bounds[:-1] + n, len(self.windows))
        begins[ends] = True
        first = np.flatnonzero(begins[:-1])
        length = np.diff(np.append(first, len(self.windows)))
        row = np.searchsorted(bounds, first, "right") - 1
        inside = first - bounds[row] < n[row]
        k = np.cumprod(np.full(len(self.windows), _STEP, np.uint64))
        sums = np.add.reduceat(self.windows * k, first) * np.cumprod(np.full(len(self.windows), _BACK, np.uint64))[first]
        self.first, self.length, self.row = first[inside], length[inside], row[inside]
        self.start = self.first - bounds[self.row]
        self.bucket = bucket[self.first]
        self.whole = mix(sums[inside], self.length.astype(np.uint64))


RUN = "struct<bucket:long,whole:long,start:int,length:int>"
_RUN = pa.struct([("bucket", pa.int64()), ("whole", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])


class Items:
    """How a text is cut into items, and what is left of it without some of them."""

    size: int
    gram: int

    def __init__(self, size: int, gram: int):
        self.size, self.gram = size, gram

    def split(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, object]:
        """Hashes of the items, where each text's items begin, and what ``digest`` needs."""
        raise NotImplementedError

    def digest(self, texts: Texts, cut: object, row: int, removed: np.ndarray | None) -> str:
        """SHA-256 of what is left of a row without the marked items."""
        raise NotImplementedError


class Bytes(Items):
    """Texts as UTF-8 bytes."""

    def split(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, object]:
        return BYTE_KEYS[texts.data], texts.bounds, None

    def digest(self, texts: Texts, cut: object, row: int, removed: np.ndarray | None) -> str:
        data = texts.data[texts.bounds[row] : texts.bounds[row + 1]]
        return sha256(data if removed is None else data[~removed]).hexdigest()


class SpacedWords(Items):
    """Texts as words, which one space joins again."""

    def split(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, object]:
        words = Words(texts)
        return words.hash, words.bounds, words

    def digest(self, texts: Texts, cut: object, row: int, removed: np.ndarray | None) -> str:
        words = bytes(texts.data[texts.bounds[row] : texts.bounds[row + 1]]).split()
        return sha256(b" ".join(words if removed is None else [w for w, out in zip(words, removed.tolist(), strict=True) if not out])).hexdigest()


def _with_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that rows share only if they agree in both."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))


def _documents(docs: DataFrame, items: Items) -> DataFrame:
    """One row for each document: number of items, digest of the whole text, and runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = Texts(part.column("text"))
            ids, bounds, cut = items.split(texts)
            runs = Runs(ids, bounds, items.size, items.gram)
            columns = [runs.bucket.view(np.int64), runs.whole.view(np.int64), runs.start.astype(np.int32), runs.length.astype(np.int32)]
            flat = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
            offsets = np.searchsorted(runs.row, np.arange(texts.rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "key": part.column("key"),
                "doc_id": part.column("doc_id"),
                "n_items": np.diff(bounds),
                "digest": pa.array([items.digest(texts, cut, i, None) for i in range(texts.rows)]),
                "runs": pa.ListArray.from_arrays(pa.array(offsets), flat),
            })

    return docs.mapInArrow(run, f"key long, doc_id long, n_items long, digest string, runs array<{RUN}>")


def _open_windows(texts: DataFrame, items: Items) -> DataFrame:
    """A row for each window of the runs that must be taken apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lists = part.column("runs")
            rows = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            start, length, weight, apart = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("start", "length", "weight", "apart"))
            rows, start, length, weight = rows[apart], start[apart], length[apart], weight[apart]
            ids, bounds, _ = items.split(Texts(part.column("text")))
            if not len(rows):
                continue
            windows = window_ids(ids, items.size, items.gram)
            source = np.repeat(np.arange(len(rows)), length)
            place = np.arange(len(source)) - np.repeat(np.cumsum(length) - length, length) + start[source]
            of = pa.array(rows[source])
            yield pa.record_batch({
                "window": windows[bounds[rows[source]] + place].view(np.int64),
                "key": part.column("key").take(of),
                "rank": part.column("rank").take(of),
                "place": place.astype(np.int32),
                "weight": weight[source].astype(np.int64),
            })

    return texts.mapInArrow(run, "window long, key long, rank long, place int, weight long")


def remove_repeats(docs: DataFrame, items: Items, first_stays: bool) -> DataFrame:
    """``(doc_id, n_items, n_removed, n_spans, kept_sha256)`` for each document.

    Removed is every item that a window of ``items.size`` items covers which also
    starts elsewhere; with ``first_stays``, elsewhere is a document with a smaller
    id, and a document without an id is left alone.  Windows are judged on the
    input.  A null text is an empty one; texts shorter than a window stay whole.
    """
    docs = _with_key(docs)
    known = stored(_documents(docs, items), "repeats")
    # Of the runs that repeat as a whole, the one of lowest rank stands for the others.
    runs = known.select("key", "doc_id", F.inline("runs"))
    runs = runs.withColumn("rank", F.col("doc_id") if first_stays else F.xxhash64("key", "start")).drop("doc_id")
    wholes = runs.groupBy("bucket", "whole").agg(F.count("*").alias("n"), F.min("rank").alias("first"))
    buckets = wholes.groupBy("bucket").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    buckets = stored(buckets, "repeats")
    wholes = stored(attach(wholes, buckets, ["bucket"], "kinds", ["whole"]), "repeats")
    repeated = F.col("rank") > F.col("first") if first_stays else F.col("n") > 1
    apart = (F.col("kinds") > 1) & (F.col("rank") == F.col("first"))
    runs = attach(runs, wholes.drop("total"), ["bucket", "whole"], "n", ["key", "start"]).select(
        "key", "start", "length", F.col("n").alias("weight"), F.coalesce(repeated, F.lit(False)).alias("repeated"), F.coalesce(apart, F.lit(False)).alias("apart")
    )
    found = runs.where("repeated or apart").groupBy("key").agg(F.collect_list(F.struct("start", "length", "weight", "repeated", "apart")).alias("runs"))
    found = stored(found, "repeats")
    texts = stored(docs.join(found, "key").withColumn("rank", F.col("doc_id") if first_stays else F.lit(0).cast("long")), "repeats")

    windows = stored(_open_windows(texts, items), "repeats")
    totals = windows.groupBy("window").agg(F.count("*").alias("rows"), F.sum("weight").alias("n"), F.min("rank").alias("first")).where("n > 1")
    totals = stored(totals, "repeats")
    again = attach(windows.select("window", "key", "rank", "place"), totals, ["window"], "rows", ["key", "place"])
    if first_stays:
        again = again.where("rank > first")
    places = again.groupBy("key").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = Texts(part.column("text"))
            _, bounds, cut = items.split(texts)
            out = []
            for i, (runs, places) in enumerate(zip(part.column("runs"), part.column("places"), strict=True)):
                change = np.zeros(bounds[i + 1] - bounds[i] + 1, np.int64)
                start, length, repeated = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in ("start", "length", "repeated"))
                np.add.at(change, start[repeated], 1)
                np.add.at(change, (start + length + items.size - 1)[repeated], -1)
                if places.is_valid:
                    single = places.values.to_numpy()
                    np.add.at(change, single, 1)
                    np.add.at(change, single + items.size, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(gone), int(gone.sum()), spans, items.digest(texts, cut, i, gone)))
            n, removed, spans, digest = zip(*out, strict=True)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_items": pa.array(n), "n_removed": pa.array(removed), "n_spans": pa.array(spans), "kept_sha256": pa.array(digest)})

    changed = texts.select("key", "doc_id", "text", "runs").join(places, "key", "left").mapInArrow(
        cut, "doc_id long, n_items long, n_removed long, n_spans long, kept_sha256 string"
    )
    zero = F.lit(0).cast("long")
    whole = known.select("key", "doc_id", "n_items", "digest").join(found.select("key"), "key", "left_anti")
    return changed.unionByName(whole.select("doc_id", "n_items", zero.alias("n_removed"), zero.alias("n_spans"), F.col("digest").alias("kept_sha256")))
