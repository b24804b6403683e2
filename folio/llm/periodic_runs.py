"""Periodic runs: stretches in which a text says the same words over and over.

A run with period q is a longest stretch in which every word equals the word q
places later.  Periods of up to ``SHORT`` words are found by comparing each
word with the one at that distance.  Longer ones are found scale by scale: at
scale k, every passage of k words has a hash, and of any k/2 neighbouring
passages the one with the smallest hash is marked.  Inside a run with a period
of k/2 to k words these marks repeat at the distance of the period, so two
marked passages that are equal seed a comparison word by word in both
directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from folio.llm.batches import doubled, mix, slices

#: Periods of up to so many words are compared directly.
SHORT = 8
#: A run has at least so many words and holds its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` over each ``width`` neighbouring values; the width is a power of two."""
    step = 1
    while step < width:
        values, step = best(values[:-step], values[step:]), 2 * step
    return values


def _marked(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of values that are the smallest of some ``width`` neighbours."""
    edge = np.zeros(width - 1, hashes.dtype)
    lowest = np.concatenate([edge, _sliding(hashes, width, np.minimum), edge])
    return np.flatnonzero(_sliding(lowest, width, np.maximum) == hashes)


def _reach(same: Callable[[int, int], np.ndarray], room: int) -> int:
    """How many leading comparisons hold; they are made in blocks of growing size."""
    done, size = 0, 64
    while done < room:
        block = same(done, min(done + size, room))
        if not block.all():
            return done + int(block.argmin())
        done, size = done + len(block), 2 * size
    return done


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` that keeps the period ``lag``: its start and end."""
    ahead = _reach(lambda a, b: words[at + a : at + b] == words[at + lag + a : at + lag + b], len(words) - at - lag)
    behind = _reach(lambda a, b: (words[at - b : at - a] == words[at + lag - b : at + lag - a])[::-1], at)
    return at - behind, at + ahead + lag


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run, by start and then period.

    ``words`` holds a number for each word of several texts in a row.  Each text
    is followed by a number found nowhere else, which no run can cross, and
    ``sizes`` says how many words each text has.
    """
    found: dict[tuple[int, int], int] = {}  # a stretch's smallest period comes first and stays
    for lag in range(1, SHORT + 1):
        same = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + lag
        for i in np.flatnonzero(ends - starts >= max(LEAST_WORDS, LEAST_TIMES * lag)):
            found.setdefault((int(starts[i]), int(ends[i])), lag)
    scale = 2 * SHORT
    while (long := sizes >= LEAST_TIMES * (scale // 2 + 1)).any():
        place = np.flatnonzero(np.repeat(long, sizes + 1))
        hashes = doubled(mix(words[place].astype(np.uint64), 0), scale)
        marks = _marked(hashes, scale // 2)
        marks = marks[np.argsort(hashes[marks], kind="stable")]
        lags = np.diff(marks)
        seeds = (hashes[marks[1:]] == hashes[marks[:-1]]) & (lags > scale // 2) & (lags <= scale)
        ends: dict[int, int] = {}  # by period, where its last stretch ends
        for at, lag in sorted(zip(place[marks[:-1][seeds]].tolist(), lags[seeds].tolist())):
            if at + lag >= ends.get(lag, 0):
                start, ends[lag] = _stretch(words, at, lag)
                if ends[lag] - start >= LEAST_TIMES * lag:
                    found.setdefault((start, ends[lag]), lag)
        scale *= 2
    return sorted((start, end, period) for (start, end), period in found.items())


def detect(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists start, length and period in words, by start and then period.
    A run has at least six words, holds its smallest period four times or more,
    and no neighbouring word would extend it.  ``collapsed`` is the text with
    the first period of each run alone, its words joined by one space.  White
    space of ASCII parts words.  A null, empty or blank text has no runs and
    collapses to an empty one; old columns of these names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    fields = docs.columns
    kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(t) for t in texts])
            first: dict[bytes, int] = {}
            words = np.fromiter(map(first.setdefault, chain.from_iterable(texts), count()), np.int64, sizes.sum())
            words = np.insert(words, np.cumsum(sizes), -1 - np.arange(len(texts)))
            begin = np.cumsum(sizes + 1) - sizes - 1
            runs: list[list[dict]] = [[] for _ in texts]
            kept: dict[int, np.ndarray] = {}
            for start, end, period in find_runs(words, sizes):
                row = int(np.searchsorted(begin, start, "right")) - 1
                at = start - int(begin[row])
                runs[row].append({"start": at, "length": end - start, "period": period})
                kept.setdefault(row, np.ones(sizes[row], bool))[at + period : at + end - start] = False
            whole = [b" ".join(compress(t, kept[i]) if i in kept else t) for i, t in enumerate(texts)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(runs, kind), pa.array(whole, pa.binary()).cast(pa.string())], [*fields, "runs", "collapsed"])

    return docs.mapInArrow(search, StructType([*docs.schema.fields, StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period; without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = detect(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
