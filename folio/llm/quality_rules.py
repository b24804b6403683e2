"""Quality rules with an isolation forest on the rule statistics.

Fixed rules first reject texts that are too short or repeat themselves.  All
other texts are judged by how easily random splits isolate their rule
statistics: a document that a few splits set apart from all others is
anomalous.  Only what lies outside the usual range of good texts counts; that
range and the cut-off are calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from folio.llm.batches import BYTE_KEYS, SPACE, Texts, Words, covered, mix, slices, span_hashes

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines", "n_same_words"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_LINE_KEYS = np.where(np.arange(256) == 10, np.uint64(0), BYTE_KEYS)


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its row has the hash twice or more, and whether it stands for it."""
    _, first, inverse, n = np.unique(mix(hashes, rows), return_index=True, return_inverse=True, return_counts=True)
    stands = np.zeros(len(rows), bool)
    stands[first] = True
    return n[inverse] > 1, stands


def rule_counts(column: pa.Array) -> np.ndarray:
    """The columns ``COUNTS`` for each text; a null text counts as an empty one."""
    texts = Texts(column)
    words = Words(texts)
    data = texts.data
    inside = ~SPACE[data]
    lines = np.flatnonzero(texts.row_starts()[:-1] | np.concatenate([[False], data[:-1] == 10])[: len(data)])
    line_rows, line_hashes = texts.row_of(lines), span_hashes(data, lines, _LINE_KEYS)
    full = np.add.reduceat(inside, lines, dtype=np.int64) > 0 if len(lines) else np.zeros(0, bool)
    line_rows, line_hashes = line_rows[full], line_hashes[full]
    again = ~_repeats(line_rows, line_hashes)[1]
    at, windows = words.windows(WINDOW)
    twice = _repeats(words.row[at], windows)[0]
    repeated = covered(at[twice], WINDOW, len(words.row))
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])) + 1
    return np.column_stack([
        words.count,
        texts.count(inside & ((data & 0xC0) != 0x80)),
        texts.count(_SYMBOLS[data]),
        np.bincount(line_rows[again], minlength=texts.rows),
        np.bincount(words.row[repeated], minlength=texts.rows),
        texts.count(_UPPER[data]),
        texts.count(_MARKS[data]),
        np.bincount(line_rows, minlength=texts.rows),
        np.bincount(words.row[same], minlength=texts.rows),
    ]).astype(np.int64)


def base_failed(counts: np.ndarray) -> np.ndarray:
    n, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def statistics(counts: np.ndarray) -> np.ndarray:
    """Rates that do not depend on a text's length."""
    c = dict(zip(COUNTS, counts.T.astype(np.float64), strict=True))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        c["n_symbols"] / words,
        c["n_upper"] / chars,
        c["n_marks"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_same_words"] / words,
        chars / words,
    ])


@dataclass
class IsolationForest:
    """Random trees over rule statistics, each as flat arrays of nodes."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    #: Lowest and highest usual value of each statistic.
    usual: np.ndarray
    threshold: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, usual: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> "IsolationForest":
        rng, grown = np.random.RandomState(seed), []
        x = x - np.clip(x, *usual)
        limit = int(np.ceil(np.log2(max(sample, 2)))) + 4
        for _ in range(trees):
            nodes: list[list[float]] = []

            def grow(rows: np.ndarray, depth: int) -> int:
                me, low, high = len(nodes), x[rows].min(0), x[rows].max(0)
                nodes.append([0, np.inf, me, depth + _expected_path(len(rows))])
                open_ = np.flatnonzero(high > low)
                if len(rows) > 1 and depth < limit and len(open_):
                    f = rng.choice(open_)
                    at = rng.uniform(low[f], high[f])
                    left = x[rows, f] <= at
                    nodes[me][:3] = [f, at, len(nodes)]
                    grow(rows[left], depth + 1)
                    nodes[me].append(grow(rows[~left], depth + 1))
                return me

            grow(rng.choice(len(x), min(sample, len(x)), replace=False), 0)
            grown.append([n if len(n) == 5 else [*n, n[2]] for n in nodes])
        size = max(map(len, grown))
        table = np.array([t + [[0, np.inf, 0, 0, 0]] * (size - len(t)) for t in grown])
        return cls(table[..., 0].astype(int), table[..., 1], table[..., [2, 4]].astype(int), table[..., 3], usual)

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean number of splits that isolate each row; short paths are anomalies."""
        x = x - np.clip(x, *self.usual)
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for f, s, c, d in zip(self.feature, self.split, self.child, self.depth, strict=True):
            at = np.zeros(len(x), int)
            while True:
                to = c[at, (x[rows, f[at]] > s[at]).astype(int)]
                if (to == at).all():
                    break
                at = to
            total += d[at]
        return total / len(self.feature)

    def calibrate(self, x: np.ndarray, good: np.ndarray, loss_weight: float) -> None:
        """The cut-off that rejects the largest share of the bad rows, less ``loss_weight`` times that of the good."""
        paths = self.path_lengths(x)
        ok, bad = np.sort(paths[good]), np.sort(paths[~good])
        self.threshold = -np.inf
        if len(ok) and len(bad):
            cuts = np.unique(ok)
            below = np.searchsorted(bad, cuts)
            gain = below / len(bad) - loss_weight * np.searchsorted(ok, cuts) / len(ok)
            best = int(np.argmax(gain))
            if below[best]:
                self.threshold = float(cuts[best] + bad[below[best] - 1]) / 2


def _expected_path(n: int) -> float:
    """Mean depth at which n rows would be told apart."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


#: Share of the good labelled texts that may lie beyond either end of a usual range, as a few labels are wrong.
BEYOND = 0.0005


def fit_forest(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, loss_weight: float = 20.0) -> IsolationForest | None:
    """Grow and calibrate the forest on at most ``fit_rows`` labelled documents.

    The rows are those with the smallest hashes of their ids, so the choice does
    not depend on the tables' order.  Without labelled rows there is no forest, and only
    the fixed rules hold.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts = rule_counts(part.column("text"))
            yield pa.record_batch({"good": part.column("_good").cast(pa.int64())} | {c: v for c, v in zip(COUNTS, counts.T, strict=True)})

    found = rows.mapInArrow(count, ", ".join(f"{c} long" for c in ["good", *COUNTS])).toPandas().to_numpy(np.int64)
    found = found[np.lexsort(found.T)]
    good, counts = found[:, 0] > 0, found[:, 1:]
    judged = ~base_failed(counts)
    good, x = good[judged], statistics(counts[judged])
    if len(good) < 2:
        return None
    forest = IsolationForest.fit(x, np.quantile(x[good] if good.any() else x, [BEYOND, 1 - BEYOND], axis=0))
    forest.calibrate(x, good, loss_weight)
    return forest


def keep_good(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """The documents that ``judge`` keeps, with unchanged columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(verdicts(rule_counts(part.column("text")), forest)))

    return docs.mapInArrow(run, docs.schema)


def verdicts(counts: np.ndarray, forest: IsolationForest | None) -> np.ndarray:
    """Whether each text passes the fixed rules and is no anomaly."""
    kept = ~base_failed(counts)
    if forest is not None and kept.any():
        kept[kept] = forest.path_lengths(statistics(counts[kept])) >= forest.threshold
    return kept


def judge(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``docs`` without any change but the added columns ``COUNTS``, ``base_failed`` and ``kept``.

    Columns of these names are replaced.  Null and empty texts have no words
    and fail; repeated rows are judged alike.
    """
    added = [*COUNTS, "base_failed", "kept"]
    docs = docs.drop(*added)
    fields = [f.name for f in docs.schema.fields]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts = rule_counts(part.column("text"))
            new = [*(pa.array(c) for c in counts.T), pa.array(base_failed(counts)), pa.array(verdicts(counts, forest))]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*fields, *added])

    new = [StructField(c, LongType() if c in COUNTS else BooleanType()) for c in added]
    return docs.mapInArrow(rate, StructType([*docs.schema.fields, *new]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict for every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    forest = fit_forest(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge(docs, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
