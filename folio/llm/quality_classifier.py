"""Document quality by co-training on two views.

One classifier sees the text, the other what is known about the document without
reading it: language, source and length.  Both start from the labelled rows.  In
each round either view labels, among all other documents, those that it is surest
of for the other one, which learns from how often they have each feature.  Finally a logistic model calibrates and combines the two scores,
and every document is scored.

Both classifiers are logistic models of the features that a document has; those
without a clear preference for good or bad documents do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from folio.llm.batches import LOWER_WORD_KEYS, Texts, Words, mix, slices
from folio.llm.quality_rules import COUNTS, rule_counts, statistics

DIMENSIONS = 1 << 18
METADATA = ["lang", "source", "n_chars"]


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` pairs, each once: the words of a text and its rounded rule statistics."""
    words = Words(Texts(column), LOWER_WORD_KEYS)
    counts = rule_counts(column)
    repeated = counts[:, COUNTS.index("n_repeat_words")] / np.maximum(counts[:, 0], 1)
    rates = np.minimum(np.round(np.column_stack([statistics(counts), repeated]) * 10), 20).astype(np.uint64)
    rows = [words.row, *([np.arange(len(column))] * rates.shape[1])]
    found = [words.hash, *(mix(rates[:, k], k + 1) for k in range(rates.shape[1]))]
    pair = np.unique(np.concatenate(rows) * DIMENSIONS + (np.concatenate(found) % np.uint64(DIMENSIONS)).astype(np.int64))
    return pair // DIMENSIONS, pair % DIMENSIONS


def metadata_features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The same for the metadata columns that the documents have; lengths count by their order of magnitude."""
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, name in enumerate(METADATA):
        if name in part.schema.names:
            values = part.column(name).to_pandas()
            if name == "n_chars":
                values = np.log2(values.fillna(0).clip(lower=0) + 1).round()
            rows.append(np.arange(part.num_rows))
            found.append(pd.util.hash_array(values.astype(str).to_numpy(object), hash_key=f"{k:016d}") % DIMENSIONS)
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


class View:
    """Features of the labelled documents as seen by one classifier, and its weights."""

    def __init__(self, rows: np.ndarray, features: np.ndarray, n: int):
        self.rows, self.features, self.n = rows, features, n
        self.weights, self.bias = np.zeros(DIMENSIONS), 0.0

    def fit(self, labels: np.ndarray, taught: np.ndarray, steps: int = 150, rate: float = 0.2) -> None:
        """``labels`` are 1 (good), 0 (bad) or -1 (not used).

        ``taught`` counts the bad and the good documents that the other view labelled: with
        each feature, and in the last column all.  The features' shares among all good
        and bad documents give the weights from which the labelled rows start.
        """
        label = labels[self.rows]
        bad, good = (np.bincount(self.features[label == k], minlength=DIMENSIONS) + taught[k, :-1] + 0.5 for k in (0, 1))
        n_bad, n_good = ((labels == k).sum() + 1 for k in (0, 1))
        ratio = np.log(good / (n_good + taught[1, -1])) - np.log(bad / (n_bad + taught[0, -1]))
        start = np.where(np.abs(ratio) > 4 * np.sqrt(1 / good + 1 / bad), ratio, 0.0)
        known = labels >= 0
        sums = np.bincount(self.rows, start[self.features], minlength=self.n)
        bias, scale = _logistic(np.column_stack([np.ones(known.sum()), sums[known]]), labels[known], np.where(labels == 1, 0.5 / n_good, 0.5 / n_bad)[known] * known.sum())
        start *= max(scale, 0.0)
        used = (start[self.features] != 0) & (label >= 0)
        rows, features = self.rows[used], self.features[used]
        chosen, features = np.unique(features, return_inverse=True)
        w = first = start[chosen]
        target, share = labels == 1, np.where(labels == 1, 0.5 / n_good, np.where(labels == 0, 0.5 / n_bad, 0.0))
        speed, spread = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
        for step in range(1, steps + 1):
            wrong = share * (target - 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[features], minlength=self.n) + bias, -500, 500))))
            slope = np.append(np.bincount(features, wrong[rows], minlength=len(w)) - 1e-5 * (w - first), wrong.sum())
            speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = rate * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
            w, bias = w + move[:-1], bias + move[-1]
        self.weights = start
        self.weights[chosen], self.bias = w, bias

    def scores(self) -> np.ndarray:
        return score(self.rows, self.features, self.n, self.weights) + self.bias


def score(rows: np.ndarray, features: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    return np.clip(np.bincount(rows, weights[features], minlength=n), -30, 30)


@dataclass
class CoTrained:
    """Weights of both views and the logistic model over their scores."""

    text: np.ndarray
    metadata: np.ndarray
    scale: np.ndarray
    threshold: float

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.column_stack([np.ones(len(text)), text, metadata]) @ self.scale))


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray | float = 1.0) -> np.ndarray:
    """Newton steps for a logistic model of a few columns, slightly regularised."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (share * (y - p)) - 0.1 * w
        w = w + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def _features(docs: DataFrame) -> DataFrame:
    """The features of every document in both views."""
    columns = [c for c in METADATA if c in docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lists = []
            for rows, found in (text_features(part.column("text")), metadata_features(part)):
                order = np.argsort(rows, kind="stable")
                bounds = np.searchsorted(rows[order], np.arange(part.num_rows + 1))
                lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found[order], pa.int32())))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "text": lists[0], "metadata": lists[1]})

    return docs.select("doc_id", "text", *columns).mapInArrow(run, "doc_id long, text array<int>, metadata array<int>")


def _pairs(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` pairs of stored features."""
    sizes = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy().astype(np.int64)


def _taught(features: DataFrame, views: list[View], labelled: np.ndarray, share: float) -> list[np.ndarray]:
    """What each view learns from the other one: counts for ``View.fit`` over all documents but the labelled ones."""
    models = [(v.weights.astype(np.float32), v.bias) for v in views]

    def scored(batch: pa.RecordBatch) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[np.ndarray], np.ndarray]:
        pairs = [_pairs(batch.column(name)) for name in ("text", "metadata")]
        free = ~np.isin(batch.column("doc_id").fill_null(-1).to_numpy(), labelled) | batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        return pairs, [score(*p, batch.num_rows, w) + b for p, (w, b) in zip(pairs, models, strict=True)], free

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores, free = scored(batch)
            yield pa.record_batch({"text": scores[0][free], "metadata": scores[1][free]})

    ends = [F.percentile_approx(c, [share, 1 - share], 10_000).alias(c) for c in ("text", "metadata")]
    limits = [q and (min(q[0], -3.0), max(q[1], 3.0), q[0] < 0 < q[1]) for q in features.mapInArrow(rate, "text double, metadata double").agg(*ends).first()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, DIMENSIONS + 1), np.int64)
        for batch in batches:
            pairs, scores, free = scored(batch)
            for k, limit in enumerate(limits):
                if limit and limit[2]:
                    rows, found = pairs[1 - k]
                    for label, sure in enumerate((free & (scores[k] < limit[0]), free & (scores[k] >= limit[1]))):
                        counts[1 - k, label, :-1] += np.bincount(found[sure[rows]], minlength=DIMENSIONS)
                        counts[1 - k, label, -1] += sure.sum()
        at = np.flatnonzero(counts)
        for k in range(0, len(at), 10_000):
            yield pa.record_batch({"at": at[k : k + 10_000], "n": counts.ravel()[at[k : k + 10_000]]})

    found = features.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 * 2 * (DIMENSIONS + 1))
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return list(total.reshape(2, 2, -1))


def train(
    docs: DataFrame, labels: DataFrame, fit_rows: int = 16_000, rounds: int = 3, share: float = 0.05, loss_weight: float = 20.0
) -> CoTrained | None:
    """Fit on at most ``fit_rows`` labelled documents, chosen by hashes of their ids, and on all others without labels.

    A document is good if its quality is 1 and it is not toxic.  In each round
    both views pass on the ``share`` of all other documents that they are surest of.  The
    threshold rejects the largest share of the bad documents, less
    ``loss_weight`` times that of the good.  One third of the labelled rows is
    held out for calibration.  Without good and bad labelled rows there is no model.
    """
    good = (F.min("quality") > 0) & (F.max(F.coalesce("toxic", F.lit(0))) == 0)
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(good.cast("long").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    features = _features(docs).persist(StorageLevel.DISK_ONLY)
    try:
        sample = features.join(F.broadcast(chosen), "doc_id").toArrow().combine_chunks().sort_by("doc_id")
        label = sample["label"].to_numpy()
        if not {0, 1} <= set(label.tolist()):
            return None
        views = [View(*_pairs(sample[name].combine_chunks()), len(label)) for name in ("text", "metadata")]
        held = np.arange(len(label)) % 3 == 0
        known = np.where(held, -1, label)
        taught = [np.zeros((2, DIMENSIONS + 1))] * 2
        for _ in range(rounds):
            for view, counts in zip(views, taught, strict=True):
                view.fit(known, counts)
            taught = _taught(features, views, sample["doc_id"].to_numpy(), share)
        for view, counts in zip(views, taught, strict=True):
            view.fit(known, counts)
    finally:
        features.unpersist()
    text, metadata = (view.scores() - view.bias for view in views)
    scale = _logistic(np.column_stack([np.ones(held.sum()), text[held], metadata[held]]), label[held])
    model = CoTrained(views[0].weights, views[1].weights, scale, 0.5)
    p = model.probability(text[held], metadata[held])
    ok, bad = np.sort(p[label[held] == 1]), np.sort(p[label[held] == 0])
    if len(ok) and len(bad):
        cuts = np.unique(np.concatenate([ok, [0.5]]))
        gain = np.searchsorted(bad, cuts) / len(bad) - loss_weight * np.searchsorted(ok, cuts) / len(ok)
        model.threshold = float(cuts[int(np.argmax(gain))])
        below = bad[bad < model.threshold]
        model.threshold = (model.threshold + (below[-1] if len(below) else 0.0)) / 2
    return model


def classify(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """``docs`` with ``text_score``, ``metadata_score``, ``quality`` (a probability) and ``kept``.

    Columns of these names are replaced.  Null texts count as empty.  Without a
    model the scores are null and every document is kept.
    """
    added = ["text_score", "metadata_score", "quality", "kept"]
    docs = docs.drop(*added)
    fields = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n = part.num_rows
            if model is None:
                new = [pa.nulls(n, pa.float64())] * 3 + [pa.array(np.ones(n, bool))]
            else:
                text = score(*text_features(part.column("text")), n, model.text)
                metadata = score(*metadata_features(part), n, model.metadata)
                p = model.probability(text, metadata)
                new = [pa.array(text), pa.array(metadata), pa.array(p), pa.array(p >= model.threshold)]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*fields, *added])

    new = [StructField(c, BooleanType() if c == "kept" else DoubleType()) for c in added]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *new]))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return classify(docs, model).select("doc_id", "text_score", "metadata_score", "quality", "kept")
