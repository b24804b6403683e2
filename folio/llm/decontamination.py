"""Benchmark decontamination with a BM25 index of the test items.

Every passage of the training texts is a query against an inverted index of the
benchmark.  Terms are three consecutive words in lower case; a shorter item is
one term as a whole.  Term weights are
BM25 weights divided by the item's score for itself, so one threshold holds for
long and short items.  Items lie in blocks, and each term keeps its largest
weight in each block: only blocks whose bound reaches the threshold are scored.
What is found counts as contamination if the passage holds most of both halves
of the item, the question and the answer.

The index travels with the tasks, so it is made in blocks of bounded size, each
searched by one pass over the texts; no item and no text is left out.  What one
pass gives is stored before the next, so a task holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from folio.llm.batches import LOWER_WORD_KEYS, Texts, Words, slices
from folio.session import stored

TERM_WORDS = 3
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
#: Terms that one index may hold, about 40 bytes each.
MAX_TERMS = 1_000_000

HIT = StructType([
    StructField("item_id", LongType()),
    StructField("score", DoubleType()),
    StructField("question_overlap", DoubleType()),
    StructField("answer_overlap", DoubleType()),
])
_HIT = pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in HIT.names[1:])])


def item_terms(benchmark: DataFrame) -> DataFrame:
    """One row for each item and term, with the term's words and its frequency in the item and in the benchmark.

    Items without a word have no term and are never found.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(Texts(part.column("text")), LOWER_WORD_KEYS)
            for size in range(1, TERM_WORDS + 1):
                at, terms = words.windows(size)
                whole = np.minimum(words.count[words.row[at]], TERM_WORDS) == size
                at, terms = at[whole], terms[whole]
                row = words.row[at]
                place, n = at - words.bounds[row], words.count[row] - size + 1
                yield pa.record_batch({
                    "item_id": part.column("item_id").take(pa.array(row)).cast(pa.int64()),
                    "item": part.column("_item").take(pa.array(row)),
                    "term": terms.view(np.int64),
                    "words": np.full(len(row), size, np.int32),
                    "answer": place >= n // 2,
                    "question": place < (n + 1) // 2,
                })

    rows = benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("_item")).dropDuplicates(["_item"])
    terms = rows.mapInArrow(split, "item_id long, item long, term long, words int, answer boolean, question boolean")
    terms = terms.groupBy("item", "item_id", "term", "words").agg(
        F.count("*").alias("tf"), F.max("answer").alias("answer"), F.max("question").alias("question")
    )
    return terms.join(terms.groupBy("term").agg(F.count("*").alias("df")), "term")


@dataclass
class ItemIndex:
    """Postings sorted by term, and the largest weight of each term in each block of items."""

    item_ids: np.ma.MaskedArray
    terms: np.ndarray
    posting_bounds: np.ndarray
    posting_item: np.ndarray
    posting_weight: np.ndarray
    posting_shares: np.ndarray
    block_bounds: np.ndarray
    block: np.ndarray
    block_weight: np.ndarray
    term_weight: np.ndarray
    longest: int
    sizes: list[int]

    @classmethod
    def build(cls, rows: pd.DataFrame, n_items: int, mean_length: float) -> "ItemIndex":
        rows = rows.sort_values(["item", "term"], ignore_index=True)
        item, keys = pd.factorize(rows["item"])
        length = np.bincount(item, rows["tf"])
        idf = np.log(1 + (n_items - rows["df"] + 0.5) / (rows["df"] + 0.5))
        weight = (idf * rows["tf"] * (K1 + 1) / (rows["tf"] + K1 * (1 - B + B * length[item] / mean_length))).to_numpy()
        weight = weight / np.bincount(item, weight)[item]
        shares = np.column_stack([rows[c] / np.bincount(item, rows[c])[item] for c in ("question", "answer")])
        first = rows.drop_duplicates("item")["item_id"]
        ids = np.ma.MaskedArray(first.fillna(0).to_numpy(np.int64), first.isna().to_numpy())
        term = rows["term"].to_numpy(np.int64).view(np.uint64)
        order = np.lexsort([item, term])
        term, item, weight, shares = term[order], item[order], weight[order], shares[order]
        terms, bounds = np.unique(term, return_index=True)
        of_term = np.repeat(np.arange(len(terms)), np.diff([*bounds, len(term)]))
        block = item // BLOCK_ITEMS
        starts = np.flatnonzero(np.diff(of_term, prepend=-1) | np.diff(block, prepend=-1))
        block_weight = np.maximum.reduceat(weight, starts) if len(starts) else weight
        block_bounds = np.searchsorted(of_term[starts], np.arange(len(terms) + 1))
        return cls(
            ids, terms, np.append(bounds, len(term)), item, weight, shares, block_bounds, block[starts], block_weight,
            np.maximum.reduceat(weight, bounds) if len(bounds) else weight, int(length.max()) + TERM_WORDS - 1 if len(length) else 1,
            sorted(set(rows["words"].tolist())),
        )

    def search(self, words: Words, threshold: float, overlap: float) -> pd.DataFrame:
        """The best hit for each row and item, over passages that overlap by half."""
        if not self.sizes:
            return pd.DataFrame({c: [] for c in ("row", "item", "passage", "score", "question", "answer")})
        at, grams = (np.concatenate(c) for c in zip(*map(words.windows, self.sizes), strict=True))
        term = np.minimum(np.searchsorted(self.terms, grams), len(self.terms) - 1)
        known = self.terms[term] == grams
        at, term = at[known], term[known]
        row = words.row[at]
        place = (at - words.bounds[row]) // self.longest
        asked = np.concatenate([np.column_stack([row, place, term]), np.column_stack([row, place - 1, term])[place > 0]])
        asked = np.unique(asked, axis=0)
        passage = np.cumsum(np.any(np.diff(asked[:, :2], axis=0, prepend=-1) != 0, axis=1)) - 1
        term = asked[:, 2]
        possible = np.bincount(passage, self.term_weight[term]) >= threshold
        live = possible[passage]
        passage, term, row = passage[live], term[live], asked[live, 0]

        source, entry = _expand(self.block_bounds, term)
        pair, inverse = np.unique(passage[source] * (len(self.item_ids) + 1) + self.block[entry], return_inverse=True)
        strong = pair[np.bincount(inverse, self.block_weight[entry], len(pair)) >= threshold]

        source, entry = _expand(self.posting_bounds, term)
        item = self.posting_item[entry]
        scored = np.isin(passage[source] * (len(self.item_ids) + 1) + item // BLOCK_ITEMS, strong)
        source, entry, item = source[scored], entry[scored], item[scored]
        found = pd.DataFrame({
            "row": row[source], "passage": passage[source], "item": item, "score": self.posting_weight[entry],
            "question": self.posting_shares[entry, 0], "answer": self.posting_shares[entry, 1],
        }).groupby(["row", "item", "passage"], as_index=False).sum()
        found = found[(found["score"] >= threshold) & (found["question"] >= overlap) & (found["answer"] >= overlap)]
        return found.sort_values(["row", "item", "score"]).drop_duplicates(["row", "item"], keep="last")


def _expand(bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists that lie one after another: the asking row and the place of each entry of the lists ``at``."""
    n = bounds[at + 1] - bounds[at]
    source = np.repeat(np.arange(len(at)), n)
    return source, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + bounds[at][source]


def indexes(benchmark: DataFrame, max_terms: int | None = None, least_words: int = 1) -> Iterator[ItemIndex]:
    """The index of all items with ``least_words`` words in blocks of about ``max_terms`` terms; statistics are those of all these items."""
    max_terms = max_terms or MAX_TERMS
    terms = item_terms(benchmark).where(F.col("words") >= least_words).persist()
    n_items, n_terms, total = terms.agg(F.count_distinct("item"), F.count("*"), F.sum("tf")).first()
    blocks = -(-n_terms // max_terms)
    for k in range(blocks):
        yield ItemIndex.build(terms.where(F.pmod("item", F.lit(blocks)) == k).toPandas(), n_items, total / n_items)
    terms.unpersist()


def find_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """``docs`` with ``hits``: the benchmark items that a passage of the text contains.

    ``threshold`` is a share of the item's BM25 score for itself, ``overlap`` the
    share of the terms of question and of answer that the passage must hold.
    An item of one or two words is found wherever they stand in a row.  Null and
    empty texts have no hits; an old column ``hits`` is replaced.
    """
    docs = docs.drop("hits").withColumn("hits", F.array().cast(ArrayType(HIT)))
    for k, index in enumerate(indexes(benchmark)):
        docs = _search(stored(docs, "decontamination") if k else docs, index, threshold, overlap)
    return docs


def _search(docs: DataFrame, index: ItemIndex, threshold: float, overlap: float) -> DataFrame:
    fields = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = index.search(Words(Texts(part.column("text")), LOWER_WORD_KEYS), threshold, overlap)
            hits = part.column("hits").to_pylist() if len(found) else None
            for row, item, score, question, answer in found[["row", "item", "score", "question", "answer"]].itertuples(index=False):
                item_id = None if np.ma.getmaskarray(index.item_ids)[item] else int(index.item_ids[item])
                hits[row] = [*hits[row], {"item_id": item_id, "score": score, "question_overlap": question, "answer_overlap": answer}]
            column = part.column("hits") if hits is None else pa.array(hits, pa.list_(_HIT))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], column], fields)

    return docs.mapInArrow(run, docs.schema)


def without_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """The documents in which ``find_items`` finds no item of three words or more, with unchanged columns.

    Shorter items stand in many clean texts by chance, so they remove nothing.
    Documents with a null or empty text stay.
    """
    for k, index in enumerate(indexes(benchmark, least_words=TERM_WORDS)):
        docs = _drop_hits(stored(docs, "decontamination") if k else docs, index, threshold, overlap)
    return docs


def _drop_hits(docs: DataFrame, index: ItemIndex, threshold: float, overlap: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            clean = np.ones(part.num_rows, bool)
            clean[index.search(Words(Texts(part.column("text")), LOWER_WORD_KEYS), threshold, overlap)["row"].to_numpy(int)] = False
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document: one row for each document and item."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", F.inline("hits"))
