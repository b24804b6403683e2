"""Removal of repeated passages by windows of 50 words.

Each window's identifier is made from those of the 25 words at both of its ends.
Neighbouring windows that share their smallest inner run of 25 words travel as one
run to its bucket, where runs are compared by hash (``folio.llm.repeats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.repeats import SpacedWords, remove_repeats

WINDOW_WORDS = 50


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """What is left of each document without the runs of ``size`` words that a document with a smaller id has.

    See ``remove_repeats`` for the columns; items are words.
    """
    return remove_repeats(docs, SpacedWords(size, (size + 1) // 2), first_stays=True)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, removed words and the digest of the words left."""
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.col("n_items").alias("n_words"), "n_removed", "kept_sha256")
