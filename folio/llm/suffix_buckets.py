"""Removal of repeated byte strings by the buckets of their suffixes.

Each position's string of full length gets an identifier, made by doubling from
those of shorter strings (``folio.llm.batches.doubled``).  Identifiers are hashes
of the content, so they are the same in every task.  Neighbouring positions whose
strings share their smallest inner n-gram travel as one run to that n-gram's
bucket, and the runs of a bucket are compared by hash (``folio.llm.repeats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.llm.repeats import Bytes, remove_repeats

WINDOW_BYTES = 400
#: Bytes of the initial buckets: at least half a window.
BUCKET_BYTES = 250


def remove_repeated_bytes(docs: DataFrame, size: int = WINDOW_BYTES, bucket: int = BUCKET_BYTES) -> DataFrame:
    """What is left of each document without the strings of ``size`` bytes that start more than once.

    See ``remove_repeats`` for the columns; items are bytes.
    """
    return remove_repeats(docs, Bytes(size, bucket), first_stays=False)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the digest of what is left."""
    found = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumnRenamed("n_items", "n_bytes")
