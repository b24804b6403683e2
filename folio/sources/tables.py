"""Access to a folder of corpus tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.sources import lines


#: Folders of the three corpus files, as text.
META_FILES, AUTHOR_FILES, WORD_FILES = "paper_meta", "authors", "words"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def meta(spark: SparkSession, root: str) -> DataFrame:
    """Parsed metadata shards: ``(paper_id, subject, dt, title)``."""
    return lines.parse_meta_lines(table(spark, root, "meta_lines"))


def authors(spark: SparkSession, root: str) -> DataFrame:
    """Parsed author list file: ``(paper_id, authors)``."""
    return lines.parse_author_lines(table(spark, root, "author_lines"))


def words(spark: SparkSession, root: str) -> DataFrame:
    """Parsed word-bag file: ``(paper_id, words)``."""
    return lines.parse_word_lines(table(spark, root, "word_lines"))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    """The stop list: one lower-case ``word`` per row."""
    return table(spark, root, "stop_words")


@dataclass
class Corpus:
    """The three corpus tables, parsed once and shared by several questions."""

    meta: DataFrame
    authors: DataFrame
    words: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, dedupe: bool = False) -> "Corpus":
        corpus = cls(meta(spark, root), authors(spark, root), words(spark, root))
        return corpus.deduplicated() if dedupe else corpus

    @classmethod
    def read_files(cls, spark: SparkSession, folder: str) -> "Corpus":
        """The corpus from its text files in the folders ``paper_meta``, ``authors`` and ``words``."""

        def read(name: str) -> DataFrame:
            return lines.read_lines(spark, f"{folder.rstrip('/')}/{name}").select("value")

        return cls(lines.parse_meta_lines(read(META_FILES)), lines.parse_author_lines(read(AUTHOR_FILES)), lines.parse_word_lines(read(WORD_FILES)))

    def deduplicated(self) -> "Corpus":
        """One metadata row per (paper, subject) and one author list and word bag
        per paper (the greatest list when stored lists differ), removing the
        repeats that cross-listings and overlapping harvests leave in the files."""
        return Corpus(
            self.meta.dropDuplicates(["paper_id", "subject"]),
            self.authors.groupBy("paper_id").agg(F.max("authors").alias("authors")),
            self.words.groupBy("paper_id").agg(F.max("words").alias("words")),
        )
