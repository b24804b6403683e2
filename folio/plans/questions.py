"""Question jobs: each reads the corpus tables under ``root`` and returns the
answer as a DataFrame.  ``root`` holds ``meta_lines``, ``author_lines`` and
``word_lines`` (Parquet tables of raw lines, column ``value``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import listings, names, search
from folio.operators import questions as q
from folio.operators import tfidf as t
from folio.session import scratch_path, stored
from folio.sources import tables


def subject_word_counts(spark: SparkSession, root: str, subject: str = "math") -> DataFrame:
    """Token occurrences of the papers listed under ``subject``."""
    return q.subject_word_counts(tables.meta(spark, root), tables.words(spark, root), subject)


def top_words_in_subject(spark: SparkSession, root: str, subject: str = "math", k: int = 20) -> DataFrame:
    """Question one: the k most frequent words of one subject."""
    return q.top_words_in_subject(tables.meta(spark, root), tables.words(spark, root), subject, k)


def top_words_by_subject(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent words of every subject, in one pass."""
    return q.top_words_by_subject(tables.meta(spark, root), tables.words(spark, root), k)


def author_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each exact author name over all lists."""
    return q.author_paper_counts(tables.authors(spark, root))


def most_active_authors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Question two: the k authors with the most stored papers."""
    return q.most_active_authors(tables.authors(spark, root), k)


def authors_per_paper(spark: SparkSession, root: str) -> DataFrame:
    """Number of authors on each stored author list."""
    return q.authors_per_paper(tables.authors(spark, root))


def avg_authors_per_paper(spark: SparkSession, root: str) -> DataFrame:
    """Question three: mean number of authors per stored paper."""
    return q.avg_authors_per_paper(tables.authors(spark, root))


def author_word_counts(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Author-word counts above ``threshold`` (each author item with each token of a paper)."""
    return q.author_word_counts(tables.authors(spark, root), tables.words(spark, root), threshold)


def top_author_words(spark: SparkSession, root: str, threshold: int = 10, k: int = 20) -> DataFrame:
    """Question four: the k largest author-word counts."""
    return q.top_author_words(tables.authors(spark, root), tables.words(spark, root), threshold, k)


def author_word_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every author-token occurrence with the corpus-wide count of its pair."""
    return q.author_word_window_counts(tables.authors(spark, root), tables.words(spark, root))


def author_word_squared_counts(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Author-word pairs above ``threshold`` with their squared count (the window-sum form)."""
    return q.author_word_squared_counts(tables.authors(spark, root), tables.words(spark, root), threshold)


def lowest_author_words_squared(spark: SparkSession, root: str, threshold: int = 10, k: int = 20) -> DataFrame:
    """Question four, window-sum form: the k smallest squared counts above ``threshold``."""
    return q.lowest_author_words_squared(tables.authors(spark, root), tables.words(spark, root), threshold, k)


def author_top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each author's k most used words."""
    return q.author_top_words(tables.authors(spark, root), tables.words(spark, root), k)


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Raw count of each word in each paper, summed over its stored rows."""
    return q.term_frequency(tables.words(spark, root))


def collection_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Total occurrences of each word over all stored bags."""
    return t.collection_frequency(tables.words(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct papers holding each word."""
    return t.document_frequency(tables.words(spark, root))


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored word bags, the N of question five."""
    return t.corpus_size(tables.words(spark, root))


def tfidf_scores(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (word, score) pairs of tf * log2(N / collection frequency), rounded to six places."""
    return t.tfidf_scores(tables.words(spark, root))


def lowest_tfidf(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Question five: the k lowest TF-IDF scores."""
    return t.lowest_tfidf(tables.words(spark, root), k)


def top_tfidf(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Question five, descending form: the k highest TF-IDF scores."""
    return t.top_tfidf(tables.words(spark, root), k)


def paper_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Textbook TF-IDF of every word in every paper (one bag per paper, document frequency)."""
    return t.paper_tfidf(tables.words(spark, root))


def paper_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most characteristic words of every paper by textbook TF-IDF."""
    return t.paper_keywords(tables.words(spark, root), k)


def question_suite(spark: SparkSession, root: str, cache: bool = True, files: str | None = None) -> DataFrame:
    """The five questions in one run over tables parsed once.

    The corpus is read from the tables under ``root``, or from the text files
    in the folders ``paper_meta``, ``authors`` and ``words`` under ``files``."""
    return answer(tables.Corpus.read_files(spark, files) if files else tables.Corpus.load(spark, root), cache)


def answer(corpus: tables.Corpus, cache: bool = True) -> DataFrame:
    """The answers to the five questions.

    ``(question, subject, rank, author, word, value)``: q1 is the top twenty
    words of each of the six subject areas (one pass, ranked per subject),
    q2 the ten most active authors, q3 the mean authors per paper, q4 the
    twenty largest author-word counts and q5 the twenty lowest TF-IDF scores.
    The parsed tables are persisted (memory, spilling to disk) so each file is
    read and parsed once for all five questions; the few result rows are stored
    and the tables released before the function returns.
    """
    if cache:
        corpus = tables.Corpus(corpus.meta.persist(), corpus.authors.persist(), corpus.words.persist())
    null_s = F.lit(None).cast("string")
    q1 = q.top_words_by_subject(corpus.meta, corpus.words, 20, q.SUBJECTS).select(
        F.lit("q1").alias("question"), "subject", "rank", null_s.alias("author"), "word",
        F.col("cnt").cast("double").alias("value"),
    )
    q2 = q.most_active_authors(corpus.authors, 10).select(
        F.lit("q2").alias("question"), null_s.alias("subject"), "rank", "author", null_s.alias("word"),
        F.col("cnt").cast("double").alias("value"),
    )
    q3 = q.avg_authors_per_paper(corpus.authors).select(
        F.lit("q3").alias("question"), null_s.alias("subject"), F.lit(1).alias("rank"),
        null_s.alias("author"), null_s.alias("word"), F.col("avg_authors").alias("value"),
    )
    q4 = q.top_author_words(corpus.authors, corpus.words, 10, 20).select(
        F.lit("q4").alias("question"), null_s.alias("subject"), "rank", "author", "word",
        F.col("cnt").cast("double").alias("value"),
    )
    q5 = t.lowest_tfidf(corpus.words, 20).select(
        F.lit("q5").alias("question"), null_s.alias("subject"), "rank", null_s.alias("author"), "word",
        F.col("tfidf").alias("value"),
    )
    answers = stored(q1.unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5), "questions")
    if cache:
        for table in (corpus.meta, corpus.authors, corpus.words):
            table.unpersist()
    return answers


def resolve_author_names(spark: SparkSession, root: str) -> DataFrame:
    """The different spellings of author names matched to persons, so that each author counts once."""
    return names.resolve_author_names(tables.authors(spark, root))


def rising_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per subject area and year: the words that gained most ground on the year before."""
    return listings.rising_words(tables.meta(spark, root), tables.words(spark, root), k)


def search_papers(spark: SparkSession, root: str, queries: Iterable[str] = search.QUERIES, k: int = 10, index: str | None = None) -> DataFrame:
    """The ``k`` papers that match each keyword query best.

    The word index is stored in the folder ``index``, where
    ``folio.operators.search.search`` answers further queries from it."""
    index = index or scratch_path(spark, "word_index")
    search.write_index(tables.words(spark, root), tables.meta(spark, root), index)
    return search.search(spark, index, queries, k)


def predict_subjects(spark: SparkSession, root: str, cut: str = "2015-01-01", model: str | None = None) -> DataFrame:
    """The subject area of each paper dated ``cut`` or later, told by its words.

    Learns from the earlier papers and stores what it learned in the folder
    ``model``, where ``pyspark.ml.PipelineModel.load`` finds it for later batches."""
    papers = listings.dated_papers(tables.meta(spark, root), tables.words(spark, root))
    learned = listings.learn_subjects(papers.where(F.col("first_date") < F.lit(cut).cast("date")))
    if learned:
        learned.write().overwrite().save(model or scratch_path(spark, "subject_model"))
    return listings.predict_subjects(papers.where(F.col("first_date") >= F.lit(cut).cast("date")), learned)


# Reference SQL (DuckDB, over the raw line tables) for the question suite.
QUESTION_SUITE_SQL = q.CORPUS_VIEWS_SQL + """
, tf AS (SELECT paper_id, word, count(*) AS tf FROM paper_words GROUP BY paper_id, word),
  cf AS (SELECT word, count(*) AS freq FROM paper_words GROUP BY word),
  scores AS (SELECT DISTINCT tf.word,
                    round(tf.tf * log2((SELECT count(*) FROM words) / cf.freq::DOUBLE), 6)::DOUBLE AS tfidf
             FROM tf JOIN cf ON tf.word = cf.word),
  aw AS (SELECT a.author, w.word, count(*) AS cnt
         FROM paper_authors a JOIN paper_words w ON a.paper_id = w.paper_id GROUP BY a.author, w.word)
SELECT 'q1' AS question, subject, rank, NULL::VARCHAR AS author, word, cnt::DOUBLE AS value FROM (
  SELECT subject, word, cnt, (row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, word))::INTEGER AS rank
  FROM (SELECT m.subject, w.word, count(*) AS cnt FROM meta m JOIN paper_words w ON m.paper_id = w.paper_id
        WHERE m.subject IN ('cs', 'math', 'physics', 'q-bio', 'q-fin', 'stat') GROUP BY m.subject, w.word)
) WHERE rank <= 20
UNION ALL
SELECT 'q2', NULL, rank, author, NULL, cnt::DOUBLE FROM (
  SELECT author, cnt, (row_number() OVER (ORDER BY cnt DESC, author))::INTEGER AS rank
  FROM (SELECT author, count(*) AS cnt FROM paper_authors GROUP BY author)
) WHERE rank <= 10
UNION ALL
SELECT 'q3', NULL, 1, NULL, NULL, avg(len(authors))::DOUBLE FROM authors
UNION ALL
SELECT 'q4', NULL, rank, author, word, cnt::DOUBLE FROM (
  SELECT author, word, cnt, (row_number() OVER (ORDER BY cnt DESC, author, word))::INTEGER AS rank
  FROM aw WHERE cnt > 10
) WHERE rank <= 20
UNION ALL
SELECT 'q5', NULL, rank, NULL, word, tfidf FROM (
  SELECT word, tfidf, (row_number() OVER (ORDER BY tfidf, word))::INTEGER AS rank FROM scores
) WHERE rank <= 20
"""


def subject_cross_listings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct papers filed under each pair of subjects."""
    return q.subject_cross_listings(tables.meta(spark, root))


def author_subject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct papers per author name and subject."""
    return q.author_subject_counts(tables.meta(spark, root), tables.authors(spark, root))
