"""Term statistics and TF-IDF.

Two definitions are offered.  The questions' own definition scores every
stored (paper, word) by ``tf * log2(N / freq)`` where ``freq`` counts all
occurrences of the word in the corpus (collection frequency) and N counts
stored word bags; scores may be negative.  The textbook definition keeps one
bag per paper and uses document frequency.

N is a scalar sub-query (evaluated once, inlined as a literal), never a
driver-side loop or a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.pairs import by_paper
from folio.operators.skew import attach
from folio.session import stored
from folio.operators.questions import CORPUS_VIEWS_SQL, term_frequency, word_occurrences
from folio.operators.ranking import top_k, top_k_per_group


def corpus_size(words: DataFrame) -> DataFrame:
    """``(n)``: number of stored word bags, repeats and empty bags included."""
    return words.agg(F.count("*").alias("n"))


def collection_frequency(words: DataFrame) -> DataFrame:
    """``(word, freq)``: total occurrences of each word over all stored bags."""
    return words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("freq"))


def document_frequency(words: DataFrame) -> DataFrame:
    """``(word, df)``: number of distinct paper ids having the word."""
    return term_frequency(words).groupBy("word").agg(F.count("*").alias("df"))


def tfidf_scores(
    words: DataFrame, n: int | None = None, digits: int = 6, frequency: str = "collection"
) -> DataFrame:
    """``(word, tfidf)``: distinct word and score pairs, scores rounded half away
    from zero to ``digits`` places.

    ``frequency="collection"`` (the questions' definition) divides by all
    occurrences of the word; ``frequency="document"`` by the number of papers
    holding it.  ``n`` overrides N, the number of stored bags.

    Scores depend on the paper only through its term frequency, so each word
    needs only its distinct tf values: one aggregation per word collects the
    frequency and that small set together, with no join between the term
    table and the frequency table.
    """
    if frequency not in ("collection", "document"):
        raise ValueError("frequency must be 'collection' or 'document'")
    big_n = F.lit(n) if n is not None else corpus_size(words).scalar()
    tf = term_frequency(words)
    freq = F.sum("tf") if frequency == "collection" else F.count("*")
    per_word = tf.groupBy("word").agg(freq.alias("freq"), F.collect_set("tf").alias("tfs"))
    idf = per_word.select("word", "tfs", F.log2(big_n / F.col("freq")).alias("idf"))
    scores = F.array_distinct(F.transform("tfs", lambda t: F.round(t * F.col("idf"), digits)))
    return idf.select("word", F.explode(scores).alias("tfidf"))


def lowest_tfidf(words: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, tfidf)``: the k lowest scores."""
    return top_k(tfidf_scores(words), [F.asc("tfidf"), F.asc("word")], k).select("rank", "word", "tfidf")


def top_tfidf(words: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, tfidf)``: the k highest scores."""
    return top_k(tfidf_scores(words), [F.desc("tfidf"), F.asc("word")], k).select("rank", "word", "tfidf")


def one_bag_per_paper(words: DataFrame) -> DataFrame:
    """``(paper_id, words)``: of several stored bags, the greatest list
    (element by element in code-point order; a longer list beats its prefix).  The bags of a paper lie
    together, so its words can be counted without a further shuffle."""
    return by_paper(words, "words").groupBy("paper_id").agg(F.max("words").alias("words"))


def paper_tfidf(words: DataFrame) -> DataFrame:
    """``(paper_id, word, tf, score)``: textbook TF-IDF, ``tf * log2(N / df)``
    over one bag per paper, N the number of distinct paper ids."""
    bags = one_bag_per_paper(words)
    big_n = bags.agg(F.count("*")).scalar()
    tf = word_occurrences(bags)
    df = stored(tf.groupBy("word").agg(F.count("*").alias("df")), "tfidf")
    return attach(tf, df, ["word"], "df", ["paper_id"]).select(
        "paper_id", "word", "tf", (F.col("tf") * F.log2(big_n / F.col("df"))).alias("score")
    )


def paper_keywords(words: DataFrame, k: int = 5) -> DataFrame:
    """``(paper_id, rank, word, score)``: each paper's k highest-scoring words."""
    ranked = top_k_per_group(paper_tfidf(words), ["paper_id"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("paper_id", "rank", "word", "score")


# --------------------------------------------------------------------------
# reference SQL (DuckDB, over the raw line tables)

TERM_FREQUENCY_SQL = CORPUS_VIEWS_SQL + """
SELECT paper_id, word, count(*)::BIGINT AS tf FROM paper_words GROUP BY paper_id, word
"""

COLLECTION_FREQUENCY_SQL = CORPUS_VIEWS_SQL + """
SELECT word, count(*)::BIGINT AS freq FROM paper_words GROUP BY word
"""

DOCUMENT_FREQUENCY_SQL = CORPUS_VIEWS_SQL + """
SELECT word, count(DISTINCT paper_id)::BIGINT AS df FROM paper_words GROUP BY word
"""

CORPUS_SIZE_SQL = CORPUS_VIEWS_SQL + """
SELECT count(*)::BIGINT AS n FROM words
"""

_SCORES = """
  SELECT DISTINCT t.word,
         round(t.tf * log2((SELECT count(*) FROM words) / f.freq::DOUBLE), 6)::DOUBLE AS tfidf
  FROM (SELECT paper_id, word, count(*) AS tf FROM paper_words GROUP BY paper_id, word) t
  JOIN (SELECT word, count(*) AS freq FROM paper_words GROUP BY word) f ON t.word = f.word
"""

TFIDF_SCORES_SQL = CORPUS_VIEWS_SQL + f"SELECT word, tfidf FROM ({_SCORES})"

LOWEST_TFIDF_SQL = CORPUS_VIEWS_SQL + f"""
SELECT (row_number() OVER (ORDER BY tfidf, word))::INTEGER AS rank, word, tfidf
FROM ({_SCORES}) ORDER BY tfidf, word LIMIT 20
"""

TOP_TFIDF_SQL = CORPUS_VIEWS_SQL + f"""
SELECT (row_number() OVER (ORDER BY tfidf DESC, word))::INTEGER AS rank, word, tfidf
FROM ({_SCORES}) ORDER BY tfidf DESC, word LIMIT 20
"""

_PAPER_SCORES = """
  SELECT t.paper_id, t.word, t.tf,
         t.tf * log2((SELECT count(*) FROM bags) / d.df::DOUBLE) AS score
  FROM (SELECT paper_id, word, count(*)::BIGINT AS tf
        FROM (SELECT paper_id, unnest(words) AS word FROM bags) GROUP BY paper_id, word) t
  JOIN (SELECT word, count(DISTINCT paper_id) AS df
        FROM (SELECT paper_id, unnest(words) AS word FROM bags) GROUP BY word) d ON t.word = d.word
"""

_BAGS = ", bags AS (SELECT paper_id, max(words) AS words FROM words GROUP BY paper_id)"

PAPER_TFIDF_SQL = CORPUS_VIEWS_SQL + _BAGS + f"SELECT paper_id, word, tf, score FROM ({_PAPER_SCORES})"

PAPER_KEYWORDS_SQL = CORPUS_VIEWS_SQL + _BAGS + f"""
SELECT paper_id, rank, word, score FROM (
  SELECT paper_id, word, score,
         (row_number() OVER (PARTITION BY paper_id ORDER BY score DESC, word))::INTEGER AS rank
  FROM ({_PAPER_SCORES})
) WHERE rank <= 5
"""
