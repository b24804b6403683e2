"""The corpus questions: word counts per subject, author activity, authors per
paper and author vocabularies.

All inputs use bag semantics: a paper stored m times counts m times, exactly
as the stored files say.  Every aggregation is pre-aggregated before the next
join so a repeated paper or a hot name collapses map-side instead of
multiplying rows through a shuffle.

Inputs: ``meta(paper_id, subject, dt, title)``, ``authors(paper_id,
authors array)``, ``words(paper_id, words array)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.session import stored
from folio.operators.pairs import by_paper, in_tiles
from folio.operators.ranking import top_k, top_k_per_group
from folio.sources.lines import PARSED_AUTHOR_LINES_SQL, PARSED_META_LINES_SQL, PARSED_WORD_LINES_SQL

SUBJECTS = ("cs", "math", "physics", "q-bio", "q-fin", "stat")


# --------------------------------------------------------------------------
# long tables


def explode_authors(authors: DataFrame) -> DataFrame:
    """``(paper_id, author)``: one row per author occurrence."""
    return authors.select("paper_id", F.explode("authors").alias("author"))


def explode_words(words: DataFrame) -> DataFrame:
    """``(paper_id, word)``: one row per token occurrence."""
    return words.select("paper_id", F.explode("words").alias("word"))


def word_occurrences(bags: DataFrame) -> DataFrame:
    """``(paper_id, word, tf)`` of bags that already lie together by paper."""
    return explode_words(bags).groupBy("paper_id", "word").agg(F.count("*").alias("tf"))


def term_frequency(words: DataFrame) -> DataFrame:
    """``(paper_id, word, tf)``: occurrences summed over every row of the paper."""
    return word_occurrences(by_paper(words, "words"))


def paper_author_counts(authors: DataFrame) -> DataFrame:
    """``(paper_id, author, n)``: occurrences of a name over every row of the paper."""
    return explode_authors(by_paper(authors, "authors")).groupBy("paper_id", "author").agg(F.count("*").alias("n"))


# --------------------------------------------------------------------------
# question one: words per subject


def _listings(meta: DataFrame, subject: str | None) -> DataFrame:
    """Metadata rows per paper (and subject): how often each listing is stored."""
    if subject is not None:
        return meta.where(F.col("subject") == subject).groupBy("paper_id").agg(F.count("*").alias("s"))
    return (
        meta.where(F.col("subject").isNotNull())
        .groupBy("paper_id", "subject")
        .agg(F.count("*").alias("s"))
    )


def subject_word_counts(meta: DataFrame, words: DataFrame, subject: str = "math") -> DataFrame:
    """``(word, cnt)``: token occurrences of the papers listed under ``subject``.

    Every metadata row and word row with equal paper ids pair up, so a paper
    with s listings in the subject and m stored bags counts s * m times.  The
    listings are counted per paper first and the compact bag rows are joined
    before they are exploded.
    """
    listed = _listings(meta, subject)
    joined = words.join(listed, "paper_id")
    return (
        joined.select(F.explode("words").alias("word"), "s")
        .groupBy("word")
        .agg(F.sum("s").alias("cnt"))
    )


def subject_word_counts_all(meta: DataFrame, words: DataFrame, subjects: Sequence[str] | None = None) -> DataFrame:
    """``(subject, word, cnt)`` for every subject in one pass."""
    listed = _listings(meta, None)
    if subjects is not None:
        listed = listed.where(F.col("subject").isin(*subjects))
    joined = words.join(listed, "paper_id")
    return (
        joined.select("subject", F.explode("words").alias("word"), "s")
        .groupBy("subject", "word")
        .agg(F.sum("s").alias("cnt"))
    )


def top_words_in_subject(meta: DataFrame, words: DataFrame, subject: str = "math", k: int = 20) -> DataFrame:
    """``(rank, word, cnt)``: the k most frequent words of one subject."""
    counts = subject_word_counts(meta, words, subject)
    return top_k(counts, [F.desc("cnt"), F.asc("word")], k).select("rank", "word", "cnt")


def top_words_by_subject(
    meta: DataFrame, words: DataFrame, k: int = 20, subjects: Sequence[str] | None = None
) -> DataFrame:
    """``(subject, rank, word, cnt)``: the k most frequent words of every subject."""
    counts = subject_word_counts_all(meta, words, subjects)
    ranked = top_k_per_group(counts, ["subject"], [F.desc("cnt"), F.asc("word")], k)
    return ranked.select("subject", "rank", "word", "cnt")


# --------------------------------------------------------------------------
# questions two and three: authors


def author_paper_counts(authors: DataFrame) -> DataFrame:
    """``(author, cnt)``: occurrences of each exact name over all lists."""
    return explode_authors(authors).groupBy("author").agg(F.count("*").alias("cnt"))


def most_active_authors(authors: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, author, cnt)``: the k names with the most stored papers."""
    counts = author_paper_counts(authors)
    return top_k(counts, [F.desc("cnt"), F.asc("author")], k).select("rank", "author", "cnt")


def authors_per_paper(authors: DataFrame) -> DataFrame:
    """``(paper_id, num_authors)``: list length of every stored row."""
    return authors.select("paper_id", F.size("authors").cast("int").alias("num_authors"))


def avg_authors_per_paper(authors: DataFrame) -> DataFrame:
    """``(avg_authors)``: mean list length over all stored rows."""
    return authors.agg(F.avg(F.size("authors")).cast("double").alias("avg_authors"))


# --------------------------------------------------------------------------
# question four: author vocabularies


def _author_word_tiles(authors: DataFrame, words: DataFrame) -> DataFrame:
    """``(paper_id, tile, author, word, m)``: each name of a paper with each of its words, and how often they meet.

    All rows of an author-word pair are in the same partition, that of their ``tile``.
    Both sides are gathered per paper and cut up before they are multiplied, so a
    task builds a bounded share of the pairs at any size of the corpus.
    """
    names = paper_author_counts(authors).groupBy("paper_id").agg(F.collect_list(F.struct(F.col("author").alias("name"), "n")).alias("names"))
    tf = term_frequency(words).groupBy("paper_id").agg(F.collect_list(F.struct(F.col("word").alias("name"), "tf")).alias("terms"))
    papers = stored(names.join(tf, "paper_id"), "author_words")
    tiles = in_tiles(papers, "names", "terms", F.size("names").cast("long") * F.size("terms"))
    pairs = tiles.select("paper_id", "tile", F.explode("names").alias("a"), "terms").select("paper_id", "tile", "a", F.explode("terms").alias("w"))
    return pairs.select("paper_id", "tile", F.col("a.name").alias("author"), F.col("w.name").alias("word"), (F.col("a.n") * F.col("w.tf")).alias("m"))


def author_word_totals(authors: DataFrame, words: DataFrame) -> DataFrame:
    """``(author, word, cnt)``: every author item paired with every token of the
    same paper id, summed over the corpus.

    Both sides are reduced per paper first (name counts, term frequencies), so
    a paper stored m times contributes m * m through the product of its counts.
    """
    totals = _author_word_tiles(authors, words).groupBy("tile", "author", "word").agg(F.sum("m").alias("cnt"))
    return totals.select("author", "word", "cnt")


def author_word_counts(authors: DataFrame, words: DataFrame, threshold: int = 10) -> DataFrame:
    """``(author, word, cnt)`` for pairs used strictly more than ``threshold`` times."""
    return author_word_totals(authors, words).where(F.col("cnt") > threshold)


def top_author_words(authors: DataFrame, words: DataFrame, threshold: int = 10, k: int = 20) -> DataFrame:
    """``(rank, author, word, cnt)``: the k largest author-word counts."""
    counts = author_word_counts(authors, words, threshold)
    order = [F.desc("cnt"), F.asc("author"), F.asc("word")]
    return top_k(counts, order, k).select("rank", "author", "word", "cnt")


def author_word_squared_counts(authors: DataFrame, words: DataFrame, threshold: int = 10) -> DataFrame:
    """``(author, word, cnt_sq)``: the count squared, which is what summing a
    per-occurrence window count over the pair's occurrences yields."""
    counts = author_word_counts(authors, words, threshold)
    return counts.select("author", "word", (F.col("cnt") * F.col("cnt")).alias("cnt_sq"))


def lowest_author_words_squared(
    authors: DataFrame, words: DataFrame, threshold: int = 10, k: int = 20
) -> DataFrame:
    """``(rank, author, word, cnt_sq)``: the k smallest squared counts."""
    sq = author_word_squared_counts(authors, words, threshold)
    order = [F.asc("cnt_sq"), F.asc("author"), F.asc("word")]
    return top_k(sq, order, k).select("rank", "author", "word", "cnt_sq")


def author_top_words(authors: DataFrame, words: DataFrame, k: int = 10) -> DataFrame:
    """``(author, rank, word, cnt)``: each author's k most used words."""
    totals = author_word_totals(authors, words)
    ranked = top_k_per_group(totals, ["author"], [F.desc("cnt"), F.asc("word")], k)
    return ranked.select("author", "rank", "word", "cnt")


def author_word_window_counts(authors: DataFrame, words: DataFrame, max_rows_per_chunk: int = 100_000) -> DataFrame:
    """``(paper_id, author, word, cnt)``: one row per author-token occurrence,
    carrying the corpus-wide count of its (author, word) pair.

    The occurrences are built per paper as (name, word, multiplicity), where all
    rows of an author-word pair are in one partition and can be summed in place.
    Each row is finally repeated by its multiplicity, in chunks of at most
    ``max_rows_per_chunk``.
    """
    pair = Window.partitionBy("tile", "author", "word")
    counted = _author_word_tiles(authors, words).withColumn("cnt", F.sum("m").over(pair))
    step = F.lit(max_rows_per_chunk).cast("long")
    chunks = counted.select(
        "paper_id", "author", "word", "cnt", "m",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1, step)).alias("_start"),
    )
    size = F.least(step, F.col("m") - F.col("_start")).cast("int")
    return chunks.select(
        "paper_id", "author", "word", "cnt", F.explode(F.array_repeat(F.lit(0), size)).alias("_r")
    ).drop("_r")


# --------------------------------------------------------------------------
# reference SQL (DuckDB, over the raw line tables)

# Common table expressions every reference statement starts from: the three
# parsed files and their long (exploded) forms.
CORPUS_VIEWS_SQL = f"""
WITH meta AS ({PARSED_META_LINES_SQL}),
     authors AS ({PARSED_AUTHOR_LINES_SQL}),
     words AS ({PARSED_WORD_LINES_SQL}),
     paper_words AS (SELECT paper_id, unnest(words) AS word FROM words),
     paper_authors AS (SELECT paper_id, unnest(authors) AS author FROM authors)
"""

SUBJECT_WORD_COUNTS_SQL = CORPUS_VIEWS_SQL + """
SELECT w.word, count(*)::BIGINT AS cnt
FROM meta m JOIN paper_words w ON m.paper_id = w.paper_id
WHERE m.subject = 'math'
GROUP BY w.word
"""

TOP_WORDS_IN_SUBJECT_SQL = CORPUS_VIEWS_SQL + """
SELECT (row_number() OVER (ORDER BY cnt DESC, word))::INTEGER AS rank, word, cnt
FROM (
  SELECT w.word, count(*)::BIGINT AS cnt
  FROM meta m JOIN paper_words w ON m.paper_id = w.paper_id
  WHERE m.subject = 'math'
  GROUP BY w.word
)
ORDER BY cnt DESC, word LIMIT 20
"""

TOP_WORDS_BY_SUBJECT_SQL = CORPUS_VIEWS_SQL + """
SELECT subject, rank, word, cnt FROM (
  SELECT subject, word, cnt,
         (row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, word))::INTEGER AS rank
  FROM (
    SELECT m.subject, w.word, count(*)::BIGINT AS cnt
    FROM meta m JOIN paper_words w ON m.paper_id = w.paper_id
    WHERE m.subject IS NOT NULL
    GROUP BY m.subject, w.word
  )
) WHERE rank <= 20
"""

AUTHOR_PAPER_COUNTS_SQL = CORPUS_VIEWS_SQL + """
SELECT author, count(*)::BIGINT AS cnt FROM paper_authors GROUP BY author
"""

MOST_ACTIVE_AUTHORS_SQL = CORPUS_VIEWS_SQL + """
SELECT (row_number() OVER (ORDER BY cnt DESC, author))::INTEGER AS rank, author, cnt
FROM (SELECT author, count(*)::BIGINT AS cnt FROM paper_authors GROUP BY author)
ORDER BY cnt DESC, author LIMIT 10
"""

AUTHORS_PER_PAPER_SQL = CORPUS_VIEWS_SQL + """
SELECT paper_id, len(authors)::INTEGER AS num_authors FROM authors
"""

AVG_AUTHORS_PER_PAPER_SQL = CORPUS_VIEWS_SQL + """
SELECT avg(len(authors))::DOUBLE AS avg_authors FROM authors
"""

_AUTHOR_WORD_TOTALS = """
  SELECT a.author, w.word, count(*)::BIGINT AS cnt
  FROM paper_authors a JOIN paper_words w ON a.paper_id = w.paper_id
  GROUP BY a.author, w.word
"""

AUTHOR_WORD_COUNTS_SQL = CORPUS_VIEWS_SQL + f"""
SELECT author, word, cnt FROM ({_AUTHOR_WORD_TOTALS}) WHERE cnt > 10
"""

TOP_AUTHOR_WORDS_SQL = CORPUS_VIEWS_SQL + f"""
SELECT (row_number() OVER (ORDER BY cnt DESC, author, word))::INTEGER AS rank, author, word, cnt
FROM ({_AUTHOR_WORD_TOTALS}) WHERE cnt > 10
ORDER BY cnt DESC, author, word LIMIT 20
"""

AUTHOR_WORD_SQUARED_COUNTS_SQL = CORPUS_VIEWS_SQL + f"""
SELECT author, word, (cnt * cnt)::BIGINT AS cnt_sq FROM ({_AUTHOR_WORD_TOTALS}) WHERE cnt > 10
"""

LOWEST_AUTHOR_WORDS_SQUARED_SQL = CORPUS_VIEWS_SQL + f"""
SELECT (row_number() OVER (ORDER BY cnt * cnt, author, word))::INTEGER AS rank, author, word,
       (cnt * cnt)::BIGINT AS cnt_sq
FROM ({_AUTHOR_WORD_TOTALS}) WHERE cnt > 10
ORDER BY cnt * cnt, author, word LIMIT 20
"""

AUTHOR_TOP_WORDS_SQL = CORPUS_VIEWS_SQL + f"""
SELECT author, rank, word, cnt FROM (
  SELECT author, word, cnt,
         (row_number() OVER (PARTITION BY author ORDER BY cnt DESC, word))::INTEGER AS rank
  FROM ({_AUTHOR_WORD_TOTALS})
) WHERE rank <= 10
"""

AUTHOR_WORD_WINDOW_COUNTS_SQL = CORPUS_VIEWS_SQL + """
SELECT a.paper_id, a.author, w.word,
       (count(*) OVER (PARTITION BY a.author, w.word))::BIGINT AS cnt
FROM paper_authors a JOIN paper_words w ON a.paper_id = w.paper_id
"""

PAPER_AUTHORS_SQL = CORPUS_VIEWS_SQL + "SELECT paper_id, author FROM paper_authors"

PAPER_WORDS_SQL = CORPUS_VIEWS_SQL + "SELECT paper_id, word FROM paper_words"


# --------------------------------------------------------------------------
# subject overlap


def subject_cross_listings(meta: DataFrame) -> DataFrame:
    """``(subject_a, subject_b, papers)``, subject_a < subject_b: distinct papers
    listed under both subjects.  A paper's listings are few (one per subject
    it is filed under), so its subject pairs are formed per paper after the
    listings are de-duplicated map-side."""
    listings = meta.where(F.col("subject").isNotNull()).select("paper_id", "subject").distinct()
    per_paper = listings.groupBy("paper_id").agg(F.sort_array(F.collect_set("subject")).alias("s"))
    heads = per_paper.select("s", F.posexplode("s").alias("_pos", "subject_a"))
    pairs = heads.select(
        "subject_a", F.explode(F.slice("s", F.col("_pos") + 2, F.size("s"))).alias("subject_b")
    )
    return pairs.groupBy("subject_a", "subject_b").agg(F.count("*").alias("papers"))


def author_subject_counts(meta: DataFrame, authors: DataFrame) -> DataFrame:
    """``(author, subject, papers)``: distinct papers per author name and subject
    they are listed under; both sides are reduced to distinct (paper, name)
    and (paper, subject) pairs before the join."""
    names = explode_authors(authors).distinct()
    listings = meta.where(F.col("subject").isNotNull()).select("paper_id", "subject").distinct()
    return names.join(listings, "paper_id").groupBy("author", "subject").agg(F.count("*").alias("papers"))


SUBJECT_CROSS_LISTINGS_SQL = CORPUS_VIEWS_SQL + """
, l AS (SELECT DISTINCT paper_id, subject FROM meta WHERE subject IS NOT NULL)
SELECT a.subject AS subject_a, b.subject AS subject_b, count(*)::BIGINT AS papers
FROM l a JOIN l b ON a.paper_id = b.paper_id AND a.subject < b.subject
GROUP BY a.subject, b.subject
"""

AUTHOR_SUBJECT_COUNTS_SQL = CORPUS_VIEWS_SQL + """
, n AS (SELECT DISTINCT paper_id, author FROM paper_authors),
  l AS (SELECT DISTINCT paper_id, subject FROM meta WHERE subject IS NOT NULL)
SELECT n.author, l.subject, count(*)::BIGINT AS papers
FROM n JOIN l ON n.paper_id = l.paper_id GROUP BY n.author, l.subject
"""
