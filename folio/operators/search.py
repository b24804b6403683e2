"""Keyword search over the abstracts through a stored word index.

The index has one row for each word of each paper, sorted by word, so a query
reads only the parts of it that hold its words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.pairs import tasks_for
from folio.operators.questions import CORPUS_VIEWS_SQL
from folio.operators.ranking import top_k_per_group
from folio.operators.tfidf import one_bag_per_paper

#: Queries that are answered by default.
QUERIES = ("random walks graph", "mean_field entropy", "kernel estimator network")


def write_index(words: DataFrame, meta: DataFrame, path: str) -> None:
    """Store the word index, the papers' titles and the corpus totals under ``path``.

    Of several word bags of a paper the greatest counts, of several titles the greatest.
    """
    bags = one_bag_per_paper(words).where(F.size("words") > 0).withColumn("length", F.size("words"))
    bags.agg(F.count("*").alias("papers"), F.avg("length").alias("mean_length")).write.mode("overwrite").parquet(f"{path}/totals")
    totals = words.sparkSession.read.parquet(f"{path}/totals").first()
    tasks = tasks_for(words.sparkSession, totals.papers * (totals.mean_length or 0))
    tf = bags.select("paper_id", "length", F.explode("words").alias("word")).groupBy("paper_id", "length", "word").agg(F.count("*").alias("tf"))
    tf.repartitionByRange(tasks, "word", "paper_id").sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/words")
    titles = meta.groupBy("paper_id").agg(F.max("title").alias("title"))
    titles.repartitionByRange("paper_id").sortWithinPartitions("paper_id").write.mode("overwrite").parquet(f"{path}/titles")


def search(spark: SparkSession, path: str, queries: Iterable[str], k: int = 10) -> DataFrame:
    """``(query, rank, paper_id, title, score)``: the ``k`` best papers for each distinct query, by BM25.

    A query's words are its distinct lower-case parts between white space; a
    paper needs one of them.  Equal scores are ordered by paper id.
    """
    asked = [(q, w) for q in dict.fromkeys(queries) for w in sorted(set(q.lower().split()))]
    wanted = F.broadcast(spark.createDataFrame(asked, "query string, word string"))
    totals = spark.read.parquet(f"{path}/totals").first()
    found = spark.read.parquet(f"{path}/words").where(F.col("word").isin(sorted({w for _, w in asked})))
    df = F.broadcast(found.groupBy("word").agg(F.count("*").alias("df")))
    rarity = F.log1p((totals.papers - F.col("df") + 0.5) / (F.col("df") + 0.5))
    share = F.col("length") / F.lit(totals.mean_length)
    weight = rarity * F.col("tf") * 2.2 / (F.col("tf") + 1.2 * (0.25 + 0.75 * share))
    scores = found.join(df, "word").join(wanted, "word").groupBy("query", "paper_id").agg(F.round(F.sum(weight), 9).alias("score"))
    best = top_k_per_group(scores, ["query"], [F.desc("score"), F.asc("paper_id")], k)
    titles = spark.read.parquet(f"{path}/titles")
    return best.join(titles, "paper_id", "left").select("query", "rank", "paper_id", "title", "score")


# Reference SQL (DuckDB, over the raw line tables) for the default queries.
SEARCH_RESULTS_SQL = CORPUS_VIEWS_SQL + f"""
, bags AS (SELECT paper_id, max(words) AS words FROM words GROUP BY paper_id HAVING len(max(words)) > 0),
  totals AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM bags),
  tf AS (SELECT paper_id, length, word, count(*) AS tf
         FROM (SELECT paper_id, len(words) AS length, unnest(words) AS word FROM bags) GROUP BY ALL),
  df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
  asked AS (SELECT query, unnest(list_distinct(string_split(query, ' '))) AS word FROM (SELECT unnest({list(QUERIES)}) AS query)),
  scores AS (
    SELECT query, paper_id,
           round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 9) AS score
    FROM asked JOIN tf USING (word) JOIN df USING (word), totals GROUP BY query, paper_id),
  ranked AS (SELECT *, (row_number() OVER (PARTITION BY query ORDER BY score DESC, paper_id))::INTEGER AS rank FROM scores)
SELECT query, rank, paper_id, title, score
FROM ranked LEFT JOIN (SELECT paper_id, max(title) AS title FROM meta GROUP BY paper_id) USING (paper_id)
WHERE rank <= 10
"""
