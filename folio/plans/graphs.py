"""Graph jobs over the corpus tables under ``root``: co-author graph, vertex
numbering and paper similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import graph as g
from folio.operators import influence, paths, questions, related
from folio.sources import tables


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of names sharing an author list, in list order (i < j)."""
    return g.coauthor_pairs(tables.authors(spark, root))


def coauthor_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed co-author graph: how often each ordered name pair occurs."""
    return g.coauthor_edges(tables.authors(spark, root))


def coauthor_edges_undirected(spark: SparkSession, root: str) -> DataFrame:
    """Undirected co-author graph: both directions of a name pair merged."""
    return g.coauthor_edges(tables.authors(spark, root), undirected=True)


def ranked_coauthor_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed co-author edges ranked from heaviest to lightest (ties by names)."""
    return g.ranked_edges(g.coauthor_edges(tables.authors(spark, root)))


def author_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids for every distinct author name, numbered in code-point order."""
    return g.author_vertices(tables.authors(spark, root))


def encoded_coauthor_edges(spark: SparkSession, root: str) -> DataFrame:
    """The directed co-author graph with names replaced by vertex ids, ready for graph algorithms."""
    authors = tables.authors(spark, root)
    return g.encoded_coauthor_edges(authors, g.author_vertices(authors))


def author_collaborator_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per author: distinct co-authors and the total weight of the pairings it is part of."""
    return g.collaborator_counts(g.coauthor_edges(tables.authors(spark, root), undirected=True), undirected=True)


def subject_word_bags(spark: SparkSession, root: str, subject: str = "math") -> DataFrame:
    """The stored word bags of the papers listed under ``subject``."""
    return g.subject_word_bags(tables.meta(spark, root), tables.words(spark, root), subject)


def paper_vertices(spark: SparkSession, root: str, subject: str = "math") -> DataFrame:
    """Dense ids for the papers of one subject, the vertices of its similarity graph."""
    return g.paper_vertices(subject_word_bags(spark, root, subject))


def similarity_edges(spark: SparkSession, root: str, subject: str = "math") -> DataFrame:
    """Exact Jaccard graph of one subject's papers: partial overlaps, both directions."""
    return g.similarity_edges(subject_word_bags(spark, root, subject))


def similar_papers_above_threshold(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Every pair of papers in the corpus whose word sets have Jaccard >= ``threshold``."""
    return g.similar_pairs_above(tables.words(spark, root), threshold)


def approx_similar_papers(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Near-duplicate paper pairs found with MinHash LSH, with exact weights >= ``threshold``."""
    return g.approx_similar_pairs(tables.words(spark, root), threshold)


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """``(author, component, size)``: connected components of the undirected
    co-author graph, each named by its smallest author name; authors without
    co-authors form components of their own.

    All names of one list are connected, so each list contributes a star
    (every name to the list's smallest name) instead of all its pairs: the
    same components from one edge per name occurrence.
    """
    authors = tables.authors(spark, root)
    lists = authors.select(F.array_distinct("authors").alias("a")).where(F.size("a") >= 2)
    stars = lists.select(F.explode("a").alias("src"), F.array_min("a").alias("dst"))
    names = authors.select(F.explode("authors").alias("name"))
    comps = g.connected_components(stars, names)
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    return comps.join(sizes, "component").select(F.col("name").alias("author"), "component", "size")


def collaboration_distance(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """How many co-author links separate every author from ``start``, and through whom.

    By default ``start`` is the author with the most papers."""
    authors = tables.authors(spark, root)
    if start is None:
        first = questions.most_active_authors(authors, 1).first()
        start = first.author if first else None
    return paths.collaboration_distance(authors, start)


def influential_authors(spark: SparkSession, root: str) -> DataFrame:
    """How central each author with co-authors is in the undirected co-author graph; all scores add up to 1."""
    return influence.list_influence(tables.authors(spark, root)).withColumnRenamed("name", "author")


def related_papers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every paper the ``k`` others closest to it in content, for further reading."""
    return related.related_papers(tables.words(spark, root), k)


# Reference SQL (DuckDB, over the raw line tables): every name reaches the
# labels of its component through the per-list stars; the component is the
# smallest reachable name.
COAUTHOR_COMPONENTS_SQL = g.CORPUS_VIEWS_SQL + """
, lists AS (SELECT list_distinct(authors) AS a FROM authors WHERE len(list_distinct(authors)) >= 2),
  star AS (SELECT unnest(a) AS src, list_min(a) AS dst FROM lists),
  links AS (SELECT src, dst FROM star WHERE src <> dst UNION SELECT dst, src FROM star WHERE src <> dst),
  names AS (SELECT DISTINCT author AS name FROM paper_authors),
  reach AS (
    WITH RECURSIVE r(name, label) AS (
      SELECT name, name FROM names
      UNION
      SELECT l.dst, r.label FROM r JOIN links l ON r.name = l.src
    )
    SELECT name, min(label) AS component FROM r GROUP BY name
  )
SELECT name AS author, component, (count(*) OVER (PARTITION BY component))::BIGINT AS size FROM reach
"""
