"""Shortest paths in the co-author network.

All names of a list are linked with each other, so a search goes from names to
the lists that hold them and from there to the other names.  It never builds
the links themselves, of which a list of 2,500 names has three million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import scratch_path, stored


def collaboration_distance(authors: DataFrame, start: str | None) -> DataFrame:
    """``(author, distance, via)``: the fewest co-author links from ``start`` to each name it can reach.

    ``via`` is the smallest of the author's co-authors that are one link nearer.
    The search goes outwards link by link.  Each step reads the names of the
    lists once and writes only the names found in it.  A name that is on no list
    reaches nothing, not even itself.
    """
    spark, path = authors.sparkSession, scratch_path(authors.sparkSession, "distances")
    lists = authors.select(F.array_distinct("authors").alias("names")).distinct()
    lists = stored(lists.select(F.monotonically_increasing_id().alias("list"), "names"), "author_lists")
    members = stored(lists.select("list", F.explode("names").alias("author")), "author_lists")

    def keep(names: DataFrame, distance: int) -> DataFrame:
        """One step of the search, read back; all steps lie in one folder."""
        names.select("author", "via").write.parquet(f"{path}/distance={distance}")
        return spark.read.parquet(f"{path}/distance={distance}")

    distance = 0
    step = keep(members.where(F.col("author") == start).select("author", F.lit(None).cast("string").alias("via")).limit(1), distance)
    while True:
        found = spark.read.schema("author string, distance int, via string").parquet(path)
        if step.isEmpty():
            return found.select("author", "distance", "via")
        nearest = members.join(step.select("author"), "author").groupBy("list").agg(F.min("author").alias("near"))
        met = members.join(nearest, "list").groupBy("author").agg(F.min("near").alias("via"))
        distance += 1
        step = keep(met.join(found.select("author"), "author", "left_anti"), distance)
