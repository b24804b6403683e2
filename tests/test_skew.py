"""Joins of rows to their own totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio.operators.skew import attach


def test_hot_and_rare_keys_get_their_totals(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 1000, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    totals = rows.groupBy("k").agg(F.count("*").alias("n"))
    got = attach(rows, totals, ["k"], "n", ["id"])
    assert got.columns == ["k", "id", "n"]
    assert {(r.k == "hot", r.n): r["count"] for r in got.groupBy("k", "n").count().where("k = 'hot' or k = '2000'").collect()} == {(True, 1000): 1000, (False, 1): 1}
    assert got.count() == 3000


def test_rows_without_totals_stay_in_a_left_join(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, k string")
    totals = spark.createDataFrame([("a", 1)], "k string, n long")
    got = {r.id: r.n for r in attach(rows, totals, ["k"], "n", ["id"], "left").collect()}
    assert got == {1: 1, 2: None, 3: None}
