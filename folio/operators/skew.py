"""Joins of a table to totals of itself, safe for hot keys.

A table joined to an aggregate of itself on the grouping key sends all rows of
a key to one task, and adaptive execution cannot split that task, because the
aggregate needs its keys together.  ``attach`` gives the rows of hot keys a
salt and repeats these keys' totals once for each salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot with more than this share of all counted rows, so at most 1,000 keys are.
HOT_SHARE = 1000


def attach(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], count: str, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """``rows`` with the columns of ``totals``, which has one row for each key.

    ``count`` is the column of ``totals`` with the number of rows of the key;
    the columns ``by`` tell the rows of a key apart and choose the salt.  The hot
    keys are broadcast: there are fewer than ``HOT_SHARE`` of them at any size.
    Null keys match nothing.  ``totals`` is read three times, so a costly one
    should be stored first.
    """
    keys = list(keys)
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = totals.agg(F.sum(count)).scalar()
    hot = totals.where(F.col(count) * HOT_SHARE > limit).select(*keys, F.lit(True).alias("_hot"))
    rows = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*by), F.lit(salts)).cast("int")).otherwise(0)
    )
    all_salts = F.when(F.col(count) * HOT_SHARE > limit, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return rows.join(totals.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how).drop("_salt", "_hot")
