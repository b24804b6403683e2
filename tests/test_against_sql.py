"""Every job with reference SQL against DuckDB over the sf0.01 tables.

Rows are compared as bags; doubles are rounded to six places.
"""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest
from folio.operators import names, search
from folio.operators import questions as q_ops
from folio.plans import  loading

TABLES = ["raw_papers", "oai_records", "meta_lines", "author_lines", "word_lines", "oai_sets", "stop_words"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize(
    "job, column, sql",
    [
        (loading.approx_distinct_authors_by_subject, "authors", q_ops.CORPUS_VIEWS_SQL + """
            SELECT s.subject, count(DISTINCT a.author) FROM (SELECT DISTINCT paper_id, subject FROM meta
            WHERE subject IS NOT NULL) s LEFT JOIN paper_authors a ON s.paper_id = a.paper_id GROUP BY s.subject"""),
        (loading.approx_distinct_words_by_subject, "words", q_ops.CORPUS_VIEWS_SQL + """
            SELECT s.subject, count(DISTINCT w.word) FROM (SELECT DISTINCT paper_id, subject FROM meta
            WHERE subject IS NOT NULL) s LEFT JOIN paper_words w ON s.paper_id = w.paper_id GROUP BY s.subject"""),
    ],
)
def test_approx_distinct_within_five_percent(spark, sf001, duck, job, column, sql):
    exact = dict(duck.sql(sql).fetchall())
    got = {r.subject: r[column] for r in job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for subject, n in exact.items():
        assert abs(got[subject] - n) <= 0.05 * n
