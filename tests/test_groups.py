"""Groups of similar papers: chains, copies and the files written."""

from __future__ import annotations

from folio.operators import graph


def test_copies_are_linked_once(spark):
    bags = spark.range(3000).selectExpr("concat('p', id) as paper_id", "array('a', 'b', if(id = 7, 'c', 'd')) as words")
    links = graph.similar_links(bags)
    assert links.count() == 2999
    assert graph.linked_groups(links).groupBy("group_id", "papers").count().collect()[0][1:] == (3000, 3000)
