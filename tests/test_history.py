"""Harvest coverage and paper versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

from folio.operators import history
from folio.plans import landing
from folio.sources import responses

from conftest import rows

CHANGES = "identifier string, datestamp date, served timestamp, removed boolean, title string, authors array<string>"
WINDOWS = "area string, first date, last date"


def day(n, month=1):
    return dt.date(2016, month, n)


def test_versions_do_not_depend_on_the_order_of_arrival(spark):
    raw = spark.createDataFrame(
        [("cs/log.json", ["Old"], ["http://h/abs/1"], ["A"]), ("cs/log.json", ["Alone"], ["http://h/abs/2"], None)],
        "source_file string, title array<string>, url array<string>, authors array<string>",
    ).selectExpr("source_file", "title", "cast(null as array<string>) abstract", "cast(null as array<string>) date", "cast(null as array<string>) subject", "url", "authors")
    at = dt.datetime(2016, 6, 1)
    later = dt.datetime(2016, 6, 2)
    batches = [
        [("oai:h:1", day(5), at, False, "Five", ["A"]), ("oai:h:1", day(5), at, False, "Fine", ["Z"]), ("oai:h:1", None, later, False, "No day", [])],
        [("oai:h:1", day(9), at, True, None, []), ("oai:h:1", day(9), at, False, "Tie", [])],
        [("oai:h:1", day(3), at, True, None, []), ("oai:h:1", day(3), later, False, None, []), ("oai:h:1", day(12), at, False, "Back", ["B"])],
    ]
    expected = [
        ("h/abs/1", 1, None, day(3), "Old", ["A"]), ("h/abs/1", 2, day(3), day(5), None, []), ("h/abs/1", 3, day(5), day(9), "Five", ["A"]),
        ("h/abs/1", 4, day(12), None, "Back", ["B"]), ("h/abs/2", 1, None, None, "Alone", []),
    ]
    for order in itertools.islice(itertools.permutations(batches), 0, 6, 2):
        stored = history.landed_changes(raw)
        for batch in (*order, order[0]):
            stored = history.add_changes(stored, spark.createDataFrame(batch, CHANGES))
        assert rows(history.paper_versions(stored)) == sorted(expected, key=repr)


def test_second_run_adds_nothing(spark, sf001, tmp_path):
    first = rows(landing.paper_history(spark, sf001, str(tmp_path / "h")))
    assert first and rows(landing.paper_history(spark, sf001, str(tmp_path / "h"))) == first
    spans = {}
    for paper, version, start, end, *_ in first:
        spans.setdefault(paper, {})[version] = (start, end)
    for of in spans.values():
        assert sorted(of) == list(range(1, len(of) + 1))
        assert all(of[v][1] <= of[v + 1][0] for v in of if v + 1 in of)


def _page(month, records=0, token=None, error=None, end="</OAI-PMH>"):
    record = "<record><header><identifier>oai:h:1</identifier></header></record>"
    body = f'<error code="{error}">none</error>' if error else f"<ListRecords>{record * records}{token or ''}</ListRecords>"
    request = f'<request verb="ListRecords" set="cs" from="2016-{month:02}-01" until="2016-{month:02}-28">http://h</request>'
    return f"<OAI-PMH><responseDate>2016-12-01T00:00:00Z</responseDate>{request}{body}{end}"


def _token(cursor, size, text=""):
    return f'<resumptionToken cursor="{cursor}" completeListSize="{size}">{text}</resumptionToken>'


def test_complete_requests(spark):
    pages = [
        _page(1, 2), _page(2, error="noRecordsMatch"), _page(3, error="badArgument"), _page(4, 2, end=""), _page(5),
        _page(6, 2, _token(0, 5, "next")), _page(6, 2, _token(2, 5, "next")), _page(6, 1, _token(4, 5)), _page(6, 2, _token(2, 5, "next")),
        _page(7, 2, _token(0, 5, "next")), _page(7, 1, _token(4, 5)), _page(8, 2, _token(0, 3, "next")), _page(9, 1, "<resumptionToken/>"),
    ]
    table = spark.createDataFrame([(f"cs/{i}.xml", p) for i, p in enumerate(pages)], "response_file string, body string")
    got = rows(responses.complete_requests(responses.parse_pages(table)), "first")
    assert got == [(day(1, month),) for month in (1, 2, 6)]


def test_gaps_between_windows(spark):
    windows = [
        ("cs", day(3), day(5)), ("cs", day(4), day(4)), ("cs", day(6), day(8)), ("cs", day(11), day(12)), ("cs", day(11), day(12)), ("math", day(1), day(20)),
        ("cs", day(30), day(9)), ("cs", None, day(20)), ("other", day(1, 2), day(3, 2)),
    ]
    windows, areas = spark.createDataFrame(windows, WINDOWS), spark.createDataFrame([("cs",), ("math",), ("stat",)], "area string")
    got = rows(history.harvest_gaps(windows, areas))
    assert got == sorted([("cs", day(1), day(2)), ("cs", day(9), day(10)), ("cs", day(13), day(20)), ("stat", day(1), day(20))], key=repr)
    got = rows(history.harvest_gaps(windows, areas, day(5), day(10)))
    assert got == [("cs", day(9), day(10)), ("stat", day(5), day(10))]
    assert history.harvest_gaps(windows.limit(0), areas).count() == 0


def test_windows_of_all_sources_count(spark, sf001):
    got = rows(landing.plan_reharvest(spark, sf001))
    assert got and all(start <= end for _, start, end in got)
    names = spark.createDataFrame([("q-bio/log_q-bio_2016-01-01_2016-12-31.json",), ("cs/other",)], "source_file string")
    assert ("q-bio", day(1), day(31, 12)) in rows(history.landed_windows(names))
