"""Saved response pages: records of whole pages, and damaged pages set aside."""

from __future__ import annotations

import datetime
from xml.etree import ElementTree

import pytest

from folio.plans import landing

RECORD = """<record><header{status}><identifier>oai:example.org:1</identifier><datestamp>{day}</datestamp><setSpec>cs</setSpec><setSpec>math</setSpec></header>{metadata}</record>"""
PAPER = """<metadata><oai_dc:dc xmlns:oai_dc="urn:a" xmlns:dc="urn:b"><dc:title> A &amp; B&#233; </dc:title><dc:title/><dc:title>Two
lines</dc:title><dc:creator>Ann</dc:creator><dc:creator>Bo</dc:creator><dc:description><![CDATA[x < y]]></dc:description></oai_dc:dc></metadata>"""


def _page(records: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<OAI-PMH xmlns="urn:o"><responseDate>2017-02-01T02:00:11Z</responseDate>{records}</OAI-PMH>\n'


WHOLE = _page(f"<ListRecords>{RECORD.format(status='', day='2017-01-02', metadata=PAPER)}{RECORD.format(status=' status=\"deleted\"', day='soon', metadata='')}</ListRecords>")


def _ingest(spark, tmp_path, pages):
    spark.createDataFrame(pages, "response_file string, body string").write.parquet(f"{tmp_path}/oai_responses.parquet")
    found = landing.ingest_oai_responses(spark, str(tmp_path), quarantine=f"{tmp_path}/damaged").collect()
    return found, sorted(r.response_file for r in spark.read.parquet(f"{tmp_path}/damaged").collect())


def test_records_by_hand(spark, tmp_path):
    found, damaged = _ingest(spark, tmp_path, [("cs/1.xml", WHOLE), ("cs/1.xml", WHOLE), ("cs/2.xml", _page('<error code="noRecordsMatch"/>'))])
    paper = ("cs/1.xml", None, "oai:example.org:1", datetime.date(2017, 1, 2), ["cs", "math"],
             [" A & Bé ", "Two\nlines"], ["x < y"], [], [], [], ["Ann", "Bo"])
    deleted = ("cs/1.xml", "deleted", "oai:example.org:1", None, ["cs", "math"], [], [], [], [], [], [])
    assert damaged == []
    assert sorted((tuple(r) for r in found), key=str) == sorted([paper, deleted] * 2, key=str)


@pytest.mark.parametrize(
    "body",
    [
        WHOLE[:-20], WHOLE[: len(WHOLE) // 2], WHOLE + "x", WHOLE + WHOLE, WHOLE + "<a/></OAI-PMH>", " " + WHOLE, "",
        WHOLE.replace("&amp;", "&"), WHOLE.replace("Ann", "\x01"), WHOLE.replace("</ListRecords>", "<a></ListRecords>"),
    ],
)
def test_damaged_pages_give_nothing(spark, tmp_path, body):
    found, damaged = _ingest(spark, tmp_path, [("cs/bad.xml", body), ("cs/good.xml", WHOLE + "<!-- </OAI-PMH> -->\n")])
    assert damaged == ["cs/bad.xml"]
    assert {r.response_file for r in found} == {"cs/good.xml"}


def test_stored_files_give_the_same_records(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/oai_responses.parquet").collect()
    for p in pages:
        path = tmp_path / p.response_file
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(p.body.encode())
    assert landing.ingest_oai_responses(spark, sf0001, files=str(tmp_path)).exceptAll(landing.ingest_oai_responses(spark, sf0001)).count() == 0


def test_records_equal_those_of_a_strict_parser(spark, data_dir):
    want, damaged = [], 0
    for p in spark.read.parquet(f"{data_dir}/sf0.1/oai_responses.parquet").collect():
        try:
            page = ElementTree.fromstring(p.body)
        except ElementTree.ParseError:
            damaged += 1
            continue
        for r in page.iterfind(".//{*}record"):
            texts = [[e.text for e in r.iterfind(f".//{{*}}{name}") if e.text] for name in ("setSpec", "title", "description", "date", "subject", "identifier", "creator")]
            texts[5] = texts[5][1:]  # the first identifier is the header's
            want.append((p.response_file, r.find("{*}header").get("status"), r.findtext("{*}header/{*}identifier"), r.findtext("{*}header/{*}datestamp"), *texts))
    got = landing.ingest_oai_responses(spark, f"{data_dir}/sf0.1").collect()
    assert damaged > 0
    assert sorted(((*r[:3], str(r[3]), *r[4:]) for r in got), key=str) == sorted(want, key=str)
