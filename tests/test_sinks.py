"""Round trips and reruns of the sources, sinks, catalog and merge jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from folio.operators import corpus, loading
from folio.plans import landing
from folio.plans import loading as loading_jobs
from folio.sources import catalog, harvest, tables, versioned

from conftest import rows


def test_sanitize_example(spark):
    # Dirty author items made up for the test.
    df = spark.createDataFrame([("p1", ["", "Team: A", "", 'M\\"uller'])], "paper_id string, authors array<string>")
    assert loading.sanitize_list(df, "authors").first().authors == ["Team A", "Muller"]
    lit = loading.list_literals(loading.sanitize_list(df, "authors"), "authors", "x").first().x
    assert lit == '{"Team A","Muller"}'
    empty = spark.createDataFrame([("p2", [])], "paper_id string, authors array<string>")
    assert loading.list_literals(empty, "authors", "x").first().x == "{}"


def test_harvest_json_rerun_replaces_one_window(spark, sf001, tmp_path):
    root = str(tmp_path / "landed")
    records = tables.table(spark, sf001, "oai_records")
    rows_all = harvest.harvest_rows(records)
    harvest.write_paper_json(rows_all, root, harvest.AREAS, harvest.default_windows(records))
    first = rows(harvest.read_paper_json(spark, root))
    assert first == rows(rows_all)
    day = (datetime.date(2016, 1, 1), datetime.date(2016, 1, 31))
    window = harvest.windows_frame(spark, [day])
    one = harvest.harvest_rows(records, ["math"], window)
    assert one.count() > 0 and (tmp_path / "landed/math/log_math_2016-01-01_2016-01-31.json").is_dir()
    harvest.write_paper_json(one, root, ["math"], window)
    assert rows(harvest.read_paper_json(spark, root)) == first
    harvest.write_paper_json(one.where(F.lit(False)), root, ["math"], window)
    emptied = (F.col("category") == "math") & (F.col("window_from") == day[0]) & (F.col("window_until") == day[1])
    assert rows(harvest.read_paper_json(spark, root)) == rows(rows_all.where(~emptied))


def test_harvest_job_writes_the_windows_asked_for(spark, sf001, tmp_path):
    day = datetime.date
    windows = [(day(2016, 1, 1), day(2016, 1, 31)), (day(2016, 3, 20), day(2016, 3, 10))]
    got = landing.harvest_to_json(spark, sf001, str(tmp_path / "landed"), ["math", "cs"], windows)
    found = {(r.category, r.window_from) for r in got.select("category", "window_from").distinct().collect()}
    assert found == {("math", day(2016, 1, 1)), ("cs", day(2016, 1, 1))}


def test_landed_json_reader(spark, tmp_path):
    # A landed file made up for the test.
    folder = tmp_path / "land" / "math"
    folder.mkdir(parents=True)
    (folder / "log_math_2009-01-01_2009-12-31.json").write_text(
        '{"title": ["Graph\\n  spectra"], "abstract": ["x"], "date": ["2009-04-01"], "subject": ["C"], '
        '"url": ["http://example.org/abs/p1"], "authors": ["Ada", "Bo"]}\n'
    )
    df = harvest.read_landed_json(spark, str(tmp_path / "land"))
    meta = corpus.extract_meta(df).first()
    assert (meta.paper_id, meta.subject, meta.title) == ("example.org/abs/p1", "math", "Graph  spectra")


def test_merge_rerun_is_stable(spark, sf001, tmp_path):
    path = str(tmp_path / "papers")
    first = rows(landing.merge_harvest_increment(spark, sf001, path))
    landing.apply_harvest_increment(spark, path, tables.table(spark, sf001, "oai_records"))
    assert versioned.latest_version(spark, path) == 3
    assert rows(landing.merged_papers(spark, path)) == first


def test_late_batches_change_no_newer_paper(spark, sf001):
    records = tables.table(spark, sf001, "oai_records")
    landed = corpus.landed_papers_table(tables.table(spark, sf001, "raw_papers"))
    at_once = rows(corpus.live_papers(corpus.merge_increment(landed, records)))
    late = F.col("header.datestamp") < "2016-01-01"
    for first, second in ((late, ~late), (~late, late)):
        papers = corpus.merge_increment(landed, records.where(first))
        assert rows(corpus.live_papers(corpus.merge_increment(papers, records.where(second | late.isNull())))) == at_once


def test_catalog_tables_and_partition_overwrite(spark, sf001, tmp_path):
    a = rows(loading_jobs.create_corpus_tables(spark, sf001))
    b = rows(loading_jobs.create_corpus_tables(spark, sf001))
    assert a == b == rows(tables.meta(spark, sf001))
    assert rows(catalog.read_table(spark, "words")) == rows(tables.words(spark, sf001))
    got = loading_jobs.overwrite_subject_partition(spark, sf001, "cs", str(tmp_path / "part"))
    landed = corpus.extract_meta(tables.table(spark, sf001, "raw_papers"))
    expected = landed.where(~F.coalesce(F.col("subject") == "cs", F.lit(False))).unionByName(
        tables.meta(spark, sf001).where(F.col("subject") == "cs")
    )
    assert rows(got) == rows(expected)
    catalog.overwrite_subject_partition(spark, "paper_meta_by_subject", "cs", tables.meta(spark, sf001))
    table = catalog.read_table(spark, "paper_meta_by_subject")
    assert rows(table.select("paper_id", "subject", "dt", "title")) == rows(expected)


def test_oai_xml_reader(spark, tmp_path):
    # A ListRecords response made up for the test.
    xml = """<?xml version="1.0" encoding="UTF-8"?>
<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/">
<ListRecords>
<record>
  <header><identifier>oai:example.org:1601.0001</identifier><datestamp>2016-01-13</datestamp>
  <setSpec>math</setSpec><setSpec>physics:hep-th</setSpec></header>
  <metadata><oai_dc:dc xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/"
     xmlns:dc="http://purl.org/dc/elements/1.1/">
    <dc:title>Graph spectra</dc:title><dc:creator>Ada</dc:creator><dc:creator>Bo</dc:creator>
    <dc:description>Graph spectra $x$ here.</dc:description><dc:date>2016-01-10</dc:date>
    <dc:identifier>http://example.org/abs/1601.0001</dc:identifier>
  </oai_dc:dc></metadata>
</record>
<record>
  <header status="deleted"><identifier>oai:example.org:1512.0002</identifier>
  <datestamp>2016-01-14</datestamp><setSpec>cs</setSpec></header>
</record>
</ListRecords>
</OAI-PMH>
"""
    path = tmp_path / "page1.xml"
    path.write_text(xml)
    df = harvest.read_oai_records(spark, str(path))
    got = df.orderBy("header.identifier").collect()
    assert [r.header.identifier for r in got] == ["oai:example.org:1512.0002", "oai:example.org:1601.0001"]
    deleted, paper = got
    assert deleted.header._status == "deleted" and deleted.metadata is None
    dc = paper.metadata["oai_dc:dc"]
    assert dc["dc:creator"] == ["Ada", "Bo"]
    assert paper.header.setSpec == ["math", "physics:hep-th"]
