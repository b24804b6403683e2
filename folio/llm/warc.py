"""WARC archives: a Spark data source that reads them, and a writer.

``format("warc")`` plans one partition for each archive file.  Filters on the
record type and on other header columns are pushed down to the reader, which
parses a record's header first and passes over the payload of a record that no
filter wants.

Archives are written by Spark's own text writer, so they can lie in any store
that Spark writes to, and a lost task leaves no half-written archive.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from folio.operators.skew import attach
from folio.session import scratch_path, stored

#: Payloads from this size on are stored once.
MIN_SHARED_BYTES = 100
BATCH_BYTES = 4 << 20
#: Columns read from headers, and the header that each comes from.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_length": "content-length",
    "payload_length": "warc-payload-length",
}
SCHEMA = ", ".join(f"{c} {'long' if 'length' in c else 'string'}" for c in HEADERS) + ", payload binary"


@dataclass
class Archive(InputPartition):
    path: str


def _filesystem(path: str) -> tuple[FileSystem, str]:
    path = re.sub(r"^file:/+", "file:///", path)
    return FileSystem.from_uri(path if re.match(r"[a-z][a-z0-9+.-]*://", path) else f"file://{path}")


def read_records(file, wanted: dict[str, set]) -> Iterator[dict]:
    """The records of an open archive whose header columns have one of the ``wanted`` values."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        record = {c: headers.get(h) for c, h in HEADERS.items()}
        for c in ("content_length", "payload_length"):
            record[c] = int(record[c]) if record[c] else None
        size = record["content_length"] or 0
        if all(record[c] in values for c, values in wanted.items()):
            record["payload"] = file.read(size)
            yield record
        else:
            _pass_over(file, size)


def _pass_over(file, size: int) -> None:
    """Skip bytes of a stream that can only be read forward."""
    while size > 0 and (got := len(file.read(min(size, 1 << 20)))):
        size -= got


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS:
                yield f
            else:
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        files, path = _filesystem(self.path)
        found = files.get_file_info(FileSelector(path, recursive=True)) if files.get_file_info(path).type.name == "Directory" else [files.get_file_info(path)]
        found = [f for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        return [Archive(f.path) for f in sorted(found, key=lambda f: (-f.size, f.path))]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        files, _ = _filesystem(self.path)
        kinds = pa.schema([(c, pa.int64() if "length" in c else pa.string()) for c in HEADERS] + [("payload", pa.binary())])
        with files.open_input_stream(partition.path, compression=None) as stored:
            rows, held = [], 0
            for record in read_records(gzip.GzipFile(fileobj=stored) if partition.path.endswith(".gz") else BufferedReader(stored), self.wanted):
                rows.append(record)
                held += len(record["payload"]) + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: the records of all archives under a path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _page_name(column: str) -> Column:
    return F.format_string("<urn:page:%d>", column)


def _page_id(column: str) -> Column:
    return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_pages(pages: DataFrame, path: str) -> None:
    """Write one record for each row ``(page_id, url, html)`` to new archives under ``path``.

    Of equal payloads of at least ``MIN_SHARED_BYTES`` bytes only that with the
    smallest page id is stored, as a response; the others become revisit records
    that refer to it and name its length and digest.  Smaller payloads, and
    those without a page id, are always stored.  A null page is an empty payload.
    Rows that repeat a response's page id and payload are responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    shared = (
        rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    )
    rows = attach(rows, stored(shared, "warc"), ["digest"], "n", ["page_id"], "left")
    again = F.col("first_id") < F.col("page_id")
    kind = F.when(again, "revisit").otherwise("response")
    body = F.when(again, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(F.col("page_id").isNotNull(), _page_name("page_id")).otherwise(F.concat(F.lit("<urn:sha256:"), "digest", F.lit(">")))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Payload-Length", F.col("size")),
        _header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", F.when(again, _page_name("first_id"))),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def page_archive(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Archive every page under ``root`` and read the archives back.

    The archives go to ``path``, or to a new folder under the shared checkpoint folder.
    """
    path = path or scratch_path(spark, "warc")
    write_pages(spark.read.parquet(f"{root}/pages.parquet"), path)
    register(spark)
    records = spark.read.format("warc").load(path)
    response = F.col("record_type") == "response"
    return records.select(
        _page_id("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )
