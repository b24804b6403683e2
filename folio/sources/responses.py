"""Saved responses of a harvest: whole XML pages of records.

A page counts only if all of it is well-formed.  ``from_xml`` reports whatever
is wrong up to the end of the page's root element; what follows that element
is checked here.  A page cut off in transfer therefore gives nothing, not even
the records that arrived whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import text
from folio.operators.corpus import RAW_FIELDS
from folio.sources.harvest import DC_FIELD, RECORD

_DAMAGED = "_damaged"
_PAGE = T.StructType([
    T.StructField("responseDate", T.StringType()),
    T.StructField("request", T.StructType([T.StructField(f, T.StringType()) for f in ("_set", "_from", "_until", "_VALUE")])),
    T.StructField("error", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in ("_code", "_VALUE")]))),
    T.StructField("ListRecords", T.StructType([
        T.StructField("record", T.ArrayType(RECORD)),
        T.StructField("resumptionToken", T.StructType([T.StructField(f, T.StringType()) for f in ("_cursor", "_completeListSize", "_VALUE")])),
    ])),
    T.StructField(_DAMAGED, T.StringType()),
])
_OPTIONS = {"ignoreSurroundingSpaces": "false", "attributePrefix": "_", "columnNameOfCorruptRecord": _DAMAGED}

#: Comments, literal sections and processing instructions.
_ASIDE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
#: A page up to the first end of its root element, with nothing but white space behind.
_ENDS = r"(?s)^(?:(?!</OAI-PMH).)*+</OAI-PMH\s*>\s*$"


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """``(response_file, body)`` of pages stored as ``<path>/<area>/<page>.xml``."""
    pages = spark.read.text(f"{path.rstrip('/')}/*/*.xml", wholetext=True)
    return pages.select(F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("response_file"), F.col("value").alias("body"))


def _texts(items: Column) -> Column:
    """The texts of a repeated element, without empty ones; none if it is missing."""
    return F.coalesce(F.filter(items, lambda t: t != ""), F.array().cast("array<string>"))


def parse_pages(responses: DataFrame) -> DataFrame:
    """``(response_file, damaged, records, served, request, errors, token)`` for each page of ``(response_file, body)``.

    ``errors`` are codes and ``token`` is the page's place in a list of several
    pages: ``(cursor, size)``, null if the page has no token.
    """
    page = responses.select("response_file", "body", F.from_xml("body", _PAGE, _OPTIONS).alias("page"))
    markup = F.regexp_replace("body", _ASIDE, "")
    ends = markup.rlike(_ENDS)
    damaged = F.coalesce(F.col(f"page.{_DAMAGED}").isNotNull() | ~ends, F.lit(True))
    place = F.struct(*[F.col(f"page.ListRecords.resumptionToken.{a}").try_cast("long").alias(n) for a, n in (("_cursor", "cursor"), ("_completeListSize", "size"))])
    return page.select(
        "response_file",
        damaged.alias("damaged"),
        F.col("page.ListRecords.record").alias("records"),
        F.col("page.responseDate").try_cast("timestamp").alias("served"),
        F.col("page.request").alias("request"),
        F.col("page.error._code").alias("errors"),
        F.when(markup.contains("<resumptionToken"), place).alias("token"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row for each record element of the undamaged pages, with its header and Dublin Core fields."""
    record = pages.where("not damaged").select("response_file", F.explode("records").alias("r"))
    header, dc = F.col("r.header"), F.col("r.metadata.`oai_dc:dc`")
    return record.select(
        "response_file",
        header["_status"].alias("status"),
        header["identifier"].alias("identifier"),
        text.parse_date(header["datestamp"]).alias("datestamp"),
        _texts(header["setSpec"]).alias("sets"),
        *[_texts(dc[DC_FIELD[f]]).alias(f) for f in RAW_FIELDS],
    )


def page_versions(pages: DataFrame) -> DataFrame:
    """``(identifier, datestamp, served, removed, title, authors)`` of each record of the undamaged pages."""
    record = pages.where("not damaged").select("served", F.explode("records").alias("r"))
    header, dc = F.col("r.header"), F.col("r.metadata.`oai_dc:dc`")
    return record.select(
        header["identifier"].alias("identifier"),
        text.parse_date(header["datestamp"]).alias("datestamp"),
        "served",
        (F.coalesce(header["_status"] == "deleted", F.lit(False)) | F.col("r.metadata").isNull()).alias("removed"),
        text.first_item(_texts(dc[DC_FIELD["title"]])).alias("title"),
        _texts(dc[DC_FIELD["authors"]]).alias("authors"),
    )


def complete_requests(pages: DataFrame) -> DataFrame:
    """``(area, first, last)`` of each request whose whole list of records arrived undamaged.

    A list of several pages is whole if no record number from 0 to its size is
    missing, counting each page's records from its token's cursor.
    """
    n = F.coalesce(F.size("records"), F.lit(0))
    single = F.coalesce(F.array_contains("errors", "noRecordsMatch"), F.lit(False)) | ((n > 0) & F.col("token").isNull())
    request = ["area", "first", "last"]
    found = pages.where("not damaged").select(
        F.col("request._set").alias("area"),
        text.parse_date(F.col("request._from")).alias("first"),
        text.parse_date(F.col("request._until")).alias("last"),
        single.alias("single"),
        F.col("token.size").alias("size"),
        F.col("token.cursor").alias("start"),
        (F.col("token.cursor") + n).alias("end"),
    ).distinct()
    earlier = Window.partitionBy(*request).orderBy(F.asc_nulls_first("start"), "end").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("start") > F.coalesce(F.max("end").over(earlier), F.lit(0))
    lists = found.withColumn("gap", F.coalesce(gap, F.lit(False))).groupBy(*request).agg(
        F.max("single").alias("single"), (~F.max("gap") & (F.max("end") >= F.max("size"))).alias("whole")
    )
    return lists.where("single or whole").select(*request)
