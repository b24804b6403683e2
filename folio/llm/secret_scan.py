"""Secret scans: known secret formats, and strings of high entropy.

Three patterns find assigned secrets, access keys and long hexadecimal
strings.  Beyond them, a window slides over every long token and its Shannon
entropy is kept up to date by counts, one character in and one out; a token
whose entropy is high for its character class is reported unless the allow
list knows it as harmless.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from folio.llm.batches import slices

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
KINDS = ["assign", "access", "hex", "entropy"]
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Character classes with the entropy in bits per character from which a window is suspicious.
CLASSES = [
    ("hexadecimal", re.compile(r"[0-9A-Fa-f]+"), 3.0),
    ("letters and digits", re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+"), 3.6),
    ("base64", re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+"), 3.8),
    ("letters of both cases", re.compile(r"(?=.*[a-z])(?=.*[A-Z])[A-Za-z+/_=-]+"), 3.7),
]
#: Words as names are made of, also joined without a space: random letters change their case more often.
_NAME = r"[A-Z]*+[a-z]*+(?:[A-Z]++[a-z]{2,}+)*+[A-Z]*+"
#: Harmless strings that look random: UUIDs, dates and versions in names, paths and names of words, and documented sample keys.
ALLOWED = [
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9_/=+-]+",
    rf"(?=[^/]*/)(?:{_NAME}[0-9]{{0,8}}+(?:[/_-]++|$))++",
    rf"(?:{_NAME}(?:[+/_=-]++|$))++",
    r"([A-Za-z]+[_-])+[0-9]{1,8}",
    r"[A-Za-z0-9+/_-]*EXAMPLE[A-Za-z0-9+/_=-]*",
]
#: x log2 x for the counts that a window can hold.
_PART = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def peak_entropy(text: str) -> float:
    """The highest Shannon entropy, in bits per character, of any window of the text."""
    counts: dict[str, int] = {}
    total = best = 0.0
    size = min(WINDOW, len(text))
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _PART[n + 1] - _PART[n]
        if i >= size:
            n = counts[text[i - size]]
            counts[text[i - size]] = n - 1
            total += _PART[n - 1] - _PART[n]
        if i >= size - 1:
            best = max(best, math.log2(size) - total / size)
    return best


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind's place in KINDS, end)`` of every secret, in text order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base = sorted(found)
    for m in _CANDIDATE.finditer(text):
        for start, end in _outside(m.start(), m.end(), base):
            token = text[start:end]
            limit = next((least for _, kind, least in CLASSES if kind.fullmatch(token)), None)
            if limit is not None and not allowed.fullmatch(token) and peak_entropy(token) >= limit:
                found.append((start, 3, end))
    return sorted(found)


def _outside(start: int, end: int, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The parts of a token that no span covers, if they are long enough to be judged."""
    inner = [(s, e) for s, _, e in spans if s < end and start < e]
    if not inner:
        return [(start, end)]
    parts, at = [], start
    for s, e in [*inner, (end, end)]:
        if s - at >= WINDOW:
            parts.append((at, s))
        at = max(at, e)
    return parts


def scan(docs: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in code points, the end exclusive.

    ``allow`` replaces the patterns of harmless strings; it never suppresses the
    three known formats.  A null or empty text has no secrets; an old column
    ``secrets`` is replaced.
    """
    allowed = re.compile("|".join(f"(?:{p})" for p in (ALLOWED if allow is None else allow)) or r"(?!)")
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    fields = docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            spans = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text or "", allowed)]
                for text in part.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, kind)], [*fields, "secrets"])

    return docs.mapInArrow(find, StructType([*docs.schema.fields, StructField("secrets", SPANS)]))


def redact(docs: DataFrame, allow: list[str] | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; texts without one stay as they are."""
    fields, schema = docs.columns, docs.schema
    allowed = re.compile("|".join(f"(?:{p})" for p in (ALLOWED if allow is None else allow)) or r"(?!)")

    def clean(text: str | None) -> str | None:
        found = find_secrets(text, allowed) if text else []
        if not found:
            return text
        out, at = [], 0
        for start, _, end in found:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part.column("text")
            new = pa.array([clean(t) for t in texts.to_pylist()], texts.type)
            yield pa.RecordBatch.from_arrays([new if f == "text" else c for f, c in zip(fields, part.columns, strict=True)], fields)

    return docs.mapInArrow(run, schema)


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each known format it has, and where all secrets lie."""
    found = scan(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        _count("assign"),
        _count("access"),
        _count("hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
