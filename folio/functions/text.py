"""Column expressions for identifiers, titles, dates and abstract tokens.

Everything here builds a built-in Spark ``Column`` so the work stays inside
the JVM (whole-stage code generation where Spark supports it); nothing here
is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The byte-order mark some line files carry at the start of lines.
BOM = "\ufeff"

# White space trimmed from both ends of a line: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"

# Strict calendar date text.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Inline math: a dollar sign, a run without dollar signs or line feeds, and a
# closing dollar sign.
_INLINE_MATH = r"\$[^$\n]*\$"

# A literal backslash, backslash, 'n' sequence (an escaped newline that was
# escaped twice on its way into the abstract).
_DOUBLE_ESCAPED_NEWLINE = r"\\\\n"

# A token: a run of ASCII letters and underscores.
_TOKEN = r"[A-Za-z_]+"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: str | Column) -> Column:
    """Remove every byte-order mark, wherever it sits in the text."""
    return F.replace(col_of(c), F.lit(BOM), F.lit(""))


def trim_ws(c: str | Column) -> Column:
    """Trim white space, carriage returns included, at both ends."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def clean_line(c: str | Column) -> Column:
    """A raw text line without byte-order marks and edge white space."""
    return trim_ws(strip_bom(c))


def strip_scheme(c: str | Column) -> Column:
    """Remove one leading ``http://`` or ``https://``."""
    c = col_of(c)
    return (
        F.when(c.startswith("http://"), F.substring(c, 8, 1 << 30))
        .when(c.startswith("https://"), F.substring(c, 9, 1 << 30))
        .otherwise(c)
    )


def first_item(c: str | Column) -> Column:
    """Element 0 of a list, NULL when the list is NULL or empty."""
    return F.get(col_of(c), 0)


def paper_id_from_url(urls: str | Column) -> Column:
    """The paper id: the first identifier with its web scheme removed."""
    return strip_scheme(first_item(urls))


def clean_title(c: str | Column) -> Column:
    """Delete every line feed; the surrounding text is joined with no space."""
    return F.replace(col_of(c), F.lit("\n"), F.lit(""))


def parse_date(c: str | Column) -> Column:
    """Read ``YYYY-MM-DD`` text as a date; NULL when missing or not a real date."""
    c = col_of(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def subject_from_path(c: str | Column) -> Column:
    """The subject area of a landed file: its path up to the first '/'."""
    return F.substring_index(col_of(c), "/", 1)


def split_items(rest: str | Column) -> Column:
    """Split a PIPE separated list, keeping empty items; '' gives []."""
    rest = col_of(rest)
    return F.when(rest == "", F.array().cast("array<string>")).otherwise(
        F.split(rest, r"\|", -1)
    )


def abstract_tokens(text: str | Column, stop_words: Iterable[str], min_length: int = 4) -> Column:
    """Tokenise abstract text into its ordered word bag, repeats kept.

    Steps, in order: a twice-escaped newline becomes a space; each inline
    ``$...$`` span that does not cross a line feed becomes a space (scanning
    left to right, so ``$$x$$`` keeps ``x``); runs of ASCII letters and
    underscores are the tokens (accents and digits split words); tokens are
    lower-cased; tokens shorter than ``min_length`` and stop words are
    dropped.  Trimming the text first would not change any token, so it is
    not done.
    """
    t = F.coalesce(col_of(text), F.lit(""))
    t = F.regexp_replace(t, _DOUBLE_ESCAPED_NEWLINE, " ")
    t = F.regexp_replace(t, _INLINE_MATH, " ")
    tokens = F.transform(F.regexp_extract_all(t, F.lit(_TOKEN), 0), F.lower)
    stops = sorted(set(stop_words))
    if stops:
        return F.filter(tokens, lambda w: (F.length(w) >= min_length) & ~w.isin(*stops))
    return F.filter(tokens, lambda w: F.length(w) >= min_length)


def array_literal(items: str | Column) -> Column:
    """Bulk-load array literal: '{"a","b"}', '{}' for an empty list."""
    quoted = F.transform(col_of(items), lambda x: F.concat(F.lit('"'), x, F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}"))


def strip_chars(c: str | Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")
