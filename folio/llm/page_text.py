"""Main text of web pages by composite text density.

Each page becomes a tree of its block elements.  A block's density is its
number of characters outside links for each tag; the density sum of a block adds
up the densities of its child blocks.  The block with the largest sum is the
heart of the article.  From there the text grows towards ``body`` as long as
the blocks on the way are no less dense than ``body`` itself.  Beside the way
up to ``body`` lie other parts of the article: blocks that are as dense as the
least dense block on the way, what stands between them, and the title above.

Elements that by their tag, role, class or id are navigation, advertising,
notices, forms or reader comments are left out beforehand.  Classes and forms
can also wrap a whole article; such an element stays if the article is in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from folio.llm.batches import slices

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|\Z)""", re.DOTALL)
_LABEL = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that are never part of an article.
SKIPPED = RAW | frozenset("head nav header footer aside button select dialog menu object svg canvas audio video".split())
#: Elements that run inside a line of text; all others start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Open elements that a new element ends, when no other block lies between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that name what surrounds an article.
NOISE = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices overlay pager "
    "pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that say nothing more about what a label names.
NEUTRAL = frozenset(
    "area articles bar bottom box btn button buttons block container content group inner item items left link links list main outer page panel "
    "posts right row section site slot stories top unit user wrap wrapper".split()
)
ARTICLE = frozenset(["main", "article"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _noise(attributes: str) -> tuple[bool, bool]:
    """Whether a word of any label names what surrounds an article, and whether a whole label does."""
    some = whole = False
    for m in _LABEL.finditer(attributes):
        for label in (m[1] or m[2] or m[3] or "").split():
            words = {w.lower() for w in _LABEL_WORD.findall(label)}
            if words & NOISE:
                some, whole = True, whole or words <= NOISE | NEUTRAL
    return some, whole


class Page:
    """The block elements of a page, parents before their children."""

    def __init__(self, html: str):
        self.parent, self.tag = [0], ["body"]
        self.chars, self.link_chars, self.tags, self.links = [0], [0], [1], [0]
        #: Whether an element's tag or labels name something else than an article.
        self.noise = [False]
        #: Whether an element lies in an ``article`` and no whole label names something else.
        self.inner = [False]
        #: Block, text and number of characters outside links.
        self.texts: list[tuple[int, str, int]] = []
        self._buffer: list[str] = []
        self._plain = 0
        #: How many elements of each name are open.
        self._open: Counter[str] = Counter()
        self._read(html)
        self._end_text(0)

    def _end_text(self, block: int) -> None:
        text = " ".join(unescape("".join(self._buffer)).split()) if self._buffer else ""
        self._buffer.clear()
        if text:
            self.texts.append((block, text, self._plain))
        self._plain = 0

    def _read(self, html: str) -> None:
        # Open elements: tag, block they belong to, and whether they are left out or part of a link.
        open_: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        at, size = 0, len(html)
        while at < size:
            found = _TOKEN.search(html, at)
            text = html[at : found.start()] if found else html[at:]
            _, block, skipped, link = open_[-1]
            if text and not skipped:
                self._buffer.append(text)
                n = len(text) - text.count(" ")
                self.chars[block] += n
                self.link_chars[block] += n * link
                self._plain += n * (not link)
            if not found:
                return
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                self._close(open_, tag)
                continue
            if tag in ("html", "body"):
                self._close(open_, "head")
                continue
            if tag not in INLINE:
                self._end_implied(open_, tag)
            _, block, skipped, link = open_[-1]
            if tag in VOID:
                if not skipped:
                    self.tags[block] += 1
                    if tag == "br" or tag not in INLINE:
                        self._buffer.append(" ")
                        if tag not in INLINE:
                            self._end_text(block)
                continue
            noise, named = _noise(found[3]) if found[3] and not skipped else (False, False)
            hidden = tag not in ARTICLE and bool(found[3]) and bool(_HIDDEN.search(found[3]))
            heads = tag == "header" and self._open["article"] > 0
            out = skipped or (tag in SKIPPED and not heads) or hidden or (named and tag in INLINE)
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[\\s/>]", re.IGNORECASE).search(html, at)
                at = html.find(">", end.start()) + 1 or size if end else size
                continue
            if tag not in INLINE and not skipped:
                self._end_text(block)
                if not out:
                    self.parent.append(block)
                    self.tag.append(tag)
                    inner = tag == "article" or self.inner[block]
                    self.noise.append((named if inner else noise) or tag == "form")
                    self.inner.append(inner and not self.noise[-1])
                    for counts, first in ((self.chars, 0), (self.link_chars, 0), (self.tags, 1), (self.links, 0)):
                        counts.append(first)
                    block = len(self.parent) - 1
            elif not out:
                self.tags[block] += 1
                self.links[block] += tag == "a"
            open_.append((tag, block, out, link or tag == "a"))
            self._open[tag] += 1

    def _close(self, open_: list[tuple[str, int, bool, bool]], tag: str) -> None:
        """End the innermost open element of this name; an end tag that ends nothing does not count."""
        if not self._open[tag]:
            return
        for k in range(len(open_) - 1, 0, -1):
            if open_[k][0] == tag:
                if any(x[0] not in INLINE for x in open_[k:]) and not open_[k - 1][2]:
                    self._end_text(open_[-1][1])
                self._open.subtract(x[0] for x in open_[k:])
                del open_[k:]
                return
            if tag in INLINE and open_[k][0] not in INLINE:
                return

    def _end_implied(self, open_: list[tuple[str, int, bool, bool]], tag: str) -> None:
        ended = ENDED_BY.get(tag, set()) | {"p"}
        for k in range(len(open_) - 1, 0, -1):
            if open_[k][0] in ended:
                self._close(open_, open_[k][0])
                if tag != "tr":
                    return
            elif open_[k][0] not in INLINE:
                return

    def _left_out(self) -> list[bool]:
        """The blocks in elements that are noise and do not wrap the article.

        An article is a ``main`` or ``article`` element with at least half as much text as
        the largest one; those with a noise label only count if they have most of the page's
        text, as reader comments can be such elements.  Noise stays if it holds an article, or
        most of the text of the one around it.  On a page without any, the page takes its place.
        """
        n = len(self.parent)
        size = [c - x for c, x in zip(self.chars, self.link_chars, strict=True)]
        left = list(size)
        for k in range(n - 1, 0, -1):
            size[self.parent[k]] += size[k]
        articles = [k for k in range(n) if self.tag[k] in ARTICLE and (not self.noise[k] or 2 * size[k] > size[0])]
        largest = max((size[k] for k in articles), default=0)
        holds, around = [False] * n, [-1 if articles else 0] * n
        for k in articles:
            holds[k] = 2 * size[k] >= largest
        for k in range(1, n):
            around[k] = k if holds[k] else around[self.parent[k]]
        out = [False] * n
        for k in range(n - 1, 0, -1):
            if self.noise[k] and self.tag[k] not in ARTICLE and not holds[k]:
                out[k] = around[k] < 0 or 2 * left[k] <= size[around[k]]
            if not out[k]:
                left[self.parent[k]] += left[k]
                holds[self.parent[k]] |= holds[k]
        for k in range(1, n):
            out[k] |= out[self.parent[k]]
        return out

    def main_text(self) -> str:
        """The article's blocks in page order, one on each line."""
        if not self.texts:
            return ""
        n, out = len(self.parent), self._left_out()
        chars, link_chars, tags, links = map(list, (self.chars, self.link_chars, self.tags, self.links))
        titles = [c * (tag in HEADINGS) for c, tag in zip(chars, self.tag, strict=True)]
        for k in range(n - 1, 0, -1):
            if not out[k]:
                for counts in (chars, link_chars, tags, links, titles):
                    counts[self.parent[k]] += counts[k]
        density = [(c - x) / t for c, x, t in zip(chars, link_chars, tags, strict=True)]
        sums, leaf = [0.0] * n, [True] * n
        children: list[list[int]] = [[] for _ in range(n)]
        for k in range(1, n):
            if not out[k]:
                sums[self.parent[k]] += density[k]
                leaf[self.parent[k]] = False
                children[self.parent[k]].append(k)
        sums = [d if end else s for s, d, end in zip(sums, density, leaf, strict=True)]
        best = max((k for k in range(n) if not out[k]), key=sums.__getitem__)
        while best and self.parent[best] and density[self.parent[best]] >= density[0]:
            best = self.parent[best]
        # Lists of links are menus, but for those within an article and those written as a paragraph.
        lists = [x > 1 and 5 * y >= 4 * c for x, y, c in zip(links, link_chars, chars, strict=True)]
        menu = [x and not inner and tag != "p" for x, inner, tag in zip(lists, self.inner, self.tag, strict=True)]
        way = [best]
        while way[-1]:
            way.append(self.parent[way[-1]])
        least = min(density[k] for k in way)
        inside = [k == best for k in range(n)]
        titled = self._has_title(best, out)
        for below, block in zip(way, way[1:], strict=False):
            beside = children[block]
            parts = [i for i, k in enumerate(beside) if k == below or (density[k] >= least and not menu[k])]
            first, last = parts[0], parts[-1]
            if not titled:
                above = [i for i in range(first) if titles[beside[i]] == chars[beside[i]] > 0]
                first, titled = (above[-1], True) if above else (first, False)
            for k in beside[first : last + 1]:
                inside[k] = k != below and not menu[k] or inside[k]
        for k in range(1, n):
            inside[k] |= inside[self.parent[k]] and not menu[k] and not out[k]
        found = [i for i, (block, _, _) in enumerate(self.texts) if inside[block]]
        above = set(way[1:])
        return "\n".join(
            text
            for i, (block, text, plain) in enumerate(self.texts)
            if inside[block] or (block in above and plain and (plain >= least or found[0] < i < found[-1]))
        )

    def _has_title(self, block: int, out: list[bool]) -> bool:
        """Whether the block holds a heading of the first level."""
        inside = [k == block for k in range(len(out))]
        for k in range(block + 1, len(out)):
            inside[k] = inside[self.parent[k]] and not out[k]
        return any(x and tag == "h1" for x, tag in zip(inside, self.tag, strict=True))


def main_text(html: str | None) -> str:
    """The article of a page; empty for a null, empty or textless page."""
    return Page(html).main_text() if html else ""


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``text``, which is replaced if it exists.

    A null or empty page has an empty text; an empty table stays empty."""
    pages = pages.drop("text")
    fields = pages.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = pa.array([main_text(h) for h in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*fields, "text"])

    return pages.mapInArrow(run, StructType([*pages.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page under ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
