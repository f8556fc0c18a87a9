"""The article of a web page, told from what its whole site repeats.

The block elements of all pages of a host are merged by their place: the names
of the elements on the way from the body. How evenly a place's contents, and
the number of its blocks, spread over the host's pages says what it matters:
an article differs from page to page in both, a menu or a notice in neither.
Blocks of a place where both entropies are low are left out of every page.

Elements that say what they are need no such evidence: ``nav``, ``footer`` or
``class="ad"`` go on every host, however few pages it has, and an ``article``
stays apart from what it names otherwise.

Pages are reduced to a few short hashes before they are merged, and equal
pages count once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.runtime import parts_of, ship_code, stored

LEAST_PAGES = 8       # fewer pages say nothing about a site
LEAST_SHARE = 0.1     # a place that fewer of a host's pages have is no part of its frame
LEAST_IMPORTANCE = 0.3
DEPTH = 40            # places further down count as their ancestor of this depth

# Elements that hold no prose, and those that close by themselves.
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas form button select textarea dialog audio video".split())
NAMED = frozenset("nav footer aside menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var").split())
CONTENT = frozenset(("article", "main"))
# An element on the left ends at the start of one on the right.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}
# What class names, ids and roles call the parts around an article, and words that say nothing beside them.
FRAME_NAMES = frozenset((
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer header login masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion related search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar widget widgets").split())
PLAIN_NAMES = frozenset((
    "area bar body bottom block box container content fixed form global group inner inline item items left links list main "
    "outer page post primary right row secondary section site slot text thread top unit wrap wrapper").split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


def names_frame(names: str) -> bool:
    """Whether one of several class names calls an element part of the frame, as ``site-footer`` and ``adBox`` do."""
    for name in names.split():
        parts = {part.lower() for part in _PARTS(name)}
        if parts & FRAME_NAMES and parts <= FRAME_NAMES | PLAIN_NAMES:
            return True
    return False


class PageBlocks(HTMLParser):
    """A page's blocks of text in order, each with its place and whether it lies in an article.

    What lies in an element that names itself part of the frame is left out.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, bool, str]] = []
        self._text: list[str] = []
        # Open elements: name, place, whether left out, whether in an article.
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self._names: Counter[str] = Counter()

    @classmethod
    def of(cls, html: str | None) -> list[tuple[int, bool, str]]:
        page = cls()
        page.feed(html or "")
        page.close()
        page._end_block()
        return page.blocks

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            _, place, _, article = self._open[-1]
            self.blocks.append((place, article, text))

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]], article: bool) -> bool:
        if tag in HIDDEN or tag in NAMED:
            return True
        if tag == "header":
            return not article                # an article's own header holds its title
        if tag in ("html", "body", "main", "h1"):
            return False
        said = {key: value or "" for key, value in attrs}
        if "hidden" in said or said.get("aria-hidden") == "true":
            return True
        return any(names_frame(said.get(key, "")) for key in ("class", "id", "role"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self._text.append("" if tag == "wbr" else " ")
            return
        if tag in INLINE:
            if self._left_out(tag, attrs, self._open[-1][3]):
                self._push(tag, attrs)
            return
        self._end_block()
        if self._open[-1][0] == "p":
            self._close_from(len(self._open) - 1)
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0]
            if tag in CLOSED_BY.get(name, ()):
                self._close_from(i)
                break
            if name not in CLOSED_BY and name not in ("tbody", "thead", "tfoot"):
                break
        self._push(tag, attrs)

    def _push(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, place, out, article = self._open[-1]
        out = out or self._left_out(tag, attrs, article)
        if len(self._open) <= DEPTH:
            kind = next((value for key, value in attrs if key == "class"), None) or ""
            place = xxhash.xxh64_intdigest(f"{tag} {kind}", place & 0xFFFFFFFFFFFFFFFF)
        self._open.append((tag, place, out, article or tag in CONTENT))
        self._names[tag] += 1

    def _close_from(self, i: int) -> None:
        self._names.subtract(element[0] for element in self._open[i:])
        del self._open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self._names[tag]:
            self._close_from(next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's checksum and its places outside articles, with a checksum and the number of their blocks."""
    for batch in parts_of(batches):
        pages, places = [], []
        for html in batch.column(1).to_pylist():
            found: dict[int, list[str]] = {}
            whole = xxhash.xxh64()
            for place, article, text in PageBlocks.of(html):
                whole.update(text)
                if not article:
                    found.setdefault(place, []).append(text)
            pages.append(_signed(whole.intdigest()))
            places.append([{"place": _signed(place), "content": _signed(xxhash.xxh64_intdigest("\n".join(texts))), "blocks": len(texts)}
                           for place, texts in found.items()])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pages, pa.int64()), pa.array(places, PLACES)],
                                         ["host", "page", "places"])


PLACES = pa.list_(pa.struct([("place", pa.int64()), ("content", pa.int64()), ("blocks", pa.int64())]))


def host_of(url: Column) -> Column:
    """The host of an address in lower case; null if it names none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_frames(pages: DataFrame) -> DataFrame:
    """``host`` and ``frame``: the places whose blocks matter little on that host's pages (``host``, ``html``).

    The importance of a place is the higher of two entropies over the pages
    that have it, each 0 where all pages are alike and 1 where no two are: of
    its contents, and of how many blocks present them. As a frame's places are
    on a tenth of the pages, a host has few of them, whatever its size.
    """
    ship_code(pages.sparkSession)
    seen = pages.where(F.col("host").isNotNull()).select("host", "html").mapInArrow(
        _places, "host string, page long, places array<struct<place: long, content: long, blocks: long>>")
    seen, _ = stored(seen, "page-places")
    distinct = seen.groupBy("host", "page").agg(F.first("places").alias("places"))
    sizes = distinct.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    kinds = distinct.select("host", F.inline("places")).select("host", "place", F.inline(F.array(
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")),
        F.struct(F.lit("blocks").alias("kind"), F.col("blocks").alias("value")))))
    n = F.col("count")
    spread = kinds.groupBy("host", "place", "kind", "value").count().groupBy("host", "place", "kind").agg(
        F.sum(n).alias("holding"), F.sum(n * F.ln(n)).alias("_n_ln_n"))
    entropy = (F.ln("holding") - F.col("_n_ln_n") / F.col("holding")) / F.ln("holding")
    places = spread.where(F.col("holding") >= LEAST_PAGES).groupBy("host", "place", "holding").agg(F.max(entropy).alias("importance"))
    framing = (F.col("holding") >= LEAST_SHARE * F.col("pages")) & (F.col("importance") < LEAST_IMPORTANCE)
    return places.where(F.col("importance") < LEAST_IMPORTANCE).join(sizes, "host").where(framing).groupBy("host").agg(
        F.collect_list("place").alias("frame"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts_of(batches):
        texts = []
        for html, frame in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            left_out = set(frame or ())
            texts.append(" ".join(text for place, article, text in PageBlocks.of(html)
                                  if article or _signed(place) not in left_out))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    A text holds the page's blocks in order, joined by a space, with character
    references decoded and white space within a block made one space. A null
    or empty page has an empty text. Pages without a host are judged by their
    own elements only; repeated rows stay, and other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    frames, _ = stored(site_frames(rows.select(host_of(F.col("url")).alias("host"), "html")), "site-frames")
    known = rows.withColumn("host", host_of(F.col("url"))).join(frames, "host", "left")
    return known.select("page_id", "url", "html", "frame").mapInArrow(_extract, "page_id long, url string, text string")
