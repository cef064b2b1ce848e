"""Main text of web pages, with a style tree of each site.

Pages of one host share their templates.  The merged tree of a host tells for
every branch how much its layout and its text vary between pages: a branch
that shows the same on all pages carries little information, and what pages repeat
there is removed.  Elements that announce themselves as navigation, adverts,
comments and the like are removed on every page, unless they hold the page
itself, and an ``article`` or ``main`` element, where there is one, bounds the
main text.
"""

from __future__ import annotations

import heapq
import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.texts import map_batches
from starmill.llm.url_filter import host_of
from starmill.session import materialize

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)

# Elements whose content is text that is not parsed.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that neither end a block nor form a branch.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta link nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
DROPPED = set("nav header footer aside form head dialog menu button select template svg canvas object audio video".split()) | RAW
HINTS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments reply "
    "replies disqus share sharing social related recommended newsletter subscribe subscription signup login search widget toolbar "
    "pagination pager skip complementary contentinfo".split()
)
# Words that say nothing of what an element holds, as in "comment-list".
PARTS = set(
    "area article bar block body bottom box button buttons card container content entry floating form group holder icon icons inline inner "
    "item items label left link links list main media message outer page panel post posts primary reader right secondary section site slot "
    "sticky text thread title to top unit user users wrap wrapper".split()
)
MAIN = {"article", "main"}
# Words like "has-sidebar" on these describe the layout of the page.
FRAMES = MAIN | {"html", "body"}
# So they do on an element with this many times the text outside all such elements.
LAYOUT_TIMES = 10
# An open element of the first kind ends where one of the second begins.
ENDS = {"p": None, "li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

LEAST_PAGES = 5
LOW_IMPORTANCE = 0.3
# A text of the site is on this share of the pages with its branch, which also bounds the number of such texts.
LEAST_SHARE = 0.01
CHILDREN, TEXTS, BLOCK = range(3)
# Hosts with more than one in HOT of all pages, of which there are fewer than
# HOT, are dealt over SALTS tasks each.
HOT, SALTS = 1000, 256


class Block(NamedTuple):
    """Text of one block: the branch it hangs on, whether in the main element, its text, whether that can be the site's."""

    branch: int
    main: bool
    text: str
    removable: bool


class Page(NamedTuple):
    blocks: list[Block]
    children: dict[int, list[str]]


class Open(NamedTuple):
    """An open element: its branch, whether in the main element, dropped, its hinted element or -1, whether a text can be removed."""

    tag: str
    branch: int
    main: bool
    dropped: bool
    hinted: int
    removable: bool


@dataclass(slots=True)
class Hinted:
    """An element with a word of ``HINTS``: the one around it, or -1, its text outside inner ones, whether ``main`` is in it."""

    outer: int
    size: int = 0
    has_main: bool = False


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)).lower() if "=" in attributes else ""


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _mark(branch: int, text: str) -> int:
    return _hash(f"{branch}\n{text}")


# A branch is a hash of the one above it and its own name, so that deep pages take no more memory than flat ones.
TOP = 0
PAGE = _mark(TOP, "html")
BODY = _mark(PAGE, "body")


@lru_cache(65536)
def _inner(branch: int, name: str) -> int:
    """The branch of a named element on another branch."""
    return _mark(branch, name)


@lru_cache(65536)
def is_hinted(names: str, main: bool) -> bool:
    """Whether classes, id or role announce something other than the main text.

    Inside the main element a name must consist of such words: "related-posts"
    does, while "related-work" can head a section of the article.
    """
    for name in names.split() if main else (names,):
        words = set(re.findall(r"[a-z0-9]+", name))
        if words & HINTS and (not main or all(word in HINTS or word in PARTS or word.isdigit() for word in words)):
            return True
    return False


def layout_elements(hinted: list[Hinted], plain: int) -> set[int]:
    """Numbers of the hinted elements that hold the page itself, if ``plain`` characters are outside all of them."""
    size, has_main = [element.size for element in hinted], [element.has_main for element in hinted]
    inner: dict[int, list[int]] = {}
    for number in range(len(hinted) - 1, -1, -1):
        outer = hinted[number].outer
        inner.setdefault(outer, []).append(number)
        if outer >= 0:
            size[outer] += size[number]
            has_main[outer] |= has_main[number]
    found: set[int] = set()
    largest = [(not has_main[number], -size[number], number) for number in inner.get(-1, ())]
    heapq.heapify(largest)
    while largest and (not largest[0][0] or -largest[0][1] > LAYOUT_TIMES * plain):
        number = heapq.heappop(largest)[2]
        found.add(number)
        plain += hinted[number].size
        for other in inner.get(number, ()):
            heapq.heappush(largest, (not has_main[other], -size[other], other))
    return found


def parse(source: str) -> Page:
    """Blocks of text outside dropped elements, and the children of each branch.

    A branch is the path of block elements with their classes.  Markup that
    is cut off or never closed ends with the page.
    """
    page, hinted = _parse(source, set())
    layout = layout_elements(hinted, sum(len(block.text) for block in page.blocks)) if hinted else None
    return _parse(source, layout)[0] if layout else page


def _parse(source: str, layout: set[int]) -> tuple[Page, list[Hinted]]:
    """The page and its hinted elements, of which those in ``layout`` are not dropped."""
    blocks: list[Block] = []
    children: dict[int, list[str]] = {TOP: []}
    stack = [Open("", TOP, False, False, -1, False)]
    open_tags: Counter[str] = Counter()
    hinted: list[Hinted] = []
    text: list[str] = []
    place, size = 0, len(source)

    def flush() -> None:
        if text:
            inside = stack[-1]
            if words := " ".join(html.unescape("".join(text)).split()):
                blocks.append(Block(inside.branch, inside.main, words, inside.removable))
            text.clear()

    while place < size:
        found = TAG.search(source, place)
        if not stack[-1].dropped:
            part = source[place : found.start() if found else size]
            if (number := stack[-1].hinted) < 0 or number in layout:
                text.append(part)
            else:
                hinted[number].size += len(part.strip())
        if not found:
            break
        place = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in INLINE and not (attributes and is_hinted(_names(attributes), stack[-1].main)):
            if tag == "br":
                text.append(" ")
            if not (closing and open_tags[tag]):
                continue
        flush()
        if closing:
            while open_tags[tag]:
                ended = stack.pop().tag
                open_tags[ended] -= 1
                if ended == tag:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(source, place)
            place = end.end() if end else size
            continue
        while stack[-1].tag in ENDS and (ENDS[stack[-1].tag] is None or tag in ENDS[stack[-1].tag]):
            open_tags[stack.pop().tag] -= 1
        if tag in VOID:
            continue
        names = _names(attributes)
        _, branch, main, dropped, number, _ = stack[-1]
        own = f"{tag}.{re.sub(r'[0-9]+', '0', names)}" if names else tag
        if not dropped and (number < 0 or number in layout):
            children.setdefault(branch, []).append(own)
        dropped = dropped or tag in DROPPED
        if not dropped and names and tag not in FRAMES and is_hinted(names, main):
            hinted.append(Hinted(number))
            number = len(hinted) - 1
        elif not dropped and tag == "main" and number >= 0:
            hinted[number].has_main = True
        branch, main = _inner(branch, own), main or tag in MAIN
        # Inside an article, only elements with a class of their own can hold text of the site.
        removable = "." in own if main else branch not in (PAGE, BODY)
        stack.append(Open(tag, branch, main, dropped, number, removable))
        open_tags[tag] += 1
    flush()
    return Page(blocks, children), hinted


def main_blocks(page: Page) -> list[Block]:
    """Blocks of the main element, or else of the whole page."""
    return [block for block in page.blocks if block.main] or page.blocks


def shown_on_pages(pages: DataFrame) -> DataFrame:
    """``host, branch, kind, shown, pages``: on how many different pages of a host a branch shows the same.

    Kinds are the ``CHILDREN`` of the branch, all its ``TEXTS`` on a page, and
    one ``BLOCK`` of several.  Pages with equal main blocks count as one, so that
    copies of a page don't look like the template of the site.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = set()
        for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = parse(source)
            content = _hash("\n".join(block.text for block in main_blocks(page)))
            texts: dict[int, list[str]] = {}
            for block in page.blocks:
                if block.removable:
                    texts.setdefault(block.branch, []).append(block.text)
            for branch, parts in texts.items():
                seen.add((host, content, branch, TEXTS, _mark(branch, "\n".join(parts))))
                seen.add((host, content, branch, CHILDREN, _hash("\n".join(page.children.get(branch, ())))))
                if len(parts) > 1:
                    seen.update((host, content, branch, BLOCK, _mark(branch, part)) for part in parts)
        columns = list(zip(*seen)) if seen else ((),) * 5
        types = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["host", "content", "branch", "kind", "shown"])

    shown = map_batches(pages.select("host", "html"), convert, "host string, content long, branch long, kind int, shown long")
    return shown.distinct().groupBy("host", "branch", "kind", "shown").agg(F.count("*").alias("pages"))


def style_tree(shown: DataFrame) -> DataFrame:
    """``host, branch, n_pages, importance`` for every branch with text of the merged pages of a host.

    The importance of a branch is the larger of two entropies over its
    pages, each from 0 (the same on all) to 1 (different on each): that of its
    texts and that of its children.
    """
    total = shown.where(F.col("kind") != BLOCK).groupBy("host", "branch", "kind").agg(
        F.sum("pages").alias("n_pages"), F.sum(F.col("pages") * F.log("pages")).alias("common")
    )
    entropy = F.when(F.col("n_pages") > 1, 1 - F.col("common") / (F.col("n_pages") * F.log("n_pages"))).otherwise(1.0)
    return total.groupBy("host", "branch").agg(F.max("n_pages").alias("n_pages"), F.max(entropy).alias("importance"))


def site_texts(pages: DataFrame) -> DataFrame:
    """``host, removed``: marks of the texts that the different pages of a host repeat on a branch of low importance."""
    shown = materialize(shown_on_pages(pages))
    low = style_tree(shown).where((F.col("n_pages") >= LEAST_PAGES) & (F.col("importance") < LOW_IMPORTANCE))
    repeated = shown.where((F.col("kind") != CHILDREN) & (F.col("pages") > 1)).join(low, ["host", "branch"])
    return repeated.where(F.col("pages") >= LEAST_SHARE * F.col("n_pages")).groupBy("host").agg(F.collect_set("shown").alias("removed"))


def main_text(source: str, removed: set[int]) -> str:
    """Blocks of the main element, or else of the whole page, without texts whose marks are in ``removed``."""
    blocks = main_blocks(parse(source))
    return "\n".join(block.text for block in blocks if not removed or _mark(block.branch, block.text) not in removed)


def with_host_values(pages: DataFrame, values: DataFrame) -> DataFrame:
    """``pages`` joined with the row of ``values`` for their ``host``, if any, without one task for all pages of a host."""
    counts = pages.groupBy("host").count()
    hot = [row["host"] for row in counts.where(F.col("count") > pages.count() / HOT).collect()]
    is_hot = F.col("host").isin(hot)
    pages = pages.withColumn("salt", F.when(is_hot, F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS))).otherwise(0).cast("int"))
    values = values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))))
    return pages.join(values, ["host", "salt"], "left").drop("salt")


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id, url, text`` for every page; a null or empty page has an empty text.

    References are decoded, white space inside a block becomes one space and
    blocks are joined by a line break.  On a branch that at least five different
    pages of a host have and that is of low importance, texts that these pages
    repeat are removed; a text that only one of them has stays.
    """
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        host_of(F.col(url_column)).alias("host"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    )
    low = site_texts(pages)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(source, set(low or ())) for source, low in zip(batch["html"].to_pylist(), batch["removed"].to_pylist())]
        return pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_batches(with_host_values(pages, low), convert, "page_id long, url string, text string")
