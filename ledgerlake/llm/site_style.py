"""Main text of web pages with the help of a style tree per site.

The pages of a host are merged into one tree: an element is named by its path
of tags and classes, and every page adds the layout of its children and its
text there; pages with the same text count once.  An element whose layout and
text are (nearly) the same all over the site has a low entropy and hence a low
importance; such branches are removed from every page.  Elements that say by
their tag, role or class that they aren't part of the article are removed
whatever the site's other pages hold.  Where a page marks its article, only
that is read, and all of it, however often the site repeats parts of it; a marked
article that is shorter than the rest of the page is a teaser among other text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import settled

# Different pages of a host with an element before its entropy counts as evidence.
MIN_PAGES = 10
# A branch is removed when it has less than this share of the importance that
# the whole page has on the site, which is 1 as the pages counted differ.
LOW_SHARE = 0.15
# Sites are handled in groups with about this many low branches each.
GROUP_BRANCHES = 1 << 18

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe xmp noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
ASIDE = frozenset(
    "head nav footer aside form menu dialog template noscript object svg button select canvas audio video".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog alertdialog form menu".split())
# Words in a class or id that name what isn't the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices notification alert popup modal overlay newsletter subscribe subscription sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer comment comments disqus reply replies share sharing social related "
    "recommended widget toolbar pagination pager login signup search".split()
)
# Names with one of these words tell how a page is laid out, such as
# "no-sidebar" or "comment-page", not what an element holds.
LAYOUT_WORDS = frozenset("no not has with without page layout".split())
HEADER_NAMES = frozenset("header masthead banner".split())
# Elements that an opening tag ends, and the elements at which the search stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_WORDS = re.compile(r"[a-z]+")


# Hashes of sequences of blocks are polynomials in _BASE.
_BASE, _MODULUS = 0x1E3779B97F4A7C15, (1 << 61) - 1


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


class Element:
    """An open element: its tag, a hash of its path, and whether it lies outside the
    article (``aside``), inside an element marked as one (``article``) or in a
    branch of little importance (``low``)."""

    __slots__ = ("tag", "path", "aside", "article", "low", "children", "first")

    def __init__(self, tag: str, path: int, aside: bool, article: bool, first: int):
        self.tag, self.path, self.aside, self.article, self.low = tag, path, aside, article, False
        self.children: list[str] = []
        self.first = first


def _opened(tag: str, attributes: str, parent: Element, first: int) -> Element:
    names, aside = "", parent.aside or tag in ASIDE
    if attributes.strip(" /\n\t\r"):
        found = {}
        for key, *values in _ATTRIBUTE.findall(attributes):
            found.setdefault(key.lower(), "".join(values))
        named = [_NAME_WORDS.findall(n) for n in f"{found.get('class', '')} {found.get('id', '')}".lower().split()]
        names = ".".join(sorted({w for name in named for w in name}))
        words = {w for name in named if LAYOUT_WORDS.isdisjoint(name) for w in name}
        if tag not in ("html", "body", "article", "main"):
            aside = aside or bool(words & ASIDE_NAMES) or (not parent.article and bool(words & HEADER_NAMES))
            aside = aside or found.get("role", "").lower() in ASIDE_ROLES
        aside = aside or "hidden" in found or found.get("aria-hidden", "").lower() == "true"
        aside = aside or "display:none" in found.get("style", "").replace(" ", "").lower()
    aside = aside or (tag == "header" and not parent.article)
    article = parent.article or tag in ("article", "main")
    return Element(tag, _hash(f"{parent.path}/{tag}.{names}"), aside, article, first)


def page_blocks(
    page: str, low: frozenset[int] = frozenset(), seen: list | None = None
) -> list[tuple[str, bool]]:
    """(text, inside a marked article) of the page's blocks in order, without
    what lies aside or in the branches ``low``; a marked article in such a
    branch stays.  ``seen`` gets hashes of the path, layout and text of every
    block element that may be low: not the page, its body, or anything in a
    marked article."""
    blocks: list[tuple[str, bool]] = []
    stack = [Element("", 0, False, False, 0)]
    # How many elements of each tag are open, to look for none in vain.
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    # Hash of all blocks up to each one; two of them give that of the part between.
    so_far = [0]

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                blocks.append((text, stack[-1].article))
                if seen is not None:
                    so_far.append((so_far[-1] * _BASE + _hash(text)) % _MODULUS)

    def close(depth: int) -> None:
        while len(stack) > depth:
            top = stack[-1]
            if top.tag not in INLINE:
                flush()
                if seen is not None and not (top.aside or top.article or top.tag in ("html", "body")):
                    before = so_far[top.first] * pow(_BASE, len(blocks) - top.first, _MODULUS)
                    text = (so_far[-1] - before) % _MODULUS
                    seen.append((top.path, _hash(" ".join(top.children)), text))
            still_open[top.tag] -= 1
            stack.pop()

    def nearest(tags: set[str], stops: set[str]) -> int:
        if not any(still_open[tag] for tag in tags):
            return 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return depth
            if stack[depth].tag in stops:
                break
        return 0

    at = 0
    while at < len(page):
        m = _TAG.search(page, at)
        if m is None:
            break
        if m.start() > at and not (stack[-1].aside or stack[-1].low):
            parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            depth = nearest({tag}, set())
            if depth:
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            skip = page.find(">", at)
            at = skip + 1 if skip >= 0 else len(page)
            continue
        if tag in INLINE:
            if tag == "br" and not stack[-1].aside:
                parts.append(" ")
            if tag in VOID:
                continue
        else:
            flush()
            ended = nearest({"p"}, {"table", "td", "th", "button", "object"})
            if ended:
                close(ended)
            if tag in ENDS:
                ended = nearest(*ENDS[tag])
                if ended:
                    close(ended)
            stack[-1].children.append(tag)
            if tag in VOID:
                continue
        top = _opened(tag, m[3] or m[6] or "", stack[-1], len(blocks))
        top.low = not top.article and (stack[-1].low or top.path in low)
        stack.append(top)
        still_open[tag] += 1
    if at < len(page) and not (stack[-1].aside or stack[-1].low):
        parts.append(page[at:])
    close(1)
    flush()
    return blocks


def main_text(page: str | None, low: frozenset[int] = frozenset()) -> str:
    """The text of the marked article, or all that is left if there is none or
    most of the text lies outside."""
    blocks = page_blocks(page or "", low)
    marked = [text for text, article in blocks if article]
    outside = sum(len(text) for text, article in blocks if not article)
    return " ".join(marked if marked and sum(map(len, marked)) >= outside else [text for text, _ in blocks])


def _appearances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page's different elements: (host, page, path, layout, text), how
    often the page has that (``n``), and 1 in one row of each path (``pages``)."""
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
    for batch in batches:
        rows: dict[tuple, None] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            seen: list[tuple[int, int, int]] = []
            text = "\n".join(t for t, _ in page_blocks(page.as_py() or "", seen=seen))
            met: set[int] = set()
            for (path, layout, own), n in Counter(seen).items():
                rows[host, _hash(text), path, layout, own, n, int(path not in met)] = None
                met.add(path)
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["host", "page", "path", "layout", "text", "n", "pages"],
        )


def low_branches(pages: DataFrame) -> DataFrame:
    """``(host, path)`` of the elements with little importance on their site,
    from all pages (columns ``host``, ``html``).

    Importance is the larger of the entropies of layout and text, each from 0
    (the same on all pages) to 1 (different on each).  Pages of a host with the
    same text are one page, so copies don't make an article look like a menu."""
    elements = (
        pages.select("host", "html")
        .mapInArrow(_appearances, "host string, page long, path long, layout long, text long, n long, pages long")
        .distinct()
    )
    sides = F.array(*(F.struct(F.lit(i).alias("side"), F.col(c).alias("value")) for i, c in enumerate(("layout", "text"))))
    values = (
        elements.select("host", "path", "n", "pages", F.inline(sides))
        .groupBy("host", "path", "side", "value")
        .agg(F.sum("n").alias("n"), F.sum("pages").alias("pages"))
    )
    total, mass = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = F.when(total > 1, 1 - mass / total / F.log(total)).otherwise(1.0)
    return (
        values.groupBy("host", "path", "side")
        .agg(F.sum("pages").alias("pages"), entropy.alias("entropy"))
        .groupBy("host", "path")
        .agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))
        .where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < LOW_SHARE))
        .select("host", "path")
    )


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by a column ``text``: white space in
    a block is one space, and blocks are joined by one space in page order.

    NULL or empty pages give an empty text.  Pages without a usable URL share
    one site.  Repeated rows and all other columns are kept; a column called
    ``text`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#]*)", 1))
    named = pages.select(host.alias("host"), F.col(html_col).alias("html"))
    low = settled(low_branches(named))
    groups = max(1, math.ceil(low.count() / GROUP_BRANCHES))
    others = [F.col(c) for c in pages.columns if c not in (html_col, "text")]
    host_col = next(name for k in count(1) if (name := "_" * k + "host") not in pages.columns)
    rows = pages.select(*others, host.alias(host_col), F.col(html_col).cast("string").alias("text"))
    context = pages.sparkSession.sparkContext
    out = None
    for group in range(groups):
        branches: dict[str, set[int]] = {}
        for row in low.where(F.pmod(F.xxhash64("host"), F.lit(groups)) == group).toLocalIterator():
            branches.setdefault(row.host, set()).add(row.path)
        held = context.broadcast({host: frozenset(paths) for host, paths in branches.items()})

        def extract(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *columns, hosts, texts = batch.columns
                found = [main_text(p.as_py(), held.value.get(h, frozenset())) for h, p in zip(hosts.to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, hosts, pa.array(found, pa.string())], names=batch.schema.names
                )

        own = rows.where(F.pmod(F.xxhash64(host_col), F.lit(groups)) == group) if groups > 1 else rows
        part = own.mapInArrow(extract, rows.schema)
        out = part if out is None else out.unionAll(part)
    return out.drop(host_col)
