"""Main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks.  A classifier prices each block as
content and as boilerplate from its tags, class names, length and links; these
prices are the capacities to the two terminals of a graph.  Edges between
neighbouring blocks, the stronger the closer they lie in the DOM, make it
costly to label them differently.  The minimum cut, found by maximum flow, is
the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as such, or is a control of a form.
_SILENT = "script|style|noscript|template|iframe|title|textarea|select|button|canvas|audio|video"
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
_BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that a new one of these ends if it is still open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_BOILERPLATE_TAGS = set("nav footer aside form dialog menu".split())
_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
#: Words of class names and ids that tell what a part of a page is.
_BOILERPLATE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising adsense banner banners sponsor sponsored sponsors promo promotion "
    "cookie cookies consent gdpr notice notices notification notifications alert alerts popup modal overlay newsletter "
    "subscribe subscription signup login paywall sidebar sidebars aside widget widgets menu menus nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer copyright comment comments reply replies "
    "respond discussion disqus share sharing social related recommended recommendations trending popular search form".split()
)
#: Those of them that sections of an article are called as well.
_AMBIGUOUS_WORDS = set(
    "alert alerts consent cookies copyright discussion form navigation notice notices notification notifications popular "
    "promotion recommendations related replies reply respond search sharing social subscription trending".split()
)
_CONTENT_WORDS = set("article post entry story content body text main".split())
#: Words by which a name tells what else is on the page, as in "has-sidebar".
_BESIDES = set("has with without no".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})(?=[\s/>])[^>]*+>.*?(?:</(?P=silent)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>?|(?P<text>[^<]++|<)",
    re.S | re.I,
)
#: One attribute: its name and its whole value.
_ATTRIBUTE = re.compile(r"([^\s/>=]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++))?")


@dataclass
class _Element:
    tag: str
    parent: "_Element | None"
    depth: int
    boilerplate: bool = False
    hidden: bool = False
    article: bool = False
    heading: bool = False
    hint: float = 0.0
    clutter: float = 0.0
    link: bool = False


@dataclass
class Block:
    element: _Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _clutter(names: str, in_article: bool) -> float:
    """How much the names in a class or id speak for boilerplate, as log odds."""
    most = 0.0
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        found = {w for w in words if w in _BOILERPLATE_WORDS or w == "header" and not in_article}
        # "content-sidebar-wrap" wraps the content, while "post-comments" are comments.
        wraps = words and words[0] in _CONTENT_WORDS and words[-1] not in found
        if found and not wraps and not _BESIDES.intersection(words):
            most = max(most, 1.5 if found <= _AMBIGUOUS_WORDS else 9.0)
    return most


def _open(tag: str, attributes: str, parent: _Element | None) -> _Element:
    e = _Element(tag, parent, parent.depth + 1 if parent else 0)
    if parent:
        e.boilerplate, e.hidden, e.article, e.heading = parent.boilerplate, parent.hidden, parent.article, parent.heading
        e.hint, e.link, e.clutter = parent.hint, parent.link, parent.clutter
    begins = tag in ("article", "main")
    e.heading |= tag in _HEADINGS
    e.link |= tag == "a"
    own = ""
    if "=" in attributes or "hidden" in attributes:
        for name, value in _ATTRIBUTE.findall(attributes.lower()):
            value = value.strip("\"'")
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
                e.hidden = True
            elif name == "role":
                e.boilerplate |= value in _ROLES
                begins |= value in ("main", "article")
            elif name in ("class", "id") and tag not in ("html", "body", "article", "main"):
                e.hint += not _CONTENT_WORDS.isdisjoint(re.split(r"[^a-z]+", value))
                if name == "class" or tag not in _HEADINGS:  # a heading's id repeats its words
                    own += f" {value}"
    e.article |= begins
    e.boilerplate |= tag in _BOILERPLATE_TAGS or (tag == "header" and not e.article)
    # What the parts around an article are called says nothing about the article.
    e.clutter = 0.0 if begins else max(e.clutter, _clutter(own, e.article)) if own else e.clutter
    return e


def blocks(page: str) -> list[Block]:
    """The visible text blocks of a page, in order."""
    at = _Element("", None, 0)
    out: list[Block] = []
    block: Block | None = None
    for token in _TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            if at.hidden:
                continue
            text = html.unescape(text) if "&" in text else text
            if block is None:
                if text.isspace():
                    continue
                block = Block(at)
                out.append(block)
            block.pieces.append(text)
            block.linked += len(text) if at.link else 0
        elif token["tag"]:
            tag = token["tag"].lower()
            if tag in _BLOCKS:
                block = None
            elif block is not None and tag in ("br", "td", "th", "img"):
                block.pieces.append(" ")
            if token["end"]:
                up = at
                while up.parent and up.tag != tag:
                    up = up.parent
                if up.parent:
                    at = up.parent
                continue
            if tag in _BLOCKS or tag in _ENDS:
                ended = _ENDS.get(tag, set()) | {"p"}
                up = at
                # An open paragraph or item ends here, unless another block has begun within it.
                while up.parent and up.tag not in ended and up.tag not in _BLOCKS:
                    up = up.parent
                if up.parent and up.tag in ended:
                    at = up.parent
            if tag not in _VOID:
                at = _open(tag, token["attributes"], at)
    return out


def _price(block: Block, text: str) -> float:
    """How much likelier content than boilerplate a block is, as log odds."""
    e, words = block.element, text.count(" ") + 1
    linked = min(block.linked / max(len(text), 1), 1.0)
    odds = min(words / 10, 3.0) - 1.0 - 4.0 * linked
    odds += 4.0 * e.article + min(e.hint, 2.0) + 1.0 * e.heading
    # Long text without links is rarely clutter, whatever the parts around it are called.
    odds += min(max(words * (1.0 - linked) - 40, 0.0) / 10, 8.0)
    return odds - e.clutter - 20.0 * e.boilerplate


def _distance(a: _Element, b: _Element, most: int = 8) -> int:
    """Steps between two elements of the DOM, up to ``most``."""
    steps = 0
    while a is not b and steps < most:
        if a.depth >= b.depth and a.parent:
            a = a.parent
        elif b.parent:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that the odds lost and the edges cut weigh least; True on the side of positive odds.

    Maximum flow by Dinic's method: positive odds are capacities from the
    source, negative ones capacities to the sink.
    """
    n = len(odds)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, x in enumerate(odds):
        connect(*((source, i) if x > 0 else (i, sink)), abs(x), 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    tiny = 1e-9
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > tiny and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= tiny)
                a = to[path[first] ^ 1]
                del path[first:]
            elif tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > tiny and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    tried[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The content blocks of a page, an empty line between two; empty for NULL."""
    found = [(b, t) for b in blocks(page or "") if (t := b.text())]
    edges = []
    last: dict[int, int] = {}
    for i, (block, _) in enumerate(found):
        if i:
            edges.append((i - 1, i, 2.0 / (1 + _distance(found[i - 1][0].element, block.element))))
        parent = id(block.element.parent)
        if last.get(parent, i) < i - 1:
            edges.append((last[parent], i, 0.3))
        last[parent] = i
    content = minimum_cut([_price(b, t) for b, t in found], edges)
    return "\n\n".join(t for (_, t), keep in zip(found, content) if keep)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column("_html")]
        kept = [c for c in batch.schema.names if c != "_html"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: the id, the url, ``text`` and ``n_chars``.

    Character references are decoded, white space within a block is one blank,
    and blocks are joined by two newlines in page order.  A page that is NULL,
    empty or all boilerplate has an empty text.
    """
    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"))
    found = rows.mapInArrow(_extracted, f"_id {types[id_col]}, _url {types[url_col]}, text string")
    return found.select(
        F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars")
    )
