"""Main text of web pages, found where the pages of each host agree that it is.

Each page names the innermost container that holds its whole article. A container is known by its
path of tags and classes, with numbers taken out, so the pages of one template name the same path.
Spark counts these votes per host; every page is then read again along its host's winning paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from posixpath import commonpath

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.storage import run_dir

#: Elements whose content is never article text.
SKIPPED_TAGS = frozenset(
    "head nav header footer aside form button select option textarea input dialog menu iframe "
    "object svg canvas audio video map noscript template".split()
)
#: Words in classes, ids and roles of elements that hold no article text.
SKIPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment "
    "comments comentarios consent contentinfo cookie cookies copyright disqus footer header menu "
    "modal nav navbar navigation newsletter notice notices notification paywall popup promo "
    "promotion related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription teaser toolbar widget".split()
)
#: Elements that say that they hold the article.
MARKED = ("main", "article")
CONTAINERS = frozenset("html body main article section div td center".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
    "output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Elements of running text: their ids are anchors, and parts of their classes say little.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre".split())
HEADINGS = frozenset("h1 h2 h3".split())
#: Elements nested deeper than this count as part of those around them, as in browsers.
MAX_DEPTH = 512
#: Start tags that end an open element of the same group, as browsers read them.
ENDED_BY_NEXT = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td"}

#: A comment, a script or style, a tag or a declaration. What isn't closed goes on to the page's end,
#: and a quote only opens a value right after an equals sign, as browsers read it.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b.*?(?:</\1[^>]*+(?:>|\Z)|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_IN_ARTICLE = re.compile(r"/article(?![^./])")


class _Element:
    """An open element; `doubts` are the shares of the prose that it and those around it need.

    Elements whose names speak against them are only read if they hold more than that. `skipped` is
    `but_headings` in the header of an article, which may hold its title.
    """

    __slots__ = ("tag", "path", "skipped", "link", "doubts")

    def __init__(self, tag: str, path: str, skipped: str, link: bool, doubts: tuple[list[float], ...]):
        self.tag, self.path, self.skipped, self.link, self.doubts = tag, path, skipped, link, doubts


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    path, skipped = parent.path, parent.skipped
    if skipped == "but_headings" and tag in HEADINGS:
        skipped = ""
    elif tag == "header" and not skipped and _IN_ARTICLE.search(path):
        skipped = "but_headings"
    elif tag in SKIPPED_TAGS:
        skipped = "all"
    label, needed = tag, 0.0
    if attributes:
        for name, *values in _NAMES.findall(attributes):
            value = "".join(values).lower()
            # A part of a name may say it (class="post-comments") or speak of the layout around the
            # article (class="has-sidebar"); a whole name is surer.
            if tag in ("html", "body") or tag in TEXT_TAGS and name.lower() == "id":
                pass
            elif not SKIPPED_NAMES.isdisjoint(value.split()):
                needed = max(needed, 0.5 if tag in MARKED else 0.9)
            elif tag not in MARKED and tag not in TEXT_TAGS and not SKIPPED_NAMES.isdisjoint(_WORDS.findall(value)):
                needed = max(needed, 0.5)
            if name.lower() == "class":
                label += "".join(f".{c}" for c in sorted(re.sub(r"\d+", "#", value).replace("/", "|").split()))
    if tag in CONTAINERS:
        path = f"{path}/{label}"
    doubts = (*parent.doubts, [needed, 0]) if needed else parent.doubts
    return _Element(tag, path, skipped, parent.link or tag == "a", doubts)


def read_blocks(html: str) -> list[tuple[str, str, int]]:
    """The page's blocks of text outside skipped elements, in page order.

    Each is its container's path, its text with white space made single, and how many of its
    characters are outside links.
    """
    blocks: list[tuple[str, str, int, tuple[list[float], ...]]] = []
    stack = [_Element("", "/page", "", False, ())]
    parts: list[str] = []
    prose = at = 0
    opened: Counter[str] = Counter()  # elements in the stack by tag

    def close_from(depth: int) -> None:
        opened.subtract(element.tag for element in stack[depth:])
        del stack[depth:]

    def end_block() -> None:
        nonlocal prose
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((stack[-1].path, text, prose, stack[-1].doubts))
                for doubt in stack[-1].doubts:
                    doubt[1] += prose
            parts.clear()
        prose = 0

    def add(raw: str) -> None:
        nonlocal prose
        if raw and not stack[-1].skipped:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            prose += 0 if stack[-1].link else len(text)

    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            end_block()
        if token[2]:
            if opened[tag] > 0:
                close_from(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag not in VOID:
            if group := ENDED_BY_NEXT.get(tag):
                for i in range(len(stack) - 1, 0, -1):
                    if ENDED_BY_NEXT.get(stack[i].tag) == group:
                        close_from(i)
                        break
                    if stack[i].tag in CONTAINERS or stack[i].tag in ("ul", "ol", "dl", "table"):
                        break
            if len(stack) < MAX_DEPTH:
                stack.append(_opened(tag, token[4], stack[-1]))
                opened[tag] += 1
    add(html[at:])
    end_block()
    total = sum(block[2] for block in blocks)
    return [
        (path, text, prose)
        for path, text, prose, doubts in blocks
        if all(held > needed * total for needed, held in doubts)
    ]


def main_container(blocks: list[tuple[str, str, int]], share: float) -> str | None:
    """Path of the innermost container that holds the whole article.

    The article is all of the outermost main or article element with at least `share` of the
    page's prose; without one, it is every block with prose.
    """
    own: Counter[str] = Counter()
    for path, _, prose in blocks:
        own[path] += prose
    weights: dict[str, int] = {}
    for path, prose in own.items():
        while path:
            weights[path] = weights.get(path, 0) + prose
            path = path.rpartition("/")[0]
    total = max(weights.values(), default=0)
    if not total:
        return None
    marked = [
        path
        for path, weight in weights.items()
        if weight >= share * total and path.rpartition("/")[2].partition(".")[0] in MARKED
    ]
    if marked:
        outer = min(marked, key=lambda path: (path.count("/"), -weights[path], path))
        paths = [path for path in own if f"{path}/".startswith(f"{outer}/")]
    else:
        paths = [path for path, prose in own.items() if prose]
    return commonpath(paths)


def text_along(blocks: list[tuple[str, str, int]], path: str) -> str:
    """Blocks within a container's path, joined by line breaks."""
    inside = path + "/"
    return "\n".join([text for at, text, _ in blocks if at == path or at.startswith(inside)])


def article_text(blocks: list[tuple[str, str, int]], winners: list[str], share: float) -> str:
    """The page's text along its own container if that has won votes, or has no rival here.

    Otherwise it is read along the winner that holds most of its prose, the first of equals.
    """
    own = main_container(blocks, share)
    if own is None or own in winners:
        return text_along(blocks, own) if own else ""

    def held(path: str) -> int:
        return sum(prose for at, _, prose in blocks if f"{at}/".startswith(f"{path}/"))

    best = max(winners, key=held, default=own)
    return text_along(blocks, best if held(best) else own)


def vote_paths(pages: DataFrame, share: float = 0.7, min_votes: float = 0.1) -> DataFrame:
    """Per host, the containers that at least `min_votes` of its pages name, most votes first."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                main_container(read_blocks(html), share) if html else None
                for html in batch[1].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(paths, pa.string())], ["host", "path"]
            )

    counted = (
        pages.select("host", "html")
        .mapInArrow(votes, "host string, path string")
        .where("path IS NOT NULL")
        .groupBy("host", "path")
        .count()
    )
    by_host = Window.partitionBy("host")
    return (
        counted.withColumn("all", F.sum("count").over(by_host))
        .where(F.col("count") >= min_votes * F.col("all"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct(-F.col("count"), "path"))).alias("votes"))
        .select("host", F.col("votes.path").alias("paths"))
    )


def extract_main_text(pages: DataFrame, share: float = 0.7, min_votes: float = 0.1) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and markup are left out,
    character references are decoded and each block becomes one line. A page that has none of its
    host's winning containers is read along its own. Null and empty pages have an empty text;
    pages with a null url share one host; repeated rows are read alike; an empty table gives no
    rows; columns other than page_id, url and html are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    # Written first, so that Spark knows its size and only broadcasts it if it is small.
    at = run_dir(pages.sparkSession, "host_paths")
    vote_paths(pages, share, min_votes).write.parquet(at)
    paths = pages.sparkSession.read.parquet(at)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, winners in zip(batch[2].to_pylist(), batch[3].to_pylist(), strict=True):
                blocks = read_blocks(html) if html else []
                texts.append(article_text(blocks, winners or [], share))
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return (
        pages.join(paths, "host", "left")
        .select(F.col("page_id").cast("long"), "url", "html", "paths")
        .mapInArrow(extract, "page_id long, url string, text string")
    )
