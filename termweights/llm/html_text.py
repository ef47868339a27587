"""The main text of web pages, from the place where a host keeps its articles.

Every page is read once to find the innermost container that holds all of its
article, and votes for it with the length of that prose. A container is
named by its path of tags and classes, with numbers taken out, so pages of one
template agree. The winning path of each host then tells where to read each of
its pages; a page without it, or with marked article text outside it, is read
at its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
comments never count, wherever they stand.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termweights.llm.tables import parked

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?/][^<>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay in the line of text around them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr br".split()
)
#: Elements that never hold an article's text.
ASIDE = frozenset("nav footer aside form button select dialog iframe object head menu".split())
#: Words of which a class, id or role may consist that marks anything but an article's text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo consent cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation"
    " newsletter notice notices overlay popup promo promoted promotion related search share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in such a name; any other makes it a name of its own, as in "no-sidebar".
BESIDE = frozenset(
    "area bar block body bottom box btn button container content form global group header inner item left link links list main"
    " meta page post primary right secondary section site text top wrap wrapper".split()
)
#: Words of names that mark reader comments, which may be articles themselves.
REPLIES = frozenset("comment comments disqus".split())
#: Closed by the start of one of their own kind or of another block.
PARAGRAPH = frozenset(("p",))
SAME_KIND = frozenset("li dt dd tr td th option".split())
CONTAINERS = frozenset("html body main article section div td center blockquote".split())
#: The share of a page's prose that must lie in article or main elements for these to tell what the article is.
MOSTLY = 0.5


@dataclass
class Element:
    """An open element, what holds for the text in it, and the number of the innermost container around that text.

    ``aside`` text is dropped, ``reply`` text is a reader's comment, and
    ``held`` text is an article's inside something that is usually dropped.
    """

    tag: str
    aside: bool = False
    reply: bool = False
    held: bool = False
    link: bool = False
    article: bool = False
    inside: int = -1
    container: bool = False


@dataclass
class Block:
    """A run of text between two block boundaries."""

    text: str
    linked: int
    article: bool
    held: bool

    @property
    def weight(self) -> int:
        """The length of the prose; text that is mostly links has none."""
        return max(0, len(self.text) - 2 * self.linked)


@dataclass
class Container:
    """An element that may hold an article, the one around it, and the blocks from ``first`` to ``last`` in it.

    ``key`` stands for its whole path, so that paths are written out only when they are needed.
    """

    above: int
    label: str
    key: int
    first: int
    last: int = 0


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def path(self, number: int) -> str:
        labels = []
        while number >= 0:
            labels.append(self.containers[number].label)
            number = self.containers[number].above
        return "".join(f"/{label}" for label in reversed(labels))


def aside_name(name: str) -> set[str]:
    """The words of a class, id or role if they mark something else than an article's text."""
    words = set(WORDS.findall(name))
    return words if words & ASIDE_WORDS and words <= ASIDE_WORDS | BESIDE else set()


def label(tag: str, attributes: str) -> tuple[str, set[str]]:
    """The tag with its class names, without digits, and the words that mark something else than text."""
    names = {key.lower(): value.strip("\"'").lower() for key, value in NAMES.findall(attributes)} if attributes else {}
    words = set().union(*[aside_name(name) for value in names.values() for name in value.split()])
    classes = ".".join(sorted(set(re.sub(r"\d+", "", names.get("class", "")).split())))
    return f"{tag}.{classes}" if classes else tag, words


def read_page(html: str) -> Page:
    """The blocks of text of a page that may belong to its article, in page order."""
    page, stack, opened, parts, linked = Page(), [Element("")], Counter(), [], 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            page.blocks.append(Block(text, linked, stack[-1].article, stack[-1].held))
        linked = 0

    def close(index: int) -> None:
        if any(e.tag not in INLINE for e in stack[index:]):
            flush()
        for element in stack[index:]:
            opened[element.tag] -= 1
            if element.container:
                page.containers[element.inside].last = len(page.blocks)
        del stack[index:]

    def text(piece: str) -> None:
        nonlocal linked
        if piece and not stack[-1].aside:
            piece = unescape(piece) if "&" in piece else piece
            parts.append(piece)
            if stack[-1].link:
                linked += len(piece.strip())

    at = 0
    for tag in TAG.finditer(html):
        text(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text(" ")
        elif tag[2]:
            for i in range(len(stack) - 1, 0, -1) if opened[name] else ():
                if stack[i].tag == name:
                    close(i)
                    break
                if name in INLINE and stack[i].tag not in INLINE:
                    break
        else:
            inline = name in INLINE
            if not inline:
                for i in range(len(stack) - 1, 0, -1) if opened["p"] or opened[name] else ():
                    if stack[i].tag in PARAGRAPH or name in SAME_KIND and stack[i].tag == name:
                        close(i)
                        break
                    if stack[i].tag not in INLINE:
                        break
                flush()
            if name in VOID:
                continue
            above = stack[-1]
            shown, marks = (name, set()) if inline and not tag[4] else label(name, tag[4])
            new = Element(name, above.aside, above.reply or not marks.isdisjoint(REPLIES), above.held, above.link or name == "a", above.article, above.inside)
            if name in ("article", "main"):
                # Whatever it stands in and is called, only reader comments are dropped for certain.
                new.article, new.held, new.aside = True, above.held or above.aside, new.reply
            elif name in ASIDE or name == "header" and not above.article or marks and name not in ("body", "html"):
                new.aside = True
            if name in CONTAINERS and not new.reply:
                key = page.containers[above.inside].key if above.inside >= 0 else 0
                key = zlib.crc32(f"/{shown}".encode("utf-8", "surrogatepass"), key)
                new.inside, new.container = len(page.containers), True
                page.containers.append(Container(above.inside, shown, key, len(page.blocks)))
            stack.append(new)
            opened[name] += 1
    text(html[at:])
    flush()
    close(1)
    shown = [block for block in page.blocks if not block.held]
    if sum(b.weight for b in page.blocks) <= 2 * sum(b.weight for b in shown):
        # Articles in sidebars, forms and the like are teasers if the page has more text outside them.
        for block in page.blocks:
            if block.held:
                block.text, block.linked = "", 0
    return page


def marked_blocks(page: Page) -> list[int]:
    """The numbers of the blocks of prose in article or main elements, if these hold most of the page's prose."""
    marked = [i for i, b in enumerate(page.blocks) if b.article and b.weight]
    return marked if sum(page.blocks[i].weight for i in marked) >= MOSTLY * sum(b.weight for b in page.blocks) else []


def best_container(page: Page) -> tuple[int, int]:
    """The number of the innermost container with the whole article, -1 for the page, and the length of its prose."""
    blocks = marked_blocks(page) or [i for i, b in enumerate(page.blocks) if b.weight]
    holding = [i for i, c in enumerate(page.containers) if blocks and c.first <= blocks[0] and c.last > blocks[-1]]
    return max(holding, default=-1), sum(page.blocks[i].weight for i in blocks)


def main_text(html: str | None, path: str | None = None) -> str:
    """The blocks in the containers named ``path``, or in the page's own best one, joined by line breaks."""
    page = read_page(html or "")
    key = zlib.crc32((path or "").encode("utf-8", "surrogatepass"))
    found: set[int] = set()
    for i, container in enumerate(page.containers):
        if path and container.key == key and container.first not in found and page.path(i) == path:
            found.update(range(container.first, container.last))
    if not found or not found.issuperset(marked_blocks(page)):
        best, _ = best_container(page)
        found = set(range(page.containers[best].first, page.containers[best].last) if best >= 0 else range(len(page.blocks)))
    return "\n".join(page.blocks[i].text for i in sorted(found) if page.blocks[i].text)


def votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch: the prose behind each host's container paths."""
    for frame in frames:
        rows = []
        for host, html in zip(frame["host"], frame["html"]):
            page = read_page(html)
            best, weight = best_container(page)
            if best >= 0:
                rows.append((host, page.path(best), weight))
        yield pd.DataFrame(rows, columns=["host", "path", "weight"]).groupby(["host", "path"], as_index=False).sum()


@F.pandas_udf(StringType())
def text_column(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, p) for h, p in zip(html, path)], dtype=object)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, path)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page gives an empty text. Pages without a host in their
    address share one vote. Of paths with equal votes the alphabetically first
    wins. Repeated rows are read alike and other columns left out, an empty
    table gives an empty result, and the time a page takes grows with its length,
    whatever tags are left open.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit(""))).alias("host")
    rows = pages.select("page_id", "url", "html", host)
    counted = rows.where("html IS NOT NULL").select("host", "html").mapInPandas(votes, "host string, path string, weight long")
    ranked = counted.groupBy("host", "path").agg(F.sum("weight").alias("weight")).withColumn(
        "place", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("weight"), "path"))
    )
    winners = parked(ranked.where("place = 1").select("host", "path"), "host-paths")
    return rows.join(winners, "host", "left").select("page_id", "url", text_column("html", "path").alias("text"), "path")
