"""Main text of web pages by tag-path ratios.

Each text node belongs to the root-to-leaf path of its open tags.  Per page and path, text length
and punctuation are summed and divided by the number of nodes; both ratios are smoothed over paths
that follow each other in the page and multiplied.  Paths that reach a share of the best path are
content, and so is all else in the sections these lie in (a heading has few characters, but stands
beside the paragraphs).

Names only help: they weigh the ratios.  Text in menus, headers, footers, sidebars, notices, adverts,
forms and reader comments, known by tag or by a whole class, id or role, counts very little, and text
outside of the page's main and article elements counts less.  Such a name may also stand on the layout
around the content, so an element keeps its full weight if it holds the main element, the longest
article or, on pages without these, most of the text.

Blocks keep the page's order, one per line, white space inside them reduced to single spaces.
Null, empty and text-less pages give the empty text.  Unclosed tags end with their parent.  A page is
read once from left to right, whole, in time that grows with its length.  Repeated rows each give
their row.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mirrorlake.llm.text import map_arrow, pieces
from mirrorlake.tables import read_table

#: A quote opens a value only after an equals sign.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9-]*)((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>|<[!?][^>]*>", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
SECTIONS = frozenset("html body main article section div td".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "menu nav ol p pre section table ul".split())
NOT_CONTENT = frozenset("nav header footer aside form button menu dialog".split())
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_BEFORE = r"(?:(?:site|page|global|main|top|bottom|left|right|primary|secondary|post|entry|article|user|reader|wp|widget|block)[-_])*"
_AFTER = r"(?:[-_](?:area|list|section|wrap|wrapper|container|box|bar|block|widget|body|links?|buttons?|form|left|right|top|bottom|\d+))*"
#: Whole names; a heading of the content itself, such as "entry-header", is none of them.
COMMENT_NAMES = re.compile(_BEFORE + r"(?:comments?|disqus|respon[ds]e?s?|replies)" + _AFTER)
NOT_CONTENT_NAMES = re.compile(
    r"(?!(?:page|post|entry|article)[-_]header)" + _BEFORE + r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|"
    r"sidebar|side|menu|nav\w*|breadcrumbs?|footer|header|masthead|related|share|sharing|social|subscribe|newsletter|popup|modal|"
    r"complementary|contentinfo|search)" + _AFTER)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")
SHARE_OF_BEST = 0.1
#: Weights of text that names call no content, and of text beside the elements that name the content.
ASIDE_WEIGHT, BESIDE_WEIGHT = 1e-4, 0.2
#: What an open element of each kind is closed by, besides its own end: another of its kind, or any block for a paragraph.
CLOSED_BY_NEXT = frozenset("p li td tr dt dd".split())


@dataclass(eq=False)
class Aside:
    """An element that is not content by its tag or names, and what it holds."""

    around: Aside | None
    times: float  # it is content if it holds more than so many times the other text
    own: int = 0  # characters outside of further such elements
    length: int = 0
    article: int = 0  # characters of the page's longest article, if that is inside
    main: bool = False
    shown: bool = False


def said_aside(name: str, attributes: str) -> float | None:
    """``Aside.times`` if tag or names say that an element is not content; comments may be longer than the post."""
    if name in NOT_CONTENT and name != "form":
        return math.inf
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split() if attributes else []
    if any(map(COMMENT_NAMES.fullmatch, names)):
        return 10.0
    return 1.0 if name == "form" or any(map(NOT_CONTENT_NAMES.fullmatch, names)) else None


def show_content(asides: list[Aside], shown: int, marked: bool) -> None:
    """Mark the elements that hold the content in spite of their names.

    ``shown`` characters lie outside of all; ``marked`` pages have text in a main or article element.
    """
    for aside in reversed(asides):
        aside.length += aside.own
        if aside.around:
            aside.around.length += aside.length
    total = shown + sum(aside.length for aside in asides if not aside.around)
    for aside in asides:
        most = not marked and 2 * aside.length > total and aside.times < math.inf and aside.length > aside.times * shown
        if (not aside.around or aside.around.shown) and (aside.main or 4 * aside.article > shown or most):
            aside.shown = True
            shown += aside.own


@dataclass(eq=False)
class Section:
    """An element whose text is content as a whole once a path inside it is."""

    around: Section | None
    marked: bool = False  # it is a main or article element, which takes in all sections inside
    chosen: bool = False


@dataclass(eq=False)
class Path:
    """A root-to-leaf path of tags, and the text that lies right on it."""

    aside: Aside | None
    marked: bool  # it leads through an article or main element
    length: int = 0
    punctuation: int = 0
    nodes: int = 0


@dataclass(eq=False)
class Element:
    """An open element: its path and section, the article or main element it lies in, and which open ones a next tag may close."""

    name: str
    path: Path
    section: Section
    article: list | None
    closable: dict[str, int]


def text_nodes(html: str) -> tuple[list[tuple[Path, Section, int, str]], list[Section], bool]:
    """(path, section, block number, text) of every text node, all sections from the outside in, and whether any marked one holds text."""
    nodes, block, at, shown = [], 0, 0, 0
    sections = [Section(None)]
    stack, opened = [Element("", Path(None, False), sections[0], None, {})], Counter()
    paths: dict[tuple, Path] = {}
    asides: list[Aside] = []
    articles: list[list] = []  # the aside around each, its characters, and the article around it
    mains: list[list] = []

    def add(text: str) -> None:
        nonlocal shown
        top, length = stack[-1], len(text.strip())
        path = top.path
        nodes.append((path, top.section, block, text))
        if length:
            path.length, path.nodes = path.length + length, path.nodes + 1
            path.punctuation += len(PUNCTUATION.findall(text))
        if path.aside:
            path.aside.own += length
        else:
            shown += length
        if top.article:
            top.article[1] += length

    def close(depth: int) -> None:
        for element in stack[depth:]:
            opened[element.name] -= 1
        del stack[depth:]

    end, tag = html.rfind(">") + 1, None  # no tag can end after it
    for tag in MARKUP.finditer(html, 0, end):
        if tag.start() > at:
            add(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        block += name not in INLINE and name != "br"
        if tag[2]:
            if opened[name]:
                depth = len(stack) - 1
                while stack[depth].name != name:
                    depth -= 1
                close(depth)
        elif name not in VOID:
            same = "p" if name in ENDS_PARAGRAPH else name
            if same in stack[-1].closable:
                close(stack[-1].closable[same])
            top, article = stack[-1], stack[-1].article
            aside, times = top.path.aside, said_aside(name, tag[4])
            if name == "main":
                article = [aside, 0, article]
                mains.append(article)
                around = aside
                while around and not around.main:
                    around.main, around = True, around.around
            elif name == "article" and times is None:
                article = [aside, 0, article]
                articles.append(article)
            elif times is not None and name not in ("html", "body", "article"):
                aside = Aside(aside, times)
                asides.append(aside)
            key = (id(top.path), name, id(aside))
            if key not in paths:
                paths[key] = Path(aside, top.path.marked or name in ("article", "main"))
            section = top.section
            if not section.marked and name in SECTIONS:
                section = Section(section, name in ("article", "main"))
                sections.append(section)
            closable = top.closable
            if name in SECTIONS or name in ("ul", "ol", "table"):
                closable = {"tr": closable["tr"]} if name == "td" and "tr" in closable else {}
            if name in CLOSED_BY_NEXT:
                closable = closable | {name: len(stack)}
            opened[name] += 1
            stack.append(Element(name, paths[key], section, article, closable))
    last = tag[0] if tag else ""
    unclosed = re.search(rf"</{tag[1]}\s*>\Z", last, re.I) is None if tag and tag[1] else last.startswith("<!--") and not last.endswith("-->")
    if at < len(html) and not (unclosed and at == end):
        rest = re.search(r"<[a-z/!?]", html[end:], re.I)  # an open tag hides what follows
        add(html[at:end + rest.start()] if rest else html[at:])
    for article in reversed(articles + mains):
        if article[2]:
            article[2][1] += article[1]
    if articles:
        around, length = max(((a[0], a[1]) for a in articles), key=lambda article: article[1])
        while around:
            around.article, around = length, around.around
    marked = any(article[1] for article in articles + mains)
    show_content(asides, shown, marked)
    return nodes, sections, marked


def content_paths(paths: list[Path], marked: bool, share: float) -> set[Path]:
    """The tag paths with high text and punctuation ratios; ``paths`` are those with text, in the page's order."""
    if not paths:
        return set()
    sums = np.array([(p.length, p.punctuation, p.nodes) for p in paths], dtype=float)
    ratios = np.column_stack([sums[:, 0], 1 + sums[:, 1]]) / sums[:, 2:]
    around = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    weight = np.array([ASIDE_WEIGHT if p.aside and not p.aside.shown else BESIDE_WEIGHT if marked and not p.marked else 1.0 for p in paths])
    fused = np.prod((around[:-2] + 2 * ratios + around[2:]) / 4, axis=1) * np.log1p(sums[:, 0]) * weight
    return {path for path, value in zip(paths, fused) if value >= share * fused.max()}


def main_text(html: str | None, share: float = SHARE_OF_BEST) -> str:
    """The content of one page, one block per line: of paths that reach ``share`` of the best path's ratios."""
    nodes, sections, marked = text_nodes(html or "")
    found = content_paths(list(dict.fromkeys(path for path, *_ in nodes if path.nodes)), marked, share)
    for path, section, _, _ in nodes:
        section.chosen |= path in found
    for section in sections[1:]:
        section.chosen |= section.around.chosen
    blocks: dict[int, list[str]] = {}
    for path, section, block, text in nodes:
        if path in found or section.chosen and not (path.aside and not path.aside.shown):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``."""

    def run(batches):
        for piece in pieces(batches, "html"):
            texts = [main_text(html) for html in piece.column("html").to_pylist()]
            yield pa.record_batch({"page_id": piece.column("page_id"), "url": piece.column("url"),
                                   "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return map_arrow(pages, ["page_id", "url", "html"], run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, folder, "pages"))
