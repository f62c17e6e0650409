"""Main text of web pages, by page patterns inferred for each host."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.wrappers import SLOT, Parts, fixed_texts
from stockledger.session import checkpoint_dir

# Host patterns of at most this many fixed texts (8 bytes each) go to every task.
BROADCAST_TEXTS = 2_000_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset(
    "address article aside blockquote body center details dialog div dl fieldset figure footer form head header html main menu "
    "nav ol section table ul".split()
)
ASIDE_TAGS = frozenset("aside dialog footer form head menu nav".split())
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Classes, ids and roles that mark what isn't the article: names of such parts,
# alone or joined with each other and with words for a place or a shape.
ASIDE_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|menu|nav|navbar|navigation|"
    r"sidebar|side|breadcrumbs?|footer|masthead|comments?|replies|disqus|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|signup|popup|modal|login|search|pagination|pager|widget|complementary|contentinfo)"
)
SHAPE_WORD = (
    r"(?:site|page|main|primary|secondary|global|top|bottom|left|right|inner|outer|area|bar|block|box|button|buttons|column|"
    r"container|form|group|icons|inline|items?|links?|list|overlay|panel|posts?|articles|section|slot|thread|unit|wrap|wrapper|\d+)"
)
ASIDE_NAME = re.compile(rf"(?:{SHAPE_WORD}[_-]+)*{ASIDE_WORD}(?:[_-]+(?:{ASIDE_WORD}|{SHAPE_WORD}))*", re.IGNORECASE)
# Marks of names met before.  A plain dict, which travels to executors that lack this package.
KNOWN_NAMES: dict[str, tuple[bool, bool, bool]] = {}
HEADER_NAME = re.compile(r"(?:site|page|main|global)?[_-]?header|topbar", re.IGNORECASE)


# Containers that structure an article or the whole page; their texts belong to the place around them.
FLOW_TAGS = frozenset("address blockquote body center details dl figure html ol section table ul".split())


@dataclass(slots=True, eq=False)
class Container:
    """An open or closed container of a page.

    ``aside`` marks a part beside the article.  ``layout`` says that the mark
    may only describe the layout, as on a form or a container with other names.
    ``place`` is a key of the containers around its texts; an article's texts
    have the place that holds the article.
    """

    tag: str
    outer: Container | None
    place: int = 1
    in_article: bool = False
    in_main: bool = False
    aside: bool = False
    layout: bool = False
    hidden: bool = False
    size: int = 0
    main_size: int = 0

    def claim(self) -> int:
        """Length of the text that speaks against this container's mark."""
        return self.size if self.layout else 0 if self.in_main else self.main_size


def key_of(text: str, place: int = 0) -> int:
    """64-bit key of a text at its place in a page."""
    data = place.to_bytes(8, "little", signed=True) + text.encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def name_marks(names: str) -> tuple[bool, bool, bool]:
    """Whether names mark an aside, whether others stand beside them, and whether they mark a page header."""
    if names not in KNOWN_NAMES:
        if len(KNOWN_NAMES) >= 10_000:
            KNOWN_NAMES.clear()
        marks = [bool(ASIDE_NAME.fullmatch(name)) for name in names.split()]
        KNOWN_NAMES[names] = any(marks), not all(marks), any(HEADER_NAME.fullmatch(name) for name in names.split())
    return KNOWN_NAMES[names]


def open_container(tag: str, attributes: str, outer: Container) -> Container:
    """The container that a tag opens, with what its tag and names say of it."""
    names = " ".join(m[2].strip("\"'") for m in NAMED.finditer(attributes)) if attributes else ""
    is_article = tag in ("article", "main")
    in_article = outer.in_article or tag == "article"
    place = outer.place if in_article or tag in FLOW_TAGS else key_of(f"{tag}.{re.sub('[0-9]+', '', names)}", outer.place)
    node = Container(tag, outer, place, in_article, outer.in_main or is_article)
    marked, others, header = name_marks(names)
    by_name = marked and tag not in ("body", "html") and (outer.in_main or not is_article)
    on_top = not node.in_main and (tag == "header" or header)
    node.aside = by_name or on_top or tag in ASIDE_TAGS
    node.layout = tag == "form" or others and tag not in ASIDE_TAGS
    return node


def hide_asides(containers: list[Container], blocks: list[tuple[Container, str]]) -> None:
    """Mark every container that lies in an aside as hidden; ``containers`` has outer ones first.

    A container isn't an aside after all when it holds an article element or
    has a mark that may be layout, no article element stands elsewhere, and it
    has more text than all that is left outside the asides.
    """
    for node, text in blocks:
        node.size += len(text)
    own = [c.size for c in containers]
    for c in reversed(containers):
        c.main_size = c.size if c.in_main else c.main_size
        if c.outer:
            c.outer.size += c.size
            c.outer.main_size += c.main_size
    while True:
        for c in containers:
            c.hidden = c.aside or c.outer is not None and c.outer.hidden
        if any(size and c.in_main and not c.hidden for c, size in zip(containers, own, strict=True)):
            return
        left = sum(size for c, size in zip(containers, own, strict=True) if not c.hidden)
        marked = [c for c in containers if c.aside]
        most = max((c.claim() for c in marked), default=0)
        if most <= left:
            return
        # Marked containers around the very same text are opened together.
        around = None
        for c in (c for c in marked if c.claim() == most):
            node = c.outer if around else None
            while node and node is not around:
                node = node.outer
            if around and not node:
                break
            c.aside, around = False, c


def text_blocks(html: str) -> list[tuple[Container, str]]:
    """Blocks of text outside menus, notices and the like, with their containers.

    Inline tags and line breaks don't part a block.  White space inside a
    block is one space, and character references are decoded.  The work grows
    with the page, however deep its containers are nested.
    """
    here = Container("", None)
    containers, opened = [here], Counter()
    parts: list[str] = []
    blocks: list[tuple[Container, str]] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((here, text))
        parts.clear()

    for token in TOKEN.finditer(html):
        raw = token[5]
        if raw is not None:
            parts.append(raw)
            continue
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if tag not in CONTAINERS or token[4].endswith("/"):
            continue
        if not token[2]:
            here = open_container(tag, token[4], here)
            containers.append(here)
            opened[tag] += 1
        elif opened[tag]:
            closed = ""
            while closed != tag:
                closed, here = here.tag, here.outer
                opened[closed] -= 1
    end_block()
    hide_asides(containers, blocks)
    return [(node, text) for node, text in blocks if not node.hidden]


def main_text(html: str, fixed: set[int]) -> str:
    """Blocks of the page without the host's fixed texts, parted by an empty line.

    Texts inside an article element always stay.  When article and main
    elements hold more text than the rest of the page, only theirs counts.  A
    page of nothing but fixed texts keeps them.
    """
    blocks = text_blocks(html)
    blocks = [(node, text) for node, text in blocks if node.in_article or key_of(text, node.place) not in fixed] or blocks if fixed else blocks
    inside = [text for node, text in blocks if node.in_main]
    texts = [text for _, text in blocks]
    return "\n\n".join(inside if 2 * sum(map(len, inside)) > sum(map(len, texts)) else texts)


def page_parts(html: str) -> dict[int, Parts]:
    """What a page adds to its host's wrapper: at every place, its texts, places within, and slots.

    An article element is one slot.  A place that repeats counts once, with
    the texts of all its copies.
    """
    blocks = text_blocks(html)
    longest = sorted({text for _, text in blocks}, key=lambda t: (-len(t), t))[:2]
    page, other = (key_of(t) for t in (*longest, "", "")[:2])
    found: dict[int, dict[int, list]] = {}
    for node, text in blocks:
        part = [SLOT, 1, None] if node.in_article else [key_of(text, node.place), 1, [other if text == longest[0] else page]]
        while True:
            is_new = node.place not in found
            found.setdefault(node.place, {}).setdefault(part[0], part)
            if not is_new:
                break
            inner = node.place
            while node and node.place == inner:
                node = node.outer
            if not node:
                break
            part = [inner, 1, None]
    return {place: list(parts.values()) for place, parts in found.items()}


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Reads ``page_id``, ``url`` and ``html``.  The pages of a host are aligned
    into its wrapper (see :mod:`stockledger.llm.wrappers`), and fixed texts
    around the article fall away from each of them.  Menus, headers, footers,
    sidebars, notices, adverts, forms and reader comments are also known by
    their tags and names.

    A null or empty page has an empty text, and so has one without any text
    outside those parts.  Pages without a url form one host.  Repeated rows
    all stay.  Other columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    patterns = fixed_texts(rows, page_parts).checkpoint()
    if (patterns.agg(F.sum(F.size("fixed"))).first()[0] or 0) <= BROADCAST_TEXTS:
        patterns = F.broadcast(patterns)
    joined = rows.join(patterns, "host", "left").select("page_id", "url", "html", "host", "fixed")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[int]] = {}
        for batch in batches:
            texts = []
            for html, host, fixed in zip(batch.column("html"), batch.column("host").to_pylist(), batch.column("fixed"), strict=True):
                if host not in known:
                    known[host] = set(fixed.as_py() or ())
                texts.append(main_text(html.as_py(), known[host]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return joined.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
