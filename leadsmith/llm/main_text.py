"""Main text of web pages by composite text density.

A page becomes a tree of its block elements.  Parts that never hold the article (menus, forms, scripts,
notices and the like) are left out by element, role or class name.  Every remaining block has a density:
its characters for each tag, lowered where many characters are link text.  The subtree with the largest sum
of its children's densities is the article, together with subtrees beside its path from the body that are
as dense as the thinnest block on that path.

A name that holds such a word among others (``notice-board-history``) leaves the matter open.  Such a part is
no article by itself, but within the article it stays, unless it is much thinner than the text around it.
A headline right before the article belongs to it.  Attributes are read as browsers read them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadsmith.llm.words import pieces

# Elements without an end tag, elements whose content is no markup, and elements that run within a line.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp noembed noframes template svg math".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
             "output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never belong to the article, and words of class, id and role that mark such parts.
LEFT_OUT = RAW | set("head nav footer aside form button select option datalist dialog menu object audio video canvas".split())
MARKS = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
            "consent gdpr notice notices alert popup modal overlay newsletter subscribe paywall nav navbar navigation "
            "menu breadcrumb breadcrumbs pagination pager sidebar aside widget related recommended footer masthead "
            "share sharing social comment comments disqus replies respond login signup search toolbar skip "
            "complementary contentinfo alertdialog hidden".split())
# Words that say nothing about what a part holds, and first words of names that tell what a part is beside.
PLAIN = set("area bar block body bottom box btn button buttons card col column container content element embed fixed form "
            "group header heading icon icons id inline inner item items layout left link links list mobile module outer "
            "page panel placeholder post posts region right row section site slot sticky text thread title top unit "
            "wrap wrapper zone".split())
BESIDE = {"has", "no", "with", "without"}
THINNER = 4  # a part with an open name may be so many times thinner than the article
# What an opening tag ends: the open elements it closes, and the elements beyond which it does not look.
BLOCKS = set("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 "
             "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
AROUND = BLOCKS - {"p"} | {"td", "th", "li", "body", "button"}  # an open paragraph is never outside of these
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, set())}

# A quote matters only where a value begins; one that is never closed is part of its value.
VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+"""
TOKEN = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|{VALUE})*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(rf"([^\s/=>]++)\s*+({VALUE})?+")
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
HIDDEN = re.compile(r"display\s*:\s*none", re.I)


class Block:
    """A block element: its pieces (texts and blocks) in page order, and counts over its whole subtree."""

    __slots__ = ("tag", "parts", "chars", "tags", "link_chars", "link_tags", "density", "open_name")

    def __init__(self, tag: str, open_name: bool = False):
        self.tag, self.parts, self.open_name = tag, [], open_name
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def plain(self) -> float:
        """Characters outside of links for each tag."""
        return (self.chars - self.link_chars) / max(self.tags, 1)


def attributes_of(tag_text: str) -> dict[str, str]:
    """The attributes of a tag; of several with one name, the first."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(tag_text):
        value = value[1:].strip()
        found.setdefault(name.lower(), value[1:-1] if len(value) > 1 and value[0] in "\"'" and value[-1] == value[0] else value)
    return found


def _left_out(tag: str, tag_text: str, in_article: bool) -> bool | None:
    """Whether a part is left out; None where its names leave that open."""
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True
    if not tag_text.strip("/ ") or tag in ("html", "body", "main", "article"):
        return False
    attributes = attributes_of(tag_text)
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or HIDDEN.search(attributes.get("style", "")):
        return True
    left_out: bool | None = False
    for name in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split():
        words = [w.lower() for w in NAME_WORDS.findall(name)]
        if MARKS.intersection(words) and words[0] not in BESIDE:
            if all(w in MARKS or w in PLAIN or len(w) == 1 for w in words):
                return True
            left_out = None
    return left_out


def page_tree(page: str) -> Block:
    """The tree of a page's block elements without those that are left out.  Missing end tags are supplied."""
    root = Block("html")
    stack: list[tuple[str, Block | None]] = [("html", root)]  # open elements; None: left out
    opened = Counter({"html": 1})
    links, at, raw = 0, 0, None

    def text(until: int) -> None:
        block = stack[-1][1]
        if until > at and block is not None:
            piece = page[at:until]
            block.parts.append(piece)
            size = len(piece) - piece.count(" ")
            block.chars += size
            if links:
                block.link_chars += size

    def close(names: set[str], barriers: set[str]) -> None:
        nonlocal links
        if not any(opened[n] for n in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                ended = Counter(t for t, _ in stack[depth:])
                links -= ended["a"]
                opened.subtract(ended)
                del stack[depth:]
                return
            if stack[depth][0] in barriers:
                return

    while True:
        if raw:  # up to its own end tag nothing is markup
            end = re.compile(rf"</{re.escape(raw)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
            raw = None
        match = TOKEN.search(page, at)
        if not match:
            text(len(page))
            return root
        text(match.start())
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            close({tag}, {"table"} if tag in INLINE else set())
            continue
        if tag in BLOCKS:
            close({"p"}, AROUND)
        if tag in CLOSES:
            close(*CLOSES[tag])
        parent = stack[-1][1]
        if parent is not None:
            parent.tags += 1
            parent.link_tags += tag == "a"
        if tag == "br" and parent is not None:
            parent.parts.append(" ")
        if tag in VOID or match[3].endswith("/") and tag not in BLOCKS and tag not in RAW:
            if tag == "hr" and parent is not None:
                parent.parts.append(Block("hr"))
            continue
        block = parent
        if parent is not None:
            left_out = _left_out(tag, match[3], opened["article"] + opened["main"] > 0)
            if left_out:
                block = None
                parent.parts.append(Block(tag))  # an empty block: text before and after stays apart
            elif tag not in INLINE:
                block = Block(tag, open_name=left_out is None)
                parent.parts.append(block)
        stack.append((tag, block))
        opened[tag] += 1
        links += tag == "a"
        if tag in RAW and tag not in ("svg", "math", "template"):
            raw = tag


def _measure(root: Block) -> list[tuple[Block, Block | None]]:
    """Sum counts up the tree and set densities; all blocks with their parents, each after its parent.

    Parts with open names do not count for the blocks around them, unless they hold a headline or an article.
    """
    order: list[tuple[Block, Block | None]] = [(root, None)]
    for block, _ in order:
        order += [(p, block) for p in block.parts if isinstance(p, Block)]
    holding: set[int] = set()
    for block, parent in reversed(order):
        if block.tag in ("h1", "article", "main") or id(block) in holding:
            block.open_name = False
            holding.add(id(parent))
        if parent is not None and not block.open_name:
            parent.chars += block.chars
            parent.tags += block.tags
            parent.link_chars += block.link_chars
            parent.link_tags += block.link_tags
    share, total = root.link_chars, max(root.chars, 1)
    for block, _ in order:
        chars, linked = block.chars, block.link_chars
        if chars:
            plain = max(chars - linked, 1)
            base = math.log(chars / plain * linked + share / total * chars + math.e)
            ratio = chars / max(linked, 1) * max(block.tags, 1) / max(block.link_tags, 1)
            block.density = chars / max(block.tags, 1) * max(math.log(max(ratio, 1 + 1e-9)) / math.log(base + 1), 0)
    return order


def main_text(page: str | None) -> str:
    """The article's text: white space within a block as one space, blocks joined by line feeds.

    A page without text outside the parts left out gives an empty string, as null does.
    """
    if not page:
        return ""
    root = page_tree(page)
    order = _measure(root)
    above = {id(b): p for b, p in order}
    aside: set[int] = set()  # parts with open names and all in them
    best, most = root, -1.0
    for block, parent in order:
        if block.open_name or id(parent) in aside:
            aside.add(id(block))
            continue
        total = sum(p.density for p in block.parts if isinstance(p, Block) and not p.open_name)
        if total > most:
            best, most = block, total
    path = [best]
    while above[id(path[-1])] is not None:
        path.append(above[id(path[-1])])
    whole = [k for k, b in enumerate(path) if b.tag in ("article", "main")]
    if whole:  # an enclosing article is taken whole
        path = path[whole[-1]:]
    least = path[0].plain() / THINNER
    if path[0] is root:
        return block_text(root, least)
    threshold = min(b.density for b in path if b.tag != "html")
    taken, inner = {id(path[0])}, path[0]
    for outer in path[1:]:
        taken |= {id(p) for p in outer.parts if isinstance(p, Block) and p is not inner and not p.open_name
                  and p.density >= max(threshold, 1e-9) and not whole}
        inner = outer
    blocks = list(_in_page_order(root, lambda b: id(b) in taken or b.tag == "h1"))
    first = next(n for n, b in enumerate(blocks) if id(b) in taken)
    before = [b for b in blocks[:first] if b.link_chars < b.chars]
    article = [b for b in blocks if id(b) in taken]
    if before and not any(_has_headline(b) for b in article):
        article.insert(0, before[-1])
    return "\n".join(filter(None, (block_text(b, least) for b in article)))


def _in_page_order(root: Block, wanted: Callable[[Block], bool]) -> Iterator[Block]:
    """The outermost blocks that are wanted."""
    waiting = [root]
    while waiting:
        block = waiting.pop()
        if wanted(block):
            yield block
        else:
            waiting += [p for p in reversed(block.parts) if isinstance(p, Block)]


def _has_headline(block: Block) -> bool:
    """Whether a part of the article has a first-order heading, or begins with a heading of any order."""
    with_text = _in_page_order(block, lambda b: b.tag == "h1" or any(isinstance(p, str) and p.strip() for p in b.parts))
    return any(b.tag == "h1" or n == 0 and re.fullmatch("h[2-6]", b.tag) for n, b in enumerate(with_text))


def block_text(block: Block, least: float = 0.0) -> str:
    """The text of a block, without parts that have open names and fewer than ``least`` plain characters for each tag."""
    lines, line, waiting = [], [], [block]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if part is not None and not (part.open_name and part.plain() < least):
            waiting += [None, *reversed(part.parts)]
        lines.append("".join(line))
        line = []
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(html.unescape(x).split()) for x in lines)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "html"):
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every captured page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
