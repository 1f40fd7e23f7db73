"""The page tree is the one that the standard tokenizer gives, and plain tags are read without its slow steps."""

import random
from html.parser import HTMLParser

from leadsmith.operators import _html

# Markup made up for the test: pieces of plain, odd and broken tags, put together at random.
PIECES = [
    "<", ">", "/", '"', "'", "=", " ", "\n", "\xa0", "\x0b", "\x00", "&amp;", "&", "&lt", "&#233;", "é", "x", "<div>", "</div>", '<p class="a b">',
    '<a href="x?a=1&amp;b=2">', "</a>", "<br>", "<br/>", '<li class="bi" id="1">', "</li>", "<script>", "</script>", '<style a="1">', "</style>",
    "<title>", "</title>", "<!--", "-->", "<!DOCTYPE html>", "<![CDATA[", "]]>", "<?php ?>", "<template>", "</template>", "<rt>", "</rt >",
    '<P CLASS="X">', "<a href='#'>", "<a b=c>", "<a b>", '<a  b="1"  b="2">', '<a b="1"c="2">', '<a b="<>">', "</", '<a b="', '</p x="1">',
    '<div\xa0class="q">', '<a\x0bb="1">', '<a b="1" >', '<a b = "1">', "<scripts>", "<script-x>",
]


class Standard(_html._Builder):
    parse_starttag = HTMLParser.parse_starttag


def tree(builder, html):
    def plain(node):
        if isinstance(node, _html.Text):
            return node.kind, node.data
        return node.tag, node.attrs, node.cls, [plain(child) for child in node.children]

    try:
        b = builder()
        b.feed(html)
        b.close()
    except Exception as exc:  # some broken declarations cannot be read at all
        return type(exc)
    return plain(b.root)


def test_tree_equals_that_of_the_standard_tokenizer():
    rng = random.Random(1)
    for _ in range(20_000):
        html = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        assert tree(_html._Builder, html) == tree(Standard, html), html


def test_only_odd_tags_take_the_standard_method(monkeypatch):
    read = []
    standard = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: read.append(self.rawdata[i:i + 3]) or standard(self, i))
    root = _html.parse('<ul id="u"><li class="bi">a &amp; b</li><li>c</li></ul><i a=1>d</i><b>e</b>')
    assert read == ["<i "]
    assert [(e.tag, e.text()) for e in root.iter()] == [("ul", "a & bc"), ("li", "a & b"), ("li", "c"), ("i", "d"), ("b", "e")]
