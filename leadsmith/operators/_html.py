"""Private HTML tree walker used inside the page-parsing tasks.

Builds a light element tree with the standard library tokenizer, following the usual lenient rules:
void elements close at once, an end tag closes back to its nearest open element of that name (and
is ignored when none is open), entities are decoded, and text inside script, style, template, rt
and rp, comments and declarations is kept apart from page text.  Only what the extraction jobs need
is exposed: document-order traversal, class tokens, element text and an element's sole string.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
HIDDEN = frozenset(("script", "style", "template", "rt", "rp"))

TEXT, HIDDEN_TEXT, OTHER = 0, 1, 2

# Text up to a tag in plain form: lower-case names, and every attribute value in double quotes.  Elements whose
# content follows rules of its own are not plain.
PLAIN = re.compile(r"""
    ([^<]*+)
    <(?: /([a-z][a-z0-9]*+)
       | (?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b)
         ([a-z][a-z0-9]*+) ((?:[ \t\r\n\f]++[a-z][a-z0-9_:-]*+="[^"]*+")*+)
     )>""", re.VERBOSE)
PLAIN_ATTRIBUTE = re.compile(r'([a-z][a-z0-9_:-]*+)="([^"]*+)"')


class Text:
    __slots__ = ("data", "kind")

    def __init__(self, data: str, kind: int):
        self.data = data
        self.kind = kind


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "cls")

    def __init__(self, tag: str, attrs: dict, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        c = attrs.get("class")
        self.cls = frozenset(c.split()) if c else frozenset()

    def get(self, name, default=None):
        return self.attrs.get(name, default)

    def iter(self):
        """Descendant elements in document order (not the element itself)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def strings(self):
        """Descendant text nodes in document order."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    stack.append(iter(child.children))
                    break
                yield child
            else:
                stack.pop()

    def text(self) -> str:
        """Page-visible descendant strings, each stripped, joined with no separator."""
        out = []
        for s in self.strings():
            if s.kind == TEXT:
                t = s.data.strip()
                if t:
                    out.append(t)
        return "".join(out)

    def raw_text(self) -> str:
        """Page-visible descendant strings joined as they are."""
        return "".join(s.data for s in self.strings() if s.kind == TEXT)

    def sole_string(self):
        """The only string under a chain of single children, else None."""
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, Text):
                return child.data
            node = child

    def first(self, pred):
        for e in self.iter():
            if pred(e):
                return e
        return None

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, None)
        self.stack = [self.root]
        self.hidden = 0

    def _append_text(self, data: str, kind: int):
        children = self.stack[-1].children
        if children and isinstance(children[-1], Text) and children[-1].kind == kind and kind != OTHER:
            children[-1].data += data
        else:
            children.append(Text(data, kind))

    def _open(self, tag, attrs):
        d = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        node = Element(tag, d, self.stack[-1])
        self.stack[-1].children.append(node)
        return node

    def parse_starttag(self, i):
        """Read all plain tags and texts from here on at once.

        The standard method, which matches a tag several times over, reads the tags in any other form.
        """
        end = i
        while plain := PLAIN.match(self.rawdata, end):
            text, closed, opened, attributes = plain.groups()
            if text:
                self.handle_data(unescape(text))
            if closed:
                self.handle_endtag(closed)
            else:
                self.handle_starttag(opened, [(k, unescape(v)) for k, v in PLAIN_ATTRIBUTE.findall(attributes)])
            end = plain.end()
        return end if end > i else super().parse_starttag(i)

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)
            if tag in HIDDEN:
                self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for node in self.stack[i:]:
                    if node.tag in HIDDEN:
                        self.hidden -= 1
                del self.stack[i:]
                return

    def handle_data(self, data):
        self._append_text(data, HIDDEN_TEXT if self.hidden else TEXT)

    def handle_comment(self, data):
        self._append_text(data, OTHER)

    def handle_decl(self, decl):
        self._append_text(decl, OTHER)

    def unknown_decl(self, data):
        self._append_text(data, OTHER)

    def handle_pi(self, data):
        self._append_text(data, OTHER)


def parse(html: str) -> Element:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root
