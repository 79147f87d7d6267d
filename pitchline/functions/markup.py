"""Reading stored HTML pages on the executors.

Spark has no HTML reader (its ``xpath`` needs well-formed XML), so the page
jobs run this small reader inside Arrow batches: it builds an element tree
with the standard library's ``html.parser`` and lifts raw strings out of it.
Every rule applied to those strings afterwards is a Spark expression.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements with no content or end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose rendered text starts and ends on its own line.
BLOCK_ELEMENTS = frozenset(
    (
        "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody "
        "td tfoot th thead tr ul"
    ).split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def descendants(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find_all(self, pred):
        return [e for e in self.descendants() if pred(e)]

    def find(self, pred):
        for e in self.descendants():
            if pred(e):
                return e
        return None

    def select(self, *preds):
        """Descendants matching ``preds[-1]`` inside ancestors matching the earlier predicates.

        The descendant-combinator form of a CSS selector, in document order.
        """
        *outer, last = preds
        found = []
        for e in self.descendants():
            if not last(e):
                continue
            need = len(outer) - 1
            node = e.parent
            while need >= 0 and node is not None and node is not self:
                if outer[need](node):
                    need -= 1
                node = node.parent
            if need < 0:
                found.append(e)
        return found

    def text(self) -> str:
        """All text below the element, concatenated."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def lines(self) -> list[str]:
        """Rendered text lines: broken at block elements and ``<br>``, stripped, empty ones dropped."""
        parts: list[str] = []

        def walk(node):
            for child in node.children:
                if isinstance(child, str):
                    parts.append(child)
                elif child.tag == "br":
                    parts.append("\n")
                elif child.tag in BLOCK_ELEMENTS:
                    parts.append("\n")
                    walk(child)
                    parts.append("\n")
                else:
                    walk(child)

        walk(self)
        return [line.strip() for line in "".join(parts).split("\n") if line.strip()]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(element)
        if tag not in VOID_ELEMENTS:
            self.current = element

    def handle_startendtag(self, tag, attrs):
        element = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(element)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node is not self.root and node.tag != tag:
            node = node.parent
        if node is not None and node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str | None) -> Element:
    """Element tree of a page; unclosed tags are closed at the end, stray end tags ignored."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# Predicates used by the page readers.


def tag(name: str):
    return lambda e: e.tag == name


def has_class(*names: str, tag_name: str | None = None):
    def pred(e):
        cls = e.classes
        return (tag_name is None or e.tag == tag_name) and all(n in cls for n in names)

    return pred


def has_attr(name: str, tag_name: str | None = None):
    return lambda e: (tag_name is None or e.tag == tag_name) and name in e.attrs


def strip(s: str | None) -> str | None:
    return s.strip() if s is not None else None
