"""Lenient, single-pass HTML parser. It uses no recursion, so it handles deeply nested and malformed pages."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

TEXT_NODE_TAG = "#text"

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Start tag -> (open elements it implicitly closes, scope boundaries that keep it from closing an outer element).
_IMPLIED_END_TAGS = {
    "a": (["a"], ["table"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
}

# The root node represents all three of these tags.
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. ``number`` is its index in document order; ``end`` is its subtree's exclusive end."""

    tag: str
    number: int
    parent: int
    attributes: str = ""
    text: str = ""
    end: int = 0
    children: list[int] = field(default_factory=list)


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", 0, -1)]
        self._open = [self.nodes[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add(self, tag: str, attributes: str = "", text: str = "") -> Node:
        parent, index = self._open[-1], len(self.nodes)
        node = Node(tag, index, parent.number, attributes, text, index + 1)
        parent.children.append(index)
        self.nodes.append(node)
        return node

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self._depths["p"]:
            self.close_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self.close_from(close_depth)
        node = self.add(tag, attributes)
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def end(self, tag: str) -> None:
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag]):
            self.close_from(depth)
        elif tag in ("p", "br"):
            self.add("br")

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            node.end = len(self.nodes)
            del self._depths[node.tag][-1:]

    def _innermost(self, tags: list[str] | frozenset[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Skips comments and raw text elements such as scripts."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add(TEXT_NODE_TAG, text=_decode_entities(html[pos : match.start()]))
        pos = match.end()
        tag = (match[2] or "html").lower()
        if tag in _DOCUMENT_TAGS:
            continue
        if match[1]:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        else:
            builder.start(tag, match[3])
    if pos < len(html):
        builder.add(TEXT_NODE_TAG, text=_decode_entities(html[pos:]))
    builder.close_from(0)
    return builder.nodes


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric references too long for Python to convert are truncated but remain invalid."""
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
