"""A lenient HTML parser that builds the tree of block elements and text nodes needed for text extraction."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes. Every block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "p": HEADING_TAGS,
}
# Used to truncate numeric character references: eight digits already exceed the Unicode range, and Python's int()
# rejects strings with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """An element or a text node (tag ``#text``). Nodes are indexed in document order, with the body at index 0."""

    tag: str
    parent: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    line: int = (
        0  # Text nodes with the same line number have no block boundary between them.
    )

    @property
    def is_block(self) -> bool:
        return (
            self.tag != "#text"
            and self.tag not in _INLINE_TAGS
            and self.tag not in _NON_CONTENT_TAGS
        )

    @property
    def is_read(self) -> bool:
        return self.tag not in _NON_CONTENT_TAGS


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes. Unclosed elements end with their parent, and unmatched end tags are ignored."""
    builder = _TreeBuilder()
    builder.feed(
        _LONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1)]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._open_unread = 0
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._line += 1
        elif tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            node = Node(tag, 0, dict(attrs))
            if node.is_block and not self._open_unread:
                self._end_implied(tag)
                self._line += 1
            node.parent = self._open[-1]
            self._open_unread += not node.is_read
            self._open.append(len(self.nodes))
            self._open_tags[tag] += 1
            self.nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node("#text", self._open[-1], text=data, line=self._line))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        while self.nodes[self._open[-1]].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()

    def _pop(self) -> str:
        node = self.nodes[self._open.pop()]
        self._open_tags[node.tag] -= 1
        self._open_unread -= not node.is_read
        self._line += node.is_block and not self._open_unread
        return node.tag
