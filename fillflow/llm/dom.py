"""Parse a web page into a tree of visible blocks, tolerating malformed HTML as browsers do."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BLOCK_TAGS = (
    *HEADINGS,
    *"address article aside blockquote caption center dd details dialog div dl dt fieldset".split(),
    *"figcaption figure footer form header hgroup legend li main menu nav ol p pre search".split(),
    *"section summary table tbody td tfoot th thead tr ul".split(),
)

_BLOCKS = frozenset(BLOCK_TAGS)
_IGNORED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset(("button", "input", "select", "textarea"))
_SKIPPED_CONTENT_TAGS = _FORM_CONTROL_TAGS | frozenset(
    """audio canvas iframe noembed noframes noscript object script style svg template title
    video""".split()
)
# Elements that each start tag implicitly closes, innermost first, if their end tag was omitted.
_IMPLIED_END_TAGS = {
    "li": [("li",)],
    **dict.fromkeys(("dd", "dt"), [("dd", "dt")]),
    **dict.fromkeys(("td", "th"), [("td", "th")]),
    "tr": [("td", "th"), ("tr",)],
    **dict.fromkeys(("p", *HEADINGS), [HEADINGS]),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element, or a leaf holding the text between two block boundaries."""

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    has_controls: bool = False


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_hidden: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._stack = [_OpenElement("body", 0, False, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(self._stack[-1].node, TEXT, text=text, link_chars=link_chars)
            )
        self._text, self._link_chars = [], 0

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._text.append(data)
            if self._stack[-1].is_link:
                self._link_chars += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS:
            self.end_block()
            if self._depths["p"] and not self._inside_unread():
                self.handle_endtag("p")
            for tags_to_close in _IMPLIED_END_TAGS.get(tag, ()):
                if (
                    current_tag := self.nodes[self._stack[-1].node].tag
                ) in tags_to_close:
                    self.handle_endtag(current_tag)
        elif tag == "hr":
            self.end_block()
        elif tag in ("a", "br"):
            self.handle_endtag(tag)
        elif tag in _FORM_CONTROL_TAGS:
            self.nodes[self._stack[-1].node].has_controls = True
        if tag not in _IGNORED_TAGS:
            self._open(tag, dict(attrs))

    def _inside_unread(self) -> bool:
        return self._stack[-1].is_hidden and any(
            self._depths[tag] for tag in _SKIPPED_CONTENT_TAGS
        )

    def _open(self, tag: str, attributes: dict) -> None:
        _, node_index, is_hidden, is_link = self._stack[-1]
        if tag in _BLOCKS:
            names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
            self.nodes.append(Node(node_index, tag, names))
            node_index = len(self.nodes) - 1
        has_hidden_style = (
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        is_hidden = (
            is_hidden
            or tag in _SKIPPED_CONTENT_TAGS
            or "hidden" in attributes
            or has_hidden_style
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, node_index, is_hidden, is_link or "href" in attributes)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCKS:
            self.end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        # A misnested inline end tag must not close blocks opened after its start tag.
        if (
            tag in _BLOCKS
            or tag in _SKIPPED_CONTENT_TAGS
            or self._stack[depth].node == self._stack[-1].node
        ):
            while len(self._stack) > depth:
                self._depths[self._stack.pop().tag].pop()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> list[Node]:
    """Parse a page and return its nodes in document order, starting with the root.

    Character references are decoded and whitespace is collapsed. Scripts, styles, form controls
    and hidden elements contribute no text, and a line break is treated as a space.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_block()
    return builder.nodes
