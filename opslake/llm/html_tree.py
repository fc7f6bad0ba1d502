"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

TEXT_TAG = "#text"

# Element categories from the HTML standard that are needed to extract visible text blocks.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script select style svg template textarea title"
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# As in browsers, an unterminated comment, tag or quoted value extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.I)
    for tag in _NON_RENDERED_TAGS.split()
}
# These elements contain markup rather than raw text, and can be nested inside themselves.
_NESTED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}([\s/][^<>]*+)?>", re.I) for tag in ("svg", "template")
}
_HIDDEN_PATTERN = re.compile(
    r"""(?:"[^"]*+"|'[^']*+'|[^"'])*?\shidden(?![\w-])|.*?(?:display: *none|visibility: *hidden)""",
    re.I | re.DOTALL,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element, or a `text` block with the attributes of its leading inline tags."""

    parent: int
    depth: int
    tag: str
    attributes: str
    text: str = ""
    link_chars: int = 0


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "body", "")]
        self._open = [0]
        self._open_by_tag = defaultdict(list)
        self._parts, self._attributes = [], []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        # Stack of the open hidden inline element and any nested elements with the same tag.
        self._hidden: list[str] = []

    def text(self, content: str) -> None:
        if self._hidden:
            return
        if "&" in content:
            content = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", content))
        if not content.isspace():
            self._after_break = False
            self._link_chars += len(content) * self._in_link
        elif not self._parts:
            return
        self._parts.append(content)

    def end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._add(
                    TEXT_TAG,
                    "".join(self._attributes),
                    text,
                    min(self._link_chars, len(text)),
                )
            self._parts, self._link_chars = [], 0
        self._attributes = []

    def _add(self, *node_fields) -> None:
        self.nodes.append(Node(self._open[-1], len(self._open), *node_fields))

    def _close(self, tag: str) -> None:
        while self._open_by_tag[tag]:
            innermost_tag = self.nodes[self._open.pop()].tag
            self._open_by_tag[innermost_tag].pop()
            if innermost_tag == tag:
                return

    def _innermost(self, tags: set[str]) -> int:
        """Return the index of the innermost open element in `tags`, or 0 (the root) if none."""
        return max(
            open_indices[-1] if (open_indices := self._open_by_tag[tag]) else 0
            for tag in tags
        )

    def _close_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            nearest_index = self._innermost(tags_to_close)
            if nearest_index and nearest_index > self._innermost(scope_tags):
                self._close(self.nodes[nearest_index].tag)
        if tag != "button":
            self._close("p")

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._hidden = []
            self.end_text()
            self._close_implied(tag)
            self._add(tag, attributes)
            self._open.append(len(self.nodes) - 1)
            self._open_by_tag[tag].append(self._open[-1])
        elif self._hidden:
            self._hidden += [tag] * (tag == self._hidden[0])
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_text()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            if attributes and _HIDDEN_PATTERN.match(attributes):
                self._hidden = [tag]
                return
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if not self._parts:
                self._attributes.append(attributes)

    def end_tag(self, tag: str) -> None:
        if self._hidden and tag == self._hidden[0]:
            self._hidden.pop()
        if tag in _BLOCK_TAGS:
            self._hidden = []
            self.end_text()
            innermost_tag = self.nodes[self._open[-1]].tag
            self._close(
                innermost_tag
                if tag in _HEADING_TAGS and innermost_tag in _HEADING_TAGS
                else tag
            )
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False


def _find_non_rendered_end(page: str, offset: int, tag: str, attributes: str) -> int:
    """Return the end offset of a non-rendered element. Only `svg` can be self-closing."""

    def opens_element(attributes: str | None) -> bool:
        return tag != "svg" or not (attributes or "").endswith("/")

    if tag not in _NESTED_TAG_PATTERNS:
        return _END_TAG_PATTERNS[tag].search(page, offset).end()
    depth = int(opens_element(attributes))
    while depth and (tag_match := _NESTED_TAG_PATTERNS[tag].search(page, offset)):
        depth = depth + (-1 if tag_match[1] else opens_element(tag_match[2]))
        offset = tag_match.end()
    return len(page) if depth else offset


def parse_page(page: str) -> list[Node]:
    """Parse a page into nodes in document order: the root first, and parents before children.

    Character references are decoded and whitespace is collapsed. A single `<br>` becomes a space,
    while two in a row end the text block. Scripts, styles, comments, hidden inline elements and
    similar content produce no nodes. Runtime is linear in page length, regardless of nesting depth.
    """
    builder = _TreeBuilder()
    offset = int(page.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP_PATTERN.search(page, offset):
        if markup.start() > offset:
            builder.text(page[offset : markup.start()])
        offset = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end_tag(tag)
        elif tag not in _END_TAG_PATTERNS:
            builder.start_tag(tag, attributes)
        else:
            offset = _find_non_rendered_end(page, offset, tag, attributes)
    builder.text(page[offset:])
    builder.end_text()
    return builder.nodes
