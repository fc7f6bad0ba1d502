"""Extract hashed markup, text and position features for each DOM node of a page.

No feature depends on the words in the text, so the model is language-independent.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np

from opslake.llm.html_tree import TEXT_TAG, Node
from opslake.llm.tree_model import NUM_FEATURES, Forest

_SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.I
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
_HIDDEN_PATTERN = re.compile(
    r"\shidden(?![\w-])|aria-hidden=.?true|display: *none|visibility: *hid", re.I
)
# Whole-word patterns for common region names. Each group is an additional feature, so its learned
# weight generalises to words in the group that are missing from the training data.
_NAME_GROUP_PATTERNS = {
    "chrome": re.compile(
        "(?:ad|adsense|advert|advertisement|advertising|banner|breadcrumb|byline|comment|consent|"
        "cookie|copyright|disclaimer|discussion|disqus|foot|footer|gdpr|masthead|menu|modal|nav|"
        "navigation|newsletter|notice|pager|pagination|popup|promo|promotion|recommendation|"
        "recommended|related|replies|reply|respond|response|share|sharing|sidebar|signup|social|"
        "sponsor|sponsored|subscribe|subscription|widget)"
        "s?(?:area|bar|box|form|links|list|section|slot|wrap|wrapper)?"
    ),
    "article": re.compile(
        "(?:article|body|content|entry|main|post|prose|story|text)+s?"
    ),
}
# Tags that structure prose, as opposed to layout tags that divide a page into regions.
_PROSE_TAGS = frozenset(
    f"{TEXT_TAG} blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "form", "nav"])
_FEATURE_CACHE_SIZE = 50_000


@dataclass
class _Totals:
    """Aggregate statistics for each node's subtree.

    `prose` counts a node's non-link characters, excluding those in nested regions.
    `last` is the index of its last descendant.
    """

    chars: list[int]
    links: list[int]
    blocks: list[int]
    prose: list[int]
    last: list[int]

    @classmethod
    def of(cls, nodes: Sequence[Node]) -> "_Totals":
        chars = [len(node.text) for node in nodes]
        link_chars = [node.link_chars for node in nodes]
        blocks = [int(size > 0) for size in chars]
        last_descendant = list(range(len(nodes)))
        prose_chars = [size - linked for size, linked in zip(chars, link_chars)]
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            chars[parent] += chars[index]
            link_chars[parent] += link_chars[index]
            blocks[parent] += blocks[index]
            last_descendant[parent] = max(
                last_descendant[parent], last_descendant[index]
            )
            if nodes[index].tag in _PROSE_TAGS:
                prose_chars[parent] += prose_chars[index]
        return cls(chars, link_chars, blocks, prose_chars, last_descendant)

    def relation(self, index: int, landmark: int | None) -> str:
        """Return a node's position relative to a landmark node."""
        if landmark is None:
            return "none"
        if index < landmark:
            return "around" if self.last[index] >= landmark else "before"
        if index == landmark:
            return "at"
        return "inside" if index <= self.last[landmark] else "after"


def _find_landmarks(nodes: Sequence[Node], totals: _Totals) -> list[int | None]:
    """Find the headline, the first region with prose after it, and the region with most prose."""
    headlines = [
        index
        for index, node in enumerate(nodes)
        if node.tag == "h1" and totals.chars[index] > totals.links[index]
    ]
    headline = max(headlines, key=totals.chars.__getitem__, default=None)
    largest_region = max(range(len(nodes)), key=totals.prose.__getitem__)
    first_region = None
    if headline is not None:
        after_headline = range(totals.last[headline] + 1, len(nodes))
        for index in (
            index for index in after_headline if nodes[index].tag == TEXT_TAG
        ):
            while nodes[index].tag in _PROSE_TAGS:
                index = nodes[index].parent
            if index < headline or totals.prose[index] >= min(
                100, totals.prose[largest_region]
            ):
                first_region = index
                break
    return [headline, first_region, largest_region]


def _hash_features(*names: str) -> tuple[int, ...]:
    return tuple(crc32(name.encode()) % NUM_FEATURES for name in names)


def _markup_features(
    tag: str, parent_tag: str, attributes: str
) -> tuple[tuple[int, ...], bool]:
    """Return the hashed markup features and whether the markup indicates boilerplate."""
    attribute_values = " ".join(_SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes))
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(attribute_values)]
    stems = sorted({f".{word.removesuffix('s')}" for word in words})
    patterns = _NAME_GROUP_PATTERNS.items()
    groups = [
        f"named {name}"
        for name, pattern in patterns
        if any(map(pattern.fullmatch, words))
    ]
    hidden = ["hidden"] if _HIDDEN_PATTERN.search(attributes) else []
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or "named chrome" in groups or bool(hidden)
    )
    return (
        _hash_features(tag, f"{parent_tag}>{tag}", *stems, *groups[:1], *hidden),
        is_boilerplate,
    )


def _shape_features(
    kind: int,
    size: int,
    linked: int,
    blocks: int,
    part: int,
    twins: int,
    aside: bool,
    *places: str,
) -> tuple[int, ...]:
    features = {
        "size": size,
        "linked": linked,
        "block size": size - blocks,
        "part of page": part,
        "twins": twins,
        "in an aside": aside,
        "places": places,
        **dict(enumerate(places)),
    }
    return _hash_features(
        *(f"{kind} {name} {value}" for name, value in features.items())
    )


class PageFeaturizer:
    """Converts parsed pages to a `Forest`, caching features for repeated markup and shapes."""

    def __init__(self):
        self._markup = lru_cache(_FEATURE_CACHE_SIZE)(_markup_features)
        self._shape = lru_cache(_FEATURE_CACHE_SIZE)(_shape_features)

    def _describe(self, nodes: Sequence[Node]) -> list[tuple[int, tuple[int, ...]]]:
        """Return each node's kind (0 = region, 1 = prose element, 2 = text) and hashed features."""
        totals = _Totals.of(nodes)
        landmarks = _find_landmarks(nodes, totals)
        sibling_counts = Counter(
            (node.parent, node.tag, node.attributes) for node in nodes
        )
        non_link_chars = totals.chars[0] - totals.links[0] + 1
        node_features = []
        in_boilerplate = [False] * len(nodes)
        for index, (node, chars, link_chars) in enumerate(
            zip(nodes, totals.chars, totals.links)
        ):
            kind = (node.tag in _PROSE_TAGS) + (node.tag == TEXT_TAG)
            positions = [totals.relation(index, landmark) for landmark in landmarks]
            parent_tag = nodes[node.parent].tag if index else ""
            markup_features, is_boilerplate = self._markup(
                node.tag, parent_tag, node.attributes
            )
            # Propagate to descendants, or a long thread's paragraphs would outweigh its one label.
            in_boilerplate[index] = in_boilerplate[node.parent] or (
                is_boilerplate and positions[0] != "around"
            )
            shape_features = self._shape(
                kind,
                min(chars.bit_length(), 11),
                5 * link_chars // (chars + 1),
                min(totals.blocks[index].bit_length(), 4),
                5 * (chars - link_chars) // non_link_chars,
                min(sibling_counts[node.parent, node.tag, node.attributes], 3),
                in_boilerplate[index],
                *positions,
            )
            node_features.append((kind, shape_features + markup_features))
        return node_features

    def forest(self, pages: Sequence[Sequence[Node]]) -> Forest:
        """Build a `Forest` with nodes indexed consecutively across all pages."""
        parents = []
        depths = []
        kinds = []
        feature_counts = []
        features = []
        for nodes in pages:
            offset = len(parents)
            parents += [offset + node.parent for node in nodes]
            depths += [node.depth for node in nodes]
            for kind, feature_ids in self._describe(nodes):
                kinds.append(kind)
                feature_counts.append(len(feature_ids))
                features += feature_ids
        columns = (parents, depths, kinds, feature_counts, features)
        return Forest(*(np.array(column, np.int32) for column in columns))
