"""Parse web pages into trees of block elements with text leaves, and extract node features."""

from __future__ import annotations

import html
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from gridsentry.llm.batches import Ragged

# HTML elements that end a text run. All other elements are treated as inline.
_BLOCK_TAGS = (
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav"
    " ol p pre section select summary svg table tbody td tfoot th thead tr ul"
).split()
_KINDS = {
    name: kind for kind, name in enumerate(["#text", "#page", "#inline", *_BLOCK_TAGS])
}
_TEXT, _PAGE, _INLINE = range(3)
_SKIPPED_TAGS = frozenset(
    "area base body col embed html img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | {"p", "li", "pre", "blockquote"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Keywords in tags, classes, ids and roles that usually indicate main content or boilerplate.
CONTENT_WORDS = "article body content entry main post story text".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs button comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion foot footer form"
    " gdpr header legal login masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo recommended related replies reply responses search select share side"
    " sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget"
).split()
CONTENT_HINT, CLUTTER_HINT, HIDDEN_HINT = 1, 2, 4
_HINT_BY_WORD = dict.fromkeys(CONTENT_WORDS, CONTENT_HINT) | dict.fromkeys(
    BOILERPLATE_WORDS, CLUTTER_HINT
)

# ``data-main="1"`` or ``"0"`` labels all text in an element's subtree. Never used as a feature.
LABEL_ATTRIBUTE = "data-main"

_TAG_BODY = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|template|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_BODY})>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HINT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURE_VALUES = 64


@dataclass(frozen=True)
class Forest:
    """Parse trees for a batch of pages. Nodes are in document order, so parents precede children.

    Each page has a root, which is its own parent. ``levels`` groups node indices by depth.
    ``texts`` holds the text of each leaf. ``label`` is inherited from the nearest labelled
    element, or is -1 if there is none.
    """

    parent: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    name: np.ndarray
    label: np.ndarray
    chars: np.ndarray
    linked_chars: np.ndarray
    page: np.ndarray
    levels: list[np.ndarray]
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> Forest:
        """Parse pages, tolerating malformed HTML as a browser would. Nulls become empty pages."""
        nodes, texts = [], []
        for page in pages:
            _TreeBuilder(nodes, texts).read(page or "")
        depth, *columns = np.array(nodes, np.int64).reshape(-1, 8).T.copy()
        levels = Ragged.of_sizes(
            np.argsort(depth, kind="stable"), np.bincount(depth, minlength=1)
        )
        return cls(*columns, np.cumsum(depth == 0) - 1, list(levels), texts)

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of text nodes."""
        return self.kind == _TEXT

    def is_tag(self, *tags: str) -> np.ndarray:
        """Return a mask of elements with any of the given tag names."""
        return np.isin(self.kind, [_KINDS[tag] for tag in tags])

    def total_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def is_under(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes selected by ``mask`` and all their descendants."""
        mask = mask.copy()
        for level in self.levels[1:]:
            mask[level] |= mask[self.parent[level]]
        return mask

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the value at each node's page root."""
        return values[self.levels[0]][self.page]


def node_features(forest: Forest) -> np.ndarray:
    """Build one row of categorical features per node, using a disjoint id range for each column.

    Size and ratio buckets saturate early, so a very long article looks like any other long one.
    """
    is_leaf = forest.is_leaf
    parent = forest.parent
    hint = forest.hint
    n_chars = forest.total_below(forest.chars)
    n_leaves = forest.total_below(is_leaf)
    link_density_bin = np.digitize(
        forest.total_below(forest.linked_chars) / (n_chars + 1e-9), [0.01, 0.3, 0.7]
    )
    is_boilerplate = forest.is_under((hint == CLUTTER_HINT) | (hint >= HIDDEN_HINT))
    node_prose = (forest.chars - forest.linked_chars) * np.where(
        is_boilerplate, 0.05, 1
    )
    subtree_prose = forest.total_below(node_prose)
    prose_ratio_bin = np.digitize(
        subtree_prose / (forest.of_page(subtree_prose) + 1e-9),
        [0.15, 0.35, 0.6, 0.9, 0.999],
    )

    # A leaf's container is its nearest ancestor that also contains other leaves.
    container = parent.copy()
    for level in forest.levels[1:]:
        level_parents = parent[level]
        container[level] = np.where(
            n_leaves[level_parents] > 1, level_parents, container[level_parents]
        )
    densest_relation = _relation_to_best_node(
        forest, np.bincount(container, node_prose, len(parent))
    )
    prose_per_leaf = (subtree_prose + 1) / n_leaves.clip(1)
    headline_relation = _relation_to_best_node(
        forest, forest.is_tag("h1") * prose_per_leaf[container]
    )
    content_relation = _relation_to_best_node(
        forest, (hint == CONTENT_HINT) * (subtree_prose + 1 / (n_leaves + 1))
    )
    columns = [
        forest.kind,
        forest.kind[parent],
        forest.name,
        8 * hint + prose_ratio_bin,
        8 * hint + headline_relation,
        8 * hint[parent] + hint,
        8 * prose_ratio_bin[parent] + prose_ratio_bin,
        8 * densest_relation + headline_relation,
        8 * content_relation + densest_relation,
        8 * headline_relation[parent] + 2 * link_density_bin + is_leaf,
        2 * _log2_buckets(n_chars) + is_leaf,
        4 * _log2_buckets(n_chars / n_leaves.clip(1)) + link_density_bin,
        8 * np.minimum(_log2_buckets(n_leaves), 5) + densest_relation,
        32 * is_leaf
        + 16 * is_boilerplate
        + 8 * (content_relation == _INSIDE)
        + headline_relation[container],
    ]
    return np.column_stack(columns) + FEATURE_VALUES * np.arange(len(columns))


_ABSENT, _BEFORE, _AFTER, _AROUND, _INSIDE, _ITSELF = range(6)


def _relation_to_best_node(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return each node's position relative to the highest-scoring node on its page.

    Only positive scores count, and ties go to the first node.
    """
    nodes = np.arange(len(scores))
    best = np.lexsort((-scores, forest.page))[forest.levels[0]][forest.page]
    is_best = nodes == best
    return np.select(
        [
            scores[best] <= 0,
            is_best,
            forest.is_under(is_best),
            forest.total_below(is_best) > 0,
        ],
        [_ABSENT, _ITSELF, _INSIDE, _AROUND],
        np.where(nodes < best, _BEFORE, _AFTER),
    )


def _log2_buckets(values: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(values + 1), 11).astype(np.int64)


def _parse_element_attributes(tag: str, attributes: str) -> tuple[int, int, str | None]:
    """Return an element's hint bitmask, a hash of its class, id and role, and its label."""
    if not attributes:
        return _HINT_BY_WORD.get(tag, 0), 0, None
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    hints = {_HINT_BY_WORD.get(word, 0) for word in (tag, *words)}
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        hints.add(HIDDEN_HINT)
    name_hash = (
        1 + zlib.crc32(" ".join(words).encode()) % (FEATURE_VALUES - 1) if words else 0
    )
    return sum(hints), name_hash, values.get(LABEL_ATTRIBUTE)


class _TreeBuilder:
    """Parses one page and appends its nodes and leaf texts to the given lists.

    Each node is a tuple of (depth, parent, kind, hint, name, label, chars, linked_chars).
    """

    def __init__(self, nodes: list[tuple[int, ...]], texts: list[str]) -> None:
        self._nodes, self._texts = nodes, texts
        self._open, self._open_tags = [("#page", len(nodes), -1)], Counter()
        self._run = []
        self._linked = 0
        self._in_link = False
        nodes.append((0, len(nodes), _PAGE, 0, 0, -1, 0, 0))

    def read(self, page: str) -> None:
        tokens = [None] * 4 + _MARKUP.split(page)
        for slash, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(1, 5))
        ):
            if tag and slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and (self._run or text.strip(string.whitespace)):
                self._run.append(text := html.unescape(text))
                self._linked += len(text) * self._in_link
        self._end_run()

    def _start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if tag in ("br", "hr"):
            self._run.append(" ")
        elif tag in _KINDS:
            self._end_run()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICIT_END_TAGS.get(tag, ()):
                self._pop()
            if not (tag == "svg" and attributes.endswith("/")):
                self._push(
                    tag, _KINDS[tag], *_parse_element_attributes(tag, attributes)
                )
        elif tag not in _SKIPPED_TAGS and _HINT_ATTRIBUTE_PATTERN.search(attributes):
            # An inline element becomes a node only if it is hidden, or if it has a boilerplate
            # hint and appears between blocks.
            hint, name_hash, label = _parse_element_attributes(tag, attributes)
            is_between_blocks = self._open[-1][0] not in _PROSE_TAGS and not self._run
            if hint >= HIDDEN_HINT or (hint & CLUTTER_HINT and is_between_blocks):
                self._end_run()
                self._push(tag, _INLINE, hint, name_hash, label)

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _HEADINGS and self._open[-1][0] in _HEADINGS:
            tag = self._open[-1][0]
        if tag in _KINDS or self._open_tags[tag]:
            self._end_run()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(
        self, tag: str, kind: int, hint: int, name_hash: int, label: str | None
    ) -> None:
        _, parent, parent_label = self._open[-1]
        label = parent_label if label is None else int(label == "1")
        self._nodes.append(
            (len(self._open), parent, kind, hint, name_hash, label, 0, 0)
        )
        self._open.append((tag, len(self._nodes) - 1, label))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if not self._run:
            return
        # Split as bytes so that only ASCII whitespace is collapsed, as in HTML.
        if text := b" ".join("".join(self._run).encode().split()).decode():
            _, parent, label = self._open[-1]
            linked_chars = min(self._linked, len(text))
            self._nodes.append(
                (len(self._open), parent, _TEXT, 0, 0, label, len(text), linked_chars)
            )
            self._texts.append(text)
        self._run, self._linked = [], 0
