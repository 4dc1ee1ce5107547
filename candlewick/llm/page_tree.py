"""Parse HTML pages into trees of block elements, and align those trees."""

import re
import string
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import xxhash

# Elements that contain body text. Siblings with the same tag and names are merged into one node.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "li",
    "dt",
    "dd",
    "pre",
    "caption",
    "figcaption",
    "summary",
}
# Elements that group paragraphs within the content, and elements that define the page layout.
GROUP_TAGS = {
    "ul",
    "ol",
    "dl",
    "blockquote",
    "figure",
    "table",
    "thead",
    "tbody",
    "tfoot",
    "tr",
}
_REGION_TAGS = set(
    """address article aside center details dialog div fieldset footer form header hgroup main menu
    nav section td th""".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | _REGION_TAGS
_BREAK_TAGS = {"br", "hr"}
# Void elements, and document-level elements that the root node already represents.
_IGNORED_TAGS = set(
    "html head body area base col embed img input link meta source track wbr".split()
)
# Inline controls and media whose content isn't readable text.
_CONTROL_TAGS = {"button", "select", "svg", "canvas", "object", "audio", "video"}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TITLE = re.compile(r"<title>([^<]*+)", re.IGNORECASE)
_NAME_ATTRIBUTE = re.compile(
    r"""\s(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""display:\s*none|\shidden(?:=|\s*/?$|\s+[\w-]+=)""", re.IGNORECASE
)
_DIGITS = re.compile(r"[0-9]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")


class Node(NamedTuple):
    """An element, listed after its parent. ``names`` holds its class, id and role tokens."""

    parent: int
    tag: str
    names: str


class Block(NamedTuple):
    """The text between two block boundaries, with its number of link characters."""

    node: int
    text: str
    link_chars: int


class Page:
    """A parsed HTML page with its ``title``, ``nodes`` (root first) and text ``blocks``.

    Parsing tolerates malformed input: unclosed elements end with their parent, and unmatched end
    tags are ignored. Scripts, styles, comments, controls and hidden elements are excluded.
    """

    def __init__(self, html: str) -> None:
        self.nodes = [Node(-1, "body", "")]
        self.blocks = []
        title = _TITLE.search(html)
        self.title = " ".join(unescape(title[1]).split()) if title else ""
        self._shared: dict[Node, int] = {}
        # Stack of open elements: (tag, index of the node that receives its text, is hidden).
        self._open = [("", 0, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        parts = _MARKUP.split(html)
        self._text(parts[0].removeprefix("\ufeff"))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._tag(tag.lower(), attributes, closing=bool(slash))
            if text:
                self._text(text)
        self._end_block()

    def _tag(self, tag: str, attributes: str, closing: bool) -> None:
        if tag == "a":
            self._in_link = not closing
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif closing:
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
        elif tag not in _IGNORED_TAGS:
            self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        hidden = tag in _CONTROL_TAGS or bool(
            attributes and _HIDDEN_ATTRIBUTE.search(attributes)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._tag("p", "", closing=True)
            while self._open[-1][0] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            node = self._node(Node(self._open[-1][1], tag, _extract_names(attributes)))
        elif attributes.endswith("/"):
            return
        else:
            node = self._open[-1][1]
        self._open.append((tag, node, hidden or self._open[-1][2]))
        self._open_tags[tag] += 1

    def _node(self, node: Node) -> int:
        index = len(self.nodes)
        if node.tag in PARAGRAPH_TAGS:
            index = self._shared.setdefault(node, index)
        if index == len(self.nodes):
            self.nodes.append(node)
        return index

    def _close(self) -> str:
        tag = self._open[-1][0]
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(unescape(text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


def truncate_tree(
    nodes: Sequence[Node], max_nodes: int, max_depth: int = 64
) -> list[Node]:
    """Return a reindexed tree of at most ``max_nodes`` nodes, taken in breadth-first order."""
    children, truncated, level = _child_indices(nodes), [], [(0, -1)]
    for _ in range(max_depth):
        level = level[: max_nodes - len(truncated)]
        offset = len(truncated)
        truncated += [nodes[node]._replace(parent=parent) for node, parent in level]
        level = [
            (c, offset + n) for n, (node, _) in enumerate(level) for c in children[node]
        ]
    return truncated


def layout_clusters(nodes: Sequence[Node]) -> list[int]:
    """Return a tree's hierarchical layout cluster ids, from the finest to the global cluster.

    From finest to coarsest, trees in a cluster share the same paths to regions and named elements
    (with, then without, digits in names), or to top-level headings (with, then without, names).
    The number of times an element repeats is ignored.
    """
    full_paths = [0]
    digitless_paths = [0]
    tag_paths = [0]
    for parent, tag, names in nodes[1:]:
        full_paths.append(digest(f"{full_paths[parent]} {tag} {names}"))
        digitless_paths.append(
            digest(f"{digitless_paths[parent]} {tag} {_DIGITS.sub('', names)}")
        )
        tag_paths.append(digest(f"{tag_paths[parent]} {tag}"))
    top_heading = min(
        (node.tag for node in nodes if node.tag in HEADING_TAGS), default=None
    )
    headings = [n for n, node in enumerate(nodes) if node.tag == top_heading]
    layout = [
        n for n, node in enumerate(nodes) if node.names or node.tag in _REGION_TAGS
    ]
    levels = [
        (tag_paths, headings),
        (digitless_paths, headings),
        (digitless_paths, layout),
        (full_paths, layout),
    ]
    clusters = [0]
    for paths, indices in levels:
        clusters.append(digest(f"{clusters[-1]} {sorted({paths[n] for n in indices})}"))
    return clusters[::-1]


def slots(template: Sequence[Node], nodes: Sequence[Node]) -> list[int]:
    """Return a slot id for each node, shared by corresponding nodes on the site's other pages.

    A node that matches a ``template`` node derives its id from that node. An unmatched node derives
    its id from its path below the nearest matched ancestor.
    """
    matches = match_trees(template, nodes)
    slot_ids = []
    for index, (parent, tag, names) in enumerate(nodes):
        slot_key = (
            str(matches[index])
            if index in matches
            else f"{slot_ids[parent]} {tag} {names}"
        )
        slot_ids.append(digest(slot_key))
    return slot_ids


def match_trees(template: Sequence[Node], nodes: Sequence[Node]) -> dict[int, int]:
    """Find a maximum matching that preserves ancestry and sibling order.

    Uses simple tree matching (Yang, 1991) to map ``nodes`` to ``template`` nodes with the same tag.
    Pairs with equal names get double weight.
    """
    template_children = _child_indices(template)
    page_children = _child_indices(nodes)

    def match_subtrees(template_node: int, page_node: int) -> tuple[int, tuple]:
        """Return the best score for two subtrees, and their matched pairs as nested tuples."""
        row = [(0, ())] * (len(page_children[page_node]) + 1)
        for template_child in template_children[template_node]:
            prev_row, row = row, [(0, ())]
            for column, page_child in enumerate(page_children[page_node]):
                best = max(prev_row[column + 1], row[-1], key=lambda cell: cell[0])
                if template[template_child].tag == nodes[page_child].tag:
                    score, pairs = match_subtrees(template_child, page_child)
                    if prev_row[column][0] + score > best[0]:
                        backpointer = (
                            page_child,
                            template_child,
                            pairs,
                            prev_row[column][1],
                        )
                        best = (prev_row[column][0] + score, backpointer)
                row.append(best)
        return (
            row[-1][0] + 1 + (template[template_node].names == nodes[page_node].names),
            row[-1][1],
        )

    matches, stack = {0: 0}, [match_subtrees(0, 0)[1]]
    while stack:
        if backpointer := stack.pop():
            matches[backpointer[0]] = backpointer[1]
            stack += backpointer[2:]
    return matches


def digest(text: str) -> int:
    """Return a 63-bit hash, which fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _child_indices(nodes: Sequence[Node]) -> list[list[int]]:
    children = [[] for _ in nodes]
    for index, node in enumerate(nodes[1:], 1):
        children[node.parent].append(index)
    return children


def _extract_names(attributes: str) -> str:
    """Extract class, id and role tokens, stripping the id's trailing digits if there is a class."""
    if not attributes:
        return ""
    values = {
        name.lower(): "".join(value)
        for name, *value in _NAME_ATTRIBUTE.findall(attributes)
    }
    if "class" in values and "id" in values:
        values["id"] = values["id"].rstrip(string.digits)
    return " ".join(_NAME_WORD.findall(" ".join(values.values()))).lower()
