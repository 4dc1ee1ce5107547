"""Identify which of a page's variable template slots contain the article.

Ads, related links and reader comments also vary between pages. They are distinguished from the
article by their markup, link density and position in the DOM.
"""

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from candlewick.llm.page_tree import (
    GROUP_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Node,
    Page,
)

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_BOILERPLATE_NAMES = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo
    sidebar complementary widget related share social ad ads advert advertisement banner promo
    sponsor sponsored notice alert cookie cookies consent popup modal newsletter subscribe signup
    comment comments reply replies discussion""".split()
)
# Matches the label on the first line of a comment section or ad container.
_BOILERPLATE_LABEL = re.compile(
    r"\W*+(?:\d++ |reader |user )?(?:comments?|advertisement|sponsored)[\W\d]*+",
    re.IGNORECASE,
)
_MAX_LINK_SHARE = 0.6
# Minimum fraction of a page's body text that the article must contain, with and without a headline.
_MIN_SHARE_WITH_HEADLINE = 0.3
_MIN_SHARE_WITHOUT_HEADLINE = 0.6


class SlotTextStats(NamedTuple):
    """Average per-page length of a slot's variable text and of the link text within it."""

    chars: float
    link_chars: float


def drop_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks outside the elements that the markup identifies as boilerplate.

    Boilerplate markers are ignored on an element that contains ``<main>``, or the headline and most
    of the text, such as a ``<div class="has-sidebar">`` page wrapper. An article may have its own
    header, and the article matching the page title may have any class, such as ``tag-social``.
    """
    nodes = page.nodes
    chars = _subtree_sums(
        nodes, [(block.node, len(block.text)) for block in page.blocks]
    )
    main_counts, h1_counts = (
        _subtree_sums(
            nodes, [(n, 1) for n, node in enumerate(nodes) if node.tag == tag]
        )
        for tag in ("main", "h1")
    )
    labelled = _find_labelled_boilerplate(page)
    headline = _find_headline_by_title(page, page.blocks)
    headline_path = set(_ancestor_path(nodes, headline or 0))
    is_boilerplate, in_article = [False], [False]
    for n, (parent, tag, names) in enumerate(nodes[1:], 1):
        is_main_article = tag == "article" and n in headline_path
        wraps_content = (
            main_counts[n]
            or is_main_article
            or (h1_counts[n] and 2 * chars[n] > chars[0])
        )
        has_keyword = any(
            word.rstrip(string.digits) in _BOILERPLATE_NAMES for word in names.split()
        )
        is_page_header = (
            tag == "header" and not in_article[parent] and n not in headline_path
        )
        has_marker = (
            has_keyword or n in labelled or is_page_header or tag in _BOILERPLATE_TAGS
        )
        is_boilerplate.append(
            is_boilerplate[parent] or (has_marker and not wraps_content)
        )
        in_article.append(in_article[parent] or tag in ("article", "main"))
    return [block for block in page.blocks if not is_boilerplate[block.node]]


def select_article_blocks(
    page: Page,
    blocks: Sequence[Block],
    slots: Sequence[int],
    site_stats: Mapping[int, SlotTextStats],
) -> list[Block]:
    """Return the ``blocks`` in the page region that contains the headline and body text.

    Slots are weighted by their average text length in ``site_stats``, so a long ad doesn't outweigh
    a short article. Slots missing from ``site_stats`` fall back to their text length on this page.
    """
    nodes = page.nodes
    chars = Counter()
    link_chars = Counter()
    for node, text, link_length in blocks:
        chars[slots[node]] += len(text)
        link_chars[slots[node]] += link_length
    candidates, block_weights = [], []
    for block in blocks:
        slot = slots[block.node]
        tag = nodes[block.node].tag
        stats = site_stats.get(slot) or SlotTextStats(chars[slot], link_chars[slot])
        if stats.link_chars <= _MAX_LINK_SHARE * stats.chars or tag == "h1":
            candidates.append(block)
            if tag not in HEADING_TAGS:
                share_of_slot = len(block.text) / chars[slot]
                block_weights.append(
                    (block.node, (stats.chars - stats.link_chars) * share_of_slot)
                )

    first_h1 = next(
        (block.node for block in candidates if nodes[block.node].tag == "h1"), None
    )
    roots = _Layout(nodes, block_weights).article(
        _find_headline_by_title(page, candidates) or first_h1
    )
    in_article = [0 in roots]
    for n, node in enumerate(nodes[1:], 1):
        in_article.append(n in roots or in_article[node.parent])
    return [block for block in candidates if in_article[block.node]]


class _Layout:
    """A page's DOM tree, with each node weighted by the body text blocks in its subtree."""

    def __init__(
        self, nodes: Sequence[Node], block_weights: Sequence[tuple[int, float]]
    ) -> None:
        self.nodes = nodes
        self.votes = block_weights
        self.weights = _subtree_sums(nodes, block_weights)
        # Count siblings that contain text and share the same tag and names.
        self.twins = Counter(
            node for node, weight in zip(nodes, self.weights) if weight
        )

    def article(self, headline: int | None) -> set[int]:
        """Return the roots of the subtrees that make up the article."""
        region = (
            self._heaviest_article() if headline is None else self._region_of(headline)
        )
        body = self._body_in(region)
        parts = self._parts_of(body)
        if headline is None or body == region:
            return parts
        # Include content between the headline and the body, such as a lead paragraph.
        return {headline, *range(headline, body), *parts} - set(
            _ancestor_path(self.nodes, body)[1:]
        )

    def _heaviest_article(self) -> int:
        articles = [n for n, node in enumerate(self.nodes) if node.tag == "article"]
        best = max(articles, key=self.weights.__getitem__, default=0)
        return (
            best
            if self.weights[best] >= _MIN_SHARE_WITH_HEADLINE * self.weights[0]
            else 0
        )

    def _region_of(self, headline: int) -> int:
        """Find the headline's nearest ancestor with enough text to be the article.

        Once an ancestor has multiple paragraphs, a list of repeated records outside it, such as
        comments with their authors, is discounted to the weight of a single record.
        """
        ancestors = _ancestor_path(self.nodes, headline)[1:]
        if articles := [n for n in ancestors if self.nodes[n].tag == "article"]:
            return articles[0]
        child_counts = Counter(node.parent for node in self.nodes)
        discounts = [1]
        for n, node in enumerate(self.nodes[1:], 1):
            is_record = child_counts[n] > 1 and node.names and node.tag != "section"
            discounts.append(
                max(discounts[node.parent], self.twins[node] if is_record else 1)
            )
        discounted_weights = _subtree_sums(
            self.nodes, [(n, w / discounts[n]) for n, w in self.votes]
        )
        paragraph_counts = _subtree_sums(self.nodes, [(n, 1) for n, _ in self.votes])

        def is_article_region(n: int) -> bool:
            weights = discounted_weights if paragraph_counts[n] > 1 else self.weights
            total = self.weights[n] + weights[0] - weights[n]
            return (
                self.nodes[n].tag == "main"
                or self.weights[n] >= _MIN_SHARE_WITH_HEADLINE * total
            )

        return next(filter(is_article_region, ancestors))

    def _body_in(self, region: int) -> int:
        """Find the innermost element with most of a region's text that isn't an article fragment."""
        threshold = _MIN_SHARE_WITHOUT_HEADLINE * self.weights[region]
        dominant_child = {
            self.nodes[n].parent: n for n, w in enumerate(self.weights) if w > threshold
        }
        parents, body, n = {node.parent for node in self.nodes}, region, region
        while self.nodes[body].tag != "article" and (n := dominant_child.get(n)):
            node = self.nodes[n]
            is_leaf_div = node.tag == "div" and n not in parents
            may_be_fragment = node.names or node.tag == "section" or is_leaf_div
            if node.tag in PARAGRAPH_TAGS or (may_be_fragment and self.twins[node] > 1):
                break
            if node.tag not in GROUP_TAGS:
                body = n
        return body

    def _parts_of(self, body: int) -> set[int]:
        """Return the article body's subtree roots, including siblings with the same tag and names.

        If the article has no container element, use the top-level nodes from the first to the last
        paragraph or large block, provided they contain most of the text.
        """
        nodes, weights = self.nodes, self.weights
        if nodes[body].names and nodes[body].tag != "article":
            return {n for n, node in enumerate(nodes) if node == nodes[body]}
        if body == 0:
            children = [n for n, node in enumerate(nodes) if node.parent == 0]
            threshold = _MIN_SHARE_WITH_HEADLINE * weights[0]
            content = [
                n
                for n in children
                if nodes[n].tag in PARAGRAPH_TAGS | GROUP_TAGS or weights[n] > threshold
            ]
            span = {n for n in children if content and content[0] <= n <= content[-1]}
            if sum(weights[n] for n in span) > _MIN_SHARE_WITHOUT_HEADLINE * weights[0]:
                return span | {n for n, node in enumerate(nodes) if node.tag == "h1"}
        return {body}


def _find_labelled_boilerplate(page: Page) -> set[int]:
    """Find elements whose first line labels them as comments or an ad."""
    containers = set()
    for node, text, _ in page.blocks:
        if _BOILERPLATE_LABEL.fullmatch(text):
            parent, tag, _ = page.nodes[node]
            starts_container = node == parent + 1 and page.nodes[parent].tag in (
                "div",
                "section",
            )
            containers.add(
                parent if starts_container and tag in HEADING_TAGS - {"h1"} else node
            )
    return {n for n in containers if page.nodes[n].tag not in PARAGRAPH_TAGS}


def _find_headline_by_title(page: Page, blocks: Sequence[Block]) -> int | None:
    """Return the last h1 if it makes up most of the page title, which a site name rarely does."""
    last_h1 = next(
        (b for b in reversed(blocks) if page.nodes[b.node].tag == "h1"), None
    )
    matches_title = (
        last_h1
        and last_h1.text in page.title
        and 2 * len(last_h1.text) > len(page.title)
    )
    return last_h1.node if matches_title else None


def _ancestor_path(nodes: Sequence[Node], node: int) -> list[int]:
    path = [node]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _subtree_sums(
    nodes: Sequence[Node], node_values: Iterable[tuple[int, float]]
) -> list[float]:
    sums = [0] * len(nodes)
    for node, value in node_values:
        sums[node] += value
    for node in range(len(nodes) - 1, 0, -1):
        sums[nodes[node].parent] += sums[node]
    return sums
