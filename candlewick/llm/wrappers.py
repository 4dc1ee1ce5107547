"""Extract articles from web pages by inducing a wrapper for each host and layout.

A host's pages are clustered by layout. Simple tree matching aligns each page with its cluster's
most frequent tree, which assigns each text block to a slot. Aggregating over the cluster's pages
then identifies constant (template) text and measures the amount of variable text in each slot.
A cluster's pages are never collected into a single task, and a wrapper is at most a few times the
size of an average page's outline.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.article import (
    SlotTextStats,
    select_article_blocks,
    drop_boilerplate_blocks,
)
from candlewick.llm.page_tree import (
    HEADING_TAGS,
    Node,
    Page,
    digest,
    layout_clusters,
    slots,
    truncate_tree,
)
from candlewick.llm.rows import BROADCAST_BYTES, lookup_join, sanitize_text
from candlewick.runtime import materialized

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_LAYOUT_CACHE_SIZE = 256
_LABEL_CHARS = 32
_OUTLINE_SCHEMA = "layout string, top string, blocks array<array<long>>, clusters array<long>, story long"
_CLUSTER_KEY = ["host", "cluster"]
_EMPTY_MODEL_JSON = json.dumps(Page("").nodes)


@dataclass(frozen=True)
class InductionRules:
    """Thresholds for wrapper induction. Duplicate pages are counted once.

    A text is constant if it appears in its slot on ``constant_share`` of the pages with that slot,
    and on at least ``min_pages``. A slot is included in the wrapper if ``slot_share`` of the
    cluster's pages have it. Matching time is proportional to ``model_nodes``, the number of nodes
    kept nearest the root of the cluster's layout; deeper nodes are aligned by path.

    A page uses the wrapper of its narrowest cluster with at least ``min_pages`` distinct stories,
    regardless of that cluster's share of the host, and falls back to the host-level wrapper.
    """

    min_pages: int = 3
    constant_share: float = 0.8
    slot_share: float = 0.1
    model_nodes: int = 300


class _Wrapper(NamedTuple):
    model: str
    usual: dict[int, SlotTextStats]
    constants: set[tuple[int, int]]


def extract_articles(
    pages: DataFrame,
    rules: InductionRules = InductionRules(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return page_id, url and the article text for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. If a host has too few pages to compare, only each page's own markup is used.

    Null or empty html yields empty text. Pages without a host get no wrapper. Duplicate rows and
    ids are preserved, and ties between layouts go to the larger one. Empty input returns no rows;
    extra columns are ignored.
    """
    cluster_mapping, wrappers = induce_wrappers(pages, rules)
    wrappers = wrappers.select(
        *_CLUSTER_KEY, F.to_json(F.struct("model", "slots")).alias("wrapper")
    )

    @F.arrow_udf("long")
    def narrowest_cluster_udf(htmls: pa.Array) -> pa.Array:
        trees = (Page(html.as_py()).nodes for html in htmls)
        return pa.array((layout_clusters(nodes)[0] for nodes in trees), pa.int64())

    @F.arrow_udf("string")
    def extract_article_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse, align = (
            lru_cache(_LAYOUT_CACHE_SIZE)(func)
            for func in (_deserialize_wrapper, _align)
        )
        for htmls, wrapper_jsons in batches:
            pairs = zip(htmls, wrapper_jsons)
            texts = (
                _extract_article(html.as_py(), parse(wrapper.as_py()), align)
                for html, wrapper in pairs
            )
            yield pa.array(texts, pa.string())

    df = pages.select(
        "page_id", "url", _url_host().alias("host"), sanitize_text("html").alias("html")
    )
    df = df.withColumn("narrowest", narrowest_cluster_udf("html"))
    df = lookup_join(
        df, cluster_mapping, ["host", "narrowest"], "page_id", "left", broadcast_bytes
    )
    joined_df = lookup_join(
        df, wrappers, _CLUSTER_KEY, "page_id", "left", broadcast_bytes
    )
    return joined_df.select(
        "page_id", "url", extract_article_udf("html", "wrapper").alias("text")
    )


def induce_wrappers(
    pages: DataFrame, rules: InductionRules = InductionRules()
) -> tuple[DataFrame, DataFrame]:
    """Return a (host, ``narrowest``) to ``cluster`` mapping and the selected clusters' wrappers.

    A wrapper consists of the ``model`` tree and its ``slots``, with their text statistics and
    constant texts.
    """

    @F.arrow_udf(_OUTLINE_SCHEMA)
    def build_outline_udf(htmls: pa.Array) -> pa.Array:
        str_type = pa.string()
        list_type = pa.list_(pa.int64())
        names = ["layout", "top", "blocks", "clusters", "story"]
        outline_type = pa.struct(
            zip(names, [str_type, str_type, pa.list_(list_type), list_type, pa.int64()])
        )
        return pa.array(
            [_build_outline(html.as_py(), rules.model_nodes) for html in htmls],
            outline_type,
        )

    @F.arrow_udf("array<long>")
    def align_udf(models: pa.Array, layouts: pa.Array) -> pa.Array:
        align = lru_cache(_LAYOUT_CACHE_SIZE)(_align)
        return pa.array(
            map(align, models.to_pylist(), layouts.to_pylist()), pa.list_(pa.int64())
        )

    outlines = materialized(
        pages.filter(_url_host() != "")
        .select(
            _url_host().alias("host"),
            build_outline_udf(sanitize_text("html")).alias("outline"),
        )
        .select("host", "outline.*")
        .distinct()
    )
    memberships = outlines.select(
        "*", F.posexplode("clusters").alias("level", "cluster")
    )
    cluster_mapping = materialized(_select_clusters(memberships, rules))
    most_frequent_tree = F.max(F.struct("count", F.length("top"), "top"))["top"]
    models = materialized(
        lookup_join(
            memberships,
            cluster_mapping.select(_CLUSTER_KEY).distinct(),
            _CLUSTER_KEY,
            spread_by="blocks",
        )
        .groupBy(*_CLUSTER_KEY, "top")
        .count()
        .groupBy(_CLUSTER_KEY)
        .agg(most_frequent_tree.alias("model"), F.sum("count").alias("cluster_pages"))
    )
    aligned_pages = lookup_join(
        memberships, models, _CLUSTER_KEY, spread_by="blocks"
    ).select(
        *_CLUSTER_KEY,
        "cluster_pages",
        "blocks",
        align_udf("model", "layout").alias("slots"),
    )
    wrappers = (
        _slot_statistics(aligned_pages, rules)
        .groupBy(_CLUSTER_KEY)
        .agg(
            F.collect_list(F.struct("slot", "chars", "link_chars", "constants")).alias(
                "slots"
            )
        )
    )
    return cluster_mapping, wrappers.join(models, _CLUSTER_KEY).select(
        *_CLUSTER_KEY, "model", "slots"
    )


def _select_clusters(memberships: DataFrame, rules: InductionRules) -> DataFrame:
    """Map each host's ``narrowest`` clusters to the smallest eligible enclosing ``cluster``.

    Clusters dominated by versions of one story are skipped, as its text would appear constant.
    """
    enclosing_clusters = F.slice(
        "clusters", F.col("level") + 1, F.size("clusters")
    ).alias("around")
    is_diverse = F.max("count") < rules.constant_share * F.sum("count")
    clusters = materialized(
        memberships.groupBy("host", "level", enclosing_clusters, "story")
        .count()
        .groupBy("host", "level", "around")
        .agg(((F.count("*") >= rules.min_pages) & is_diverse).alias("enough"))
    )
    eligible = clusters.filter(F.col("enough") | (F.size("around") == 1))
    eligible = eligible.select("host", F.col("around")[0].alias("cluster"))
    candidates = clusters.filter(F.col("level") == 0).select(
        "host",
        F.col("around")[0].alias("narrowest"),
        F.posexplode("around").alias("level", "cluster"),
    )
    return (
        lookup_join(candidates, eligible, _CLUSTER_KEY, spread_by="narrowest")
        .groupBy("host", "narrowest")
        .agg(F.min_by("cluster", "level").alias("cluster"))
    )


def _slot_statistics(aligned_pages: DataFrame, rules: InductionRules) -> DataFrame:
    """Compute each frequent slot's constant texts and mean variable text length per page."""
    node, text_digest, chars, link_chars, is_first_in_node = (
        F.col("block")[i] for i in range(5)
    )
    slot = F.get("slots", node.cast("int"))
    text_stats = (
        aligned_pages.withColumn("block", F.explode("blocks"))
        .groupBy(
            *_CLUSTER_KEY,
            "cluster_pages",
            slot.alias("slot"),
            text_digest.alias("text"),
        )
        .agg(
            F.count("*").alias("pages"),
            F.sum(chars).alias("chars"),
            F.sum(link_chars).alias("link_chars"),
            F.sum(is_first_in_node).alias("opens"),
        )
    )
    min_slot_pages = rules.slot_share * F.col("cluster_pages")
    min_text_pages = F.greatest(
        F.lit(rules.min_pages), rules.constant_share * min_slot_pages
    )
    frequent_text = F.when(
        F.col("pages") >= min_text_pages,
        F.struct("text", "pages", "chars", "link_chars"),
    )
    slot_stats = (
        text_stats.groupBy(*_CLUSTER_KEY, "cluster_pages", "slot")
        .agg(
            *(F.sum(name).alias(name) for name in ("opens", "chars", "link_chars")),
            F.collect_list(frequent_text).alias("frequent"),
        )
        .filter(F.col("opens") >= min_slot_pages)
    )
    constant_threshold = rules.constant_share * F.col("opens")
    constants = F.filter("frequent", lambda text: text.pages >= constant_threshold)

    def mean_variable_length(name: str) -> Column:
        variable_total = F.aggregate(
            constants, F.col(name), lambda acc, text: acc - text[name]
        )
        return (variable_total / F.col("opens")).alias(name)

    digests = constants["text"].alias("constants")
    return slot_stats.select(
        *_CLUSTER_KEY,
        "slot",
        mean_variable_length("chars"),
        mean_variable_length("link_chars"),
        digests,
    )


def _url_host() -> Column:
    return F.lower(F.regexp_extract(sanitize_text("url"), _HOST, 1))


def _build_outline(
    html: str, model_nodes: int
) -> tuple[str, str, list[list[int]], list[int], int]:
    """Return a page's full tree, truncated tree, text rows, layout clusters and story digest.

    There is one row per distinct (node, text) pair, holding the node, text digest, text length,
    link text length, and a flag that is 1 for the node's first row. The story digest covers the
    headings and longest block of the candidate article.
    """
    page, rows, seen_nodes = Page(html), {}, set()
    blocks = drop_boilerplate_blocks(page)
    for node, text, link_chars in blocks:
        row = rows.setdefault(
            (node, text), [node, digest(text), 0, 0, int(node not in seen_nodes)]
        )
        row[2] += len(text)
        row[3] += link_chars
        seen_nodes.add(node)
    top_nodes = truncate_tree(page.nodes, model_nodes)
    article = select_article_blocks(page, blocks, range(len(page.nodes)), {})
    headings = [
        block.text for block in article if page.nodes[block.node].tag in HEADING_TAGS
    ]
    longest_text = max((block.text for block in article), key=len, default="")
    clusters = layout_clusters(page.nodes)
    story_digest = digest("\n".join([*headings, longest_text]))
    return (
        _serialize_tree(page.nodes),
        _serialize_tree(top_nodes),
        list(rows.values()),
        clusters,
        story_digest,
    )


def _serialize_tree(nodes: list[Node]) -> str:
    """Serialize a tree to JSON. Long names are hashed, since alignment only tests equality."""

    def shorten_label(names: str) -> str:
        return names if len(names) <= _LABEL_CHARS else f"#{digest(names):x}"

    return json.dumps(
        [(parent, tag, shorten_label(names)) for parent, tag, names in nodes]
    )


def _align(model: str, layout: str) -> list[int]:
    return slots(
        *([Node(*node) for node in json.loads(tree)] for tree in (model, layout))
    )


def _deserialize_wrapper(written: str | None) -> _Wrapper:
    if written is None:
        return _Wrapper(_EMPTY_MODEL_JSON, {}, set())
    wrapper = json.loads(written)
    slot_records = wrapper["slots"]
    slot_stats = {
        s["slot"]: SlotTextStats(s["chars"], s["link_chars"])
        for s in slot_records
        if s["chars"]
    }
    constants = {
        (s["slot"], text_digest) for s in slot_records for text_digest in s["constants"]
    }
    return _Wrapper(wrapper["model"], slot_stats, constants)


def _extract_article(
    html: str, wrapper: _Wrapper, align: Callable[[str, str], list[int]]
) -> str:
    page = Page(html)
    node_slots, blocks = align(
        wrapper.model, _serialize_tree(page.nodes)
    ), drop_boilerplate_blocks(page)
    if wrapper.constants:
        blocks = [
            b
            for b in blocks
            if (node_slots[b.node], digest(b.text)) not in wrapper.constants
        ]
    return "\n".join(
        b.text for b in select_article_blocks(page, blocks, node_slots, wrapper.usual)
    )
