"""Group near-duplicate documents using SimHash and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). If two fingerprints differ in at most r bits, one of their m segments differs in at
most r // m bits. Each segment therefore has a hash table, which a fingerprint probes with the small
Hamming ball around its own segment value. The search is exact.

All joins are sort-merge joins. Both sides grow with the corpus, but Spark estimates their sizes
from the small fingerprint files they are exploded from, and would otherwise collect them on the
driver for a broadcast join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.rows import with_row_keys, row_key, sanitize_text, anti_join_keys
from candlewick.operators.components import find_connected_components
from candlewick.operators.joins import salted_join
from candlewick.runtime import materialized

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Assign a fingerprint and a near-duplicate group to each row of ``docs`` (doc_id, text).

    Fingerprints match if their Hamming distance is at most ``max_distance``. Returns doc_id,
    fingerprint (a signed long) and component_id, the smallest id in the connected component.

    Null, empty and blank texts have fingerprint zero and are matched normally. Duplicate rows are
    preserved. Rows with null ids are matched too, but component_id is null only if every id in the
    group is null. Empty input returns no rows, and other columns are ignored.
    """
    return _assign_representatives(docs, shingle_words, max_distance, segments).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash.
    """
    grouped = _assign_representatives(docs, shingle_words, max_distance, segments)
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicates = materialized(key_counts.filter(~F.col("leads") | (F.col("count") > 1)))
    deduped = anti_join_keys(docs, duplicates)
    tied_representatives = duplicates.filter("leads")
    if tied_representatives.isEmpty():
        return deduped
    ties = with_row_keys(docs).join(tied_representatives, "key", "left_semi")
    tiebreaker = F.to_json(F.col("row").withField("text", F.lit("")))
    first_row = F.min_by("row", tiebreaker).alias("row")
    return deduped.union(
        ties.groupBy("key.id", "key.text_hash").agg(first_row).select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text's word shingles, after ASCII lowercasing.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, segments: int, cell_size: int = 128
) -> DataFrame:
    """Return edges (a, b) that connect distinct near-duplicate ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    Skewed buckets are split into cells of about ``cell_size`` entries, which are verified by
    different tasks. Each task emits only a spanning forest of the pairs it finds.
    """
    fp_col = F.col("fingerprint")
    entries = _build_probe_keys(fingerprints, segments, radius=0)
    cell_counts = entries.groupBy("segment", "bits").agg(
        F.ceil(F.count("*") / cell_size).alias("cells"), F.min(fp_col).alias("lowest")
    )
    cells = (
        entries.join(cell_counts.hint("merge"), ["segment", "bits"])
        .groupBy("segment", "bits", F.pmod(F.xxhash64(fp_col), "cells").alias("cell"))
        .agg(F.collect_list(fp_col).alias("entries"))
    )
    # Matching is symmetric, so only the fingerprint with the larger segment value needs to probe.
    probes = (
        _build_probe_keys(fingerprints, segments, max_distance // segments)
        .filter(F.col("bits") <= F.col("own_bits"))
        .join(cell_counts.hint("merge"), ["segment", "bits"])
        .filter(fp_col != F.col("lowest"))
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    )
    candidates = probes.join(cells.hint("merge"), ["segment", "bits", "cell"]).select(
        fp_col, "entries"
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the first key in its group)."""
    fingerprints = materialized(
        docs.select(
            row_key().alias("key"),
            fingerprint(sanitize_text(), shingle_words).alias("fingerprint"),
        )
    )
    rank = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    nodes = materialized(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    roots = find_connected_components(
        find_hamming_edges(nodes, max_distance, segments)
    ).hint("merge")
    components = nodes.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "rank", F.coalesce("root", "fingerprint").alias("root"))
    components = materialized(components)
    min_ranks = components.groupBy("root").agg(F.min("rank").alias("first"))
    representatives = salted_join(
        components.hint("merge"), min_ranks, ["root"], spread_by="fingerprint"
    )
    representatives = representatives.select(
        "fingerprint", F.col("first.key").alias("leader")
    )
    return salted_join(
        fingerprints.hint("merge"), representatives, ["fingerprint"], spread_by="key"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _build_probe_keys(fingerprints: DataFrame, segments: int, radius: int) -> DataFrame:
    """Expand each fingerprint segment (``own_bits``) to all ``bits`` within Hamming ``radius``.

    The flip masks form one constant array, so generated code size is independent of their number.
    """

    def build_mask(positions) -> Column:
        unsigned = sum(1 << position for position in positions)
        return F.lit(unsigned - (unsigned >> (_BITS - 1) << _BITS)).cast("long")

    keys = []
    for segment, span in enumerate(
        pairwise(_BITS * k // segments for k in range(segments + 1))
    ):
        segment_cols = [
            F.lit(segment).alias("segment"),
            build_mask(range(*span)).alias("span"),
        ]
        for flips in (
            c for n in range(radius + 1) for c in combinations(range(*span), n)
        ):
            keys.append(F.struct(*segment_cols, build_mask(flips).alias("flips")))
    own_bits = F.col("fingerprint").bitwiseAND(F.col("span"))
    bits = own_bits.bitwiseXOR(F.col("flips"))
    exploded = fingerprints.select("fingerprint", F.inline(F.array(keys)))
    return exploded.select(
        "fingerprint", "segment", bits.alias("bits"), own_bits.alias("own_bits")
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch["entries"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["entries"].value_lengths()
        )
        is_match = (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(
            _to_star_edges(probes[is_match], candidates[is_match]), names=["a", "b"]
        )


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to its component's smallest node."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = root != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[root[is_leaf]]]
