import random
from itertools import combinations

import pytest
import xxhash

from candlewick.llm import simhash
from candlewick.llm.queries import simhash_near_dedup
from candlewick.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from candlewick.runtime import materialized
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
    words_of,
)


def naive_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def find_near_duplicate_pairs(fingerprints, max_distance: int = 3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def naive_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, naive_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    component_by_fp = components(fingerprints, find_near_duplicate_pairs(fingerprints))
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in component_by_fp[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (6, 3)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, like_a_cluster, distance, segments
):
    rng, fingerprints = random.Random(segments), {0, 2**64 - 1}
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(6):
            bits_to_flip = rng.sample(
                range(64), rng.choice([1, distance, distance, distance + 1])
            )
            fingerprints.add(fp := fp ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints |= {rng.getrandbits(16) << 48 for _ in range(150)}
    fingerprints_df = create_df(
        spark, [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, distance, segments, cell_size=8
    ).collect()
    actual = components(fingerprints, [(a % 2**64, b % 2**64) for a, b in edges])
    assert actual == components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_component_yields_sparse_edges(spark):
    edges = find_hamming_edges(spark.range(1024).toDF("fingerprint"), 3, 2).collect()
    assert len(components(range(1024), edges)[0]) == 1024
    assert len(edges) < len(find_near_duplicate_pairs(range(1024))) / 10


def test_edge_case_groups_match_brute_force(spark, like_a_cluster):
    base_text = generate_text("base", 1500)
    rows = make_edge_case_docs() + [
        (n, f"{base_text} {generate_text(n, n % 9)}") for n in range(20, 40)
    ]
    rows += [(None, base_text.upper()), (41, "two words")]
    expected = [
        (doc_id, to_signed_int64(fp), group_id)
        for doc_id, fp, group_id in naive_groups(rows)
    ]
    assert_same_rows(near_duplicate_groups(create_docs_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [(None, first), (9, first.upper()), *[(4, first), (None, second)] * 2]
    docs = create_docs_df(spark, [*rows, (4, third), (7, None), (8, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(4, first), (None, second), (4, third), (7, None)]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "key"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force(spark, small_market):
    groups = naive_groups(read_sample_rows(small_market, "documents", "doc_id", "text"))
    expected = [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in groups]
    assert_same_rows(simhash_near_dedup(spark, small_market), expected)


def test_does_not_broadcast_tables_that_scale_with_corpus_size(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialized(df)

    monkeypatch.setattr(simhash, "materialized", explain_and_materialize)
    monkeypatch.setattr(
        "candlewick.operators.components.materialized", explain_and_materialize
    )
    docs = create_docs_df(
        spark, [(doc_id, generate_text(doc_id % 3, 80)) for doc_id in range(6)]
    )
    assert drop_near_duplicates(docs).count() == 3
    edges = create_df(spark, [(1, 2), (2, 3)], "a long, b long")
    assert_same_rows(simhash.find_connected_components(edges), [(2, 1), (3, 1)])
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_codegen_size_does_not_grow_with_hamming_distance(spark, configure, capsys):
    configure({"spark.sql.adaptive.enabled": False})
    line_counts = []
    for distance in (2, 6):
        find_hamming_edges(spark.range(9).toDF("fingerprint"), distance, 3).explain(
            "codegen"
        )
        line_counts.append(capsys.readouterr().out.count("\n"))
    assert 100 < line_counts[1] < 1.1 * line_counts[0]
