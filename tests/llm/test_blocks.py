from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from candlewick.llm import blocks
from candlewick.llm.batches import slice_by_bytes, split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text(" \t\n\r\x0b\x0c\x1c\u00a0aé😀", max_size=12), max_size=8)
KEYS = st.sampled_from([0, 1, 2**63, 2**64 - 1]) | st.integers(0, 2**64 - 1)
COUNTS = st.dictionaries(KEYS, st.integers(0, 2**48))


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    vocabulary, ids, offsets = split_words(pa.array(["sliced off", *texts])[1:])
    words = vocabulary.take(ids).to_pylist()
    assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == [
        words_of(text) for text in texts
    ]


@given(TEXTS, st.integers(1, 40))
def test_slices_cover_each_text_once_with_bounded_size(texts, target_bytes):
    chunks = [
        texts[span]
        for span in slice_by_bytes(pa.array(texts, pa.string()), target_bytes)
    ]
    assert sum(chunks, []) == texts and all(chunks)
    assert all(len("".join(chunk[:-1]).encode()) <= target_bytes for chunk in chunks)


@given(st.lists(COUNTS, min_size=1, max_size=30), st.integers(1, 9))
def test_each_block_receives_global_totals_for_its_keys(counts_by_block, num_shards):
    requests = []
    for block, counts in enumerate(counts_by_block):
        keys = sorted(counts)
        key_counts = np.array([counts[key] for key in keys], np.int64)
        block_requests = blocks._build_requests(
            np.array(keys, np.uint64), key_counts, num_shards
        )
        requests += [row | {"block": block} for row in block_requests.to_pylist()]
    responses = [
        row | {"topic": "keys"}
        for shard in {row["shard"] for row in requests}
        for row in blocks._build_responses(
            pa.Table.from_pylist([row for row in requests if row["shard"] == shard])
        ).to_pylist()
    ]
    expected = sum(map(Counter, counts_by_block), Counter())
    assert sum(row["n_counted"] for row in responses) == len(expected)
    for block, counts in enumerate(counts_by_block):
        if block_responses := [
            row for row in reversed(responses) if row["block"] == block
        ]:
            actual = blocks.totals(pa.Table.from_pylist(block_responses), "keys")
            assert actual.tolist() == [expected[key] for key in sorted(counts)]
