"""Remove duplicate passages from a corpus using winnowing and Aho-Corasick matching.

1. Prefilter. Identical word windows share an anchor, the minimum hash of the shorter n-grams inside
   them (Schleimer et al., "Winnowing", 2003). Only windows with a repeated anchor are candidates.
2. Verify. Candidates are counted across the corpus by a 128-bit digest of their text, and each
   repeated passage is covered with window-length phrases.
3. Match. Phrases are sharded by the document blocks that may contain them. Each shard is compiled
   into Aho-Corasick automata, and every document is scanned with the automata for its block.

Each block receives only its own phrases, so the work is linear in corpus size, and even a passage
shared by a third of all documents costs only one row per block.
"""

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from candlewick.llm.batches import (
    TokenizedTexts,
    flatten_binary_array,
    segment_ids,
    segment_sums,
    split_words,
)
from candlewick.llm.blocks import BLOCK_BYTES, Blocks, UniqueKeys, distinct, totals
from candlewick.llm.rows import WHITESPACE_CHARS, sanitize_text

# Candidate n-grams for each window's anchor. About 2 in 17 n-grams become anchors.
_RUNS_PER_WINDOW = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An automaton uses about 200 bytes per phrase word.
_AUTOMATON_WORDS = 300_000
_DIGIT_BITS = 5
_WORD_WITH_WHITESPACE = re.compile(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*")
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a document. For each row of
    ``docs`` (doc_id, text), returns doc_id, text (the remaining words with their original
    whitespace), n_words, n_removed and removed (end-exclusive ranges of word positions).

    Null texts are treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    count as repeats regardless of id. Empty input returns no rows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = docs.select("doc_id", sanitize_text().alias("text"))
    blocks = Blocks.store(rows, block_bytes)
    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, {_CLEANED_SCHEMA}"
    cleaned = blocks.apply(
        partial(_remove_phrases, window), schema, find_repeated_phrases(blocks, window)
    )
    return cleaned.drop("block")


def find_repeated_phrases(blocks: Blocks, window: int) -> DataFrame:
    """Return verified ``phrase`` rows that cover all repeated passages in each ``block``."""
    anchors = blocks.tally(
        "anchors", lambda docs: _Windows(docs, window).anchor_counts()
    )
    windows = blocks.tally("windows", partial(_candidate_counts, window), anchors)
    return blocks.apply(
        partial(_extract_phrases, window), "phrase string", anchors.unionByName(windows)
    )


class _Windows:
    """Sliding word windows over a block's texts, identified by their start positions."""

    def __init__(self, docs: pa.RecordBatch, window: int) -> None:
        self.window = window
        self.words = split_words(docs["text"])
        ids, bounds = self.words.ids, self.words.bounds
        text_ends = bounds[segment_ids(bounds) + 1]
        self.starts = np.flatnonzero(np.arange(len(ids)) + window <= text_ends)

        ngrams_per_window = min(_RUNS_PER_WINDOW, (window + 1) // 2)
        hashes = np.pad(self.words.hashes()[ids], (0, window))
        self.runs = np.zeros(len(ids) + ngrams_per_window, np.uint64)
        for shift in range(window - ngrams_per_window + 1):
            self.runs *= _HASH_MULTIPLIER
            self.runs += hashes[shift : shift + len(self.runs)]
        min_hashes = self.runs[: len(ids)].copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(min_hashes, self.runs[shift : shift + len(ids)], out=min_hashes)
        # Minimum hashes are skewed towards zero. Multiply to redistribute them across all shards.
        self.anchors = distinct(min_hashes[self.starts] * _HASH_MULTIPLIER)

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors and how often each anchor's n-gram occurs in the block."""
        hashes = np.sort(self.runs * _HASH_MULTIPLIER)
        keys = self.anchors.keys
        return keys, np.searchsorted(hashes, keys, "right") - np.searchsorted(
            hashes, keys
        )

    def candidates(self, answers: pa.Table) -> tuple[np.ndarray, UniqueKeys]:
        """Return the start positions and digests of windows whose anchor repeats in the corpus."""
        starts = self.starts[(totals(answers, "anchors") > 1)[self.anchors.inverse]]
        digests = b"".join(map(xxhash.xxh3_128_digest, self.spell(starts)))
        return starts, distinct(np.frombuffer(digests, np.uint64).reshape(-1, 2))

    def spell(self, starts: np.ndarray) -> Iterator[bytes]:
        """Return the UTF-8 text of the windows at ``starts``, with single spaces between words."""
        padded_words = pc.binary_join_element_wise(
            self.words.vocabulary.cast(pa.string()), "", " "
        )
        data, bounds = flatten_binary_array(padded_words.take(self.words.ids))
        text = data.tobytes()
        ends = bounds[starts + self.window] - 1
        return (
            text[start:end]
            for start, end in zip(bounds[starts].tolist(), ends.tolist())
        )


def _candidate_counts(
    window: int, docs: pa.RecordBatch, answers: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    _, digests = _Windows(docs, window).candidates(answers)
    return digests.keys, np.bincount(digests.inverse)


def _extract_phrases(window: int, docs: pa.RecordBatch, answers: pa.Table) -> pa.Table:
    """Cover each repeated passage by selecting every ``window``-th window and the last one."""
    windows = _Windows(docs, window)
    starts, digests = windows.candidates(answers)
    is_repeated = (totals(answers, "windows") > 1)[digests.inverse]
    verified = starts[is_repeated]
    is_first = np.diff(verified, prepend=-2) != 1
    is_last = np.diff(verified, append=-2) != 1
    passage_starts = np.maximum.accumulate(np.where(is_first, verified, 0))
    is_selected = is_last | ((verified - passage_starts) % window == 0)
    phrase_ids = np.unique(digests.inverse[is_repeated][is_selected])
    return pa.table(
        {
            "phrase": pa.array(
                windows.spell(starts[digests.places[phrase_ids]]), pa.string()
            )
        }
    )


def _covered_word_mask(
    words: TokenizedTexts, phrases: pa.Array, window: int
) -> np.ndarray:
    """Match ``phrases`` against all texts with Aho-Corasick and return a mask of matched words."""
    width = max(1, -(-len(words.vocabulary).bit_length() // _DIGIT_BITS))
    phrase_words = split_words(phrases)
    id_map = pc.index_in(phrase_words.vocabulary, words.vocabulary).to_numpy()
    patterns = _encode_word_ids(id_map[phrase_words.ids], width)
    encoded = _encode_word_ids(words.ids, width)
    texts = [
        encoded[a * width : b * width] for a, b in zip(words.bounds, words.bounds[1:])
    ]

    pattern_length = window * width
    batch_size = max(1, _AUTOMATON_WORDS // window)
    coverage_deltas = np.zeros(len(words.ids) + 1, np.int64)
    for batch_start in range(0, len(phrases), batch_size):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for i in range(batch_start, min(batch_start + batch_size, len(phrases))):
            automaton.add_word(patterns[i * pattern_length : (i + 1) * pattern_length])
        automaton.make_automaton()
        for offset, text in zip(words.bounds, texts):
            if matches := [end_index for end_index, _ in automaton.iter(text)]:
                ends = offset + np.array(matches) // width + 1
                coverage_deltas[ends - window] += 1
                coverage_deltas[ends] -= 1
    return np.cumsum(coverage_deltas)[:-1] > 0


def _encode_word_ids(ids: np.ndarray, width: int) -> str:
    """Encode each word id as ``width`` digits, so automaton depth is independent of word length.

    The first digit uses a separate alphabet, which aligns matches to word boundaries.
    """
    shifts = _DIGIT_BITS * np.arange(width, dtype=np.int32)
    digits = (ids[:, None] >> shifts).astype(np.uint8) % (1 << _DIGIT_BITS) + ord(" ")
    digits[:, 0] += 1 << _DIGIT_BITS
    return digits.tobytes().decode("ascii")


def _remove_phrases(window: int, docs: pa.RecordBatch, phrases: pa.Table) -> pa.Table:
    words = split_words(docs["text"])
    removal_mask = _covered_word_mask(words, phrases["phrase"].combine_chunks(), window)
    n_removed = segment_sums(removal_mask, words.bounds)
    texts = docs["text"].to_pylist()
    spans = [[] for _ in range(len(docs))]
    for row in np.flatnonzero(n_removed):
        row_mask = removal_mask[words.bounds[row] : words.bounds[row + 1]]
        span_bounds = np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        ).tolist()
        spans[row] = list(zip(span_bounds[::2], span_bounds[1::2]))
        tokens = _WORD_WITH_WHITESPACE.findall(texts[row])
        texts[row] = "".join(
            token for token, drop in zip(tokens, row_mask.tolist()) if not drop
        )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pa.array(texts, pa.string()),
            "n_words": np.diff(words.bounds),
            "n_removed": n_removed,
            "removed": pa.array(spans, _SPANS_ARROW_TYPE),
        }
    )
