"""Score documents with an n-gram model trained on the corpus itself.

The model is never pruned, collected or broadcast. N-grams are counted in shards, and each block of
documents fetches the counts it needs, builds that part of the backoff automaton and
traverses it. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.backoff import BackoffAutomaton, CorpusSize, NGrams, Smoothing
from candlewick.llm.batches import segment_sums, split_words
from candlewick.llm.blocks import BLOCK_BYTES, Blocks, distinct, totals
from candlewick.llm.rows import sanitize_text
from candlewick.runtime import materialized

# Sequence boundary markers. Words never contain spaces, so they can't be mistaken for a marker.
_BOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" begin"))
_EOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" end"))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCORES_SCHEMA = (
    "held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that aren't ``held_out``, then score all documents.

    Tokens are ASCII-lowercased words plus one EOS token. For each row of ``docs`` (doc_id, text),
    returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under add-one unigrams), score (under the model) and perplexity.

    A null or empty text has only the EOS token. Duplicate rows are each trained on and scored. A
    null ``held_out`` is treated as false. Without training data, every score is 0. Empty input
    returns no rows, and other columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    rows = docs.select("doc_id", sanitize_text().alias("text"), is_held_out)
    blocks = Blocks.store(rows, block_bytes)
    # Count one n-gram length at a time, so shuffle files only ever hold n-grams of a single length.
    counts = [
        materialized(
            blocks.tally(str(n), partial(_count_training_ngrams, n)), free_shuffles=True
        )
        for n in range(1, order + 1)
    ]
    train_totals = (
        blocks.apply(_training_size, "texts long, tokens long")
        .groupBy()
        .sum("texts", "tokens")
    )
    vocab_size = counts[0].agg(F.sum("n_counted"))
    size = CorpusSize(
        *(value or 0 for value in (*train_totals.first(), *vocab_size.first()))
    )

    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, {_SCORES_SCHEMA}"
    model = reduce(DataFrame.unionByName, counts)
    scores = blocks.apply(
        partial(_score_block, order, size, smoothing), schema, model
    ).drop("block")
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _TokenStream:
    """A block's texts concatenated into a single array of token ids."""

    def __init__(self, docs: pa.RecordBatch) -> None:
        words = split_words(pc.ascii_lower(docs["text"]))
        self.end = len(words.vocabulary)
        self.tokens = np.insert(words.ids, words.bounds[1:], self.end)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self._hashes = np.append(words.hashes(), _EOS_HASH)[self.tokens]

    def gram_keys(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        keys = self._hashes
        while True:
            yield keys
            history = np.roll(keys, 1)
            history[self.bounds[:-1]] = _BOS_HASH
            keys = (history ^ history >> 29) * _HASH_MULTIPLIER + self._hashes


def _training_mask(docs: pa.RecordBatch) -> np.ndarray:
    return ~docs["held_out"].to_numpy(zero_copy_only=False)


def _training_size(docs: pa.RecordBatch) -> pa.Table:
    lengths = np.diff(split_words(docs["text"]).bounds)[_training_mask(docs)] + 1
    return pa.table({"texts": [len(lengths)], "tokens": [lengths.sum()]})


def _count_training_ngrams(
    length: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Count a block's n-grams. Those only in held-out texts are still requested, with count 0."""
    stream = _TokenStream(docs)
    ngrams = distinct(next(islice(stream.gram_keys(), length - 1, None)))
    is_training = np.repeat(_training_mask(docs), np.diff(stream.bounds))
    return ngrams.keys, np.bincount(
        ngrams.inverse[is_training], minlength=len(ngrams.keys)
    )


def _score_block(
    order: int,
    size: CorpusSize,
    smoothing: Smoothing,
    docs: pa.RecordBatch,
    answers: pa.Table,
) -> pa.Table:
    stream, levels = _TokenStream(docs), []
    for length, keys in enumerate(islice(stream.gram_keys(), order), 1):
        ngrams = distinct(keys)
        levels.append(
            NGrams(ngrams.places, ngrams.inverse, totals(answers, str(length)))
        )
    automaton = BackoffAutomaton(stream.tokens, stream.end, levels, size, smoothing)
    token_counts = levels[0].counts[levels[0].ending_at]
    starts = stream.bounds[:-1]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": np.diff(stream.bounds),
            "n_known": segment_sums(token_counts > 0, stream.bounds),
            "train_tokens": np.full(len(docs), size.tokens),
            "base_score": np.add.reduceat(np.log10(size.add_one(token_counts)), starts),
            "score": np.add.reduceat(automaton.traverse(stream.tokens), starts),
        }
    )
