"""Filter documents by quality using line-level boilerplate classification.

Two heuristic rules reject texts that are too short or too repetitive. A linear-chain conditional
random field (CRF) labels each line as content or boilerplate, taking neighbouring lines into
account. Texts that pass the rules are filtered on the fraction of characters in content lines.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    offsets,
    flatten_binary_array,
    segment_ids,
    segment_sums,
    slice_by_bytes,
    split_words,
)
from candlewick.llm.crf import ChainCrf, fit_crf
from candlewick.llm.rows import sample_labelled_docs, sanitize_text

# Per-line model features. Shares are fractions of words, so one outlier can't dominate a long line.
LINE_FEATURES = (
    "log_words",
    "word_length",
    "symbol_share",
    "punctuation_share",
    "digit_share",
    "capitals_share",
    "short_word_share",
    "stutter_share",
    "repeat_share",
    "fragment",
    "duplicate",
)
_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = "[.?!…。][\"'”’)]?$"
# Bytes of text a task processes at once. Working memory is a few dozen times this size.
_SLICE_BYTES = 1 << 19
_RUN_LINES = 8
_SEQUENCE_LINES = 24
_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A word counts as repeated if it is part of an n-gram of ``repeat_window`` words that occurs
    more than once in the text.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def assess_quality(
    docs: DataFrame, model: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row of ``docs`` (doc_id, text), independently of its id.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (failed
    a heuristic rule), kept, content_share and boilerplate_lines (zero-based). Blank lines are not
    labelled. Null and empty texts have zero counts and fail. A share exactly at a threshold
    passes. Empty input returns no rows, and other columns are ignored.
    """
    return docs.select("doc_id", _assessment_column(model, rules).alias("v")).select(
        "doc_id", "v.*"
    )


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return docs.filter(_assessment_column(model, rules)["kept"])


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    max_docs: int = 3000,
) -> ChainCrf:
    """Train the line classifier on at most ``max_docs`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad). Labels are document-level, so training
    sequences concatenate a short run of lines from each document. This teaches the model that
    labels occur in runs and can change. If either class is missing, the returned model labels
    every line as content.
    """

    @F.arrow_udf("array<array<double>>")
    def extract_line_features(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_Lines(texts[chunk], rules).by_text() for chunk in chunks]
        )

    labelled_docs = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, "quality", max_docs
    )
    doc_features = labelled_docs.select("row.*", "label").select(
        F.xxhash64("doc_id", "text").alias("draw"),
        (F.col("label").cast("int") > 0).alias("good"),
        extract_line_features(sanitize_text()).alias("lines"),
    )
    start = F.pmod("draw", F.greatest(F.size("lines") - _RUN_LINES + 1, F.lit(1))).cast(
        "int"
    )
    runs = doc_features.withColumn("lines", F.slice("lines", start + 1, _RUN_LINES))
    sample = runs.orderBy("draw").limit(max_docs).collect()

    features = np.array([line for run in sample for line in run.lines])
    line_labels = np.array([run.good for run in sample for _ in run.lines], int)
    if len(set(line_labels)) < 2:
        return ChainCrf(np.zeros(len(LINE_FEATURES)), 1.0, np.zeros((2, 2)))
    shape = (-(-len(line_labels) // _SEQUENCE_LINES), _SEQUENCE_LINES)
    sequence_indices = np.resize(np.arange(len(line_labels)), shape)
    return fit_crf(features[sequence_indices], line_labels[sequence_indices])


def _assessment_column(model: ChainCrf, rules: QualityRules) -> Column:
    @F.arrow_udf(_ASSESSMENT_SCHEMA)
    def assess_texts(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_assess_batch(texts[chunk], model, rules) for chunk in chunks]
        )

    return assess_texts(sanitize_text())


def _assess_batch(
    texts: pa.Array, model: ChainCrf, rules: QualityRules
) -> pa.StructArray:
    lines = _Lines(texts, rules)
    emissions = np.split(model.emissions(lines.features), lines.bounds[1:-1])
    is_content = np.array(
        [label for scores in emissions for label in model.viterbi(scores)], bool
    )

    columns = {
        name: segment_sums(counts, lines.bounds)
        for name, counts in lines.counts.items()
    }
    n_words = columns["n_words"]
    is_repetitive = 100 * columns["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    content_chars = segment_sums(lines.counts["word_chars"] * is_content, lines.bounds)
    content_share = content_chars / np.maximum(columns["word_chars"], 1)
    columns |= {
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(
            offsets(~is_content)[lines.bounds], lines.numbers[~is_content]
        ),
    }
    return pa.record_batch(columns).to_struct_array()


class _Lines:
    """Counts and features for non-blank lines. Text i spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, rules: QualityRules) -> None:
        lines_by_text = pc.split_pattern(texts, "\n")
        all_lines = lines_by_text.flatten()
        line_bounds = lines_by_text.offsets.to_numpy()
        vocabulary, ids, word_bounds = split_words(all_lines)
        nonblank = np.flatnonzero(np.diff(word_bounds))
        text_indices = segment_ids(line_bounds)[nonblank]
        self.bounds = np.searchsorted(nonblank, line_bounds)
        self.numbers = nonblank - line_bounds[text_indices]

        def sum_by_line(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values, word_bounds[nonblank], dtype=np.int64)

        def map_to_words(vocabulary_values) -> np.ndarray:
            return np.asarray(vocabulary_values)[ids]

        lengths = map_to_words(pc.utf8_length(vocabulary))
        line_codes = all_lines.dictionary_encode().indices.to_numpy()[nonblank]
        is_duplicate = np.ones(len(nonblank), bool)
        is_duplicate[
            np.unique(text_indices << 32 | line_codes, return_index=True)[1]
        ] = False
        repeats_previous = np.diff(ids, prepend=-1) == 0
        repeats_previous[word_bounds[nonblank]] = False
        n_words = np.diff(word_bounds)[nonblank]
        n_chars = sum_by_line(lengths)
        symbols, punctuation, digits = (
            map_to_words(_count_characters(vocabulary, characters))
            for characters in (_SYMBOLS, string.punctuation, string.digits)
        )
        n_repeats = sum_by_line(
            _repeated_word_mask(ids, word_bounds[line_bounds], rules.repeat_window)
        )
        self.counts = {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": sum_by_line(symbols),
            "n_dup_lines": is_duplicate,
            "n_repeat_words": n_repeats,
        }

        last_words = vocabulary.take(ids[word_bounds[nonblank + 1] - 1])
        ends_sentence = np.asarray(pc.match_substring_regex(last_words, _SENTENCE_END))
        features = {
            "log_words": np.log(np.minimum(n_words, 200)),
            "word_length": np.log(n_chars / n_words),
            "symbol_share": sum_by_line(symbols > 0) / n_words,
            "punctuation_share": sum_by_line(punctuation > 1) / n_words,
            "digit_share": sum_by_line(digits > 0) / n_words,
            "capitals_share": sum_by_line(map_to_words(pc.utf8_is_upper(vocabulary)))
            / n_words,
            "short_word_share": sum_by_line(lengths <= 3) / n_words,
            "stutter_share": sum_by_line(repeats_previous) / n_words,
            "repeat_share": n_repeats / n_words,
            "fragment": ~ends_sentence / n_words,
            "duplicate": is_duplicate,
        }
        self.features = np.column_stack([features[name] for name in LINE_FEATURES])

    def by_text(self) -> pa.ListArray:
        """Return the line feature vectors grouped by text."""
        row_offsets = np.arange(len(self.features) + 1) * len(LINE_FEATURES)
        line_features = pa.ListArray.from_arrays(row_offsets, self.features.ravel())
        return pa.ListArray.from_arrays(self.bounds, line_features)


def _count_characters(strings: pa.Array, ascii_characters: str) -> np.ndarray:
    data, bounds = flatten_binary_array(strings)
    return segment_sums(
        np.isin(np.arange(256), list(ascii_characters.encode()))[data], bounds
    )


def _repeated_word_mask(
    ids: np.ndarray, text_bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same text."""
    text_indices = segment_ids(text_bounds).astype(ids.dtype)
    starts = np.flatnonzero(
        np.arange(len(ids)) + window <= text_bounds[text_indices + 1]
    )
    rows = np.column_stack(
        [text_indices[starts], *(ids[starts + k] for k in range(window))]
    )
    key_type = pa.binary(rows.itemsize * (window + 1))
    keys = pa.Array.from_buffers(
        key_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    ngram_ids = keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(ids), bool)
    for k in range(window):
        mask[repeated_starts + k] = True
    return mask
