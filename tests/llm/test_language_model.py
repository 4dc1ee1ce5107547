import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlewick.llm import blocks
from candlewick.llm.language_model import score_documents
from candlewick.llm.queries import language_model_scores
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
    words_of,
)

BEGIN, END = object(), object()


class NaiveModel:
    """Reference interpolated n-gram model, computed recursively without an automaton."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.grams = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(order):
                    self.grams[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.grams if not history]

    def events(self, text) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + words_of(ascii_lower(text)) + [END]
        positions = range(self.order - 1, len(tokens))
        return [(tuple(tokens[i - self.order + 1 : i]), tokens[i]) for i in positions]

    def chance(self, history: tuple, token) -> float:
        ngram_count = self.grams[history, token]
        history_count = self.histories[history]
        if not history:
            return (ngram_count + 1) / (history_count + len(self.vocabulary) + 1)
        pseudocount = 4 * max(history_count, 1) ** 0.75
        return (ngram_count + pseudocount * self.chance(history[1:], token)) / (
            history_count + pseudocount
        )


def naive_scores(rows: list[tuple], is_held_out, order: int = 3) -> list[tuple]:
    model = NaiveModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(events := model.events(text)),
            sum(model.grams[(), token] > 0 for _, token in events),
            model.histories[()],
            sum(math.log10(model.chance((), token)) for _, token in events),
            sum(math.log10(model.chance(*event)) for event in events),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_reference(spark, like_a_cluster, order):
    rng = random.Random(order)
    rows = [
        (n, " ".join(rng.choices("aabcDe", k=rng.randrange(400))))
        for n in range(10, 50)
    ]
    rows += make_edge_case_docs()
    held_out = F.col("doc_id") % 3 == 0
    scores = score_documents(
        create_docs_df(spark, rows), held_out, order, block_bytes=2000
    )
    expected = naive_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
    )
    assert_same_rows(scores.drop("perplexity"), expected)


def test_scores_match_reference_with_multilevel_sharding(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCKS_A_GROUP", 4)
    rows = [(n, generate_text(n % 25, 60)) for n in range(40)]
    scores = score_documents(
        create_docs_df(spark, rows), F.col("doc_id") > 30, 2, block_bytes=200
    )
    assert_same_rows(
        scores.drop("perplexity"), naive_scores(rows, lambda doc_id: doc_id > 30, 2)
    )


def test_reference_model_probabilities_sum_to_one():
    model = NaiveModel(["a b a c", "a b", ""], order=3)
    for history in [
        (BEGIN, BEGIN),
        (BEGIN, "a"),
        ("a", "b"),
        ("c", "a"),
        ("new", "new"),
    ]:
        total = sum(
            model.chance(history, token) for token in [*model.vocabulary, "unknown"]
        )
        assert total == pytest.approx(1)


def test_sample_document_scores_match_reference(spark, small_market):
    rows = read_sample_rows(small_market, "documents", "doc_id", "text")
    expected = naive_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(
        language_model_scores(spark, small_market).drop("perplexity"), expected
    )


def test_held_out_text_scores_higher_in_training_word_order(spark):
    words = words_of(generate_text("known", 60))
    rows = [(n, " ".join(words)) for n in range(4)] + [(-1, " ".join(sorted(words)))]
    scores = score_documents(
        create_docs_df(spark, rows), F.col("doc_id") <= 0
    ).collect()
    reordered, original = sorted(row for row in scores if row.held_out)
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > original.base_score > reordered.score
    assert original.perplexity == pytest.approx(10 ** (-original.score / 61))


@pytest.mark.parametrize("rows", [[], [(1, "only held out")]])
def test_empty_training_set(spark, rows):
    scores = score_documents(create_docs_df(spark, rows), F.lit(True))
    assert_same_rows(scores, [(1, True, 4, 0, 0, 0.0, 0.0, 1.0)] * len(rows))
