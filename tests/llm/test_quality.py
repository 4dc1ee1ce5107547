from collections import Counter
from itertools import product

import numpy as np
import pytest

from candlewick.llm.crf import ChainCrf, fit_crf, marginals
from candlewick.llm.quality import assess_quality, drop_low_quality, fit_line_model
from candlewick.llm.queries import train_line_model, quality_rules
from candlewick.llm.tables import table
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
    words_of,
)


def naive_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def menu(seed: int) -> str:
    return (
        " | ".join(
            word * 2 for word in words_of(generate_text(seed, 12).replace(".", ""))
        )
        + " |"
    )


@pytest.fixture(scope="module")
def model(spark, market):
    return train_line_model(spark, market)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product([0, 1], repeat=7)))
    scores = paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    best_path = ChainCrf(np.ones(1), 0.0, transitions).viterbi(emissions)
    assert best_path == paths[scores.argmax()].tolist()
    node_marginals, transition_counts = marginals(emissions[None], transitions)
    path_probs = np.exp(scores) / np.exp(scores).sum()
    assert node_marginals[0] == pytest.approx(path_probs @ paths)
    assert transition_counts[0, 1] == pytest.approx(
        path_probs @ (paths[:, :-1] < paths[:, 1:]).sum(axis=1)
    )


def test_crf_outperforms_per_line_baseline_on_noisy_features():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(0, 2, (400, 3)), 8, axis=1)
    features = (labels + rng.normal(0, 0.8, labels.shape))[..., None]
    crf = fit_crf(features[:200], labels[:200])
    decoded = np.array(
        [crf.viterbi(crf.emissions(line_features)) for line_features in features[200:]]
    )
    baseline_accuracy = np.mean((features[200:, :, 0] > 0.5) == labels[200:])
    assert np.mean(decoded == labels[200:]) > baseline_accuracy + 0.1


def test_edge_case_counts_match_reference(spark, model):
    five_gram = "a b c d e"
    rows = [
        *make_edge_case_docs(),
        (10, f"{five_gram} {generate_text(1, 40)} {five_gram}"),
        (11, f"{five_gram} {generate_text(1, 39)} {five_gram}"),
        (12, "<a> & b\n\n\n<a> & b\n<a> & b\r\n \n \n#*$%|"),
        (13, "la " * 6),
        (14, generate_text(2, 9)),
        (15, generate_text(2, 10)),
    ]
    report = assess_quality(create_docs_df(spark, rows), model).collect()
    assert_same_rows(
        [row[:7] for row in report],
        [(doc_id, *naive_counts(text)) for doc_id, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in report)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, model, rows):
    report = assess_quality(create_docs_df(spark, rows), model)
    assert_same_rows(report, [(1, 0, 0, 0, 0, 0, True, False, 0.0, [])] * len(rows))


def test_filters_documents_by_content_ratio(spark, model):
    article = [generate_text(seed, 60).replace("\n", " ") for seed in range(4)]
    mostly_content = (1, "\n".join([menu(1), menu(2), "", *article, menu(3)]))
    mostly_boilerplate = (2, "\n".join([*map(menu, range(10, 18)), article[0]]))
    docs = create_docs_df(spark, [mostly_content, mostly_content, mostly_boilerplate])
    report = assess_quality(docs, model).select("doc_id", "kept", "boilerplate_lines")
    assert_same_rows(report, [(1, True, [0, 1, 7])] * 2 + [(2, False, list(range(8)))])
    assert_same_rows(
        drop_low_quality(docs, model),
        create_docs_df(spark, [mostly_content, mostly_content]),
    )


def test_keeps_prose_without_punctuation_or_with_contact_details(spark, model):
    # The email address and phone number are synthetic test data.
    unpunctuated = " ".join(words_of(generate_text(1, 200).replace(".", "")))
    with_contact_details = " ".join(
        [*words_of(generate_text(2, 40)), "jo.9@post.example.org +1 (415) 555-0134"]
    )
    assert (
        drop_low_quality(
            create_docs_df(spark, [(1, unpunctuated), (2, with_contact_details)]), model
        ).count()
        == 2
    )


@pytest.mark.parametrize("labels", [[], [(6, 0), (6, 1), (None, 1), (4, None), (1, 1)]])
def test_falls_back_to_rule_based_filtering_without_both_label_classes(spark, labels):
    docs = create_docs_df(spark, make_edge_case_docs())
    model = fit_line_model(docs, create_df(spark, labels, "doc_id long, quality int"))
    assert all(
        row.kept != row.base_failed for row in assess_quality(docs, model).collect()
    )


def test_per_class_recall_on_held_out_documents(spark, market):
    docs = table(spark, market, "documents")
    labels = table(spark, market, "labels")
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    predictions = assess_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in predictions.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 9 * max(confusion_matrix[0, True], 1)


def test_sample_document_counts_match_reference(spark, small_market):
    rows = read_sample_rows(small_market, "documents", "doc_id", "text")
    report = quality_rules(spark, small_market).collect()
    assert_same_rows(
        [row[:7] for row in report],
        [(doc_id, *naive_counts(text)) for doc_id, text in rows],
    )
