"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.llm.pii.boosting import fit_trees
from candlewick.llm.pii.candidates import PREFILTER_PATTERN, find_candidates
from candlewick.llm.pii.examples import generate_synthetic_examples
from candlewick.llm.pii.model import isotonic_fit
from candlewick.llm.pii.patterns import RULE_BASED_KINDS, find_rule_based_spans
from candlewick.llm.pii.redaction import find_personal_data, redact_personal_data
from candlewick.llm.queries import personal_data, train_span_model
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_docs_df, make_edge_case_docs, read_sample_rows

TEXT_FRAGMENTS = [
    *"@.-+_ (a0:é",
    "a@b.c",
    "255.",
    "256",
    "1.2.3.4",
    "4111 1111",
    "+44",
    " at ",
    " dot ",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


def naive_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        weighted = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return sum(d - 9 * (d > 9) for d in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(spark)


@settings(max_examples=1000)
@given(TEXTS)
def test_rule_based_spans_match_reference_regexes(text):
    assert find_rule_based_spans(text) == naive_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not (
        find_candidates(text) or naive_spans(text)
    )


@pytest.mark.parametrize("unit", ["a", "7", "a.", "1 ", "a@", "+1", "a:", "a-", "A1"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_rule_based_spans(unit * 100_000)
    find_candidates(unit * 100_000)
    assert time.process_time() - start_time < 3


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 100, (2000, 4))
    labels = (features[:, 0] > 20) ^ (features[:, 2] > 30)
    trees = fit_trees(features[:1000], labels[:1000])
    assert np.mean((trees.margins(features[1000:]) > 0) == labels[1000:]) > 0.99


def test_isotonic_fit_pools_adjacent_violators():
    thresholds, probabilities = isotonic_fit(
        np.array([0, 1, 2, 2, 3.0]), np.array([0, 1, 0, 1, 1.0])
    )
    assert thresholds.tolist() == [0, 1, 2, 3] and probabilities == pytest.approx(
        [0, 2 / 3, 2 / 3, 1]
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=7).withColumn(
        "doc_id", F.xxhash64("text")
    )
    expected, predicted = (
        {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}
        for df in (examples, find_personal_data(examples, model))
    )
    assert len(expected & predicted) > 0.97 * len(expected) and len(
        expected & predicted
    ) > 0.95 * len(predicted)


def test_redaction_depends_on_context_and_format(spark, model):
    redactions = {
        "😀 mail jo.9@post.example.org or 10.0.0.255": "😀 mail [EMAIL] or [IP]",
        "ring +44 (20) 7946-0958 today": "ring [PHONE] today",
        "paid 4111111111111111 5555555555554444 twice": "paid [CARD] [CARD] twice",
        "reach kim [at] example [dot] org soon": "reach [EMAIL] soon",
        "ask at (415) 555-0134 anytime": "ask at [PHONE] anytime",
        "my phone is 4155550134 now": "my phone is [PHONE] now",
        "with SSN 123-45-6789 here": "with SSN [NATIONAL_ID] here",
        "send to DE89370400440532013000 please": "send to [IBAN] please",
        "was born 1984-03-12 in town": "was born [BIRTH_DATE] in town",
        f'set token = "{"3fa9" * 10}" first': 'set token = "[SECRET]" first',
    }
    non_pii_texts = [
        "my order is 4155550134 now",
        "was published 1984-03-12 in town",
        f"see commit {'3fa9' * 10} first",
        "from 1914-1918 at 10:30:15, version 300.1.2.3, pi 3.14159265358979",
    ]
    cases = list((redactions | dict(zip(non_pii_texts, non_pii_texts))).items())
    input_rows, expected_rows = (
        [(n, case[i]) for n, case in enumerate(cases)] for i in (0, 1)
    )
    redacted = redact_personal_data(
        create_docs_df(spark, input_rows + make_edge_case_docs()), model
    )
    assert_same_rows(
        redacted, create_docs_df(spark, expected_rows + make_edge_case_docs())
    )


def test_edge_cases_and_empty_input(spark, model):
    rows = [*make_edge_case_docs(), (7, "word " * 50_000 + "a@b.org")]
    span_starts = find_personal_data(create_docs_df(spark, rows), model).selectExpr(
        "doc_id", "spans.start"
    )
    assert_same_rows(
        span_starts,
        [*((doc_id, []) for doc_id, _ in make_edge_case_docs()), (7, [250_000])],
    )
    assert find_personal_data(create_docs_df(spark, []), model).collect() == []


def test_sample_document_spans_match_reference(spark, market):
    texts = dict(read_sample_rows(market, "documents", "doc_id", "text"))
    report = personal_data(spark, market).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = naive_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULE_BASED_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert row.spans.count("secret") == texts[row.doc_id].lower().count('token = "')
