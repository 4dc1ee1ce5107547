import re

import numpy as np
import pytest

from candlewick.llm.mixing import fit_mixture, fit_rates
from candlewick.llm.queries import DOMAIN_TARGETS, domain_mixing
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
    words_of,
)

DOMAIN_ALPHABETS = {"north": "aeinorst", "south": "bdgklmuy"}
LABELLED_SCHEMA = "text string, domain string"
MEMBERSHIP_SCHEMA = "n_rows long, n_tokens long, posteriors array<double>, rate double"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(("learn", n), 200, DOMAIN_ALPHABETS[domain]), domain)
        for domain in DOMAIN_ALPHABETS
        for n in range(5)
    ]
    return create_docs_df(
        spark,
        [*rows, (None, "north"), ("text", None), ("text", "other")],
        LABELLED_SCHEMA,
    )


def compute_expected_tokens(rates: list, domain: str) -> float:
    return sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rates)


def test_expected_token_counts_match_targets(spark, labelled, like_a_cluster):
    rows = [
        (n, generate_text(n, 40, DOMAIN_ALPHABETS["north" if n % 5 else "south"]))
        for n in range(100, 700)
    ]
    mixed_domain_row = (99, "ae in or bd gk lm")
    docs = create_docs_df(spark, [*rows, mixed_domain_row, *make_edge_case_docs()[:-2]])
    mixture = fit_mixture(
        docs, labelled, {"north": 1, "south": 3, "unlabelled": 5}, 20_000
    )
    rates = mixture.document_rates(docs).collect()

    token_counts = [(row.doc_id, len(words_of(row.text))) for row in docs.collect()]
    assert_same_rows([row[:2] for row in rates], token_counts)
    assert [
        compute_expected_tokens(rates, domain) for domain in DOMAIN_ALPHABETS
    ] == pytest.approx([5000, 15_000], rel=0.005)
    assert mixture.expected == pytest.approx(
        [compute_expected_tokens(rates, domain) for domain in DOMAIN_ALPHABETS]
    )
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates)
    assert all(row.rate == 0 for row in rates if not row.n_tokens)
    assert (
        0.05 < next(row for row in rates if row.doc_id == 99).posteriors["north"] < 0.95
    )
    assert sum(row.copies * row.n_tokens for row in rates) == pytest.approx(
        20_000, rel=0.1
    )

    sample = mixture.sample(docs)
    assert sample.columns == docs.columns
    expected_copies = [
        (row.doc_id, n + 1, "mine") for row in rates for n in range(row.copies)
    ]
    assert_same_rows(sample.select("doc_id", "copy", "key"), expected_copies)


@pytest.mark.parametrize(
    ("wanted", "best_rates"),
    [
        ([200.0, 100.0], [7 / 3, 2 / 3]),
        ([100.0, 0.0], [20 / 17, 0]),
        ([900.0, 900.0], [3, 3]),
    ],
    ids=["exact", "held at zero", "held at the ceiling"],
)
def test_fit_rates_converges_to_least_squares_solution(spark, wanted, best_rates):
    memberships = create_df(
        spark, [(2, 50, [0.8, 0.2], 1.0), (1, 100, [0.2, 0.8], 1.0)], MEMBERSHIP_SCHEMA
    )
    rates, _ = fit_rates(
        memberships.coalesce(1), wanted, max_rate=3, tolerance=1e-4, max_steps=100
    )
    fitted_rates = [row.rate for row in rates.orderBy("n_tokens").collect()]
    assert fitted_rates == pytest.approx(best_rates, abs=0.01)


def test_underrepresented_domain_meets_target_or_logs_shortfall(
    spark, labelled, caplog
):
    rows = [
        (n, generate_text(n, 100, DOMAIN_ALPHABETS["north" if n else "south"]))
        for n in range(500)
    ]
    docs = create_docs_df(spark, rows)
    targets = {"north": 1, "south": 1}
    rates = fit_mixture(docs, labelled, targets).document_rates(docs).collect()
    assert [
        compute_expected_tokens(rates, domain) for domain in DOMAIN_ALPHABETS
    ] == pytest.approx([25_000] * 2, rel=0.005)
    assert "tokens wanted" not in caplog.text

    fit_mixture(docs, labelled, targets, max_rate=8)
    assert "domain south: 25000 tokens wanted, 800 expected" in caplog.text


def test_rates_are_uniform_without_labels(spark):
    docs = create_docs_df(spark, make_edge_case_docs())
    mixture = fit_mixture(docs, create_df(spark, [], LABELLED_SCHEMA), {"north": 1})
    expected = [
        (doc_id, float(bool(words_of(text)))) for doc_id, text in make_edge_case_docs()
    ]
    assert_same_rows(mixture.document_rates(docs).select("doc_id", "rate"), expected)


def test_handles_empty_input_and_rejects_negative_targets(spark, labelled):
    docs = create_docs_df(spark, [])
    assert (
        fit_mixture(docs, labelled, {"north": 1}).document_rates(docs).collect() == []
    )
    with pytest.raises(ValueError):
        fit_mixture(docs, labelled, {"north": 2, "south": -1})


def test_mixes_sample_documents_without_python_udfs(spark, market):
    query = domain_mixing(spark, market)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", query._jdf.queryExecution().toString()
    )
    rates = query.collect()
    total_tokens = sum(row.n_tokens for row in rates)
    proportions = {
        domain: compute_expected_tokens(rates, domain) / total_tokens
        for domain in DOMAIN_TARGETS
    }
    assert proportions == pytest.approx(DOMAIN_TARGETS, abs=0.005)

    language_by_id = dict(read_sample_rows(market, "documents", "doc_id", "lang"))
    labelled_ids = {
        doc_id for (doc_id,) in read_sample_rows(market, "labels", "doc_id")
    }
    held_out = [row for row in rates if row.doc_id not in labelled_ids]
    predictions = {
        row.doc_id: max(row.posteriors, key=row.posteriors.get) for row in held_out
    }
    is_correct = [
        domain == language_by_id[doc_id]
        for doc_id, domain in predictions.items()
        if domain != "low_quality"
    ]
    assert len(is_correct) > 0.8 * len(predictions) and np.mean(is_correct) > 0.97
