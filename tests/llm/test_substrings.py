import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from candlewick.llm import blocks, substrings
from candlewick.llm.batches import split_words
from candlewick.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from candlewick.llm.substrings import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    words_of,
)


def naive_removal(rows: list[tuple], window: int) -> list[tuple]:
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = []
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, cleaned_text, len(words), len(removed_positions)))
    return result


@pytest.mark.parametrize("window", [1, 8, 35])
def test_passage_removal_matches_brute_force(spark, like_a_cluster, window):
    rng = random.Random(window)
    shared_words = words_of(generate_text("shared", 120))
    rows = make_edge_case_docs()
    for doc_id in range(10, 70):
        start = rng.randrange(60)
        length = rng.choice([34, 35, 36, 60])
        passage = rng.choice([" ", "\n", " \t "]).join(
            shared_words[start : start + length]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 20)} {passage} {generate_text(-doc_id, doc_id % 3)}",
            )
        )
    rows += [(70, "la " * 35), (71, "lu " * 36), (72, "to and fro " * 40)]
    rows += [(73, ("w" * 9000 + " ") * 40)]
    rows += [(n, " ".join(rng.choices("ab", k=60))) for n in range(80, 90)]
    cleaned = remove_repeated_passages(
        create_docs_df(spark, rows), window, block_bytes=3000
    ).collect()
    actual = [
        (r.doc_id, " ".join(words_of(r.text)), r.n_words, r.n_removed) for r in cleaned
    ]
    assert_same_rows(actual, naive_removal(rows, window))


def test_removes_passage_repeated_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCKS_A_GROUP", 8)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text('shared' if n % 3 == 0 else -n, 50)}",
        )
        for n in range(45)
    ]
    cleaned = remove_repeated_passages(
        create_docs_df(spark, rows), block_bytes=300
    ).collect()
    actual = [
        (r.doc_id, " ".join(words_of(r.text)), r.n_words, r.n_removed) for r in cleaned
    ]
    assert_same_rows(actual, naive_removal(rows, 35))


def test_preserves_remaining_whitespace_and_respects_document_boundaries(spark):
    rows = [
        (1, "p\n\nq a b c r\ts"),
        (2, "a b  c"),
        (3, "A b c"),
        (4, " x y"),
        (5, "z x y z"),
    ]
    assert_same_rows(
        remove_repeated_passages(create_docs_df(spark, rows).coalesce(1), window=3),
        [
            (1, "p\n\nq r\ts", 7, 3, [{"start": 2, "end": 5}]),
            (2, "", 3, 3, [{"start": 0, "end": 3}]),
            *[(doc_id, text, len(text.split()), 0, []) for doc_id, text in rows[2:]],
        ],
    )


def test_matches_phrases_across_multiple_automata(monkeypatch):
    monkeypatch.setattr(substrings, "_AUTOMATON_WORDS", 2)
    words = split_words(pa.array(["a b c d", "d c d a", "b"]))
    covered_mask = substrings._covered_word_mask(words, pa.array(["a b", "c d"]), 2)
    assert covered_mask.tolist() == [True] * 4 + [False, True, True, False, False]


def test_empty_input(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, market):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{market}/documents.parquet").create_view("documents")
        expected = conn.sql(SUBSTRING_DEDUP_SQL).to_arrow_table()
    actual = substring_dedup(spark, market)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
