import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from candlewick.llm.queries import token_counts
from candlewick.llm.token_counts import (
    SentencePieceCounter,
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from candlewick.llm.tokenizer_files import build_tokenizer, read_definition
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_docs_df, make_edge_case_docs, read_sample_rows

TEXT_FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<|", " ", "  ", "\n", "'s", "'LL", "the", "12", "\x85"]
)


def count_reference_tokens(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request) -> tuple[Tokenizer, TokenCounter]:
    definition = read_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    tokenizer = build_tokenizer(definition)
    return tokenizer, TokenCounter(definition, find_single_token_strings(tokenizer))


@settings(max_examples=500)
@given(st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join))
def test_counts_match_reference_tokenizer(pair, text):
    assert pair[1].count(text) == count_reference_tokens(pair[0], text)


def test_counts_match_across_unicode_categories_and_versions(pair):
    high_code_points = random.Random(1).sample(range(0xE000, 0x33500), 4000)
    for character in map(chr, [*range(0x3100), *high_code_points]):
        text = f"a{character}'s 1{character} !{character}  {character}"
        assert pair[1].count(text) == count_reference_tokens(pair[0], text), hex(
            ord(character)
        )


def test_single_token_strings_exclude_tokens_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}
    assert (
        TokenCounter(tokenizer.to_str(), find_single_token_strings(tokenizer)).count(
            "abc"
        )
        == 2
    )


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_docs(), (9, "a<|endoftext|> b")]], ids=["none", "odd"]
)
def test_count_tokens_handles_edge_cases(spark, rows):
    tokenizer = build_tokenizer(read_definition())
    expected = [
        (doc_id, len((text or "").encode()), count_reference_tokens(tokenizer, text))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(create_docs_df(spark, rows)), expected)


@pytest.fixture(scope="module")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def piece_pair(piece_model) -> tuple[SentencePieceProcessor, SentencePieceCounter]:
    counter = SentencePieceCounter(*SentencePieceCounter.prepare(piece_model))
    return SentencePieceProcessor(model_file=piece_model), counter


@settings(max_examples=1000)
@given(
    st.lists(
        TEXT_FRAGMENTS | st.sampled_from(["▁", "<s>", " " * 19]) | st.text(max_size=4)
    )
)
def test_sentencepiece_counts_match_reference_tokenizer(piece_pair, parts):
    text = "".join(parts)
    assert piece_pair[1].count(text) == len(piece_pair[0].encode(text))


def test_sentencepiece_single_tokens_include_only_whole_words(piece_model):
    _, single_token_words = SentencePieceCounter.prepare(piece_model)
    assert "▁the" in single_token_words
    assert not single_token_words & {"<s>", "<0x0A>", "ing"}


def test_sentencepiece_counts_on_edge_cases_and_sample_documents(
    spark, small_market, piece_model, piece_pair
):
    rows = [
        *make_edge_case_docs(),
        *read_sample_rows(small_market, "documents", "doc_id", "text"),
    ]
    expected = [
        (doc_id, len(piece_pair[0].encode(text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(create_docs_df(spark, rows), piece_model).drop("n_bytes"), expected
    )


def test_token_counts_on_sample_documents(spark, small_market):
    tokenizer = build_tokenizer(read_definition())
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := count_reference_tokens(tokenizer, text),
            count > 1024,
        )
        for doc_id, text in read_sample_rows(
            small_market, "documents", "doc_id", "text"
        )
    ]
    assert_same_rows(token_counts(spark, small_market), expected)
