"""Compute exact BPE token counts, skipping merges for pre-tokens known to be a single token.

Merges never cross pre-token boundaries. However, a vocabulary string does not always encode as one
token, because the merge rules may not produce it. Every vocabulary string is therefore encoded once
up front, and those that yield a single token are then counted by lookup.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlewick.llm.rows import sanitize_text
from candlewick.llm.tokenizer_files import (
    BYTE_LEVEL_SPLIT,
    build_tokenizer,
    read_definition,
)

# Byte-level tokenizers map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {byte: 0x100 + rank for rank, byte in enumerate(_UNPRINTABLE)}
_LATIN = "".join(map(chr, range(0x250)))
_BEYOND_LATIN = re.compile(f"[^{re.escape(_LATIN)}]")
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_KEY_LENGTH = 64
# SentencePiece's space marker.
_METASPACE = "\u2581"
_METASPACE_WORD = re.compile(f"{_METASPACE}*+[^{_METASPACE}]++|{_METASPACE}++")


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row of ``docs`` (doc_id, text).

    Counts match ``sentencepiece`` for a ``.model`` file and ``tokenizers`` otherwise, without
    adding BOS or EOS tokens. A special token appearing in a text counts as ordinary text with
    ``sentencepiece`` and as one token with ``tokenizers``.

    Null and empty texts have zero counts. Rows are counted independently, regardless of id. Empty
    input returns no rows, and other columns are ignored.
    """
    counter_cls = (
        SentencePieceCounter if str(tokenizer_path).endswith(".model") else TokenCounter
    )
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        counter_cls.prepare(tokenizer_path)
    )

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(*broadcast_args.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(
        "doc_id", n_bytes, token_count(sanitize_text()).alias("n_tokens")
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token when used as a pre-token."""
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    strings = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(string for string in strings if len(model.tokenize(string)) == 1)


class TokenCounter:
    """Per-task token counter backed by a ``tokenizers`` definition."""

    def __init__(self, definition: str, single_tokens: frozenset[str]) -> None:
        self._tokenizer = build_tokenizer(definition)
        self._whole = single_tokens
        self._merge = self._tokenizer.model.tokenize
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        pre_tokenizer = json.loads(definition)["pre_tokenizer"] or {}
        self._byte_level = (
            self._tokenizer.normalizer is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._split = regex.compile(BYTE_LEVEL_SPLIT).findall
        self._split_latin = _compile_latin_pattern(BYTE_LEVEL_SPLIT).findall
        self._piece_counts = _BoundedCache(
            lambda piece: self._count_piece(_to_byte_symbols(piece))
        )
        self._splits_alike = _BoundedCache(self._probe)

    @staticmethod
    def prepare(path: str | None) -> tuple[str, frozenset[str]]:
        """Return the constructor arguments: the tokenizer JSON and its single-token strings."""
        definition = read_definition(path)
        tokenizer = build_tokenizer(definition)
        added = tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added):
            raise ValueError("only added tokens that match literally are supported")
        return definition, find_single_token_strings(tokenizer)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        parts = self._special.split(text)
        return (
            len(parts) - 1 + sum(self._count_ordinary(part) for part in parts if part)
        )

    def _count_ordinary(self, text: str) -> int:
        non_latin = set(_BEYOND_LATIN.findall(text))
        if self._byte_level and all(
            self._splits_alike[character] for character in non_latin
        ):
            pieces = self._split(text) if non_latin else self._split_latin(text)
            return sum(map(self._piece_counts.__getitem__, pieces))
        return sum(map(self._count_piece, self._library_pieces(text)))

    def _count_piece(self, piece: str) -> int:
        return 1 if piece in self._whole else len(self._merge(piece))

    def _library_pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [p for p, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _probe(self, character: str) -> bool:
        """Check that both regex engines agree on a character's class; newer Unicode may differ."""
        sample = character.join(["a", "1", "!", ""])
        return list(map(_to_byte_symbols, self._split(sample))) == self._library_pieces(
            sample
        )


class SentencePieceCounter:
    """Per-task token counter backed by a SentencePiece BPE model.

    These models have no pre-tokenizer. However, if no piece spans a word and a following space, no
    merge does either, so normalised words with their leading spaces can be used as pre-tokens.
    """

    def __init__(self, model: bytes, single_tokens: frozenset[str]) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._whole = single_tokens
        self._word_counts = _BoundedCache(self._count_word)

    @classmethod
    def prepare(cls, path: str) -> tuple[bytes, frozenset[str]]:
        """Return the constructor arguments: the model bytes and its single-token strings."""
        model = Path(path).read_bytes()
        counter = cls(model, frozenset())
        pieces = counter._processor.id_to_piece(
            list(range(counter._processor.vocab_size()))
        )
        if any(_METASPACE in piece.lstrip(_METASPACE) for piece in pieces):
            raise ValueError(
                "only models whose pieces stay within a word are supported"
            )
        return model, frozenset(
            piece for piece in pieces if counter._count_word(piece) == 1
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        words = _METASPACE_WORD.findall(self._processor.normalize(text))
        counts = list(map(self._word_counts.__getitem__, words))
        return len(self._processor.encode(text)) if None in counts else sum(counts)

    def _count_word(self, word: str) -> int | None:
        """Count a word's tokens, or return None if renormalising it alone would change it."""
        if word in self._whole:
            return 1
        for variant in (word.removeprefix(_METASPACE), word):
            if self._processor.normalize(variant) == word:
                return len(self._processor.encode(variant))
        return None


class _BoundedCache(dict):
    """Cache that computes values on a miss, stores only short keys, and is cleared when full."""

    def __init__(self, compute: Callable[[str], int | None]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> int | None:
        if len(key) > _MAX_CACHED_KEY_LENGTH:
            return self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Expand character classes for Latin text so the faster ``re`` engine can run the pattern."""

    def expand_class(character_class: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(character_class[0], _LATIN)))}]"

    return re.compile(re.sub(r"\[.*?\]|\\p\{\w+\}|\\[sS]", expand_class, pattern))


def _to_byte_symbols(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
