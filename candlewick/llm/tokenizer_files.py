"""Load tokenizer vocabulary files. They are read on the driver, so executors don't need them."""

import base64
import os
from pathlib import Path

from tiktoken import Encoding
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k"
# Pre-tokenization regex for byte-level tokenizers.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    return _resolve_path(path, ".json").read_text(encoding="utf-8")


def build_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read ``tiktoken`` token ranks, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    fields = _resolve_path(path, ".tiktoken").read_bytes().split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


def build_encoding(ranks: dict[bytes, int]) -> Encoding:
    """Build a lossless encoding without special tokens.

    The pre-tokenizer overflows on a million consecutive spaces, so such runs are split into chunks.
    """
    pattern = BYTE_LEVEL_SPLIT.replace(r"\s+(?!", r"\s{1,100000}(?!")
    return Encoding(
        "byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _resolve_path(path: str | None, extension: str) -> Path:
    return (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY + extension)
    )
