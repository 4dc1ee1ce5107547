"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """The words of some texts: those of text i are ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, which unlike its id is the same in every batch."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(filled).dictionary_encode()
    bounds = offsets(filled)[pieces.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def slice_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut a batch into even runs of whole texts, of at most ``size`` bytes plus one text."""
    if len(texts):
        starts = offsets(pc.binary_length(texts).to_numpy() + 1)
        count = -(-starts[-1] // size)
        cuts = np.flatnonzero(np.diff(starts[:-1] * count // starts[-1])) + 1
        yield from (slice(*run) for run in pairwise([0, *cuts.tolist(), len(texts)]))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of whole numbers between each two bounds; 0 for an empty run."""
    return np.diff(offsets(values)[bounds])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the bounds between the values."""
    values = values.cast(pa.large_binary())
    _, ends, data = values.buffers()
    bounds = np.frombuffer(ends, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
