"""Compute corpus-wide counts for the keys in each block of documents.

Joining one row per n-gram to a count table costs many times the size of the text. Instead, the
documents are stored in blocks of bounded size. Each block sends its sorted distinct keys and their
counts to the shards that own them. Each shard aggregates the counts and responds with only the
totals, in request order, so a key is shuffled once per block and positions are never shuffled. Keys
are hashes and are deduplicated per block, so shards stay balanced regardless of corpus skew.

A shard serves at most a few thousand blocks. Larger corpora use tree aggregation: several groups of
shards send requests to a parent level as if they were blocks. No task therefore receives even the
most frequent key more than a few thousand times, and rows stay densely packed at any scale.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    build_binary_array,
    offsets,
    flatten_binary_array,
    slice_by_bytes,
)
from candlewick.runtime import materialized

# Bytes of text per block. A task's working memory is a few dozen times this.
BLOCK_BYTES = 4 << 20

_REQUEST_SCHEMA = "shard long, size long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, totals binary, n_counted long"
_BLOCKS_A_GROUP = 4096


class UniqueKeys(NamedTuple):
    """Distinct keys in ascending order, one input index for each, and the inverse indices."""

    keys: np.ndarray
    places: np.ndarray
    inverse: np.ndarray


def distinct(keys: np.ndarray) -> UniqueKeys:
    """Sort and deduplicate keys, where each key is a 64-bit hash or a row of such hashes."""
    key_columns = np.atleast_2d(keys.T)
    order = (
        np.argsort(key_columns[0])
        if len(key_columns) == 1
        else np.lexsort(key_columns[::-1])
    )
    sorted_columns = key_columns[:, order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (sorted_columns[:, 1:] != sorted_columns[:, :-1]).any(axis=0)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first) - 1
    return UniqueKeys(keys[order[is_first]], order[is_first], inverse)


@dataclass(frozen=True)
class Blocks:
    """Documents materialized in shared storage as compressed blocks with unique ids."""

    table: DataFrame
    count: int

    @classmethod
    def store(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Pack rows into blocks in input order, without a shuffle. ``text`` must be non-null."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"], block_bytes):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(
                        sink, batch.schema, options=options
                    ) as writer:
                        writer.write_batch(batch[row_slice])
                    yield pa.record_batch({"docs": [sink.getvalue().to_pybytes()]})

        serialized = docs.mapInArrow(serialize_blocks, "docs binary")
        table = materialized(
            serialized.withColumn("block", F.monotonically_increasing_id())
        )
        return cls(table, table.count())

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and add a ``block`` column to the result.

        If ``side_input`` is given, ``func`` also receives its rows for the same block.
        """

        def process_block(
            block: pa.Table | pa.RecordBatch, *side_tables: pa.Table
        ) -> pa.Table:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            stream = pa.ipc.open_stream(block["docs"][0].as_buffer(), options=options)
            result = func(stream.read_next_batch(), *side_tables)
            return result.append_column(
                "block", pa.repeat(block["block"][0], len(result))
            )

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from process_block(batch.slice(row_index, 1)).to_batches()

        schema = f"{schema}, block long"
        if side_input is None:
            return self.table.mapInArrow(process_batches, schema)
        cogrouped = (
            _realias_columns(self.table)
            .groupBy("block")
            .cogroup(side_input.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda block, rows: process_block(block, rows), schema
        )

    def tally(
        self,
        topic: str,
        count: Callable[..., tuple[np.ndarray, np.ndarray]],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Sum counts by key across blocks. ``count`` returns a block's distinct keys and counts.

        Pass the result to ``apply`` as its side input and decode it there with ``totals``. The
        ``n_counted`` column sums to the number of distinct keys with a positive total.
        """
        n_groups, n_shards = _plan_request_groups(max(1, self.count))
        requests = self.apply(
            lambda *rows: _build_requests(*count(*rows), n_shards),
            _REQUEST_SCHEMA,
            side_input,
        )
        group = F.pmod(F.xxhash64("block"), F.lit(n_groups))
        responses = _process_requests(
            requests.withColumn("group", group), n_groups, n_shards
        )
        return responses.withColumn("topic", F.lit(topic))


def totals(responses: pa.Table, topic: str) -> np.ndarray:
    """Return the corpus-wide totals of a block's distinct keys for ``topic``, in key order."""
    return _decode_totals(responses.filter(pc.equal(responses["topic"], topic)))


def _plan_request_groups(n_requesters: int) -> tuple[int, int]:
    """Return the number of groups and the number of requesters per group."""
    n_groups = -(-n_requesters // _BLOCKS_A_GROUP)
    return n_groups, -(-n_requesters // n_groups)


def _process_requests(questions: DataFrame, n_groups: int, n_shards: int) -> DataFrame:
    """Compute responses to the requests sent to ``n_groups`` groups of ``n_shards`` shards."""
    if n_groups == 1:
        return questions.groupBy("shard").applyInArrow(
            lambda requests: _build_responses(requests), _RESPONSE_SCHEMA
        )
    n_parent_groups, fan_in = _plan_request_groups(n_groups)

    def build_parent_requests(requests: pa.Table) -> pa.Table:
        keys, sums = _sum_counts_by_key(requests)
        group = requests["group"][0].as_py()
        shard = requests["shard"][0].as_py()
        rows = _build_requests(keys.keys, sums, n_shards * fan_in)
        for name, value in {
            "block": group * n_shards + shard,
            "group": group % n_parent_groups,
        }.items():
            rows = rows.append_column(name, pa.repeat(value, len(rows)))
        return rows

    keyed_requests = questions.withColumn(
        "asker", F.col("group") * n_shards + F.col("shard")
    )
    schema = f"{_REQUEST_SCHEMA}, block long, group long"
    parent_requests = keyed_requests.groupBy("asker").applyInArrow(
        build_parent_requests, schema
    )
    parent_responses = _process_requests(
        parent_requests, n_parent_groups, n_shards * fan_in
    )
    cogrouped = (
        _realias_columns(keyed_requests)
        .groupBy("asker")
        .cogroup(parent_responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(_build_responses, _RESPONSE_SCHEMA)


def _realias_columns(rows: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references in a cogroup with a derived DataFrame."""
    return rows.select([F.col(name).alias(name) for name in rows.columns])


def _build_requests(keys: np.ndarray, counts: np.ndarray, n_shards: int) -> pa.Table:
    """Partition sorted keys by hash range into one request row per shard."""
    shard_ids = ((np.atleast_2d(keys.T)[0] >> 32) * np.uint64(n_shards) >> 32).astype(
        np.int64
    )
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    bounds = np.append(starts, len(keys))
    key_bytes = keys.nbytes // max(1, len(keys))
    return pa.table(
        {
            "shard": shard_ids[starts],
            "size": np.diff(bounds),
            "keys": build_binary_array(keys, bounds * key_bytes),
            "counts": _to_varints(counts, bounds),
        }
    )


def _sum_counts_by_key(questions: pa.Table) -> tuple[UniqueKeys, np.ndarray]:
    counts = _from_varints(
        flatten_binary_array(questions["counts"].combine_chunks())[0]
    )
    hashes = flatten_binary_array(questions["keys"].combine_chunks())[0].view(np.uint64)
    keys = distinct(hashes.reshape(len(counts), -1))
    return keys, np.bincount(keys.inverse, counts).astype(np.int64)


def _build_responses(
    questions: pa.Table, from_above: pa.Table | None = None
) -> pa.Table:
    """Build responses from the shard's local sums, or from the parent level's totals if given."""
    keys, sums = _sum_counts_by_key(questions)
    n_counted = np.zeros(len(questions), np.int64)
    if from_above is None:
        n_counted[0] = np.count_nonzero(sums)
    else:
        sums, n_counted[0] = (
            _decode_totals(from_above),
            from_above["n_counted"].to_numpy().sum(),
        )
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "totals": _to_varints(
                sums[keys.inverse], offsets(questions["size"].to_numpy())
            ),
            "n_counted": n_counted,
        }
    )


def _decode_totals(responses: pa.Table) -> np.ndarray:
    return _from_varints(
        flatten_binary_array(responses.sort_by("shard")["totals"].combine_chunks())[0]
    )


def _to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each segment as one binary: seven data bits per byte, high bit to continue."""
    widths = np.maximum(1, (np.frexp(values)[1] + 6) // 7)
    starts = offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127) | (has_more << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return build_binary_array(data, starts[bounds])


def _from_varints(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for byte_offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > byte_offset)
        values[pending] = values[pending] << 7 | data[ends[pending] - byte_offset] & 127
    return values
