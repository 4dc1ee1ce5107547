"""Hash formatted conversations to compare them with their source without shuffling the text."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.llm.chat import decode_conversations
from candlewick.runtime import materialized

_BATCH_ROWS = 1000
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(
    formatted: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Compute one digest row per conversation using only its token ids and loss mask.

    turns_sha256 hashes each turn as role, newline, text, newline; loss_sha256 hashes the text
    selected by the loss mask. Single-row (``whole``) conversations are hashed in the task that
    decodes them. Partial digests can't be merged, so the parts of any other conversation are
    streamed in order through one task, which keeps only one batch in memory at a time.
    """

    def hash_if_whole(text: Column) -> Column:
        return F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    decoded = materialized(
        decode_conversations(formatted, ranks_path).withColumns(
            {
                "n_turns": F.size("turns").cast("long"),
                "loss_chars": F.length("loss_text").cast("long"),
                "turns": hash_if_whole(F.array_join(lines, "")),
                "loss_text": hash_if_whole(F.col("loss_text")),
            }
        ),
        free_shuffles=True,
    )
    whole_digests = decoded.where("whole").withColumnsRenamed(
        {"turns": "turns_sha256", "loss_text": "loss_sha256"}
    )
    parts = (
        decoded.where("not whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
    )
    id_type = parts.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {id_type}, {_DIGEST_SCHEMA}")

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, key=lambda row: row["conv_id"])
        )
        while batch_rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    return whole_digests.select(schema.names).union(
        parts.mapInArrow(compute_digests, schema)
    )


def _digest_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    hex_digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **hex_digests}
