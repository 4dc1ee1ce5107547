"""Encode conversations as token ids with a loss mask, and decode them again.

Each text is tokenized separately. The control markers between texts are reserved ids outside the
vocabulary, inserted after tokenization, so no token crosses a mask boundary and no text can inject
a marker. Control strings inside texts are also escaped to keep the rendered form unambiguous::

    <s>[SYS]Be brief.[/SYS][INST]What ends a turn?[/INST][REPLY]The mark <\\/s> does.</s>
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.llm.batches import offsets
from candlewick.llm.rows import sanitize_text
from candlewick.llm.tokenizer_files import build_encoding, read_ranks

_BOS_MARKER = "<s>"
# Opening and closing turn markers for each role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles are rendered by name, with markers before the name, before the text and after the text.
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
# Reserved ids are assigned in this order, after the vocabulary and one id left for end-of-text.
CONTROL_MARKERS = (
    _BOS_MARKER,
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    *_CUSTOM_ROLE_MARKERS,
)

_BATCH_TOKENS = 1 << 18
_POSITION_SCHEMA = "section long, part int, whole boolean"
_FORMATTED_SCHEMA = (
    "n_turns long, input_ids array<int>, loss_mask array<boolean>, formatted string"
)
_DECODED_SCHEMA = "turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    ranks_path: str | None = None,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closing_mark: bool = False,
    section_turns: int = 4096,
    part_tokens: int = 1 << 18,
) -> DataFrame:
    """Tokenize ``turns`` (conv_id, turn, role, text) into training rows using a ``tiktoken`` file.

    Returns conv_id, section, part, whole, n_turns, input_ids, loss_mask and formatted (the rendered
    text). To bound task size, each range of ``section_turns`` turn numbers forms a separate
    section. Within a section, a new part starts at the next turn boundary once the current part
    reaches ``part_tokens`` tokens. Concatenated in section and part order, the rows contain every
    turn; each starts with the BOS marker. A typical conversation is a single part in section 0,
    and only such rows are flagged ``whole``.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null conv_id form one conversation.
    Empty input returns no rows, and other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.floor(F.col("turn") / section_turns).alias("section"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    # A null sentinel row sorts first in section 0 and flags conversations with other sections.
    split_conv_ids = (
        rows.where(~F.col("section").eqNullSafe(0)).select("conv_id").distinct()
    )
    sorted_turns = (
        rows.unionByName(
            split_conv_ids.withColumn("section", F.lit(0)), allowMissingColumns=True
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = _output_schema(rows, _FORMATTED_SCHEMA)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(ranks.value)
        input_rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = (
            (
                *metadata,
                len(part),
                *codec.splice(part, trained_roles, train_on_closing_mark),
            )
            for metadata, part in _encode_parts(input_rows, codec, part_tokens)
        )
        for batch_rows in _batch_by_size(
            output_rows, lambda row: len(row[-2]), _BATCH_TOKENS
        ):
            yield _to_record_batch(batch_rows, schema)

    return sorted_turns.mapInArrow(format_batches, schema)


def decode_conversations(
    formatted: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Decode formatted rows using only their token ids and loss mask, to audit the model input.

    Returns conv_id, section, part, whole, turns (role and text), loss_text (all text selected by
    the loss mask) and formatted_chars. The decoded turns match the input turns exactly.
    """
    rows = formatted.select(
        "conv_id", "section", "part", "whole", "input_ids", "loss_mask"
    )
    ranks = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = _output_schema(rows, _DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(ranks.value)
        for batch in batches:
            metadata = zip(*(column.to_pylist() for column in batch.columns[:4]))
            input_ids, masks = (
                [np.asarray(row.values) for row in column]
                for column in batch.columns[4:]
            )
            yield _to_record_batch(
                [
                    (*meta, *codec.decode(ids, mask))
                    for meta, ids, mask in zip(metadata, input_ids, masks)
                ],
                schema,
            )

    return rows.mapInArrow(decode_batches, schema)


class Escaper:
    """Reversibly escapes control strings by inserting a backslash after their first character.

    If that position already has backslashes, one more is added. All other text is unchanged.
    """

    def __init__(self, control_strings: Iterable[str]) -> None:
        parts = [(control[0], control[1:]) for control in control_strings]
        reserved = {first for first, _ in parts} | {"\\"}
        if any(not rest or reserved & set(rest) for _, rest in parts):
            raise ValueError(
                "a control string must not hold a backslash or the start of another"
            )
        pattern = "|".join(
            rf"{re.escape(first)}(?=\\*+{re.escape(rest)})" for first, rest in parts
        )
        self._plain = re.compile(f"({pattern})")
        self._escaped = re.compile(rf"({pattern})\\")

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._escaped.sub(r"\1", text)


class _Turn(NamedTuple):
    """An encoded and rendered turn. The last two segments are its content and closing marker."""

    role: str
    segments: list[list[int]]
    rendered: str

    def size(self) -> int:
        return sum(map(len, self.segments))


class _Codec:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = build_encoding(ranks)
        self.escaper = Escaper(CONTROL_MARKERS)
        self.first_reserved = self.encoding.n_vocab + 1
        self.reserved = {
            marker: [self.first_reserved + i]
            for i, marker in enumerate(CONTROL_MARKERS)
        }

    def encode(self, row: dict) -> _Turn:
        """Encode a turn as alternating marker and escaped text segments, starting with a marker."""
        role = row["role"]
        text = self.escaper.escape(row["text"])
        opening, closing = _ROLE_MARKERS.get(role, _CUSTOM_ROLE_MARKERS[1:])
        role_prefix = (
            []
            if role in _ROLE_MARKERS
            else [_CUSTOM_ROLE_MARKERS[0], self.escaper.escape(role)]
        )
        pieces = [*role_prefix, opening, text, closing]
        segments = [
            self.encoding.encode_ordinary(piece) if i % 2 else self.reserved[piece]
            for i, piece in enumerate(pieces)
        ]
        return _Turn(role, segments, "".join(pieces))

    def splice(
        self,
        turns: list[_Turn],
        trained_roles: Sequence[str],
        train_on_closing_mark: bool,
    ) -> tuple[np.ndarray, np.ndarray, str]:
        """Concatenate turns into token ids, a loss mask and rendered text.

        Prefix sums of the segment lengths give the mask boundaries. These are recorded in a
        difference array, whose prefix sum is the mask.
        """
        segments = [
            self.reserved[_BOS_MARKER],
            *(ids for turn in turns for ids in turn.segments),
        ]
        starts = offsets([len(ids) for ids in segments])
        closing_indices = np.cumsum([len(turn.segments) for turn in turns])
        trained_closing_indices = closing_indices[
            [turn.role in trained_roles for turn in turns]
        ]
        mask_deltas = np.zeros(starts[-1] + 1, np.int8)
        mask_deltas[starts[trained_closing_indices - 1]] += 1
        mask_deltas[starts[trained_closing_indices + train_on_closing_mark]] -= 1
        ids = np.fromiter(chain.from_iterable(segments), np.int32, starts[-1])
        text = _BOS_MARKER + "".join(turn.rendered for turn in turns)
        return ids, np.cumsum(mask_deltas[:-1]) > 0, text

    def decode(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[tuple[str, str]], str, int]:
        role_by_marker = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}
        turns, loss_texts, formatted_chars = [], [], 0
        for start, end in pairwise(
            [*np.flatnonzero(ids >= self.first_reserved), len(ids)]
        ):
            marker = CONTROL_MARKERS[ids[start] - self.first_reserved]
            content_ids = ids[start + 1 : end]
            content_mask = mask[start + 1 : end]
            escaped = self.encoding.decode(content_ids.tolist())
            formatted_chars += len(marker) + len(escaped)
            if marker == _CUSTOM_ROLE_MARKERS[0]:
                role_by_marker[_CUSTOM_ROLE_MARKERS[1]] = self.escaper.unescape(escaped)
            elif marker in role_by_marker:
                turns.append((role_by_marker[marker], self.escaper.unescape(escaped)))
            if not content_mask.all():
                escaped = self.encoding.decode(content_ids[content_mask].tolist())
            loss_texts.append(self.escaper.unescape(escaped))
        return turns, "".join(loss_texts), formatted_chars


def _encode_parts(
    rows: Iterable[dict], codec: _Codec, part_tokens: int
) -> Iterator[tuple[tuple, list[_Turn]]]:
    """Encode sorted rows into parts, yielding ((conv_id, section, part, whole), turns) for each."""
    for (conv_id, section), section_rows in groupby(
        rows, key=itemgetter("conv_id", "section")
    ):
        first_row = next(section_rows)
        has_other_sections = first_row["text"] is None
        turns = map(
            codec.encode,
            section_rows if has_other_sections else chain([first_row], section_rows),
        )
        parts = pairwise(chain(_batch_by_size(turns, _Turn.size, part_tokens), [None]))
        for part_index, (part, next_part) in enumerate(parts):
            is_whole = (
                section == 0
                and part_index == 0
                and next_part is None
                and not has_other_sections
            )
            yield (conv_id, section, part_index, is_whole), part


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Yield a batch whenever its total size reaches ``target_size``, then any remaining items."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _output_schema(df: DataFrame, columns_ddl: str) -> StructType:
    id_type = df.schema["conv_id"].dataType.simpleString()
    return StructType.fromDDL(f"conv_id {id_type}, {_POSITION_SCHEMA}, {columns_ddl}")


def _to_record_batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=to_arrow_schema(schema))
