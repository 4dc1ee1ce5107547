"""A keyed, merge-on-read Parquet table with atomic batch upserts.

Corrections span all years and tickers, so rewriting the affected partitions would rewrite the
table for every batch. Instead, each merge writes only its own rows to a separate folder (a slot),
and reads deduplicate by key. Slots are periodically compacted into one, sorted by key.

A commit marker lists the active slots, so partial writes are never visible. Inactive slots are
overwritten later. Only one writer at a time is supported.
"""

from collections.abc import Callable
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.operators.ordering import get_latest_per_key
from candlewick.runtime import create_literal_df
from candlewick.sources.markers import (
    MarkerLog,
    list_visible_names,
    exists,
    read_marker,
    get_folder_size,
    write_marker,
)

Transform = Callable[[DataFrame], DataFrame]

MERGE_NO_COLUMN = "merge_no"
MOST_FOLDERS = 32
_LAYOUT_FILE = "_layout.json"
# Files are sorted by key and use small pages, so a scan for a few keys skips nearly all pages.
_PAGE_ROWS = 1000


class MergedTable:
    """A merge-on-read table stored in ``folder``, empty until the first merge.

    By default, the latest merge wins for each key. ``combine`` overrides this rule: it receives
    rows with their merge number in ``MERGE_NO_COLUMN`` and reduces them to one per key.
    If it is order-independent and idempotent, batches can arrive out of order or be replayed.
    ``by_year`` names a date column in the key, used to partition the rows by year.
    ``grouped_by`` names a key column with few rows for any one value. Compaction then hash
    partitions on it, avoiding the extra sampling pass that range partitioning requires.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: list[str],
        combine: Transform | None = None,
        by_year: str | None = None,
        grouped_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._layout = {
            "schema": schema,
            "key": key,
            "by_year": by_year,
            "own_rule": bool(combine),
        }
        self._by_year = by_year
        self._grouped_by = grouped_by
        self._file_schema = StructType.fromDDL(
            f"{schema}, {MERGE_NO_COLUMN} int, deleted boolean"
        )
        self._combine = combine
        self._commits = MarkerLog(spark, f"{folder}/_commits")
        self._state = self._commits.last() or {"slots": [], "retired": [], "merges": 0}
        self.key = key

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self | None:
        """Open the merged table in ``folder``, or return None if it doesn't exist."""
        layout = read_marker(spark, f"{folder}/{_LAYOUT_FILE}")
        if layout and layout["own_rule"]:
            raise ValueError(
                f"only the job that keeps {folder} knows how to combine its rows"
            )
        if not layout:
            return None
        return cls(
            spark,
            folder,
            layout["schema"],
            layout["key"],
            by_year=layout.get("by_year"),
        )

    @property
    def merges(self) -> int:
        """The number of committed merges."""
        return self._state["merges"]

    @property
    def last_replaced(self) -> int:
        """The merge number of the latest ``replace``, or 0 if the table was never replaced."""
        return self._state.get("replaced", 0)

    def read(self, scope: Transform | None = None) -> DataFrame:
        """Return the current rows. ``scope`` filters on key columns before deduplication."""
        df = self._stored(self._slots)
        df = scope(df) if scope else df
        df = self._one_per_key(df) if self._overlapping else df
        return df.filter(~F.col("deleted")).drop(MERGE_NO_COLUMN, "deleted")

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions, for the caller to deduplicate."""
        return self._stored(self._slots).drop(MERGE_NO_COLUMN, "deleted")

    def last_merged(self) -> DataFrame:
        """Return the rows written or deleted by the merge that just completed."""
        return self._stored(self._slots[-1:]).drop(MERGE_NO_COLUMN, "deleted")

    def merge(
        self, rows: DataFrame, delete: Column | bool = False, as_given: bool = False
    ) -> None:
        """Upsert ``rows``, deleting those that match the ``delete`` condition.

        Without a ``combine`` rule, ``rows`` must have unique keys. ``as_given`` skips the combine
        step on write, in which case duplicate keys are allowed only if readers use ``versions``.
        """
        if len(self._slots) >= MOST_FOLDERS:
            self._compact(spared=0 if self._has_grown() else 1)
        slot = self._write(self._stamped(rows, delete, as_given))
        self._commit([*self._slots, slot], merges=self.merges + 1, overlapping=True)

    def merge_covering(self, rows: DataFrame) -> None:
        """Merge a full snapshot: keep only ``rows`` and drop all other keys."""
        self._commit(
            [self._write(self._stamped(rows))], merges=self.merges + 1, years={}
        )

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``. Old rows stay visible until the commit."""
        merge_no = self.merges + 1
        self._commit(
            [self._write(self._stamped(rows))],
            merges=merge_no,
            replaced=merge_no,
            years={},
        )

    def replace_year(self, rows: DataFrame, year: int) -> None:
        """Overwrite the ``year`` partition with that year's ``rows``, leaving other years intact."""
        slot = self._write(self._stamped(rows.filter(F.year(self._by_year) == year)))
        replaced_years = self._state.get("years", {}) | {str(year): self.merges + 1}
        slots = [*self._slots, slot]
        self._commit(
            slots,
            merges=self.merges + 1,
            years=replaced_years,
            overlapping=self._overlapping,
        )

    def compact_if_due(self) -> None:
        """Compact the table into one slot if it has grown enough to justify the cost."""
        if self._has_grown():
            self._compact(spared=0)

    @property
    def _slots(self) -> list[int]:
        """The active slot numbers, oldest first."""
        return self._state["slots"]

    @property
    def _overlapping(self) -> bool:
        """Whether a key may be visible in multiple slots. Replacing a year never causes overlap."""
        return len(self._slots) > 1 and self._state.get("overlapping", True)

    def _has_grown(self) -> bool:
        """Return whether the newer slots total at least 25% of the oldest slot's size."""
        sizes = [
            get_folder_size(self._spark, self._slot_folder(slot))
            for slot in self._slots
        ]
        return len(sizes) > 1 and sum(sizes[1:]) >= sizes[0] / 4

    def _compact(self, spared: int) -> None:
        """Compact all but the ``spared`` oldest slots into one, sorted by key for data skipping."""
        df = self._stored(self._slots[spared:])
        partition_col = self._grouped_by
        df = (
            df.repartition(partition_col)
            if partition_col
            else df.repartitionByRange(*self.key)
        )
        df = self._one_per_key(df)
        # Retain tombstones while an older slot may still contain the deleted rows.
        df = df if spared else df.filter(~F.col("deleted"))
        self._commit([*self._slots[:spared], self._write(df)])

    def _stored(self, slots: list[int]) -> DataFrame:
        if not slots:
            return create_literal_df(self._spark, [], self._file_schema.toDDL())
        reader = self._spark.read.schema(self._file_schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*map(self._slot_folder, slots))
        for year, min_merge_no in self._state.get("years", {}).items():
            in_other_year = F.year(self._by_year) != int(year)
            df = df.filter(in_other_year | (F.col(MERGE_NO_COLUMN) >= min_merge_no))
        return df

    def _stamped(
        self, rows: DataFrame, delete: Column | bool = False, as_given: bool = False
    ) -> DataFrame:
        versioned_df = rows.withColumns(
            {MERGE_NO_COLUMN: F.lit(self.merges + 1), "deleted": F.lit(delete)}
        )
        return (
            self._combine(versioned_df)
            if self._combine and not as_given
            else versioned_df
        )

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        deduplicated_df = (
            self._combine(rows)
            if self._combine
            else get_latest_per_key(rows, self.key, [MERGE_NO_COLUMN])
        )
        return deduplicated_df.select(self._file_schema.names)

    def _write(self, rows: DataFrame) -> int:
        self._commits.check_unchanged()
        if not exists(self._spark, f"{self._folder}/{_LAYOUT_FILE}"):
            if list_visible_names(self._spark, self._folder):
                raise FileExistsError(
                    f"{self._folder} holds something other than a merged table"
                )
            write_marker(self._spark, f"{self._folder}/{_LAYOUT_FILE}", self._layout)
        # Also reserve the slots retired by the last commit, as in-flight readers may still use them.
        reserved_slots = self._slots + self._state["retired"]
        slot = next(
            candidate for candidate in count() if candidate not in reserved_slots
        )
        output_df = rows.select(self._file_schema.names)
        partition_cols = {"year": F.year(self._by_year)} if self._by_year else {}
        writer = (
            output_df.withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, *self.key)
            .write
        )
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).option(
            "compression", "zstd"
        )
        writer.parquet(
            self._slot_folder(slot), mode="overwrite", partitionBy=list(partition_cols)
        )
        return slot

    def _commit(self, slots: list[int], **state_updates: object) -> None:
        retired_slots = [slot for slot in self._slots if slot not in slots]
        state = self._state | state_updates | {"slots": slots, "retired": retired_slots}
        self._commits.append(state)
        self._state = state

    def _slot_folder(self, slot: int) -> str:
        return f"{self._folder}/slot-{slot}"
