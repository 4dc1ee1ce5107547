"""Spark session utilities for shared scratch storage, configuration and parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_ROWS_PER_TASK = 10_000
_MOST_ROWS_A_TASK = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/candlewick/{purpose}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder so they survive executor loss.

    Unlike ``DataFrame.checkpoint``, this gives later steps column pruning and accurate size
    statistics. With ``free_shuffles``, Spark deletes the upstream shuffle files as soon as the
    table is written instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "step")
    with (
        setting(spark, _SHUFFLE_CLEANUP_CONF, "true")
        if free_shuffles
        else nullcontext()
    ):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def read_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch to executor disk within the context, leaving memory free for tasks.

    Otherwise every action rereads the batch's files, without column pruning or predicate pushdown.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config option, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def without_dictionaries(spark: SparkSession, columns: Iterable[str]) -> Iterator[None]:
    """Temporarily disable Parquet dictionary encoding for ``columns``.

    Dictionary lookups slow down writes of high-cardinality columns such as prices.
    """
    with ExitStack() as stack:
        for name in columns:
            stack.enter_context(
                setting(spark, f"parquet.enable.dictionary#{name}", "false")
            )
        yield


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that caps rows per task and uses all cores given enough rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(1, parallelism, math.ceil(rows / _MOST_ROWS_A_TASK))


def round_up_to_core_multiple(spark: SparkSession, tasks: int) -> int:
    """Round task counts above the core count up to a multiple of it to fill the last wave."""
    num_cores = spark.sparkContext.defaultParallelism
    return tasks if tasks <= num_cores else num_cores * math.ceil(tasks / num_cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition rows that are expensive to process, such as whole files, across all cores.

    Input that already has at least one partition per core is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores, key)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python tasks of ``createDataFrame``."""
    structs = F.array([F.struct([F.lit(value) for value in row]) for row in rows])
    typed_structs = structs.cast(f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(F.inline(typed_structs))
    return df if rows else df.limit(0)
