"""Publish a job's files to a folder, replacing its previous output and preserving other files."""

import uuid
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources import task_files
from candlewick.sources.markers import MarkerLog, get_qualified_uri
from candlewick.sources.tables import get_sibling_path, replace_table

cloudpickle.register_pickle_by_value(task_files)


def publish(files: DataFrame, folder: str) -> DataFrame:
    """Write each non-null ``content`` to ``folder``/``path`` and return the other columns.

    Each run stages its files in its own folder under ``<folder>_runs`` and writes a manifest before
    publishing any of them, so a rerun can identify them after a failure. Files from earlier runs
    that this run doesn't rewrite are moved to its ``retired`` subfolder.
    """
    spark = files.sparkSession
    runs_folder = get_sibling_path(folder, "runs")
    run_log = MarkerLog(spark, f"{runs_folder}/_published")
    previous_run_ids = (run_log.last() or {"runs": []})["runs"]
    run_id = f"{run_log.length + 1:06d}-{uuid.uuid4().hex[:8]}"
    staging_dir, retired_dir = (
        f"{runs_folder}/{run_id}/{name}" for name in ("drafts", "retired")
    )

    flagged = files.withColumn("written", F.col("content").isNotNull())
    write = partial(task_files.write_contents, get_qualified_uri(spark, staging_dir))
    staged = flagged.mapInArrow(write, flagged.drop("content").schema)
    manifest = replace_table(staged, f"{runs_folder}/{run_id}/names")
    run_log.append({"runs": [*previous_run_ids, run_id]})
    _move(_get_written_paths(manifest), staging_dir, folder)
    if previous_run_ids:
        previous_manifests = spark.read.parquet(
            *[f"{runs_folder}/{name}/names" for name in previous_run_ids]
        )
        _move(
            _get_written_paths(previous_manifests).subtract(
                _get_written_paths(manifest)
            ),
            folder,
            retired_dir,
        )
        run_log.append({"runs": [run_id]})
    return manifest.drop("written")


def _get_written_paths(names: DataFrame) -> DataFrame:
    return names.filter("written").select("path")


def _move(names: DataFrame, source: str, target: str) -> None:
    spark = names.sparkSession
    move = partial(
        task_files.move_files,
        get_qualified_uri(spark, source),
        get_qualified_uri(spark, target),
    )
    names.mapInArrow(move, names.schema).count()
