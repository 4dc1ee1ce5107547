"""Read corpus tables from a data directory, where each is stored as ``<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars.
- ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents.
- ``benchmark``: item_id and text of the questions to exclude from training data.
- ``pages``: page_id, url, html.
- ``conversations``: conv_id, turn, role, text.
"""

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
