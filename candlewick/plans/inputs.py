"""Readers for the market tables in a data folder, and preprocessing shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators import scores as score_operators
from candlewick.operators.bars import current_bars
from candlewick.operators.features import feature_rows
from candlewick.runtime import new_scratch_folder
from candlewick.sources import statement_files
from candlewick.sources.tables import read_input
from candlewick.streaming import feeds

# Each table is stored as <name>.parquet. The three file tables each hold a folder's contents,
# with one row per file.
TABLES = {
    "daily_bars": schemas.DELIVERIES_SCHEMA,
    "model_scores": schemas.SCORE_DELIVERIES_SCHEMA,
    "selections": schemas.SELECTIONS_SCHEMA,
    "listings": schemas.LISTINGS_SCHEMA,
    "price_files": schemas.TEXT_FILES_SCHEMA,
    "statement_files": schemas.TEXT_FILES_SCHEMA,
    "workbooks": schemas.BINARY_FILES_SCHEMA,
}
_ARRIVAL_ORDER = {
    "daily_bars": "row_id",
    "model_scores": "score_id",
    "price_files": "modified_at",
    "statement_files": "modified_at",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_input(spark, get_table_path(data_dir, name), TABLES[name])


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay a table as a stream of micro-batches."""
    source_path = get_table_path(data_dir, name)
    landing_folder = new_scratch_folder(spark, f"{name}-landing")
    return feeds.replay(
        spark, source_path, TABLES[name], _ARRIVAL_ORDER[name], landing_folder
    )


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records."""
    return table(spark, data_dir, "daily_bars")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each bar in the feed."""
    return current_bars(deliveries(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature rows from the current bars."""
    return feature_rows(bars(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current scores from external models."""
    return score_operators.get_current_scores(table(spark, data_dir, "model_scores"))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores for bars that have a label."""
    return score_operators.outcomes(scores(spark, data_dir), bars(spark, data_dir))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores to their feature rows, dropping unmatched scores."""
    return score_operators.prediction_table(
        scores(spark, data_dir), features(spark, data_dir)
    )


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed financial statement files."""
    return statement_files.statements(table(spark, data_dir, "statement_files"))
