"""Run Candlewick jobs. Folders may be on any file system that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.jobs import conversion, features, prices, statements, training
from candlewick.jobs.dashboard import Dashboard
from candlewick.jobs.promotion import ModelRegistry
from candlewick.jobs.stages import BatchPipeline
from candlewick.models.forest import ForestSettings
from candlewick.operators import dashboard
from candlewick.operators.bars import current_bars
from candlewick.plans.catalog import all_queries
from candlewick.runtime import create_literal_df
from candlewick.sources.tables import read_input, replace_table
from candlewick.sources.workbooks import DATA_SHEET
from candlewick.streaming import bars as live
from candlewick.streaming import feeds
from candlewick.streaming.files import FileFeatures
from candlewick.streaming.watched_folder import WatchedFolder

LIVE_TABLES = {
    "bars": live.CurrentBars,
    "board": live.Board,
    "features": live.Features,
    "market-risk": live.MarketRisk,
    "alerts": live.RiskAlerts,
    "feed-health": live.FeedHealth,
}


def _resolve_choice(choices: Mapping[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise SystemExit(
            f"{name!r} is unknown; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, schemas.DELIVERIES_SCHEMA)


def convert(
    spark: SparkSession, workbooks: str, output: str, sheet: str = DATA_SHEET
) -> DataFrame:
    """Convert one sheet of every workbook in a folder to a CSV file."""
    return conversion.convert_workbooks(spark, workbooks, output, sheet)


def check_prices(spark: SparkSession, price_files: str, output: str) -> DataFrame:
    """Validate price files and list the rejected files and lines."""
    return prices.quarantine_price_files(spark, price_files, output)


def file_features(
    spark: SparkSession,
    price_files: str,
    output: str,
    compute_averages: bool = False,
    files: int = 0,
) -> DataFrame:
    """Build the feature table from a folder of price files."""
    return features.build_from_files(
        spark, price_files, output, compute_averages, files
    )


def feed_features(
    spark: SparkSession, feed: str, output: str, files: int = 0
) -> DataFrame:
    """Build the feature table from the daily feed."""
    return features.build_from_feed(_read_deliveries(spark, feed), output, files)


def refresh_features(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Incrementally update a feature table from the feed, creating it if needed."""
    return features.refresh(_read_deliveries(spark, feed), output)


def backfill_year(spark: SparkSession, feed: str, output: str, year: int) -> DataFrame:
    """Rebuild one year of the feed's feature table."""
    return features.backfill_year(_read_deliveries(spark, feed), output, year)


def export(
    spark: SparkSession, feed: str, output: str, symbol_suffix: str = ""
) -> DataFrame:
    """Export the feed as one price file per ticker."""
    return conversion.export_price_files(
        _read_deliveries(spark, feed), output, symbol_suffix
    ).select("path")


def load_statements(
    spark: SparkSession, statement_files: str, output: str
) -> DataFrame:
    """Load a folder of statement files into a long-format table."""
    return statements.load_statements(spark, statement_files, output)


def train(
    spark: SparkSession,
    feature_table: str,
    output: str,
    trees: int = 50,
    max_depth: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Train and evaluate the direction model, and save its test set predictions."""
    settings = ForestSettings(trees, max_depth, seed)
    return training.train_direction_model(
        spark, feature_table, output, settings
    ).predictions


def predict(spark: SparkSession, feed: str, model: str, output: str) -> DataFrame:
    """Predict each ticker's next-day direction with the saved model, fitting one if needed."""
    bars = current_bars(_read_deliveries(spark, feed))
    return training.predict_next_day(training.load_or_fit(bars, model), bars, output)


def retrain(spark: SparkSession, feed: str, registry: str, as_of: str) -> DataFrame:
    """Fit a new model version as of a date, and promote it if it outperforms the serving model."""
    model_registry = ModelRegistry(spark, registry)
    model_registry.retrain(_read_deliveries(spark, feed), date.fromisoformat(as_of))
    return model_registry.decisions()


def _resolve_tickers(features_df: DataFrame, tickers: str, defaults: bool) -> list[str]:
    if defaults:
        return [row.ticker for row in dashboard.default_tickers(features_df).collect()]
    return tickers.split(",") if tickers else []


def overview(
    spark: SparkSession, feature_table: str, tickers: str = "", defaults: bool = False
) -> DataFrame:
    """Show the row count and average risk for the given (comma-separated), default or all tickers."""
    df = Dashboard(spark, feature_table).features()
    return dashboard.overview(
        dashboard.filter_tickers(df, _resolve_tickers(df, tickers, defaults))
    )


def preview(
    spark: SparkSession, feature_table: str, tickers: str = "", defaults: bool = False
) -> DataFrame:
    """Show the first 100 feature rows for the given (comma-separated), default or all tickers."""
    df = Dashboard(spark, feature_table).features()
    return dashboard.preview(
        dashboard.filter_tickers(df, _resolve_tickers(df, tickers, defaults))
    )


def trend(spark: SparkSession, feature_table: str, ticker: str = "") -> DataFrame:
    """Show a ticker's close and two moving averages. Defaults to the first ticker."""
    selection = create_literal_df(
        spark, [(1, None, ticker or None)], schemas.SELECTIONS_SCHEMA
    )
    return (
        Dashboard(spark, feature_table).trend(selection).orderBy("point_no", "series")
    )


def scatter(
    spark: SparkSession,
    feature_table: str,
    prediction_table: str,
    tickers: str = "",
    defaults: bool = False,
) -> DataFrame:
    """Show risk versus probability for the given (comma-separated), default or all tickers."""
    views = Dashboard(spark, feature_table, prediction_table)
    selected_tickers = _resolve_tickers(views.features(), tickers, defaults)
    return dashboard.scatter_points(
        dashboard.filter_tickers(views.predictions(), selected_tickers)
    )


def run_all(
    spark: SparkSession, workbooks: str, price_files: str, output: str
) -> DataFrame:
    """Run the conversion, feature, training and summary stages, resuming an interrupted run."""
    return BatchPipeline(spark, workbooks, price_files, output).run()


def catch_up(spark: SparkSession, table: str, feed: str, output: str) -> DataFrame:
    """Ingest new feed files into a live table, resuming from the last checkpoint."""
    live_table = _resolve_choice(LIVE_TABLES, table)(spark, output)
    return live_table.catch_up(
        feeds.read_parquet_stream(spark, feed, schemas.DELIVERIES_SCHEMA)
    )


def catch_up_files(
    spark: SparkSession, price_files: str, output: str, compute_averages: bool = False
) -> DataFrame:
    """Ingest new and modified price files into a live feature table."""
    watched_folder = WatchedFolder(spark, price_files, f"{output}/landing")
    return FileFeatures(spark, output, compute_averages).catch_up(
        watched_folder.stream()
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a predefined query over a folder of market tables, optionally saving the result."""
    result_df = _resolve_choice(all_queries(), name)(spark, data_dir)
    return replace_table(result_df, output) if output else result_df


COMMANDS = [
    convert,
    check_prices,
    file_features,
    feed_features,
    refresh_features,
    backfill_year,
    export,
    load_statements,
    train,
    predict,
    retrain,
    overview,
    preview,
    trend,
    scatter,
    run_all,
    catch_up,
    catch_up_files,
    query,
]


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    """Add a command's required parameters as positional arguments and the rest as options."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        arg_type = parameter.annotation
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(option, type=arg_type, default=parameter.default)
    parser.add_argument(
        "--show", type=int, default=dashboard.PREVIEW_ROWS, help="rows to print"
    )
    parser.set_defaults(command=command)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    arguments = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("candlewick").getOrCreate()
    command = arguments.pop("command")
    num_rows = arguments.pop("show")
    command(spark, **arguments).show(num_rows, truncate=60)
