"""Dashboard queries, run either per selection on stored tables or directly on the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs.dashboard import Dashboard
from candlewick.jobs.features import build_from_feed, build_from_files
from candlewick.jobs.training import store_external_predictions, train_direction_model
from candlewick.operators import dashboard, splits
from candlewick.plans import inputs
from candlewick.runtime import materialized, new_scratch_folder
from candlewick.schemas import BAR_KEY, BASIC_FEATURE_COLUMNS


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "selections")


def _create_empty_dashboard(spark: SparkSession) -> Dashboard:
    folder = new_scratch_folder(spark, "dashboard")
    return Dashboard(spark, f"{folder}/features", f"{folder}/predictions")


def _create_dashboard_with_features(spark: SparkSession, data_dir: str) -> Dashboard:
    dashboard_job = _create_empty_dashboard(spark)
    build_from_feed(inputs.deliveries(spark, data_dir), dashboard_job.features_folder)
    return dashboard_job


def _filter_to_selected_tickers(
    spark: SparkSession, data_dir: str, df: DataFrame
) -> DataFrame:
    return dashboard.filter_tickers(
        df, dashboard.get_selected_tickers(_read_selections(spark, data_dir))
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and average risk for each selection."""
    return _create_dashboard_with_features(spark, data_dir).overview(
        _read_selections(spark, data_dir)
    )


def dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 feature rows for each selection."""
    return _create_dashboard_with_features(spark, data_dir).preview(
        _read_selections(spark, data_dir)
    )


def dashboard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of the close and its two moving averages for each charted ticker."""
    return _create_dashboard_with_features(spark, data_dir).trend(
        _read_selections(spark, data_dir)
    )


def dashboard_risk_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk vs. predicted probability scatter points for the selected tickers."""
    dashboard_job = _create_empty_dashboard(spark)
    scores = inputs.table(spark, data_dir, "model_scores")
    store_external_predictions(
        scores, inputs.features(spark, data_dir), dashboard_job.predictions_folder
    )
    return dashboard_job.risk_probability(_read_selections(spark, data_dir))


def dashboard_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return its stored test predictions for the selected tickers."""
    dashboard_job = _create_dashboard_with_features(spark, data_dir)
    train_direction_model(
        spark, dashboard_job.features_folder, dashboard_job.predictions_folder
    )
    predictions = _filter_to_selected_tickers(
        spark, data_dir, dashboard_job.predictions()
    )
    return predictions.select(
        *BAR_KEY, "risk_score", "target", "probability", "prediction"
    )


def dashboard_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and predictions from price files; return dashboard contents per selection."""
    dashboard_job = _create_empty_dashboard(spark)
    price_folder = inputs.get_table_path(data_dir, "price_files")
    build_from_files(
        spark, price_folder, dashboard_job.features_folder, compute_averages=True
    )
    train_direction_model(
        spark, dashboard_job.features_folder, dashboard_job.predictions_folder
    )
    return dashboard_job.contents(_read_selections(spark, data_dir))


def optional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's table sizes when features exist but predictions don't yet."""
    return _create_dashboard_with_features(spark, data_dir).table_sizes()


def ticker_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable tickers with their date ranges, flagging the defaults."""
    return dashboard.ticker_catalog(inputs.features(spark, data_dir))


def risk_probability_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of risk vs. probability across all tickers."""
    return dashboard.scatter_grid(inputs.predictions(spark, data_dir))


def risk_probability_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a representative sample of all tickers' scatter points, small enough to plot."""
    return dashboard.scatter_sample(inputs.predictions(spark, data_dir))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers that have feature rows."""
    return dashboard.distinct_tickers(inputs.features(spark, data_dir))


def default_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tickers selected by default."""
    return dashboard.default_tickers(inputs.features(spark, data_dir))


def filter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature rows for tickers selected by any user, or all rows if none are selected."""
    features = inputs.features(spark, data_dir).select(BASIC_FEATURE_COLUMNS)
    return _filter_to_selected_tickers(spark, data_dir, features)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature rows in total, in the training set and for the selected tickers."""
    ticker_counts = materialized(
        splits.random_split(inputs.features(spark, data_dir))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(splits.is_train()).alias("train_rows"),
        )
    )
    loaded_count, train_count = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ticker_counts.columns[1:]
    )
    selected_count = (
        _filter_to_selected_tickers(spark, data_dir, ticker_counts)
        .agg(loaded_count)
        .scalar()
    )
    return ticker_counts.agg(loaded_count, train_count).withColumn(
        "chosen_rows", selected_count
    )


def average_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature row count and mean risk score for the selected tickers."""
    return dashboard.overview(filter_tickers(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 feature rows for the selected tickers."""
    return dashboard.preview(filter_tickers(spark, data_dir))


def _load_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features = inputs.features(spark, data_dir).select(
        *BAR_KEY, *dashboard.CHART_SERIES
    )
    return dashboard.filter_to_chart_tickers(
        features, _read_selections(spark, data_dir)
    )


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature rows for the charted tickers, sorted by ticker and ascending date."""
    return dashboard.with_point_numbers(_load_chart_rows(spark, data_dir)).orderBy(
        BAR_KEY
    )


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart series for the charted tickers."""
    return dashboard.price_series(_load_chart_rows(spark, data_dir))


def risk_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter points for the selected tickers."""
    predictions = _filter_to_selected_tickers(
        spark, data_dir, inputs.predictions(spark, data_dir)
    )
    return dashboard.scatter_points(predictions)
