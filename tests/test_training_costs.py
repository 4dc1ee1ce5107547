"""Test that training steps that process the full dataset avoid unnecessary per-row work."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from candlewick.jobs import features, training
from candlewick.models.forest import ForestSettings
from candlewick.operators.bars import partition_by_ticker, current_bars
from candlewick.operators.features import feature_rows
from candlewick.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DELIVERIES_SCHEMA,
    MODEL_INPUTS,
)
from tests.builders import Delivery, day, create_df
from tests.comparison import assert_same_rows

FEED = [Delivery(n, "A", day(n), 10.0 + n % 3) for n in range(90)]


def get_dictionary_encoding_by_column(df) -> dict[str, bool]:
    """Return whether each column in the Parquet input files of ``df`` is dictionary-encoded."""
    has_dictionary = {}
    for file_uri in df.inputFiles():
        for row_group in pq.read_metadata(unquote(urlparse(file_uri).path)).to_dict()[
            "row_groups"
        ]:
            for chunk in row_group["columns"]:
                name = chunk["path_in_schema"]
                has_dictionary[name] = (
                    has_dictionary.get(name) or chunk["has_dictionary_page"]
                )
    return has_dictionary


def test_feature_build_skips_dictionary_encoding_for_prices(spark, tmp_path):
    feed_df = create_df(spark, FEED, DELIVERIES_SCHEMA)
    features_df = features.build_from_feed(feed_df, f"{tmp_path}/features")
    has_dictionary = get_dictionary_encoding_by_column(features_df)
    assert has_dictionary["ticker"] and not any(
        has_dictionary[name] for name in BAR_VALUE_COLUMNS
    )
    assert not [key for key in spark.conf.getAll if key.startswith("parquet.enable")]
    assert_same_rows(features_df, features.compute_bar_features(current_bars(feed_df)))


def test_training_rows_derive_risk_columns_on_read(spark):
    invalid_open_rows = [FEED[0]._replace(open=0.0), FEED[1]._replace(open=None)]
    bars_df = current_bars(
        create_df(spark, [*invalid_open_rows, *FEED[2:]], DELIVERIES_SCHEMA)
    )
    training_df = training.build_training_rows(bars_df)
    assert set(training_df.columns) - set(
        get_dictionary_encoding_by_column(training_df)
    ) == {"risk_score", "volatility"}
    expected_df = feature_rows(bars_df).select(
        *BAR_KEY, "next_date", *MODEL_INPUTS, "target"
    )
    assert sorted(training_df.collect()) == sorted(expected_df.collect())


def test_large_feed_partition_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    monkeypatch.setattr("candlewick.runtime._MOST_ROWS_A_TASK", 1)
    num_cores = spark.sparkContext.defaultParallelism
    feed_df = create_df(
        spark,
        [Delivery(n, f"T{n}", day(1)) for n in range(num_cores + 1)],
        DELIVERIES_SCHEMA,
    )
    partitioned_df = partition_by_ticker(feed_df)
    assert partitioned_df.rdd.getNumPartitions() == 2 * num_cores
    assert_same_rows(partitioned_df, feed_df)


def test_training_rows_skip_dictionary_encoding_for_prices(spark):
    training_df = training.build_training_rows(
        current_bars(create_df(spark, FEED, DELIVERIES_SCHEMA))
    )
    has_dictionary = get_dictionary_encoding_by_column(training_df)
    assert has_dictionary["ticker"] and not any(
        map(has_dictionary.get, BAR_VALUE_COLUMNS)
    )


def test_predictions_skip_dictionary_encoding_for_prices(spark, tmp_path):
    training_df = training.build_training_rows(
        current_bars(create_df(spark, FEED, DELIVERIES_SCHEMA))
    )
    run = training.fit_and_score(
        training_df, f"{tmp_path}/predictions", ForestSettings(2, 2)
    )
    has_dictionary = get_dictionary_encoding_by_column(run.predictions)
    assert has_dictionary["ticker"] and not any(
        map(has_dictionary.get, BAR_VALUE_COLUMNS)
    )
