"""Test that computing features for random forest training shuffles the feed only once."""

import pytest

from candlewick.jobs import training
from candlewick.jobs.promotion import ModelRegistry
from candlewick.models.forest import ForestSettings
from candlewick.operators.bars import current_bars
from candlewick.plans.models import queries
from candlewick.plans.streams.queries import stream_predictions
from candlewick.schemas import DELIVERIES_SCHEMA
from tests.builders import day, create_df, generate_random_feed, write_market
from tests.comparison import assert_same_rows

FEED = generate_random_feed(["A", "B"], [day(n) for n in range(40)])


def test_model_promotion_computes_features_once(spark, tmp_path, monkeypatch, capsys):
    def wrap_with_explain(write_fn):
        return lambda df, *args: df.explain() or write_fn(df, *args)

    for name in ("materialized", "replace_table"):
        monkeypatch.setattr(training, name, wrap_with_explain(getattr(training, name)))
    feed_df = create_df(
        spark, [*FEED[:-1], FEED[-1]._replace(high=None)], DELIVERIES_SCHEMA
    )
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    assert registry.retrain(
        feed_df, day(41), test_days=10, settings=ForestSettings(2, 2)
    )
    assert capsys.readouterr().out.count("Exchange") == 1

    serving_model = registry.serving_forest()
    expected_df = training.predict_next_day(
        serving_model, current_bars(feed_df), f"{tmp_path}/expected"
    )
    assert expected_df.count() == 1
    assert_same_rows(registry.serving_predictions(), expected_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.tune_forest,
        queries.feature_importance,
        stream_predictions,
        queries.predict_next_day,
        queries.forest_fit,
        queries.predict_class,
        queries.top_features,
        queries.evaluate_direction_model,
        queries.direction_model_report,
        queries.predict_probability,
    ],
)
def test_training_data_requires_one_shuffle(
    spark, tmp_path, monkeypatch, capsys, query
):
    def explain_and_abort(df):
        df.explain()
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(training, "materialized", explain_and_abort)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        query(spark, write_market(tmp_path, daily_bars=FEED))
    assert capsys.readouterr().out.count("Exchange") == 1
