"""Input table schemas and column lists shared across the library."""

DELIVERIES_SCHEMA = (
    "row_id bigint, ticker string, trade_date date, close double, high double, low double, "
    "open double, volume bigint, received_at timestamp_ntz"
)
SCORE_DELIVERIES_SCHEMA = (
    "score_id bigint, model_name string, ticker string, trade_date date, probability double, "
    "scored_at timestamp_ntz"
)
TEXT_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content string"
BINARY_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
SELECTIONS_SCHEMA = "selection_id bigint, tickers array<string>, chart_ticker string"
LISTINGS_SCHEMA = "ticker string, company string"

BAR_KEY = ["ticker", "trade_date"]
SCORE_KEY = ["model_name", *BAR_KEY]
PRICE_COLUMNS = ["close", "high", "low", "open"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]

AVERAGE_PERIODS = (20, 50, 200)
AVERAGE_COLUMNS = [f"sma_{period}" for period in AVERAGE_PERIODS]

BASIC_FEATURE_COLUMNS = [
    *BAR_KEY,
    "close",
    "open",
    "high",
    "low",
    "volume",
    "risk_score",
    "bullish_ma",
    "target",
    "volatility",
]
FEATURE_COLUMNS = [*BASIC_FEATURE_COLUMNS, *AVERAGE_COLUMNS]

# Ordered input features of the direction model. Close is excluded: the label is derived from it.
MODEL_INPUTS = [
    "open",
    "high",
    "low",
    "volume",
    "risk_score",
    "bullish_ma",
    "volatility",
]
PREDICTION_COLUMNS = [*BAR_KEY, *MODEL_INPUTS, "target", "prediction", "probability"]

_COLUMN_TYPES = {
    "ticker": "string",
    "model_name": "string",
    "trade_date": "date",
    "received_at": "timestamp_ntz",
    **dict.fromkeys(["row_id", "volume"], "bigint"),
    **dict.fromkeys(["bullish_ma", "target", "prediction"], "int"),
    **dict.fromkeys(
        [*PRICE_COLUMNS, *AVERAGE_COLUMNS, "risk_score", "volatility", "probability"],
        "double",
    ),
}


def build_schema(columns: list[str]) -> str:
    """Build a DDL schema string for the given bar, feature and prediction columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
