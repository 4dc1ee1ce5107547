"""The classifier that decides which candidate spans are redacted."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.pii.boosting import BoostedTrees, fit_trees
from candlewick.llm.pii.candidates import extract_features, find_candidates
from candlewick.llm.pii.patterns import KINDS, Span
from candlewick.llm.rows import sanitize_text

_CANDIDATE_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("features", pa.list_(pa.int64())),
        ("personal", pa.bool_()),
    ]
)
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with a margin-to-probability calibration curve and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of candidate features."""
        return np.interp(self.trees.margins(features), *self.calibration)


def fit_span_model(
    annotated_df: DataFrame, max_candidates: int = 20_000, min_precision: float = 0.98
) -> SpanModel:
    """Fit a span classifier on a hash-based sample of at most ``max_candidates`` candidates.

    ``annotated_df`` has text and spans (kind, start, end); null spans are treated as empty. A third
    of the texts are held out for calibration. Each kind's threshold is the lowest probability, not
    below 0.5, at which its holdout precision is at least ``min_precision``.
    """

    @F.arrow_udf("array<struct<kind:string,features:array<long>,personal:boolean>>")
    def label_candidates(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, annotations in zip(texts.to_pylist(), spans.to_pylist()):
            true_spans = {Span(**span) for span in annotations or [] if span}
            span_features = {
                span: list(map(int, extract_features(text, span)))
                for span in find_candidates(text)
            }
            rows.append(
                [
                    (span.kind, row, span in true_spans)
                    for span, row in span_features.items()
                ]
            )
        return pa.array(rows, pa.list_(_CANDIDATE_ARROW_TYPE))

    sample = (
        annotated_df.select(
            F.xxhash64("text").alias("draw"),
            label_candidates(sanitize_text(), "spans").alias("all"),
        )
        # With a non-outer explode, Spark would evaluate the UDF again to filter out empty arrays.
        .select("draw", F.posexplode_outer("all").alias("place", "candidate"))
        .dropna()
        .orderBy("draw", "place")
        .limit(max_candidates)
        .select("draw", "candidate.*")
        .toArrow()
    )
    is_holdout = sample["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("too few annotated candidates to both fit and calibrate")
    features, labels = (
        np.stack(sample["features"].to_numpy()),
        sample["personal"].to_numpy(),
    )
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])

    margins, labels = trees.margins(features[is_holdout]), labels[is_holdout]
    calibration = isotonic_fit(margins, labels)
    probs = np.interp(margins, *calibration)
    kinds = sample["kind"].to_numpy()[is_holdout]
    thresholds = {
        kind: _threshold(probs[kinds == kind], labels[kinds == kind], min_precision)
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def isotonic_fit(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression; return the distinct margins and their nondecreasing probabilities."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools: list[np.ndarray] = []
    counts = [
        np.bincount(inverse, labels),
        np.bincount(inverse),
        np.ones(len(unique_margins)),
    ]
    for pool in np.column_stack(counts):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, sizes, widths = np.array(pools).T
    return unique_margins, np.repeat(positives / sizes, widths.astype(int))


def _threshold(probs: np.ndarray, labels: np.ndarray, min_precision: float) -> float:
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf
