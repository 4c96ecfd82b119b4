"""A text quality classifier trained with positive-unlabelled (PU) learning.

It trains on trusted documents (positives) and unlabelled web text, so it needs no labelled
negatives. The negative-class risk is the risk on the unlabelled data minus the contribution of its
positives. This estimate is unbiased, and is clamped at zero following Kiryo et al. (2017). The
class prior comes from the best-bin estimator of Garg et al. (2021).

The positives are a bounded sample. The unlabelled data stays on the executors as a feature table,
and both the prior and the risk are aggregated over the full table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_repeat,
    col,
    floor,
    lit,
    pmod,
    size,
    struct,
    tanh,
    zip_with,
)

from panelcast.llm.arrays import to_list_array
from panelcast.llm.frames import (
    bounded_sample,
    materialize_at,
    compute_text_struct,
    with_struct_fields,
)
from panelcast.llm.linear import Adam, sigmoid
from panelcast.llm.measures import TextMetrics
from panelcast.sources.scratch import temporary_folder

# The model's features are these (numerator, denominator) metric ratios, plus the text length.
RATIO_FEATURES = (
    ("n_words", "n_chars"),
    ("n_symbols", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_word_kinds", "n_words"),
    ("n_top_word", "n_words"),
    ("n_short_words", "n_words"),
)
N_FEATURES = len(RATIO_FEATURES) + 2

FULL_PASSES = 20
_PILOT_STEPS = 600
_BALANCED_LOSS_STEPS = 100
_LEARNING_RATE = 0.05
_L2_PENALTY = 1e-4
_N_THRESHOLDS = 200
# Sums use fixed-point arithmetic at this scale, so they do not depend on row order.
_FIXED_POINT_SCALE = 1 << 30

MeanScoreFn = Callable[[np.ndarray], tuple[float, np.ndarray]]
"""Maps weights to a dataset's mean score (its loss when labelled negative) and the gradient."""


@dataclass(frozen=True)
class QualityModel:
    """A linear model. `weights` ends with the bias; `prior` is the estimated positive fraction."""

    weights: np.ndarray
    prior: float


@dataclass(frozen=True)
class UnlabelledFeatures:
    """A materialized `features` table of any size. Each method runs one full-table aggregation."""

    rows: DataFrame

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        scored_df = self.rows.withColumn("score", _score(col("features"), weights))
        terms = [
            "score",
            *(f"score * (1 - score) * features[{n}]" for n in range(len(weights))),
        ]
        sum_exprs = (
            f"sum(cast(floor({term} * {_FIXED_POINT_SCALE}) AS decimal(28)))"
            for term in terms
        )
        count, totals = scored_df.selectExpr(
            "count(*)", f"array({', '.join(sum_exprs)})"
        ).first()
        means = np.array(totals, float) / _FIXED_POINT_SCALE / count
        return means[0], means[1:]

    def histogram(
        self, fold: int, weights: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Count a fold's rows (see `assign_folds`) by how many thresholds their margin reaches."""
        fold_df = self.rows.where(
            pmod(floor(col("features")[0] * _FIXED_POINT_SCALE), 2) == fold
        )
        margins = array_repeat(
            _compute_margin(col("features"), weights), len(thresholds)
        )
        meets_threshold = zip_with(
            margins, lit(thresholds), lambda margin, threshold: margin >= threshold
        )
        bins_df = fold_df.select(
            size(array_remove(meets_threshold, False)).alias("n_cuts")
        )
        counts = np.zeros(len(thresholds) + 1, np.int64)
        for bin_index, count in bins_df.groupBy("n_cuts").count().collect():
            counts[bin_index] = count
        return counts


def extract_text_features(text: str = "text") -> Column:
    """Return each text's feature vector. Persist it to train and score with one corpus scan."""

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "features": to_list_array(
                _build_feature_matrix(texts).ravel(), np.full(len(texts), N_FEATURES)
            )
        }

    return compute_text_struct(text, featurize, "features array<double>")["features"]


def train_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    *,
    sample_size: int = 10_000,
    prior: float | None = None,
    text: str = "text",
    features: str | None = None,
) -> QualityModel:
    """Fit on at most `sample_size` trusted rows and all unlabelled rows, ignoring duplicates.

    Reads only `text`, or only `features` if it names a column from `extract_text_features`. Pass
    a known `prior` to skip estimating it. If either input is empty, the returned model scores
    every text 0.5.
    """
    features_col = _resolve_features(text, features).alias("features")
    positives = _collect_feature_sample(trusted.select(features_col), sample_size)
    with temporary_folder(unlabelled.sparkSession, "unlabelled") as temp_dir:
        unlabelled_features = UnlabelledFeatures(
            materialize_at(temp_dir, unlabelled.select(features_col).distinct())
        )
        pilot_sample = _collect_feature_sample(unlabelled_features.rows, sample_size)
        if not len(positives) or not len(pilot_sample):
            return QualityModel(np.zeros(N_FEATURES), 0.5)
        prior = (
            estimate_prior(positives, pilot_sample, unlabelled_features)
            if prior is None
            else prior
        )
        return QualityModel(
            minimise_risk(positives, pilot_sample, prior, unlabelled_features), prior
        )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    features: str | None = None,
) -> DataFrame:
    """Add `score`, from 0 to 1: the likelihood that a text matches the trusted set in quality.

    If `features` names a column from `extract_text_features`, it is used instead of the text.

    Null text is scored as empty text, whose ratios are all 0. Long texts are not truncated.
    Rows are scored independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through, except that an existing `score` is overwritten.
    """
    score = _score(_resolve_features(text, features), model.weights)
    return with_struct_fields(documents, struct(score.alias("score")))


def assign_folds(rows: np.ndarray) -> np.ndarray:
    """Assign fold 0 or 1 by a low bit of the first feature, so folds agree across tables."""
    return np.floor(rows[:, 0] * _FIXED_POINT_SCALE) % 2


def estimate_prior(
    positives: np.ndarray,
    pilot_sample: np.ndarray,
    unlabelled: UnlabelledFeatures | None = None,
) -> float:
    """Estimate the positive fraction of `unlabelled`, or of its sample `pilot_sample` if omitted.

    The top-scoring texts include almost no negatives, so the ratio of the unlabelled to the
    positive tail fraction approximates the prior. The threshold with the lowest upper confidence
    bound is used. Scores are out-of-fold, using two folds. Returns 0.5 if any fold is empty.
    """
    positive_folds, pilot_folds = (
        [rows[assign_folds(rows) == fold] for fold in (0, 1)]
        for rows in (positives, pilot_sample)
    )
    if not all(map(len, positive_folds + pilot_folds)):
        return 0.5
    # Thresholds are quantiles of the positives, so counts from both folds can be pooled per bin.
    histograms = np.zeros((2, _N_THRESHOLDS + 1), np.int64)
    for fold in (0, 1):
        weights = minimise_risk(positive_folds[1 - fold], pilot_folds[1 - fold], 0.5)
        # Subtract an epsilon so rounding cannot affect rows that lie exactly on a threshold.
        thresholds = (
            np.quantile(
                positive_folds[fold] @ weights, np.arange(_N_THRESHOLDS) / _N_THRESHOLDS
            )
            - 1e-9
        )
        histograms += [
            _compute_margin_histogram(positive_folds[fold], weights, thresholds),
            (
                unlabelled.histogram(fold, weights, thresholds)
                if unlabelled
                else _compute_margin_histogram(pilot_folds[fold], weights, thresholds)
            ),
        ]
    positive_tail, unlabelled_tail = (
        1 - np.cumsum(counts)[:-1] / counts.sum() for counts in histograms
    )
    error_bound = np.sqrt(np.log(40) / (2 * histograms.sum(axis=1))).sum()
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99)
    )


def minimise_risk(
    positives: np.ndarray,
    pilot_sample: np.ndarray,
    prior: float,
    unlabelled: UnlabelledFeatures | None = None,
) -> np.ndarray:
    """Fit linear weights to minimise non-negative PU risk on `unlabelled`, or else `pilot_sample`.

    The sigmoid loss is bounded, so the few positives that differ between the two datasets cannot
    move the decision boundary far. Many cheap steps on the pilot sample provide a warm start. The
    earliest steps weight both classes equally, which prevents the model from always predicting
    the majority class. `FULL_PASSES` steps then follow the exact gradient over `unlabelled`, and
    the weights with the lowest risk on it are returned.
    """
    mean = pilot_sample.mean(axis=0)
    std = np.maximum(pilot_sample.std(axis=0), 0.05)
    mean[-1], std[-1] = 0.0, 1.0
    # Optimise in standardised feature space; this matrix maps those weights to raw-feature weights.
    to_raw_weights = np.diag(1 / std)
    to_raw_weights[-1] -= mean / std
    params = np.zeros(positives.shape[1])
    optimiser = Adam(params)

    def gradient_step(
        mean_score_fn: MeanScoreFn, learning_rate: float, negative_weight: float
    ) -> tuple[float, np.ndarray]:
        """Take one optimiser step and return the risk and weights from before the update."""
        weights = to_raw_weights @ params
        positive_score, positive_gradient = _mean_score_and_gradient(positives, weights)
        unlabelled_score, unlabelled_gradient = mean_score_fn(weights)
        risk = 1 - positive_score + _L2_PENALTY / 2 * params @ params
        gradient = -positive_gradient
        if unlabelled_score > prior * positive_score:
            risk += negative_weight * (unlabelled_score - prior * positive_score)
            gradient += negative_weight * (
                unlabelled_gradient - prior * positive_gradient
            )
        optimiser.step(learning_rate, gradient @ to_raw_weights + _L2_PENALTY * params)
        return risk, weights

    for step in range(_PILOT_STEPS):
        negative_weight = 1 / (1 - prior) if step < _BALANCED_LOSS_STEPS else 1 / prior
        gradient_step(
            partial(_mean_score_and_gradient, pilot_sample),
            _LEARNING_RATE * (1 - step / _PILOT_STEPS),
            negative_weight,
        )
    if not unlabelled:
        return to_raw_weights @ params
    learning_rates = _LEARNING_RATE * (1 - np.arange(FULL_PASSES) / FULL_PASSES)
    history = [
        gradient_step(unlabelled.mean_score, learning_rate, 1 / prior)
        for learning_rate in learning_rates
    ]
    return min(history, key=lambda entry: entry[0])[1]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build one feature row per text, with the bias last. Square roots spread out small ratios."""
    metrics = TextMetrics(texts)
    ratios = [
        np.sqrt(metrics[numerator] / np.maximum(metrics[denominator], 1))
        for numerator, denominator in RATIO_FEATURES
    ]
    return np.column_stack(
        [*ratios, np.log1p(metrics["n_words"]) / 10, np.ones(len(metrics))]
    )


def _resolve_features(text: str, features: str | None) -> Column:
    return col(features) if features else extract_text_features(text)


def _compute_margin(features: Column, weights: np.ndarray) -> Column:
    terms = zip_with(features, lit(weights), lambda value, weight: value * weight)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _score(features: Column, weights: np.ndarray) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * _compute_margin(features, weights))


def _mean_score_and_gradient(
    rows: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = sigmoid(rows @ weights)
    return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)


def _compute_margin_histogram(
    rows: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return np.bincount(
        np.searchsorted(thresholds, rows @ weights, "right"),
        minlength=len(thresholds) + 1,
    )


def _collect_feature_sample(rows: DataFrame, sample_size: int) -> np.ndarray:
    sample = bounded_sample(rows, sample_size, "features").toArrow()
    return (
        sample.column(0).combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
