"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over a text's hashed terms and the probabilities of
all upstream categories in the chain. Training uses out-of-fold predictions for those probabilities,
so each model learns from upstream errors like the ones it will see on new documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, percentile, struct

from panelcast.llm.arrays import distinct, segment_sums, to_list_array
from panelcast.llm.frames import (
    bounded_sample,
    text_or_empty,
    compute_text_struct,
    with_struct_fields,
    with_text_fields,
)
from panelcast.llm.linear import Adam, SparseBinaryMatrix, sigmoid
from panelcast.llm.words import EncodedWords, fold, hash_strings

# Severity levels, each with the quantile of abusive word counts among toxic texts it must exceed.
SEVERITY_THRESHOLDS = {"severe": 0.75, "sustained": 0.5}

HASH_BITS = 22
STEM_LENGTH = 5
# Minimum likelihood-ratio test statistic for a term to be selected as a feature.
_MIN_EVIDENCE = 10.0
# Minimum weight, in log odds of toxicity, for a term to count as abusive.
_ABUSIVE_WEIGHT = 1.0
_L2_PENALTY = 0.3
_TRAINING_STEPS = 200


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model with weights ordered as `terms`, upstream categories, then bias."""

    terms: np.ndarray
    weights: np.ndarray

    def predict(
        self, features: SparseBinaryMatrix, upstream_probs: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            _compute_margins(
                features.restricted(self.terms), upstream_probs, self.weights
            )
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, features: SparseBinaryMatrix) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        probs = np.empty((len(features), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.predict(features, probs)])
        return probs


def with_severity_labels(
    labeled_df: DataFrame,
    label: str = "toxic",
    severity_quantiles: Mapping[str, float] = SEVERITY_THRESHOLDS,
    *,
    text: str = "text",
) -> DataFrame:
    """Derive a label column per severity level, for data that only has a binary toxicity label.

    Abusive words are learned from the labels, so this works in any language. Toxic texts are graded
    by their abusive word count. Null labels stay null. `labeled_df` should be materialized.
    """
    (classifier,) = train_classifier_chain(labeled_df, [label], text=text).links
    abusive_terms = classifier.terms[
        classifier.weights[: len(classifier.terms)] >= _ABUSIVE_WEIGHT
    ]

    def count_abusive_words(texts: pa.Array) -> dict[str, np.ndarray]:
        words = EncodedWords.of(fold(texts))
        is_abusive = np.isin(
            _compute_term_buckets(words.vocabulary), abusive_terms
        ).any(axis=0)
        return {"uses": segment_sums(is_abusive[words.ids], words.lengths, np.int64)}

    is_toxic = col(label).cast("int")
    abusive_count = compute_text_struct(text, count_abusive_words, "uses long")["uses"]
    counts_df = labeled_df.where(is_toxic == 1).select(abusive_count.alias("uses"))
    thresholds = counts_df.agg(
        *(percentile("uses", quantile) for quantile in severity_quantiles.values())
    ).first()
    severity_columns = (
        (is_toxic * (abusive_count > (threshold or 0)).cast("int")).alias(name)
        for name, threshold in zip(severity_quantiles, thresholds)
    )
    return with_struct_fields(labeled_df, struct(*severity_columns))


def train_classifier_chain(
    labeled_df: DataFrame,
    categories: Sequence[str],
    *,
    sample_size: int = 20_000,
    sample_bytes: int = 128 << 20,
    folds: int = 4,
    text: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain, in the order of `categories`, on at most `sample_size` labeled rows.

    Texts are never truncated, but sampling stops once their total size reaches `sample_bytes`.

    Each category is a 0/1 column; rows where it is null are excluded from training its model.
    Duplicate texts share a fold. A category with no positive rows always scores near 0.
    """
    label_columns = [
        col(name).cast("double").alias(f"label{i}") for i, name in enumerate(categories)
    ]
    train_df = labeled_df.select(col(text).alias("text"), *label_columns)
    train_df = train_df.dropna(how="all", subset=train_df.columns[1:])

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        terms = hash_terms(texts)
        return {"terms": to_list_array(terms.columns, terms.lengths)}

    sample = (
        bounded_sample(train_df, sample_size, "text", sample_bytes)
        .withColumn("fold", crc32(text_or_empty("text")) % folds)
        .withColumn(
            "text", compute_text_struct("text", featurize, "terms array<int>")["terms"]
        )
        .toArrow()
    )
    features = SparseBinaryMatrix.from_lists(
        sample["text"].combine_chunks(), 1 << HASH_BITS
    )
    label_arrays = [sample[name].to_numpy() for name in train_df.columns[1:]]
    return ClassifierChain(
        tuple(categories),
        fit_classifiers(features, label_arrays, sample["fold"].to_numpy()),
    )


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, *, text: str = "text"
) -> DataFrame:
    """Add a `<category>_score` probability column for each category in the chain.

    Null text is treated as empty and scores the same as text with no informative terms. Term
    features are binary, so a toxic line is not diluted in a long text. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through unless a score column has the same name.
    """
    score_columns = [f"{category}_score" for category in chain.categories]

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return dict(zip(score_columns, chain.predict(hash_terms(texts)).T))

    return with_text_fields(
        documents,
        text,
        score_batch,
        ", ".join(f"`{name}` double" for name in score_columns),
    )


def hash_terms(texts: pa.Array) -> SparseBinaryMatrix:
    """Hash each text's words and stems to binary features. Stems let word forms share a weight."""
    words = EncodedWords.of(fold(texts))
    packed_indices = (
        words.owners << HASH_BITS
        | _compute_term_buckets(words.vocabulary)[:, words.ids]
    )
    text_indices, buckets = np.divmod(distinct(packed_indices.ravel()), 1 << HASH_BITS)
    lengths = np.bincount(text_indices, minlength=len(texts))
    return SparseBinaryMatrix(buckets.astype(np.int32), lengths, 1 << HASH_BITS)


def _compute_term_buckets(vocabulary: pa.Array) -> np.ndarray:
    """Return the hash buckets of the words (row 0) and their stems (row 1)."""
    stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH)
    hashes = np.stack([hash_strings(vocabulary), hash_strings(stems)])
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit_classifiers(
    features: SparseBinaryMatrix,
    label_arrays: Sequence[np.ndarray],
    fold_ids: np.ndarray,
) -> tuple[CategoryClassifier, ...]:
    """Fit one chained classifier per label array. NaN marks a missing label."""
    classifiers = []
    upstream_probs = np.empty((len(features), 0))
    for labels in label_arrays:
        classifiers.append(_fit_classifier(features, upstream_probs, labels))
        if len(classifiers) < len(label_arrays):
            upstream_probs = np.column_stack(
                [
                    upstream_probs,
                    predict_out_of_fold(features, upstream_probs, labels, fold_ids),
                ]
            )
    return tuple(classifiers)


def predict_out_of_fold(
    features: SparseBinaryMatrix,
    upstream_probs: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each row with a model trained without the labels of that row's fold."""
    predictions = np.zeros(len(features))
    for fold_id in distinct(fold_ids):
        is_held_out = fold_ids == fold_id
        classifier = _fit_classifier(
            features, upstream_probs, np.where(is_held_out, np.nan, labels)
        )
        predictions[is_held_out] = classifier.predict(
            features.rows(is_held_out), upstream_probs[is_held_out]
        )
    return predictions


def _fit_classifier(
    features: SparseBinaryMatrix, upstream_probs: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Fit a logistic regression with a weaker L2 penalty on terms with higher log ratios."""
    terms, log_ratios = _select_informative_terms(features, labels)
    is_labeled = ~np.isnan(labels)
    features = features.restricted(terms).rows(is_labeled)
    upstream_probs = upstream_probs[is_labeled]
    labels = labels[is_labeled]
    scales = np.concatenate([log_ratios, np.ones(upstream_probs.shape[1] + 1)])
    # Use a negative prior bias: text with no informative terms is very likely non-toxic.
    prior = np.append(np.zeros(len(scales) - 1), -4.0)
    params = np.zeros(len(scales))
    optimizer = Adam(params)
    for step in range(_TRAINING_STEPS):
        errors = (
            sigmoid(_compute_margins(features, upstream_probs, prior + scales * params))
            - labels
        )
        gradients = np.concatenate(
            [features.column_sums(errors), errors @ upstream_probs, [errors.sum()]]
        )
        optimizer.step(
            0.1 * (1 - step / _TRAINING_STEPS),
            scales * gradients + _L2_PENALTY * params,
        )
    return CategoryClassifier(terms, prior + scales * params)


def _select_informative_terms(
    features: SparseBinaryMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly more frequent in positive rows, and their log ratios."""
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    if not n_positive or not n_negative:
        return np.empty(0, np.int64), np.empty(0)
    terms, pos_counts = np.unique(
        features.rows(labels == 1).columns, return_counts=True
    )
    terms = terms[pos_counts > 1]
    pos_counts = pos_counts[pos_counts > 1]
    neg_counts = features.rows(labels == 0).column_sums()[terms]
    pooled_rate = (pos_counts + neg_counts) / (n_positive + n_negative)
    g_statistic = 2 * pos_counts * np.log(pos_counts / (pooled_rate * n_positive))
    g_statistic += (
        2 * neg_counts * np.log(np.maximum(neg_counts, 1) / (pooled_rate * n_negative))
    )
    log_ratios = np.log(pos_counts / n_positive) - np.log(
        (neg_counts + 1) / (n_negative + 1)
    )
    selected = np.flatnonzero((g_statistic >= _MIN_EVIDENCE) & (log_ratios > 1))
    return terms[selected], log_ratios[selected]


def _compute_margins(
    features: SparseBinaryMatrix, upstream_probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        features.dot(weights)
        + upstream_probs @ weights[features.width : -1]
        + weights[-1]
    )
