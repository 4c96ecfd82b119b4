from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.llm.frames import bounded_sample, store
from panelcast.llm.inputs import read_table
from panelcast.llm.jobs import quality_scores, toxicity_scores
from panelcast.llm.quality_classifier import (
    N_FEATURES,
    QualityModel,
    UnlabelledFeatures,
    estimate_prior,
    assign_folds,
    minimise_risk,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from panelcast.llm.toxicity import (
    fit_classifiers,
    hash_terms,
    predict_out_of_fold,
    score_toxicity,
    train_classifier_chain,
    with_severity_labels,
)
from tests.llm.samples import EDGE_CASE_TEXTS, junk, prose, split_words

LABELLED_SCHEMA = "doc_id long, text string, insult int, threat int, toxic int"


def make_toxic_rows(rng: Random, count: int) -> list[tuple]:
    """Generate labelled rows of synthetic prose, injecting toxic words into some of them."""
    rows = []
    for doc_id in range(count):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        words = prose(rng, rng.randint(20, 120)).split()
        words += is_insult * rng.sample(["idiot", "IDIOTS", "moron!", "fool"], 2)
        words += is_threat * rng.sample(["kill", "hurt", "shoot"], 2)
        rng.shuffle(words)
        rows.append(
            (
                doc_id,
                " ".join(words),
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return rows


@pytest.fixture(scope="module")
def chain(frame):
    rows = make_toxic_rows(Random(9), 900)
    rows += [
        (None, None, None, None, 0),
        (None, "unlabelled", None, None, None),
        rows[0],
    ]
    return train_classifier_chain(
        frame(LABELLED_SCHEMA, rows), ["insult", "threat", "toxic"]
    )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(documents):
    texts_df = documents([f"text {i % 150}" for i in range(900)]).select("text")
    first, second = (
        bounded_sample(texts_df.repartition(n), 41, "text").collect() for n in (1, 7)
    )
    assert len(first) == len(set(first)) == 41 and first == second


def test_sample_handles_heavy_duplication_and_respects_max_bytes(documents):
    texts_df = documents(["the same"] * 3_000 + [f"{i:08}" for i in range(30)]).select(
        "text"
    )
    assert len(bounded_sample(texts_df, 20, "text").collect()) == 20
    assert len(bounded_sample(texts_df, 20, "text", max_bytes=36).collect()) == 5


def test_chain_predicts_each_category_on_unseen_texts(frame, chain):
    rows = score_toxicity(
        frame(LABELLED_SCHEMA, make_toxic_rows(Random(10), 300)), chain
    ).collect()
    for category in chain.categories:
        assert (
            np.mean(
                [(row[f"{category}_score"] >= 0.5) == row[category] for row in rows]
            )
            >= 0.98
        )


def test_last_classifier_uses_earlier_categories_as_features(chain):
    last_classifier = chain.links[-1]
    assert len(last_classifier.weights) == len(last_classifier.terms) + 3
    assert (last_classifier.weights[len(last_classifier.terms) : -1] > 0).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    folds = np.arange(400) % 4
    labels = (np.arange(400) < 80).astype(float)
    terms = hash_terms(
        pa.array([f"{fold}clue" if y else "plain" for fold, y in zip(folds, labels)])
    )
    no_upstream_scores = np.empty((400, 0))
    assert predict_out_of_fold(terms, no_upstream_scores, labels, folds).max() < 0.1
    (classifier,) = fit_classifiers(terms, [labels], folds)
    assert classifier.predict(terms, no_upstream_scores)[:80].min() > 0.9


def test_each_classifier_matches_dense_penalised_logistic_regression():
    _, texts, *targets = map(np.array, zip(*make_toxic_rows(Random(5), 400)))
    terms = hash_terms(pa.array(texts))
    folds = np.arange(400) % 4
    targets, upstream_scores = [y.astype(float) for y in targets], np.empty((400, 0))
    for classifier, y in zip(fit_classifiers(terms, targets, folds), targets):
        rows = np.split(terms.columns, terms.lengths.cumsum()[:-1])
        has_term = np.array([np.isin(classifier.terms, row) for row in rows])
        rates = has_term[y == 1].mean(0), (has_term[y == 0].sum(0) + 1) / (
            (y == 0).sum() + 1
        )
        features = np.column_stack(
            [has_term * np.log(rates[0] / rates[1]), upstream_scores, np.ones(400)]
        )
        weights = np.zeros(features.shape[1])
        for _ in range(200):
            fitted = 1 / (1 + np.exp(4 - features @ weights))
            hessian = features.T * (fitted * (1 - fitted)) @ features + 0.3 * np.eye(
                len(weights)
            )
            step = np.linalg.solve(hessian, features.T @ (y - fitted) - 0.3 * weights)
            weights += step / max(4 * np.abs(step).max(), 1)
        np.testing.assert_allclose(
            classifier.predict(terms, upstream_scores), fitted, atol=0.02
        )
        upstream_scores = np.column_stack(
            [upstream_scores, predict_out_of_fold(terms, upstream_scores, y, folds)]
        )


def test_severity_depends_on_toxic_word_count_not_language(frame):
    # Placeholder toxic words stand in for two different languages.
    rng = Random(4)
    cases = [(word, count) for word in ("grok", "zulp") for count in (1, 2, 3, 4)] * 5
    rows = [
        (prose(rng, 9) + f" {word}" * count, 1, word, count) for word, count in cases
    ]
    rows += [(prose(rng, 9), 0, None, 0) for _ in range(200)] + [
        ("grok " * 9, None, None, 9)
    ]
    labelled = with_severity_labels(
        frame("text string, toxic int, word string, uses int", rows)
    ).collect()
    assert {(row.uses, row.sustained, row.severe) for row in labelled} == {
        *((count, 0, 0) for count in range(3)),
        *((3, 1, 0), (4, 1, 1), (9, None, None)),
    }


def test_toxicity_job_uses_annotated_categories_when_present(spark, frame, tmp_path):
    labelled_df = frame(
        LABELLED_SCHEMA, make_toxic_rows(Random(3), 300)
    ).withColumnRenamed("threat", "toxic_threat")
    for table_name in ("documents", "labels"):
        labelled_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    scores_df = toxicity_scores(spark, tmp_path)
    assert scores_df.columns == ["doc_id", "toxic", "toxic_score", "toxic_threat_score"]


def test_toxicity_handles_edge_cases_and_empty_tables(
    frame, documents, chain, rough, rough_rows
):
    rows = score_toxicity(rough, chain).collect()
    assert [(row.doc_id, row.text) for row in rows] == rough_rows
    assert all(0 <= row.toxic_score < 0.5 for row in rows)
    toxic_suffix_df = documents([f"{rough_rows[8][1]} idiot moron"])
    assert score_toxicity(toxic_suffix_df, chain).first().toxic_score > 0.5
    untrained_chain = train_classifier_chain(
        frame(LABELLED_SCHEMA, []), ["insult", "toxic"]
    )
    assert score_toxicity(toxic_suffix_df, untrained_chain).first().toxic_score < 0.05
    assert score_toxicity(documents([]), chain).collect() == []


def copy_with_labels(spark, source_dir: str, target_dir, labels_df) -> str:
    read_table(spark, source_dir, "documents").write.parquet(
        str(target_dir / "documents.parquet")
    )
    labels_df.write.parquet(str(target_dir / "labels.parquet"))
    return str(target_dir)


def test_toxicity_job_generalises_to_held_out_labels(spark, regular_dir, tmp_path):
    labels_df = read_table(spark, regular_dir, "labels")
    data_dir = copy_with_labels(
        spark, regular_dir, tmp_path, labels_df.where("doc_id % 4 > 0")
    )
    predictions = dict(
        toxicity_scores(spark, data_dir).select("doc_id", "toxic").collect()
    )
    held_out = labels_df.where("doc_id % 4 = 0").collect()
    assert np.mean([predictions[row.doc_id] for row in held_out if row.toxic]) >= 0.5
    assert (
        np.mean([predictions[row.doc_id] for row in held_out if not row.toxic]) <= 0.03
    )


@pytest.mark.parametrize("share", [0.2, 0.5, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(share):
    rng = np.random.default_rng(0)

    def sample_points(is_positive: np.ndarray) -> np.ndarray:
        features = rng.normal(0, 1, (len(is_positive), 3)) + 3 * is_positive[:, None]
        return np.column_stack([features, np.ones(len(is_positive))])

    labels = rng.random(4000) < share
    positives = sample_points(np.ones(2000))
    unlabelled = sample_points(labels)
    prior = estimate_prior(positives, unlabelled)
    assert prior == pytest.approx(share, abs=0.03)
    assert (
        np.mean(
            (unlabelled @ minimise_risk(positives, unlabelled, prior) > 0) == labels
        )
        > 0.98
    )


def as_unlabelled(
    frame, points: np.ndarray, num_partitions: int = 3
) -> UnlabelledFeatures:
    features_df = frame(
        "features array<double>", [(point,) for point in points.tolist()]
    )
    return UnlabelledFeatures(store(features_df.repartition(num_partitions), "points"))


def reference_features(text: str) -> list[float]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    chars = "".join(words)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    predicates = [
        charset.__contains__ for charset in ("#*$%&|<>", ".,;:", "!?", "0123456789")
    ]
    ratios = [
        (len(words), len(text)),
        *(
            (sum(map(predicate, chars)), len(chars))
            for predicate in [*predicates, str.isalpha, str.isupper]
        ),
        (len(lines), len(words)),
        (len(lines) - len(set(lines)), len(lines)),
        (len(repeated_positions), len(words)),
        (len(set(words)), len(words)),
        (max(Counter(words).values(), default=0), len(words)),
        (sum(len(word) <= 3 for word in words), len(words)),
    ]
    sqrt_ratios = [math.sqrt(count / max(total, 1)) for count, total in ratios]
    return [*sqrt_ratios, math.log1p(len(words)) / 10, 1.0]


def test_features_and_scores_match_reference_implementation(documents):
    rng = Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a 1\na 1\n\nB?",
        *(make_text(rng, 80) for make_text in (prose, junk) * 10),
    ]
    weights = np.random.default_rng(9).normal(size=N_FEATURES)
    scored_df = score_quality(documents(texts), QualityModel(weights, 0.5))
    rows = scored_df.select("text", extract_text_features(), "score").collect()
    assert len(rows) == len(texts)
    for text, features, score in rows:
        expected = reference_features(text or "")
        assert features == pytest.approx(expected)
        assert score == pytest.approx(
            1 / (1 + math.exp(-math.sumprod(expected, weights)))
        )


def test_unlabelled_aggregates_are_exact_for_any_partitioning(frame):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 4))
    weights = rng.normal(size=4)
    scores = 1 / (1 + np.exp(-points @ weights))
    thresholds = np.array([-1.0, 0.0, 0.0, 2.0])
    unlabelled = as_unlabelled(frame, points)
    mean, gradient = unlabelled.mean_score(weights)
    assert mean == pytest.approx(scores.mean(), abs=1e-8)
    assert gradient == pytest.approx(scores * (1 - scores) @ points / 500, abs=1e-8)
    assert np.hstack(as_unlabelled(frame, points, 7).mean_score(weights)).tolist() == [
        mean,
        *gradient,
    ]
    bin_ids = ((points @ weights)[assign_folds(points) == 1, None] >= thresholds).sum(
        axis=1
    )
    assert (
        unlabelled.histogram(1, weights, thresholds).tolist()
        == np.bincount(bin_ids, minlength=5).tolist()
    )


def test_prior_and_risk_use_all_unlabelled_rows_not_just_the_sample(frame):
    rng = np.random.default_rng(2)

    def sample_points(count: int, *centre: float) -> np.ndarray:
        return np.column_stack([rng.normal(centre, 0.5, (count, 2)), np.ones(count)])

    # The sample is biased: it over-represents positives and contains none of the hard negatives.
    positives = sample_points(1000, 3, 3)
    hard_negatives = sample_points(1000, 3, 0.5)
    sample = np.vstack([sample_points(800, 3, 3), sample_points(200, 0, 0)])
    unlabelled = as_unlabelled(frame, np.vstack([sample, hard_negatives]))
    assert estimate_prior(positives, sample) == pytest.approx(0.8, abs=0.05)
    assert estimate_prior(positives, sample, unlabelled) == pytest.approx(0.4, abs=0.05)
    sample_fit = minimise_risk(positives, sample, 0.4)
    full_fit = minimise_risk(positives, sample, 0.4, unlabelled)
    assert np.mean(hard_negatives @ full_fit > 0) <= np.mean(
        hard_negatives @ sample_fit > 0
    )
    assert (
        np.mean(hard_negatives @ full_fit > 0) < 0.05
        and np.mean(positives @ full_fit > 0) > 0.95
    )


def test_quality_model_handles_unseen_texts_edge_cases_and_empty_tables(
    documents, rough, rough_rows
):
    rng = Random(11)

    def make_web_docs(count: int):
        return documents(
            [(prose if n % 4 else junk)(rng, 30 + n % 170) for n in range(count)]
        )

    trusted_df = documents([prose(rng, 30 + i % 170) for i in range(300)])
    model = train_quality_model(
        trusted_df, make_web_docs(800).unionByName(rough["doc_id", "text"])
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)
    rows = score_quality(make_web_docs(200), model).collect()
    assert np.mean([(row.score >= 0.5) == (row.doc_id % 4 > 0) for row in rows]) >= 0.98

    rows = score_quality(rough, model).collect()
    assert [(row.doc_id, row.text) for row in rows] == rough_rows
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score
    assert score_quality(documents([]), model).collect() == []
    assert (
        score_quality(trusted_df, train_quality_model(documents([]), trusted_df))
        .first()
        .score
        == 0.5
    )


def test_quality_job_does_not_use_held_out_labels(spark, regular_dir, tmp_path):
    labels_df = read_table(spark, regular_dir, "labels")
    scores_df = quality_scores(spark, regular_dir)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    flipped_df = labels_df.withColumn("quality", F.abs(col("quality") - is_held_out))
    rescored_df = quality_scores(
        spark, copy_with_labels(spark, regular_dir, tmp_path, flipped_df)
    )
    assert sorted(rescored_df.collect()) == sorted(scores_df.collect())
