from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa

from panelcast.llm.inputs import read_table
from panelcast.llm.jobs import quality_verdicts
from panelcast.llm.measures import METRICS, TextMetrics
from panelcast.llm.quality_rules import (
    RULES,
    QualityRule,
    CascadeStep,
    apply_cascade,
    find_first_rejections,
    order_rules,
    plan_cascade,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, junk, prose


def test_metrics_match_hand_computed_values():
    batch = TextMetrics(pa.array(["a b c É1 a b c\n\n  \n#x, <y>!\n#x, <y>!", ""]))
    assert {name: batch[name].tolist() for name in METRICS} == {
        "n_chars": [36, 0],
        "n_words": [11, 0],
        "word_chars": [22, 0],
        "n_symbols": [6, 0],
        "n_stops": [2, 0],
        "n_exclamations": [2, 0],
        "n_digits": [1, 0],
        "n_letters": [11, 0],
        "n_capitals": [1, 0],
        "n_lines": [3, 0],
        "n_dup_lines": [1, 0],
        "n_repeat_words": [6, 0],
        "n_word_kinds": [6, 0],
        "n_top_word": [2, 0],
        "n_short_words": [9, 0],
    }


def test_metrics_match_reference_sql_on_edge_cases(spark, documents, stated, tmp_path):
    # An n-gram window must not cross document boundaries.
    df = documents(
        [*EDGE_CASE_TEXTS, "a a a a", "p q", "r p q r", "x\r\nx\nx \nx", "A b c a b c"]
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = quality_verdicts(spark, str(tmp_path)).drop("kept")
    assert_same_rows(actual_df, stated("text_measures", df))


def test_verdicts_match_reference_sql_and_labels(spark, regular_dir, stated):
    verdicts_df = quality_verdicts(spark, regular_dir)
    expected = stated("text_measures", read_table(spark, regular_dir, "documents"))
    assert_same_rows(verdicts_df.drop("kept"), expected)
    for row in verdicts_df.join(
        read_table(spark, regular_dir, "labels"), "doc_id"
    ).collect():
        assert row.kept == (row.quality == 1 and not row.base_failed)


def test_rules_are_ordered_by_rejection_rate_per_cost_on_remaining_rows():
    rules = [
        QualityRule(name, bool) for name in ("dear", "cheap", "overlapping", "idle")
    ]
    rejected = np.array([[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    costs = [{rule.name: cost} for rule, cost in zip(rules, (10.0, 1.0, 2.0, 0.5))]
    steps = order_rules(rules, costs, rejected)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.5),
        ("dear", 0.5),
        ("idle", 0.0),
        ("overlapping", 0.0),
    ]


def test_rule_ordering_uses_marginal_cost_and_is_stable_on_ties():
    rules = [QualityRule(name, bool) for name in ("splits", "alone", "twin", "reuses")]
    costs = [
        {"words": 4.0},
        {"lines": 4.5},
        {"letters": 4.5},
        {"words": 4.0, "top": 1.0},
    ]

    def get_ordered_costs(*precomputed):
        steps = order_rules(rules, costs, np.eye(4, dtype=bool), precomputed)
        return [(step.rule.name, step.cost) for step in steps]

    assert get_ordered_costs() == [
        ("splits", 4),
        ("reuses", 1),
        ("alone", 4.5),
        ("twin", 4.5),
    ]
    assert get_ordered_costs("letters") == [
        ("twin", 0),
        ("splits", 4),
        ("reuses", 1),
        ("alone", 4.5),
    ]


def test_rule_on_reported_metrics_has_low_marginal_cost(documents):
    rng = Random(3)
    df = documents([prose(rng, 5_000) for _ in range(40)])
    repetition_rules = [rule for rule in RULES if rule.name == "repetitive"]
    (expensive_step,) = plan_cascade(df, repetition_rules)
    (cheap_step,) = plan_cascade(
        df, repetition_rules, report=["n_words", "n_repeat_words"]
    )
    assert cheap_step.cost < expensive_step.cost / 10


def test_later_rules_skip_already_rejected_rows():
    evaluated_texts = []

    def has_symbols(batch):
        evaluated_texts.extend(batch.texts.to_pylist())
        return batch["n_symbols"] > 0

    rules = [
        QualityRule("short", lambda batch: batch["n_words"] < 2),
        QualityRule("symbols", has_symbols),
    ]
    batch = TextMetrics(pa.array(["#", "a b", "a #"]))
    reasons = find_first_rejections(batch, [CascadeStep(rule, 0, 0) for rule in rules])
    assert reasons.tolist() == ["short", None, "symbols"]
    assert evaluated_texts == ["a b", "a #"]


def test_verdicts_are_independent_of_rule_order(documents):
    rng = Random(1)
    df = documents([(junk if i % 2 else prose)(rng, 90) for i in range(60)])
    cascade = plan_cascade(df, sample_size=30)
    assert {step.rule for step in cascade} == set(RULES) and cascade[0].rejection > 0
    for steps in (cascade, cascade[::-1]):
        accepted_rows = apply_cascade(df, steps).where("kept").collect()
        assert sorted(row.doc_id for row in accepted_rows) == list(range(0, 60, 2))


def test_dirty_rows_are_evaluated_individually(rough):
    rows = apply_cascade(rough, plan_cascade(rough), report=["n_words"]).collect()
    assert [row.doc_id for row in rows if row.kept is True] == [8, 20, 20, 21, 21, None]
    assert [row.n_words for row in rows[:4]] == [0, 0, 0, 1] and rows[
        8
    ].n_words == 60_000
    assert {row.fields for row in rows} == {"mine"}


def test_empty_input_preserves_rule_order_and_returns_no_rows(documents):
    cascade = plan_cascade(documents([]))
    assert [step.rule for step in cascade] == list(RULES)
    assert apply_cascade(documents([]), cascade).collect() == []
