"""Quality rules, run as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule's cost and
rejection rate are profiled on a sample, and the rule with the most rejections per second runs
first. Within a task, each rule is evaluated only on documents that passed all earlier rules.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.frames import bounded_sample, compute_text_struct, with_text_fields
from panelcast.llm.measures import TextMetrics, TimedTextMetrics


@dataclass(frozen=True)
class QualityRule:
    """A named rule. `rejects` returns a boolean mask of the texts in a batch that violate it."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost in seconds per text and its input rejection rate."""

    rule: QualityRule
    cost: float
    rejection: float


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# No rule depends on a word list, so they apply to any language that separates words with spaces.
RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < MIN_WORDS),
    QualityRule(
        "repetitive",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    ),
    QualityRule("repeated_lines", lambda m: m["n_dup_lines"] > 0.7 * m["n_lines"]),
    QualityRule("one_word_dominates", lambda m: m["n_top_word"] > 0.3 * m["n_words"]),
    QualityRule("many_symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    QualityRule("few_letters", lambda m: m["n_letters"] < 0.6 * m["word_chars"]),
    QualityRule("shouting", lambda m: m["n_capitals"] > 0.5 * m["n_letters"]),
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
    text: str = "text",
) -> list[CascadeStep]:
    """Order rules by rejection rate per cost, profiled on executors over `sample_size` documents.

    Rules overlap, so each rejection rate is computed over the documents that pass earlier rules.
    Rules also share metrics, so each cost is the marginal cost on top of earlier rules and the
    metrics that `apply_cascade` will `report`. Rules that reject no further documents come last,
    cheapest first. Empty input keeps the given order. The sample affects only the rule order,
    never whether a document is kept.
    """

    def profile_rules(texts: pa.Array) -> dict[str, list]:
        timings, rejection_masks = [], []
        for index, rule in enumerate(rules):
            metrics = TimedTextMetrics(texts)
            with metrics.timing(f"rule {index}"):
                rejection_masks.append(rule.rejects(metrics))
            timings.append(
                [
                    (component, elapsed / len(texts))
                    for component, elapsed in metrics.seconds.items()
                ]
            )
        rejections_by_text = np.reshape(rejection_masks, (len(rules), len(texts))).T
        return {
            "seconds": [timings] * len(texts),
            "rejected": rejections_by_text.tolist(),
        }

    schema = "seconds array<map<string, double>>, rejected array<boolean>"
    profile_col = compute_text_struct(text, profile_rules, schema)
    sample_df = bounded_sample(documents.select(text), sample_size, text)
    profiles = sample_df.select(profile_col.alias("trial")).select("trial.*").collect()
    if not profiles:
        return [CascadeStep(rule, 0.0, 0.0) for rule in rules]
    costs = [Counter() for _ in rules]
    for profile in profiles:
        for cost, timings in zip(costs, profile.seconds):
            cost.update(
                {
                    component: elapsed / len(profiles)
                    for component, elapsed in timings.items()
                }
            )
    rejected = np.array([profile.rejected for profile in profiles], bool)
    return order_rules(rules, costs, rejected, paid=_resolve_dependencies(report))


def _resolve_dependencies(metric_names: Sequence[str]) -> set[str]:
    """Return the given metrics and their transitive dependencies."""
    metrics = TimedTextMetrics(pa.array(["any text"]))
    for name in metric_names:
        metrics[name]
    return set(metrics.seconds)


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[Mapping[str, float]],
    rejected: np.ndarray,
    paid: Iterable[str] = (),
) -> list[CascadeStep]:
    """Order rules greedily, given a boolean `rejected` matrix of sample documents by rules.

    `costs` breaks down each rule's cost by component. A component is free if it is listed in
    `paid` or computed by an earlier rule. Ties are broken by lower cost, then by input order.
    """
    steps, remaining, paid = [], list(range(len(rules))), set(paid)
    while remaining:
        marginal_costs = np.array(
            [
                sum(cost[component] for component in cost if component not in paid)
                for cost in costs
            ]
        )
        rejection_rates = rejected.sum(axis=0) / max(len(rejected), 1)
        gains = rejection_rates / np.maximum(marginal_costs, 1e-12)
        best = max(remaining, key=lambda index: (gains[index], -marginal_costs[index]))
        steps.append(
            CascadeStep(
                rules[best], float(marginal_costs[best]), float(rejection_rates[best])
            )
        )
        remaining.remove(best)
        paid.update(costs[best])
        rejected = rejected[~rejected[:, best]]
    return steps


def find_first_rejections(
    metrics: TextMetrics, cascade: Sequence[CascadeStep]
) -> np.ndarray:
    """Return the name of the first rule that rejects each text, or None if it passes all rules."""
    reasons = np.full(len(metrics), None, object)
    remaining = np.arange(len(metrics))
    for step in cascade:
        if not len(remaining):
            break
        rejected = step.rule.rejects(metrics)
        if rejected.any():
            reasons[remaining[rejected]] = step.rule.name
            remaining = remaining[~rejected]
            metrics = metrics.where(~rejected)
    return reasons


def apply_cascade(
    documents: DataFrame,
    cascade: Sequence[CascadeStep],
    *,
    report: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Add `kept`, `rejected_by` and the metrics listed in `report` to every row.

    Reported metrics are computed for all documents; others are computed lazily as rules need them.
    `rejected_by` names the first failing rule, so it depends on rule order; `kept` does not.

    Null text is treated as empty, which the default rules reject as too short. Long texts are not
    truncated. Rows are evaluated independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, unless an output column overwrites them.
    """

    def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        metrics = TextMetrics(texts)
        reported = {name: metrics[name] for name in report}
        reasons = find_first_rejections(metrics, cascade)
        return {**reported, "kept": np.equal(reasons, None), "rejected_by": reasons}

    fields = [
        *(f"{name} long" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_text_fields(documents, text, evaluate_batch, ", ".join(fields))
