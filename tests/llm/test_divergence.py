"""Test source divergence against a dense SQL reference query. All texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelcast.llm import divergence, jobs, quadtree
from panelcast.llm.divergence import (
    count_terms,
    find_distinctive_terms,
    compute_source_distances,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.rows import rows_to_dict, plan_of

DOCUMENT_SCHEMA = "text string, lang string, source string"
COLUMNS = st.integers(0, 9) | st.integers(0, 700)
CELLS = st.sets(st.tuples(st.integers(0, quadtree.SIDE - 1), COLUMNS))


@pytest.fixture(scope="module")
def mixed(frame):
    """Corpus with a skewed source among 150, empty sources, ties and a language with only rare terms."""
    rng = Random(2)
    sources = ["hot"] * 100 + [f"s{n}" for n in range(150)] * 2
    rows = [(prose(rng, rng.randint(1, 120)), "many", source) for source in sources]
    rows += [(None, "many", f"silent{n}") for n in range(70)]
    rows += [
        (text, None, source)
        for text in EDGE_CASE_TEXTS * 4
        for source in (None, "", "𠮷", "ｚ")
    ]
    rows += [("It's A_b1C Éa ÉA " + prose(rng, 40_000), "", "long")] * 10
    rows += [("too rare", "bare", source) for source in "abc"] + [
        ("alone", "single", "a")
    ] * 10
    return frame(DOCUMENT_SCHEMA, rows).repartition(4)


def build_quadtree(cells):
    rows, columns = np.array(sorted(cells), np.int64).reshape(-1, 2).T
    n_squares, shape, order = quadtree.encode(rows, columns)
    tree = quadtree.Quadtree.decode(n_squares, shape)
    assert tree.rows.tolist() == rows[order].tolist()
    return tree, columns[order]


def met(left_tree, left_columns, right_tree, right_columns):
    return sorted(
        (left_tree.rows[i], left_columns[i], right_tree.rows[j], right_columns[j])
        for batch in left_tree.common_leaves(right_tree)
        for i, j in zip(*batch)
    )


@settings(deadline=None)
@given(CELLS, CELLS)
def test_common_leaves_yields_exactly_the_cell_pairs_sharing_a_column(
    left_cells, right_cells
):
    left = build_quadtree(left_cells)
    expected_join = [(*a, *b) for a in left_cells for b in right_cells if a[1] == b[1]]
    expected_self_join = [
        (*a, *b) for a in left_cells for b in left_cells if a[1] == b[1] and a <= b
    ]
    assert met(*left, *build_quadtree(right_cells)) == sorted(expected_join)
    assert met(*left, *left) == sorted(expected_self_join)


def test_encoding_omits_empty_quadrants():
    _, shape, _ = quadtree.encode(np.array([5]), np.array([2_047]))
    assert len(shape) * 8 == 2_048 // quadtree.SIDE + 4 * quadtree.HEIGHT


def test_job_matches_reference_sql(spark, mixed, stated, tmp_path):
    mixed.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.source_divergence(spark, tmp_path)
    assert_same_rows(result_df, stated("source_divergence", mixed))
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


def test_job_matches_reference_sql_on_regular_dataset(spark, regular_dir, stated):
    docs_df = spark.read.parquet(f"{regular_dir}/documents.parquet")
    expected_df = stated("source_divergence", docs_df)
    assert_same_rows(jobs.source_divergence(spark, regular_dir), expected_df)


def test_distances_are_independent_of_tiling(mixed):
    matrix = count_terms(mixed)
    assert_same_rows(
        compute_source_distances(matrix, strip_terms=70),
        compute_source_distances(matrix),
    )


def test_worked_example_with_custom_and_colliding_column_names(frame):
    docs_df = frame(
        "term string, row string, Count string", [("x X", "l", "a"), ("y", "l", "b")]
    )
    docs_df = docs_df.withColumn("text", lit(1))
    matrix = count_terms(docs_df, 1, text="term", lang="row", source="Count")

    def chi_square_term(p, q):
        return (p - q) ** 2 // (p + q)

    # Smoothed rates of (x, y): source a (4/6, 2/6), source b (2/5, 3/5), whole language (4/7, 3/7).
    distance = chi_square_term(666_666_667, 400_000_001) + chi_square_term(
        333_333_334, 600_000_001
    )
    assert rows_to_dict(
        compute_source_distances(matrix), "source other", "value rank"
    ) == {
        ("a", "b"): (distance, 1),
        ("b", "a"): (distance, 1),
    }
    assert rows_to_dict(find_distinctive_terms(matrix), "source term", "value") == {
        ("a", "x"): chi_square_term(666_666_667, 571_428_572),
        ("b", "y"): chi_square_term(600_000_001, 428_571_429),
    }


def test_smoothed_rate_is_exact_for_trillions_of_occurrences(frame):
    count = 3 * 10**12 + 1
    total = 7 * 10**13
    n_terms = 10**9
    counts_df = frame("count long, total long, n_terms long", [(count, total, n_terms)])
    rate = counts_df.select(divergence._smoothed_rate("count", "total")).first()[0]
    assert rate == 1 + 10**9 * (count + 2) // (total + 2 * n_terms)


def test_empty_input_produces_empty_output(frame):
    matrix = count_terms(frame(DOCUMENT_SCHEMA, []))
    assert (
        compute_source_distances(matrix).isEmpty()
        and find_distinctive_terms(matrix).isEmpty()
    )
