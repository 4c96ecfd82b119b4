import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, size

from panelcast.operators import neighbours
from panelcast.operators.neighbour_graph import (
    NEIGHBOURS_PER_LIST,
    NeighbourGraph,
    approximate_neighbours,
)
from panelcast.operators.neighbours import DonorTree, nearest_neighbours
from panelcast.plans.imputation.jobs import approximate_nearest_donors, nearest_donors
from panelcast.session import session_settings
from tests.rows import rows_to_dict, plan_of

VECTOR_SCHEMA = "id string, vector array<double>, group string"


def make_sales_profiles(count, seed, groups=(None,)):
    """Generate synthetic sales vectors as a per-row scale multiplied by monthly noise."""
    rng = np.random.default_rng(seed)
    vectors = rng.lognormal(size=(count, 1)) * rng.lognormal(
        sigma=0.25, size=(count, 12)
    )
    return [
        (f"{seed}-{n:04}", list(row), groups[n % len(groups)])
        for n, row in enumerate(vectors)
    ]


def brute_force_neighbours(targets, donors, k):
    donor_vectors = np.array([vector for _, vector, _ in donors])
    nearest = {}
    for target, vector, group in targets:
        distances = np.linalg.norm(donor_vectors - vector, axis=1).round(9)
        ranked = sorted(
            (distance, donor)
            for distance, (donor, _, donor_group) in zip(distances.tolist(), donors)
            if group is None or group != donor_group
        )
        nearest |= {
            (target, rank): neighbour
            for rank, neighbour in enumerate(ranked[:k], start=1)
        }
    return nearest


@pytest.fixture
def points(frame):
    return lambda rows, search_id="only": frame(VECTOR_SCHEMA, rows).withColumn(
        "search", lit(search_id)
    )


@pytest.fixture
def search(points):
    def run_search(targets, donors, k, search_fn=nearest_neighbours, **kwargs):
        result = search_fn(points(targets), points(donors), k, **kwargs)
        return rows_to_dict(result, "id level", "distance neighbour")

    return run_search


def assert_same_neighbours(actual, expected):
    assert actual.keys() == expected.keys()
    assert [actual[key][1] for key in expected] == [
        donor for _, donor in expected.values()
    ]
    distances = [distance for distance, _ in expected.values()]
    np.testing.assert_allclose(
        [actual[key][0] for key in expected], distances, atol=1e-8
    )


@pytest.mark.parametrize(
    "node_rows", [None, 6, 4_096], ids=["derived", "deep", "one cell"]
)
def test_search_is_exact_when_a_third_of_vectors_are_duplicates(search, node_rows):
    targets = make_sales_profiles(300, seed=1)
    donors = make_sales_profiles(400, seed=2)
    duplicate = donors[7][1]
    targets += [(f"copy-{n}", duplicate, None) for n in range(150)]
    donors += [(f"𠮷{n}" if n % 2 else f"！{n}", duplicate, None) for n in range(200)]
    assert_same_neighbours(
        search(targets, donors, 3, node_rows=node_rows),
        brute_force_neighbours(targets, donors, 3),
    )


def test_ties_across_cells_are_broken_by_smallest_id(search):
    lattice = [
        (f"{x * 7 % 20:02}{y:02}", [x, y], None) for x in range(20) for y in range(20)
    ]
    midpoints = [(name, [x + 0.5, y + 0.5], None) for name, (x, y), _ in lattice]
    assert_same_neighbours(
        search(midpoints, lattice, 2), brute_force_neighbours(midpoints, lattice, 2)
    )


def test_isolated_group_finds_donors_in_other_groups(search):
    isolated = [
        (name, [x + 100 for x in row], "far")
        for name, row, _ in make_sales_profiles(150, seed=3)
    ]
    profiles = make_sales_profiles(300, seed=4, groups=["a", "b", None]) + isolated
    assert_same_neighbours(
        search(profiles, profiles, 3), brute_force_neighbours(profiles, profiles, 3)
    )


def test_returns_all_eligible_donors_when_fewer_than_k(search):
    profiles = make_sales_profiles(100, seed=5, groups=["a"]) + make_sales_profiles(
        2, seed=6, groups=["b"]
    )
    actual = search(profiles, profiles, 3, approximate_neighbours)
    assert actual.keys() == brute_force_neighbours(profiles, profiles, 3).keys()
    assert search(profiles, [], 3) == {}
    assert search([], profiles, 3) == {}


def test_approximate_search_distances_are_close_to_exact(search):
    profiles = make_sales_profiles(2_000, seed=7, groups=["a", "b", "c", "d"])
    actual = search(profiles, profiles, 3, approximate_neighbours)
    exact = brute_force_neighbours(profiles, profiles, 3)
    assert actual.keys() == exact.keys()
    assert np.mean([actual[key][0] <= 1.1 * exact[key][0] for key in exact]) > 0.95


def test_approximate_search_handles_duplicates_isolated_groups_and_non_donor_targets(
    search,
):
    donors = make_sales_profiles(300, seed=11, groups=["a", "b", None])
    donors += [
        (name, [x + 100 for x in row], "far")
        for name, row, _ in make_sales_profiles(100, seed=12)
    ]
    targets = donors[250:] + [(f"copy-{n}", donors[7][1], "a") for n in range(200)]
    actual = search(targets, donors, 3, approximate_neighbours)
    exact = brute_force_neighbours(targets, donors, 3)
    assert actual.keys() == exact.keys()
    assert np.mean([actual[key][0] <= 1.1 * exact[key][0] for key in exact]) > 0.95


def test_nn_descent_improves_graph_with_bounded_neighbourhood_size(points):
    donors = make_sales_profiles(1_500, seed=13, groups=["a", "b"])
    duplicate_targets = [(f"copy-{n}", donors[0][1], "c") for n in range(700)]
    graph = NeighbourGraph(
        points(duplicate_targets), points(donors), NEIGHBOURS_PER_LIST
    )

    def mean_distance():
        return graph.edges.where("NOT is_barred").agg(avg("distance")).first()[0]

    assert (
        graph.circles().agg(F.max(size("members"))).first()[0] < 7 * NEIGHBOURS_PER_LIST
    )
    initial_distance = mean_distance()
    # With two donor groups, the first iteration can only add edges within a group.
    assert (
        graph.improve() > 0
        and graph.improve() > 0
        and mean_distance() < initial_distance
    )


def test_batched_searches_with_different_dimensions_do_not_share_donors(spark, points):
    long_profiles = make_sales_profiles(120, seed=8)
    short_profiles = [
        (name, vector[:3], group) for name, vector, group in long_profiles
    ]
    input_dfs = [
        points(long_profiles[split], "a").union(points(short_profiles[split], "b"))
        for split in np.s_[:40, 40:]
    ]
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_aqe_or_broadcast):
        result = nearest_neighbours(*input_dfs, 2)
        for name, rows in (("a", long_profiles), ("b", short_profiles)):
            actual = rows_to_dict(
                result.where(col("search") == name), "id level", "distance neighbour"
            )
            assert_same_neighbours(
                actual, brute_force_neighbours(rows[:40], rows[40:], 2)
            )


def test_distance_computations_per_target_grow_sublinearly_with_donor_count(points):
    def count_distances_per_target(n_donors):
        tree = DonorTree(
            points(make_sales_profiles(200, seed=9)),
            points(make_sales_profiles(n_donors, seed=10)),
            3,
        )
        return (
            tree.visits().agg(F.sum(size("visitors") * size("members"))).first()[0]
            / 200
        )

    small_cost = count_distances_per_target(500)
    large_cost = count_distances_per_target(32_000)
    assert large_cost < 32_000 / 6 and large_cost / small_cost < 64 * 0.7


@pytest.mark.parametrize("job", [nearest_donors, approximate_nearest_donors])
def test_jobs_search_multiple_cells_on_small_tables(
    spark, regular_dir, monkeypatch, job
):
    trees = []

    def donor_tree_spy(*args, **kwargs):
        trees.append(DonorTree(*args, **kwargs))
        return trees[-1]

    monkeypatch.setattr(neighbours, "DonorTree", donor_tree_spy)
    job(spark, regular_dir)
    assert trees[0].levels[-1].count() >= 3


def max_python_operators_per_stage(df):
    return max(
        len(re.findall(r"InArrow\b", stage)) for stage in plan_of(df).split("Exchange")
    )


def test_small_tree_levels_do_not_chain_python_operators(points):
    tree = DonorTree(
        points(make_sales_profiles(5, seed=1)),
        points(make_sales_profiles(40, seed=2)),
        2,
        node_rows=4,
    )
    assert (
        len(tree.levels) > 2
        and max_python_operators_per_stage(tree.nearby_cells()) == 1
    )


def test_exact_search_uses_one_python_worker_per_task(points):
    result = nearest_neighbours(
        points(make_sales_profiles(5, seed=1)),
        points(make_sales_profiles(40, seed=2)),
        10,
    )
    assert max_python_operators_per_stage(result) == 1
