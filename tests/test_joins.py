import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, when

from panelcast.operators.joins import FanOutJoin, join_on, with_mark
from panelcast.operators.nearest_value import join_nearest
from panelcast.session import session_settings
from tests.comparing import assert_same_rows
from tests.rows import rows_to_dict, plan_of


def test_null_keys_match_each_other_but_not_empty_strings(frame):
    left = frame("key string, a int", [(None, 1), ("", 2)])
    right = frame("key string, b int", [(None, 3), ("x", 4)])
    joined = rows_to_dict(join_on(left, right, ["key"], "full"), "key", "a b")
    assert joined == {None: (1, 3), "": (2, None), "x": (None, 4)}


def test_with_mark_does_not_duplicate_rows(frame):
    df = frame("key string", [("a",), ("b",), (None,)])
    members = frame("key string", [("a",), ("a",), (None,)])
    marks = rows_to_dict(with_mark(df, members, "mark", "yes"), "key", "mark")
    assert marks == {"a": "yes", "b": None, None: None}


def test_skewed_partition_is_split_when_joined_to_its_own_aggregate(spark):
    key = when(col("id") % 3 == 0, "hot").when(col("id") > 0, col("id").cast("string"))
    df = spark.range(30_000).select(key.alias("key"), md5(col("id").cast("string")))
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_join_settings):
        joined = join_on(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 30_000
        assert "skew=true" in plan_of(joined)


def test_fan_out_join_spreads_hot_key_across_partitions(frame):
    recipients = frame(
        "key string, recipient int", [("hot", n) for n in range(400)] + [("b", -1)]
    )
    df = frame(
        "key string, item int",
        [(key, n) for key in ("hot", "b", "c") for n in range(5)],
    )
    joined = FanOutJoin(recipients, ["key"], per_lane=10).receive(df)
    assert_same_rows(joined, df.join(recipients, "key"))
    partition_counts = joined.groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < joined.count() / 3


def test_join_nearest_matches_brute_force(frame):
    rng = random.Random(4)

    def make_points(count, groups):
        samplers = (
            lambda: rng.randint(1, 30),
            lambda: 1_000 + rng.random(),
            lambda: 1e6,
        )
        return [
            (rng.choice(groups), float(rng.choice(samplers)())) for _ in range(count)
        ]

    targets = make_points(400, "abc")
    candidates = make_points(40, "ab")
    expected = []
    for group, value in targets:
        group_values = {
            other for other_group, other in candidates if other_group == group
        }
        min_distance = min((abs(value - other) for other in group_values), default=None)
        expected += [
            (group, value, other)
            for other in group_values
            if abs(value - other) == min_distance
        ]

    schema = "tier string, size double"
    actual = join_nearest(
        frame(schema, targets), frame(schema, candidates), "tier", "size"
    )
    assert sorted(actual.collect()) == sorted(expected)
    assert len(expected) > sum(
        group != "c" for group, _ in targets
    ), "the rows should hold ties"
