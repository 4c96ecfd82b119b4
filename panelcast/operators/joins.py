"""Join helpers with null-safe keys and skew handling.

Spark broadcasts a side when its size is below `spark.sql.autoBroadcastJoinThreshold`, and shuffles
both sides otherwise. Only `broadcast_if_small` adds a hint, and only after counting the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from panelcast.sources.scratch import materialize

RECIPIENTS_PER_SALT = 1_000
MAX_LOOKUP_ROWS = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table of at most `MAX_LOOKUP_ROWS` rows.

    Use this when the other side of the join is far larger. Spark's threshold ignores that side,
    and would shuffle all sales to avoid broadcasting a few megabytes. No hint is added to a larger
    table, or when the session has broadcast joins disabled.
    """
    is_disabled = table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return table if is_disabled or table.count() > MAX_LOOKUP_ROWS else broadcast(table)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Each key appears once in the result.

    Also use this to join rows to an aggregate of their own group. A plain join would reuse the
    aggregate's partitioning, and adaptive execution can split a skewed key only when both sides
    come straight from a shuffle, as they do here. Keys in `never_null` use plain equality, so
    that Spark can detect when both sides are already partitioned by them.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    operators = {key: "=" if key in never_null else "<=>" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` {operators[key]} `{alias}`" for key, alias in right_keys.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def get_replicate_key(rows: DataFrame, *key: str) -> list[str]:
    """Return the `key` columns, prefixed with `replicate` if `rows` has that column."""
    return [*({"replicate"} & set(rows.columns)), *key]


def with_mark(
    rows: DataFrame, members: DataFrame, name: str, mark: object = True
) -> DataFrame:
    """Add a flag column set to `mark` for rows with a match in `members`, and null otherwise.

    All columns of `members` form the join key, nulls never match, and rows are never duplicated.
    """
    flagged_keys = members.distinct().withColumn(name, lit(mark))
    return rows.drop(name).join(flagged_keys, members.columns, "left")


class FanOutJoin:
    """A salted one-to-many join, such as joining a donor's sales to all of its recipients.

    Adaptive execution splits partitions with a large input, but cannot detect that a small one
    will have a huge output. A key with more than `per_lane` recipients in `table` is therefore
    salted across separate tasks. `table` is read more than once and should be materialized.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], per_lane: int = RECIPIENTS_PER_SALT
    ) -> None:
        self.table, self._keys = table, list(keys)
        n_salts = ceil(count("*") / per_lane).alias("_lanes")
        skewed_keys = table.groupBy(self._keys).agg(n_salts).where(col("_lanes") > 1)
        self._crowded = (
            None if skewed_keys.isEmpty() else materialize(skewed_keys, "crowded-keys")
        )

    def receive(self, rows: DataFrame) -> DataFrame:
        """Inner join `rows` to the recipients in `table`, salting any skewed keys."""
        if self._crowded is None:
            return rows.join(self.table, self._keys)

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            salted = df.join(self._crowded, self._keys, "left").withColumn(
                "_lane", salt
            )
            return salted.drop("_lanes")

        n_salts = coalesce("_lanes", lit(1))
        salted_key = [*self._keys, "_lane"]
        salted_table = with_salt(
            self.table, pmod(xxhash64(*self.table.columns), n_salts)
        )
        salted_rows = with_salt(rows, explode(sequence(lit(0), n_salts - 1)))
        # An explicit partition count stops adaptive execution from coalescing salted partitions.
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            salted_rows.repartition(n_partitions, *salted_key)
            .join(salted_table, salted_key)
            .drop("_lane")
        )
