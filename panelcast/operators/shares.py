"""Partitioning helpers that keep the number of rows per task stable as tables grow."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from panelcast.session import session_settings

ROWS_PER_TASK = 500_000
# Lets a join skip the shuffle when both sides are co-partitioned on a subset of the join key.
CO_PARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Slots are hash-partitioned across tasks, so each task needs several to limit skew.
_SLOTS_PER_TASK = 4


def estimate_task_count(*sources: DataFrame) -> int:
    """Estimate the tasks needed to group or sort these stored tables without spilling."""
    required_tasks = math.ceil(
        sum(source.count() for source in sources) / ROWS_PER_TASK
    )
    return max(required_tasks, sources[0].sparkSession.sparkContext.defaultParallelism)


def ensure_shuffle_partitions(source: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise shuffle partitions to at least a stored table's `estimate_task_count`."""
    spark = source.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = max(estimate_task_count(source), int(spark.conf.get(conf_key)))
    return session_settings(spark, {conf_key: str(n_partitions)})


def repartition_by_month_slot(
    facts: DataFrame, n_tasks: int, n_months: int
) -> DataFrame:
    """Repartition facts by a new `slot` column, a hash of the month and a facility bucket.

    Facts with the same key are co-located and each partition holds few months, so one shuffle
    serves both the merge and the write partitioned by month.
    """
    buckets_per_month = math.ceil(_SLOTS_PER_TASK * n_tasks / max(n_months, 1))
    slot = F.hash("sale_month", pmod(F.hash("facility"), lit(buckets_per_month)))
    return facts.withColumn("slot", slot).repartition(n_tasks, "slot")
