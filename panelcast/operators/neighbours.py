"""A k-nearest-neighbour join using a bounding-box tree that is built and traversed in Spark.

Donors are sorted along a Z-order curve and packed into leaves (cells) of similar vectors, each
with a bounding box. Leaves are packed into parent nodes in the same way, for as many levels as
needed. Targets are packed into batches that traverse the tree through joins, in two passes: the
first visits the nearest leaves to get an upper bound on the distance to the k-th neighbour, and
the second visits only the leaves whose bounding box is within that distance. There is no fitting
or sampling, and each task processes one bounded batch and one bounded node at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count_if,
    lit,
    rint,
    row_number,
    size,
    struct,
    transform,
)

from panelcast.operators import neighbour_tasks as tasks
from panelcast.sources.scratch import materialize

# Node size is about the square root of the donor count, up to this cap; then the tree gets deeper.
MAX_NODE_ROWS = 2_048
_CELLS_PER_BATCH = 8
# Beam width per level for `nearby_cells`, from the leaves up. Higher levels use a width of one.
_NEARBY_CHILDREN = (3, 2)
_POINT_COLUMNS = ["id", "vector", "group"]
_BOX_COLUMNS = ["node", "low", "high", "group"]


def nearest_neighbours(
    targets: DataFrame, donors: DataFrame, k: int, node_rows: int | None = None
) -> DataFrame:
    """Return up to k nearest donors per target as (search, id, level, neighbour, distance).

    Both inputs need a string `search`, an `id` that is unique within it, a `vector` and a string
    `group`, and should be cheap to re-read. Rows are only matched within the same search, so
    several searches can share one pass. Donors in the target's own group are excluded; a null
    group excludes nothing. Euclidean distances equal to nine decimals are ties, broken by the
    smaller id.
    """
    visits = DonorTree(targets, donors, k, node_rows).visits()
    candidates = visits.mapInArrow(
        partial(tasks.search_cells, k=k), get_candidate_schema(donors)
    )
    return select_top_k_candidates(candidates, k)


def get_candidate_schema(donors: DataFrame) -> str:
    id_type = donors.schema["id"].dataType.simpleString()
    return f"search string, id {id_type}, neighbour {id_type}, distance double"


def rank_by_distance(*key: str) -> Column:
    """Rank candidates from 1 by ascending distance, breaking ties by neighbour id."""
    distance = rint(col("distance") * 10.0**tasks.TIE_DECIMALS)
    return row_number().over(Window.partitionBy(*key).orderBy(distance, "neighbour"))


def select_top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    level = rank_by_distance("search", "id").alias("level")
    ranked = candidates.select("search", "id", level, "neighbour", "distance")
    return ranked.where(col("level") <= k)


class DonorTree:
    """A bounding-box tree index over the donors.

    `levels` holds one (search, node, members) DataFrame per level, from the roots to the leaves.
    """

    def __init__(
        self,
        targets: DataFrame,
        donors: DataFrame,
        k: int,
        node_rows: int | None = None,
        max_node_rows: int = MAX_NODE_ROWS,
    ) -> None:
        is_target = col("is_target")
        norm_bound = array_max(transform("vector", lambda value: F.abs(value))) * size(
            "vector"
        )
        n_targets, n_donors, scale = (
            _union_targets_and_donors(targets, donors)
            .agg(count_if(is_target), count_if(~is_target), F.max(norm_bound))
            .first()
        )
        node_rows = max(node_rows or min(math.isqrt(n_donors) + 1, max_node_rows), 2)
        batch_rows = min(_CELLS_PER_BATCH * node_rows, MAX_NODE_ROWS)

        def encode_z_order(vectors):
            return tasks.compute_z_order_keys(vectors, scale or 1.0)

        points = _union_targets_and_donors(targets, _drop_excess_duplicates(donors, k))
        keyed_points = points.withColumn(
            "position", arrow_udf(encode_z_order, "binary")("vector")
        )
        packed = _pack_into_nodes(keyed_points, _POINT_COLUMNS, node_rows, batch_rows)
        levels, n_nodes = [packed.where(~is_target)], math.ceil(n_donors / node_rows)
        while n_nodes > node_rows:
            levels.insert(
                0, _pack_into_nodes(levels[0], _BOX_COLUMNS, node_rows, batch_rows)
            )
            n_nodes = math.ceil(n_nodes / node_rows)
        roots = levels[0].groupBy("search", lit(tasks.ROOT).cast("long").alias("node"))
        # Force sort-merge joins: a broadcast join would pipeline the steps before and after it
        # into one stage, each with its own Python worker.
        levels = [level.hint("merge") for level in levels]
        levels.insert(0, roots.agg(collect_list(struct(_BOX_COLUMNS)).alias("members")))

        self.levels = [level.select("search", "node", "members") for level in levels]
        self._k = k
        self._batches = packed.where(is_target).select(
            "search",
            col("node").alias("batch"),
            lit(tasks.ROOT).cast("long").alias("node"),
            col("members").alias("visitors"),
            array_repeat(lit(math.inf), size("members"))
            .cast("array<double>")
            .alias("radii"),
        )
        # Batches are small but compute-heavy, so AQE must not coalesce their partitions.
        shuffle_partitions = int(
            donors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._tasks = max(min(math.ceil(n_targets / batch_rows), shuffle_partitions), 1)

    def visits(self) -> DataFrame:
        """Return one row per leaf and batch, with the leaf's `members` and its `visitors`.

        The `visitors` are the targets that must search that leaf.
        """
        schema = self._batches.schema.toNullable()
        nearest_leaves = self._walk(self._batches, repeat(self._k))
        batches_with_radii = (
            nearest_leaves.mapInArrow(partial(tasks.sound_cells, k=self._k), schema)
            .repartition(self._tasks, "batch")
            .groupBy("batch")
            .applyInArrow(tasks.make_radius_estimator(self._k), schema)
        )
        return self._walk(batches_with_radii, repeat(self._k), whole_radius=True)

    def nearby_cells(self) -> DataFrame:
        """Like `visits`, but limited to a few leaves per target regardless of tree depth."""
        return self._walk(self._batches, chain(_NEARBY_CHILDREN, repeat(1)))

    def _walk(
        self, batches: DataFrame, beam_widths: Iterable[int], whole_radius: bool = False
    ) -> DataFrame:
        """Traverse the tree down to the leaves.

        `beam_widths` gives the number of nearest children to follow per level, from the leaves up.
        """
        # A task holds one Python worker per pipelined step, so start the traversal in a new stage.
        batches = batches.repartition(self._tasks, "batch")
        for level, beam_width in reversed(list(zip(self.levels[-2::-1], beam_widths))):
            route = partial(tasks.route, nearest=beam_width, whole_radius=whole_radius)
            visits = batches.join(level, ["search", "node"])
            batches = visits.mapInArrow(route, batches.schema.toNullable())
        return batches.join(self.levels[-1], ["search", "node"])


def _union_targets_and_donors(targets: DataFrame, donors: DataFrame) -> DataFrame:
    target_points = targets.select(
        "search", lit(True).alias("is_target"), *_POINT_COLUMNS
    )
    return target_points.union(donors.select("search", lit(False), *_POINT_COLUMNS))


def _drop_excess_duplicates(donors: DataFrame, k: int) -> DataFrame:
    """Keep the k smallest ids among duplicate donors, as the rest can never reach the top k.

    Spark applies this limit map-side.
    """
    window = Window.partitionBy("search", "vector", "group").orderBy("id")
    ranked = donors.withColumn("copy", row_number().over(window))
    return ranked.where(col("copy") <= k).drop("copy")


def _pack_into_nodes(
    entries: DataFrame, member_cols: list[str], node_rows: int, batch_rows: int
) -> DataFrame:
    """Sort points or boxes by Z-order key, pack them into new nodes and materialize the result."""
    sort_cols = ["search", "is_target", "position"]
    sorted_df = entries.orderBy(*sort_cols, member_cols[0]).select(
        *sort_cols, struct(member_cols).alias("member")
    )
    schema = (
        "search string, is_target boolean, position binary, node long, low array<double>, high"
        f" array<double>, group string, members array<{sorted_df.schema[-1].dataType.simpleString()}>"
    )
    pack = partial(tasks.pack, node_rows=node_rows, batch_rows=batch_rows)
    return materialize(sorted_df.mapInArrow(pack, schema), "donor-tree")
