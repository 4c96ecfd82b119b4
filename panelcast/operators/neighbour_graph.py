"""Approximate nearest neighbours by NN-descent (Dong, Charikar and Li, 2011), as iterative joins.

On noisy profiles, bounding boxes prune little and the exact tree search compares each target with
a fixed fraction of all donors. Here every point keeps a short list of the best donors so far,
seeded from a few cells of that tree. A neighbour's neighbours are likely to be close as well, so
each round collects every point's neighbours and reverse neighbours (its *circle*) and compares
them pairwise. The cost of a round per point is independent of the total number of points.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelcast.operators import neighbour_tasks as tasks
from panelcast.operators import neighbours
from panelcast.operators.joins import join_on
from panelcast.sources.scratch import materialize

NEIGHBOURS_PER_LIST = 10
_SEED_CELL_ROWS = 64
# Stop iterating when a round updates no more than this fraction of the edges.
_CONVERGENCE_THRESHOLD = 0.05
_POINT_KEY = ["search", "id"]
_PIVOT_KEY = ["search", "pivot"]


def approximate_neighbours(targets: DataFrame, donors: DataFrame, k: int) -> DataFrame:
    """Approximate `nearest_neighbours`, occasionally returning a slightly more distant donor.

    Distances are exact, and each target gets k donors if that many exist: a target with too few
    in its graph neighbourhood falls back to the exact search.
    """
    graph = NeighbourGraph(targets, donors, max(NEIGHBOURS_PER_LIST, 2 * k))
    while graph.improve() > _CONVERGENCE_THRESHOLD:
        pass
    eligible_edges = graph.edges.where(~col("is_barred")).join(
        targets, _POINT_KEY, "left_semi"
    )
    top_k = materialize(
        neighbours.select_top_k_candidates(eligible_edges, k), "graph-neighbours"
    )
    complete_targets = top_k.where(col("level") == k)
    incomplete_targets = materialize(
        targets.join(complete_targets, _POINT_KEY, "left_anti"), "short-of-donors"
    )
    if incomplete_targets.isEmpty():
        return top_k
    return top_k.join(incomplete_targets, _POINT_KEY, "left_anti").union(
        neighbours.nearest_neighbours(incomplete_targets, donors, k)
    )


class NeighbourGraph:
    """A k-NN graph whose `edges` link each point (search, id) to a donor `neighbour` at `distance`.

    Each point has two neighbour lists. Donors in its own group are ineligible (`is_barred`), but
    they link to other nearby donors, so the closest of them are kept in a separate list.
    """

    def __init__(self, targets: DataFrame, donors: DataFrame, list_size: int) -> None:
        columns = [*_POINT_KEY, "vector", "group"]
        non_donors = targets.join(donors, _POINT_KEY, "left_anti").select(
            *columns, lit(False)
        )
        points = donors.select(*columns, lit(True).alias("is_donor")).union(non_donors)
        self._points = materialize(points, "graph-points")
        self._length = list_size
        self._round = 0

        tree = neighbours.DonorTree(
            self._points,
            self._points.where("is_donor"),
            list_size,
            max_node_rows=_SEED_CELL_ROWS,
        )
        self._layout = neighbours.get_candidate_schema(donors)
        seeds = tree.nearby_cells().mapInArrow(
            partial(tasks.search_cells, k=list_size), self._layout
        )
        self.edges = self._best(
            seeds.withColumns({"is_barred": lit(False), "round": lit(0)})
        )

    def improve(self) -> float:
        """Run one NN-descent round and return the fraction of edges that are new."""
        circles = self.circles()
        self._round += 1
        candidates = circles.mapInArrow(
            tasks.compare_circles, f"{self._layout}, is_barred boolean"
        )
        self.edges = self._best(
            self.edges.union(candidates.withColumn("round", lit(self._round)))
        )
        return (
            self.edges.agg(avg((col("round") == self._round).cast("int"))).first()[0]
            or 0.0
        )

    def circles(self) -> DataFrame:
        """Return the `members` of each circle that changed in the last round.

        To limit skew, a hub's many reverse neighbours are hashed into several normal-sized circles.
        """
        is_new = (col("round") == self._round).alias("is_new")
        reverse_edges = self.edges.select(
            "search", col("neighbour").alias("pivot"), "id", is_new
        )
        forward_edges = self.edges.select(
            "search", "id", "neighbour", is_new, lit(True)
        )
        hubs = (
            reverse_edges.groupBy(_PIVOT_KEY)
            .agg(ceil(count("*") / (3 * self._length)).alias("n_circles"))
            .where(col("n_circles") > 1)
        )
        n_circles = coalesce("n_circles", lit(1))
        all_circles = sequence(lit(0), n_circles - 1)
        hashed_circle = array(
            pmod(xxhash64("pivot", "id", lit(self._round)), n_circles)
        )
        memberships = reverse_edges.withColumn("is_listed", lit(False)).union(
            forward_edges
        )
        member = struct(
            "id", "vector", "group", "is_donor", "is_new", "radius", "barred_radius"
        )
        return (
            join_on(memberships, hubs, _PIVOT_KEY, "left")
            .withColumn(
                "circle",
                explode(when(col("is_listed"), all_circles).otherwise(hashed_circle)),
            )
            .transform(join_on, self._with_radii(), _POINT_KEY)
            .repartition(*_PIVOT_KEY, "circle")
            .groupBy(*_PIVOT_KEY, "circle")
            .agg(collect_list(member).alias("members"), F.max("is_new").alias("is_new"))
            .where("is_new")
            .select("search", "members")
        )

    def _with_radii(self) -> DataFrame:
        """Return the points with the distance threshold for entering each neighbour list."""

        def radius(is_barred: bool):
            distance = when(col("is_barred") == is_barred, col("distance"))
            return when(count(distance) == self._length, F.max(distance))

        radii = self.edges.groupBy(_POINT_KEY).agg(
            radius(False).alias("radius"), radius(True).alias("barred_radius")
        )
        return self._points.join(radii, _POINT_KEY, "left")

    def _best(self, edges: DataFrame) -> DataFrame:
        deduplicated = edges.groupBy(*_POINT_KEY, "neighbour", "is_barred").agg(
            F.min("distance").alias("distance"), F.min("round").alias("round")
        )
        ranked = deduplicated.withColumn(
            "level", neighbours.rank_by_distance(*_POINT_KEY, "is_barred")
        )
        nearest_edges = ranked.where(col("level") <= self._length).select(edges.columns)
        return materialize(nearest_edges, "graph-edges")
