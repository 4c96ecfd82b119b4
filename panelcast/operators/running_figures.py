"""Incrementally maintained price-level and city aggregates over a stored panel.

Each aggregate stores the count and sums of its facts. When panel months are overwritten, their
old rows are subtracted and their new rows are added, so no other month is read and only the
affected quarters and years are written. Sums are stored as decimals so that subtracting a fact
exactly reverses adding it, in any order and after any number of corrections.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from panelcast.functions.aggregates import row_set_digest
from panelcast.functions.classes import market_split_factor
from panelcast.functions.numeric import half_even
from panelcast.operators.pricing import GEO_SCOPES, PERIOD_COLUMNS
from panelcast.sources.schemas import MEASURE_COLUMNS
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import Table, cluster_for_write, collect_distinct_periods
from panelcast.study import STUDY, Study

PRICE, CITY = "price", "city"
_DIMENSIONS = ["province", "city", "market"]
AGGREGATE_KEY = ["figure", "price_level", "period_label", *_DIMENSIONS, "packid"]
_SUM_COLUMNS = ["n_facts", "sum_units", "sum_amount"]
_DECIMAL_TYPE = "decimal(38, 18)"


class IncrementalAggregates:
    """An aggregate table, partitioned by period, that tracks the panel version it reflects.

    The aggregates and version metadata are committed atomically, so each change is applied
    exactly once despite failures and retries. `packs` must map each packid to a single atc3.
    """

    def __init__(
        self, table: Table, panel: Table, packs: DataFrame, study: Study = STUDY
    ) -> None:
        self._table = table
        self._panel = panel
        self._study = study
        self._classes = materialize(packs.select("packid", "atc3"), "pack-classes")
        classes_digest = self._classes.agg(*row_set_digest("packid", "atc3")).first()
        self._split_rules = repr((classes_digest, study.codes.market_split))

    def read(self) -> DataFrame:
        """Return the non-empty aggregates; `previous_amount` is their amount at initial load."""
        non_empty = self._table.read().where(col("n_facts") > 0)
        return non_empty.select(
            *AGGREGATE_KEY, *MEASURE_COLUMNS, "price", "previous_amount"
        )

    def catch_up(self) -> list[str]:
        """Apply panel changes since the last call and return the periods written.

        The panel's superseded folders must be retained until this has run. If the market split
        rules have changed, all aggregates are recomputed from their stored sums.
        """
        table_manifest = self._table.manifest()
        panel_manifest = self._panel.manifest()
        metadata = {
            "panel_version": panel_manifest.version,
            "split_rules": self._split_rules,
        }
        if table_manifest is None:
            initial = self._finished(
                compute_deltas(self._panel.changes(None, panel_manifest))
            )
            initial = initial.withColumn("previous_amount", col("amount"))
            self._table.write(
                cluster_for_write(initial, "period_label"), "period_label", metadata
            )
            return sorted(self._table.manifest().folders)
        if table_manifest.note == metadata:
            return []

        applied_manifest = self._panel.manifest_of(table_manifest.note["panel_version"])
        deltas = materialize(
            compute_deltas(self._panel.changes(applied_manifest, panel_manifest)),
            "deltas",
        )
        periods = set(collect_distinct_periods(deltas, "period_label"))
        if table_manifest.note["split_rules"] != self._split_rules:
            periods |= table_manifest.folders.keys()
        self._table.update(
            "period_label",
            periods,
            lambda aggregates: self._finished(_apply_deltas(aggregates, deltas)),
            metadata,
        )
        return sorted(periods)

    def _finished(self, sums: DataFrame) -> DataFrame:
        """Add output measures: price-level totals and prices, or rounded city market splits."""
        units, amount = (col(f"sum_{name}").cast("double") for name in MEASURE_COLUMNS)
        is_price = col("figure") == PRICE
        split_factor = market_split_factor(self._study)
        return sums.join(self._classes, "packid", "left").select(
            *sums.columns,
            when(is_price, units)
            .otherwise(half_even(units * split_factor))
            .alias("units"),
            when(is_price, amount)
            .otherwise(half_even(amount * split_factor, 2))
            .alias("amount"),
            when(is_price, try_divide(amount, units)).alias("price"),
        )


def compute_deltas(changes: DataFrame) -> DataFrame:
    """Compute each aggregate's count and sum deltas from inserts (`sign` 1) and deletes (-1).

    Changes are first netted per period, city, market and pack, and those that cancel are dropped.
    """

    def signed_sum(name: str) -> Column:
        return F.sum((col(name) * col("sign")).cast(_DECIMAL_TYPE)).alias(f"sum_{name}")

    def build_key_struct(
        kind: str, level: int | None, period_col: str, group_dims: tuple[str, ...]
    ) -> Column:
        dim_cols = (
            when(lit(dim in group_dims), col(dim)).alias(dim) for dim in _DIMENSIONS
        )
        labels = lit(kind), lit(level).cast("int"), col(period_col)
        return struct(
            *(label.alias(name) for label, name in zip(labels, AGGREGATE_KEY)),
            *dim_cols,
        )

    levels = enumerate(product(GEO_SCOPES, PERIOD_COLUMNS), start=1)
    key_structs = [
        build_key_struct(PRICE, level, period_col, scope)
        for level, (scope, period_col) in levels
    ]
    key_structs.append(build_key_struct(CITY, None, "sale_quarter", tuple(_DIMENSIONS)))
    return (
        changes.groupBy(*PERIOD_COLUMNS, *_DIMENSIONS, "packid")
        .agg(F.sum("sign").alias("n_facts"), *map(signed_sum, MEASURE_COLUMNS))
        .where(" OR ".join(f"{name} <> 0" for name in _SUM_COLUMNS))
        .select(inline(array(*key_structs)), "packid", *_SUM_COLUMNS)
        .groupBy(AGGREGATE_KEY)
        .agg(*_build_sum_expressions())
    )


def _build_sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _apply_deltas(aggregates: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge deltas into the stored aggregates.

    An empty aggregate with a `previous_amount` is retained, hidden from `read`, so that the
    value is still available if the aggregate receives facts again.
    """
    return (
        aggregates.unionByName(deltas, allowMissingColumns=True)
        .groupBy(AGGREGATE_KEY)
        .agg(
            *_build_sum_expressions(), F.max("previous_amount").alias("previous_amount")
        )
        .where((col("n_facts") > 0) | col("previous_amount").isNotNull())
    )
