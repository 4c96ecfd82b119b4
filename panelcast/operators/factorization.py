"""Impute arbitrary gaps in monthly series using alternating least squares (ALS).

A facility's log sales are modelled as a month level, plus a facility bias, plus a weighted sum of
a few latent time factors, such as trend or seasonality. Each iteration is one pass over the data:
tasks solve for their facilities' factors and accumulate the normal equations for each month.
Facility factors stay local to their task; the driver collects only a few values per month.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, explode, log

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK = 3
N_ITERATIONS = 6
# Ridge penalties, in months of data, that shrink a facility's bias and factor loadings towards 0.
_SIZE_RIDGE, _MIX_RIDGE = 0.02, 4.0
# Ridge penalties that keep a month's level and factors close to the previous iteration's values.
_LEVEL_RIDGE, _PATTERN_RIDGE = 0.5, 0.1
_MAX_LOG_VALUE = 700.0


@dataclass(frozen=True)
class MonthModel:
    """Monthly `levels` and a `basis` of a constant and time factors with unit mean square."""

    levels: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        series_col: str,
        n_months: int,
        rank: int = RANK,
        n_iterations: int = N_ITERATIONS,
    ) -> MonthModel:
        """Fit on a materialized DataFrame of arrays. Only positive values count as observed."""
        df = df.select(series_col)
        mean_log = (
            df.select(explode(series_col).alias("value"))
            .agg(avg(log("value")))
            .first()[0]
        )
        cosine_basis = np.cos(
            np.pi * np.outer(np.arange(n_months) + 0.5, range(rank + 1)) / n_months
        )
        model = cls(np.full(n_months, mean_log or 0.0), _orthogonalize(cosine_basis))
        for _ in range(n_iterations):
            partial_sums = df.mapInArrow(
                model._normal_equations, "cell long, value double"
            )
            sums = (
                partial_sums.groupBy("cell")
                .agg(F.sum("value").alias("value"))
                .toArrow()
            )
            if len(sums):
                model = model._solved(sums.sort_by("cell")["value"].to_numpy())
        return model

    def estimates(self, series_col: str) -> Column:
        """Estimate a positive value per month. Series with no observations use only the levels."""

        def estimate(arrays):
            log_values = (
                self.levels + self._factors(*self._residuals(arrays)) @ self.basis.T
            )
            values = np.exp(
                np.clip(log_values, -_MAX_LOG_VALUE, _MAX_LOG_VALUE)
            ).ravel()
            offsets = np.arange(0, len(values) + 1, len(self.levels), np.int32)
            return pa.ListArray.from_arrays(offsets, values)

        return arrow_udf(estimate, "array<double>")(series_col)

    def _residuals(self, arrays: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the observation mask and the log values minus the levels (0 where unobserved)."""
        values = (
            pc.list_flatten(arrays)
            .fill_null(0)
            .to_numpy()
            .reshape(-1, len(self.levels))
        )
        observed = values > 0
        return (
            observed.astype(float),
            (np.log(np.where(observed, values, 1)) - self.levels) * observed,
        )

    def _factors(self, observed: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Solve for each series' bias and loadings by ridge regression on its observed months."""
        penalty = _build_ridge_penalty(_SIZE_RIDGE, _MIX_RIDGE, self.basis)
        gram_matrices = np.tensordot(observed, _outer_products(self.basis), 1) + penalty
        return np.linalg.solve(gram_matrices, (residuals @ self.basis)[..., None])[
            ..., 0
        ]

    def _normal_equations(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-month normal equations regressing errors on an intercept and the loadings."""
        for batch in batches:
            observed, residuals = self._residuals(batch[0])
            factors = self._factors(observed, residuals)
            errors = residuals - observed * (factors @ self.basis.T)
            factors[:, 0] = 1
            gram_matrices = np.tensordot(observed.T, _outer_products(factors), 1)
            values = np.dstack([gram_matrices, errors.T @ factors]).ravel()
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    def _solved(self, equations: np.ndarray) -> MonthModel:
        equations = equations.reshape(*self.basis.shape, -1)
        gram_matrices = equations[..., :-1] + _build_ridge_penalty(
            _LEVEL_RIDGE, _PATTERN_RIDGE, self.basis
        )
        updates = np.linalg.solve(gram_matrices, equations[..., -1:])[..., 0]
        basis = np.column_stack([self.basis[:, 0], self.basis[:, 1:] + updates[:, 1:]])
        return MonthModel(self.levels + updates[:, 0], _orthogonalize(basis))


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(matrix)[0] * np.sqrt(len(matrix))


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, :, None] * vectors[:, None, :]


def _build_ridge_penalty(
    bias_penalty: float, factor_penalty: float, basis: np.ndarray
) -> np.ndarray:
    return np.diag([bias_penalty] + [factor_penalty] * (basis.shape[1] - 1))
