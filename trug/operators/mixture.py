"""A full-covariance Gaussian mixture model over numeric columns or sparse binary profiles.

MLlib's implementation uses raw densities. These underflow for an outlier such as a reseller, which
is then weighted equally in every component and inflates all variances. This implementation works
in log space and applies a variance floor so that a component can consist of identical vectors.

A Gaussian's log density is linear in the terms of the outer product of ``(1, x)`` with itself, and
its parameters follow from their weighted sums. Each iteration is therefore one aggregation that
returns these sufficient statistics. For sparse profiles, only the nonzero terms are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_prepend,
    avg,
    col,
    explode,
    expr,
    flatten,
    get,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    shiftright,
    size,
    transform,
)

from trug.functions.expressions import prevent_inlining, nested_literal
from trug.operators.centres import MAX_CENTRE_ENTRIES
from trug.settings import MIXTURE_ITERATIONS

# Stop fitting when an iteration improves the mean log likelihood by less than this.
TOLERANCE = 1e-4

# Log density of an empty component.
_LOG_ZERO = -1e300


@dataclass(frozen=True)
class DenseColumns:
    """Dense feature space with one numeric column per dimension."""

    names: Sequence[str]
    min_variance: float = 1e-9

    @property
    def dimensions(self) -> int:
        return len(self.names)

    def with_polynomial(
        self, df: DataFrame, output_col: str, coefficients: Column
    ) -> DataFrame:
        """Add the dot product of each row's polynomial terms and a constant coefficient array."""
        terms = [
            f"get(_factors, {index}) * {product}"
            for index, product in enumerate(self._products)
        ]
        # Keep coefficients out of the generated code so all iterations share one compiled class.
        df = df.withColumn("_factors", prevent_inlining(coefficients))
        return df.withColumn(output_col, expr(" + ".join(terms)))

    def weighted_sums(self, weighted: DataFrame) -> DataFrame:
        """Sum terms weighted by ``_weight`` into ``total``, per ``_component`` and index ``place``."""
        sums = _array_expr([f"sum(_weight * {product})" for product in self._products])
        totals = weighted.groupBy("_component").agg(
            sums.alias("sums"), _mean_log_likelihood()
        )
        return totals.select("*", posexplode("sums").alias("place", "total")).drop(
            "sums"
        )

    @property
    def _products(self) -> list[str]:
        """SQL for the upper triangle of the outer product of ``(1, x)`` with itself, row-major."""
        factors = ["1D", *[f"`{name}`" for name in self.names]]
        return [f"({a} * {b})" for a, b in combinations_with_replacement(factors, 2)]


@dataclass(frozen=True)
class SparseIndicators:
    """Binary vectors stored as sorted indices in ``slots``, with the ``DenseColumns`` interface.

    The variance floor stops a product bought by all or none of a segment from dominating the rest.
    """

    dimensions: int
    min_variance: float = 0.02

    def with_polynomial(
        self, df: DataFrame, output_col: str, coefficients: Column
    ) -> DataFrame:
        value = aggregate(
            "_places", lit(0.0), lambda acc, index: acc + get(coefficients, index)
        )
        return df.withColumn(output_col, value)

    def weighted_sums(self, weighted: DataFrame) -> DataFrame:
        grouped = weighted.withColumn("place", explode("_places")).groupBy(
            "_component", "place"
        )
        return grouped.agg(F.sum("_weight").alias("total"), _mean_log_likelihood())

    def prepared(self, profiles: DataFrame) -> DataFrame:
        """Add each row's nonzero term indices. Materialize the result before fitting or predicting."""
        nonzero = array_prepend(transform("slots", lambda slot: slot + 1), 0)

        def get_term_indices(row: Column, position: Column) -> Column:
            offset = row * (self.dimensions + 1) - shiftright(row * (row + 1), 1)
            return transform(
                F.slice(nonzero, position + 1, size(nonzero)),
                lambda index: offset + index,
            )

        return profiles.withColumn(
            "_places", flatten(transform(nonzero, get_term_indices))
        )


FeatureSpace = DenseColumns | SparseIndicators


@dataclass(frozen=True)
class GaussianMixture:
    """Fitted model, stored as polynomial coefficients of each component's weighted log density."""

    space: FeatureSpace
    coefficients: list[list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, ``log_likelihood`` and the most likely component, ``prediction``."""
        scored = df
        components = range(len(self.coefficients))
        for n in components:
            coefficients = nested_literal(self.coefficients[n], "ARRAY<DOUBLE>")
            scored = self.space.with_polynomial(scored, f"_score{n}", coefficients)
        scores = array(*[f"_score{n}" for n in components])
        normalizer = " + ".join(f"_odds[{n}]" for n in components)
        return (
            scored.withColumn("_best", array_max(scores))
            .withColumn(
                "_odds", _array_expr([f"exp(_score{n} - _best)" for n in components])
            )
            .select(
                *df.columns,
                _array_expr([f"_odds[{n}] / ({normalizer})" for n in components]).alias(
                    "probabilities"
                ),
                expr(f"_best + ln({normalizer})").alias("log_likelihood"),
                (array_position(scores, col("_best")) - 1)
                .cast("int")
                .alias("prediction"),
            )
        )


def fit_mixture(
    df: DataFrame,
    space: FeatureSpace,
    num_components: int,
    start: Column,
    iterations: int = MIXTURE_ITERATIONS,
) -> GaussianMixture:
    """Fit a Gaussian mixture to a materialized DataFrame using expectation-maximization.

    Components are initialized from quantile buckets of the ``start`` expression, so no
    randomness is involved.
    """
    if num_components < 1:
        raise ValueError(
            f"a mixture needs at least one component, got {num_components}"
        )
    if num_components * _product_count(space) > MAX_CENTRE_ENTRIES:
        raise ValueError(f"more than {MAX_CENTRE_ENTRIES} covariance entries")
    if df.isEmpty():
        return GaussianMixture(
            space, [[_LOG_ZERO] * _product_count(space)] * num_components
        )
    mixture, prev_log_likelihood = _run_m_step(
        _init_responsibilities(df, start, num_components), space, num_components
    )
    for _ in range(iterations):
        mixture, log_likelihood = _run_m_step(
            mixture.predict(df), space, num_components
        )
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
    return mixture


def _product_count(space: FeatureSpace) -> int:
    return (space.dimensions + 1) * (space.dimensions + 2) // 2


def _mean_log_likelihood() -> Column:
    return avg("log_likelihood").alias("likelihood")


def _array_expr(expressions: Sequence[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")


def _init_responsibilities(
    df: DataFrame, start: Column, num_components: int
) -> DataFrame:
    """Assign one-hot responsibilities by quantile of ``start``, with a placeholder log likelihood."""
    quantiles = [bucket / num_components for bucket in range(1, num_components + 1)]
    boundaries = df.agg(percentile_approx(start, quantiles)).first()[0]
    bucket = sum(
        ((start > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    one_hot = [
        (bucket == component).cast("double") for component in range(num_components)
    ]
    neg_inf = lit(-np.inf)
    return df.withColumns({"probabilities": array(*one_hot), "log_likelihood": neg_inf})


def _run_m_step(
    scored: DataFrame, space: FeatureSpace, num_components: int
) -> tuple[GaussianMixture, float]:
    """Return the mixture refitted to the responsibilities, and the input's mean log likelihood."""
    weights = posexplode_outer("probabilities").alias("_component", "_weight")
    stats = space.weighted_sums(scored.select("*", weights)).toArrow().to_pandas()
    sums = np.zeros((num_components, _product_count(space)))
    sums[stats["_component"], stats["place"]] = stats["total"]
    coefficients = [
        _log_density_coefficients(component_sums, space, sums[:, 0].sum())
        for component_sums in sums
    ]
    # Every row has the constant term (1 * 1), so its mean log likelihood covers all rows.
    return (
        GaussianMixture(space, coefficients),
        stats["likelihood"][stats["place"].idxmin()],
    )


def _log_density_coefficients(
    weighted_sums: np.ndarray, space: FeatureSpace, row_count: float
) -> list[float]:
    """Compute a component's log density coefficients from its sufficient statistics."""
    weight = weighted_sums[0]
    dimensions = space.dimensions
    if not weight:
        return [_LOG_ZERO] + [0.0] * (len(weighted_sums) - 1)
    upper = np.triu_indices(dimensions + 1)
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[upper] = moments.T[upper] = np.divide(weighted_sums, weight)
    mean = moments[0, 1:]
    variances, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    variances = np.maximum(variances, space.min_variance)
    precision = (eigenvectors / variances) @ eigenvectors.T

    coefficients = np.zeros_like(moments)
    constant_term = np.log(2 * np.pi * variances).sum() + mean @ precision @ mean
    coefficients[0, 0] = np.log(weight) - np.log(row_count) - constant_term / 2
    coefficients[0, 1:] = precision @ mean
    # Off-diagonal terms count twice because the matrix is symmetric.
    coefficients[1:, 1:] = np.diag(np.diag(precision)) / 2 - precision
    return coefficients[upper].tolist()
