"""Additive models: one cubic regression spline per predictor, fitted jointly."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.errors import NotEnoughDataError
from sparkcurves.functions.columns import quoted
from sparkcurves.numerics import bspline
from sparkcurves.numerics.normal_equations import pseudo_inverse
from sparkcurves.operators.curves import predict_from_arrays


def _compute_cross_products(
    df: DataFrame, breaks: np.ndarray, mean_y: float
) -> np.ndarray:
    """Compute ``[B y]' [B y]``, where B concatenates the basis columns of all predictors.

    ``df`` must contain the predictors followed by the response. Each partition is aggregated into
    one small matrix, so the input rows are never shuffled.
    """
    n_basis = breaks.shape[1] + 2
    n_cols = len(breaks) * n_basis + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_cols, n_cols))
        for batch in batches:
            *predictors, y = (column.to_numpy() for column in batch.columns)
            design = np.zeros((len(y), n_cols))
            design[:, -1] = y - mean_y
            for index, x in enumerate(predictors):
                piece, basis_values = bspline.evaluate_basis(breaks[index], 3, x)
                columns = index * n_basis + piece[:, None] + np.arange(4)
                np.put_along_axis(design, columns, basis_values, axis=1)
            gram += design.T @ design
        yield pa.record_batch(
            {"entry": np.arange(n_cols * n_cols), "value": gram.ravel()}
        )

    entries = (
        df.mapInArrow(aggregate_partition, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
    )
    return np.array([value for _, value in sorted(entries.collect())]).reshape(
        n_cols, n_cols
    )


@dataclass(frozen=True)
class AdditiveModel:
    """The training mean plus one curve per predictor, each with zero mean on the training data.

    ``effects`` maps each predictor to its curve's breaks and per-piece coefficients.
    """

    intercept: float
    effects: Mapping[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        predictors: Sequence[str],
        response: str,
        knots: int = 4,
    ) -> Self:
        """Fit the model in two passes. All predictor and response values must be finite.

        The joint least-squares system is solved directly, whereas backfitting would need one pass
        per predictor in every iteration.
        """
        df = train_df.select(
            [F.col(quoted(name)).cast("double") for name in [*predictors, response]]
        )
        range_exprs = [
            F.array(F.min(quoted(name)), F.max(quoted(name))) for name in predictors
        ]
        n_rows, mean_y, *bounds = df.agg(
            F.count("*"), F.avg(quoted(response)), *range_exprs
        ).first()
        if not n_rows:
            raise NotEnoughDataError(
                "an additive model needs at least one training row"
            )
        # A constant predictor has no effect, so give it an arbitrary non-empty range.
        bounds = [(lo, hi if hi > lo else lo + 1) for lo, hi in bounds]
        breaks = np.array([np.linspace(lo, hi, knots + 2) for lo, hi in bounds])

        gram = _compute_cross_products(df, breaks, mean_y)
        inverse, _ = pseudo_inverse(gram[:-1, :-1])
        weights = (inverse @ gram[:-1, -1]).reshape(len(predictors), -1)
        # Each basis sums to 1, so row sums give its means and shifting the weights centres the effect.
        basis_means = (
            gram[:-1, : weights.shape[1]].sum(axis=1).reshape(weights.shape) / n_rows
        )
        weights -= (weights * basis_means).sum(axis=1, keepdims=True)
        coefficients = bspline.combine_basis(
            bspline.compute_power_form(breaks, 3), weights
        )
        return cls(mean_y, dict(zip(predictors, zip(breaks, coefficients))))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``intercept``, a ``<predictor>_effect`` per predictor, and their sum ``fitted``."""
        fitted = F.lit(self.intercept)
        for name, (breaks, coefficients) in self.effects.items():
            points = df.withColumn("x", F.col(quoted(name)).cast("double"))
            df = predict_from_arrays(
                points, breaks, coefficients, f"{name}_effect"
            ).drop("x")
            fitted += F.col(quoted(f"{name}_effect"))
        return df.withColumns({"intercept": F.lit(self.intercept), "fitted": fitted})
