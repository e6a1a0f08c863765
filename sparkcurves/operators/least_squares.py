"""Least-squares fitting of regression splines and polynomials.

A fit needs only about a dozen sufficient statistics per polynomial piece. Spark aggregates them
map-side in a single pass over all groups, candidates and folds, so only the aggregates are shuffled
and solved. A fold's training statistics are the sum over the other folds, and its test error is
derived from its own statistics, so cross-validation needs no more scans than a single fit.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.basis import uniform_knots
from sparkcurves.functions.numeric import array_sum, monomial
from sparkcurves.numerics.normal_equations import WEIGHT, CurvaturePenalty, SplineFit
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.designs import (
    DESIGN_COLUMNS,
    ModelSpec,
    get_design_columns,
    explode_models,
    assign_pieces,
    with_even_design,
    with_range,
)
from sparkcurves.operators.keys import GroupKeys, grouped
from sparkcurves.operators.resampling import TEST_FOLD
from sparkcurves.operators.tasks import solve_batches

# Errors below this fraction of the mean response are floating-point noise and are reported as 0.
_RESOLUTION = 1e-13
# Number of models solved at once, chosen so that their matrices fit in the CPU cache.
_SOLVE_BATCH_SIZE = 128

_FITS_SCHEMA = """
    fits array<struct<
        trial: int, coefficients: array<array<double>>, leverage: array<array<double>>,
        n_train: bigint, train_mse: double, n_test: bigint, test_mse: double
    >>"""


class FitSplit(NamedTuple):
    """A train/test split, given as the IDs of the data parts to train on and to evaluate on."""

    label: int
    train: Sequence[int]
    test: Sequence[int] = ()


@dataclass(frozen=True)
class FitSplits:
    """Train/test splits that are fitted in a single pass.

    ``part`` names the input column of part IDs, and ``label`` the output column of split labels.
    """

    part: str
    label: str
    each: Sequence[FitSplit]


def make_cv_splits(folds: Sequence[int]) -> FitSplits:
    """Build one split per fold, training on the other folds. ``TEST_FOLD`` is never trained on."""
    train_folds = set(folds) - {TEST_FOLD}
    splits = [FitSplit(fold, sorted(train_folds - {fold}), [fold]) for fold in folds]
    return FitSplits("fold", "fold", splits)


def sufficient_stat_terms(degree: int) -> list[Column]:
    """Return a cell's contribution to its piece's statistics, in the order ``SplineFit`` expects.

    The cell must already be assigned to a piece and have the response column ``r``.
    """
    response_terms = [monomial(n=1, r=1, t=j, s=degree - j) for j in range(degree + 1)]
    position_terms = [
        monomial(n=1, t=j, s=2 * degree - j) for j in range(2 * degree + 1)
    ]
    return [
        F.lit(1.0),
        F.col("n"),
        F.expr("ss + n * r * r"),
        *response_terms,
        *position_terms,
    ]


def piece_sums(
    assigned_cells: DataFrame, keys: Sequence[str], degree: int = 3
) -> DataFrame:
    """Aggregate sufficient statistics (``sums``) by group and ``piece``, up to ``degree``."""
    return (
        assigned_cells.withColumn("r", F.expr("y - mean_y"))
        .groupBy(*keys, "piece")
        .agg(F.array(*map(F.sum, sufficient_stat_terms(degree))).alias("sums"))
    )


def _sum_selected_parts(
    entries: list[np.ndarray], n_pieces: int, selections: list[Sequence[int]]
) -> np.ndarray:
    """Sum each model's ``[part, piece, sums...]`` rows, indexed ``[selection, model, piece]``."""
    rows = np.vstack(entries)
    model_idx = np.repeat(
        np.arange(len(entries)), [len(model_rows) for model_rows in entries]
    )
    part_ids, part_idx = np.unique(rows[:, 0], return_inverse=True)
    sums = np.zeros((len(part_ids), len(entries), n_pieces, rows.shape[1] - 2))
    sums[part_idx, model_idx, rows[:, 1].astype(int)] = rows[:, 2:]
    return np.stack(
        [sums[np.isin(part_ids, selection)].sum(axis=0) for selection in selections]
    )


def _solve_same_shape_models(
    designs: np.ndarray,
    entries: list[np.ndarray],
    trials: Sequence[FitSplit],
    penalty: CurvaturePenalty | None,
    leverage: bool,
) -> list[list[dict]]:
    """Fit every split for same-shape designs, each ``[degree, mean_y, lo, knots..., hi]``."""
    degree = int(designs[0, 0])
    mean_y = designs[:, 1]
    breaks = designs[:, 2:]
    train_sums = _sum_selected_parts(
        entries, breaks.shape[1] - 1, [split.train for split in trials]
    )
    test_sums = _sum_selected_parts(
        entries, breaks.shape[1] - 1, [split.test for split in trials]
    )
    fit = SplineFit(breaks, degree, train_sums, penalty)
    fit.coefficients[..., 0] += mean_y[:, None]
    leverages = fit.leverage() if leverage else None

    sums = np.stack([train_sums, test_sums])
    counts = sums[..., WEIGHT].sum(axis=-1)
    mse = fit.squared_error(sums) / counts
    mse[mse < (_RESOLUTION * mean_y) ** 2] = 0.0

    def build_record(split: int, model: int) -> dict:
        n_train, n_test = map(round, counts[:, split, model])
        record = {"trial": trials[split].label, "n_train": n_train, "n_test": n_test}
        if fit.unique[split, model]:
            record["coefficients"] = fit.coefficients[split, model].tolist()
            record["leverage"] = leverages[split, model].tolist() if leverage else None
            record["train_mse"] = mse[0, split, model]
            record["test_mse"] = mse[1, split, model] if n_test else None
        return record

    return [
        [build_record(split, model) for split in range(len(trials))]
        for model in range(len(designs))
    ]


def _solve_batch(
    designs: list[np.ndarray], entries: list[np.ndarray], **options
) -> list[tuple]:
    """Solve a batch of models, vectorizing over those with the same degree and knot count."""
    rows_by_shape, results = defaultdict(list), {}
    for row, design in enumerate(designs):
        rows_by_shape[design[0], len(design)].append(row)
    for shape_rows in rows_by_shape.values():
        for rows in batched(shape_rows, _SOLVE_BATCH_SIZE):
            stacked = np.stack([designs[row] for row in rows])
            results.update(
                zip(
                    rows,
                    _solve_same_shape_models(
                        stacked, [entries[row] for row in rows], **options
                    ),
                )
            )
    return [(results[row],) for row in range(len(designs))]


@dataclass(frozen=True)
class LeastSquares:
    """Fits one curve per value of ``keys``, which identify the group and the candidate model.

    ``degree`` and ``max_knots`` are upper bounds across all designs. Set ``leverage`` to use the
    fitted models with ``compute_leverage_curves``.

    In addition to the curve, each model row has ``n_train``, ``train_mse``, ``n_test`` and
    ``test_mse``. The curve and both errors are null if the fit has no unique solution.
    """

    keys: Sequence[str] = ()
    degree: int = 3
    max_knots: int | None = None
    penalty: CurvaturePenalty | None = None
    leverage: bool = False

    @classmethod
    def of_models(
        cls, models: Sequence[ModelSpec], keys: Sequence[str] = ()
    ) -> "LeastSquares":
        """Create a fitter for cells that were replicated per model by ``explode_models``."""
        max_degree = max(model.degree for model in models)
        max_knots = max(model.k for model in models)
        return cls([*keys, "model"], max_degree, max_knots)

    def fit(self, cells: DataFrame, trials: FitSplits | None = None) -> Curves:
        """Fit cells that include their design columns, either once or per split in ``trials``.

        Key columns may have any name. A key may also be a design column, such as ``k``.
        """
        internal_columns = set(map(GroupKeys(self.keys).inside, cells.columns))
        keys = GroupKeys(
            [
                key
                for key in self.keys
                if key in internal_columns or key not in DESIGN_COLUMNS
            ]
        )
        fitter = replace(self, keys=list(map(keys.inside, self.keys)))
        sums = fitter.sums(keys.hide(cells), [trials.part] if trials else [])
        return keys.reveal(fitter.solve(sums, trials))

    def sums(self, cells: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
        """Aggregate ``sums`` by curve, piece and any additional grouping columns in ``apart``."""
        keys = [*self._model_columns(cells), *apart]
        return piece_sums(assign_pieces(cells, self.max_knots), keys, self.degree)

    def update(self, previous_models: DataFrame | None, sums: DataFrame) -> Curves:
        """Incrementally refit the models from a previous update with additional ``sums``.

        The models retain their ``piece_sums``, so past observations never need to be reread.
        """
        keys = [*self._model_columns(sums), "piece"]
        if previous_models is not None:
            sums = sums.unionByName(
                previous_models.select(*keys[:-1], F.inline("piece_sums"))
            )
        merged_sums = array_sum("sums", len(sufficient_stat_terms(self.degree))).alias(
            "sums"
        )
        retained_sums = F.collect_list(F.struct("piece", "sums")).alias("piece_sums")
        return self.solve(sums.groupBy(*keys).agg(merged_sums), extras=[retained_sums])

    def solve(
        self,
        sums: DataFrame,
        trials: FitSplits | None = None,
        extras: Sequence[Column] = (),
    ) -> Curves:
        """Solve for the curves from their sufficient statistics.

        Each model collects one row per piece and part, regardless of data volume. ``extras`` are
        additional aggregates over those rows to include in the model table.
        """
        entry = F.concat(F.array(trials.part if trials else F.lit(0), "piece"), "sums")
        parts = F.collect_list(entry).alias("parts")
        systems = sums.groupBy(*self._model_columns(sums)).agg(parts, *extras)
        if "knots" not in systems.columns:
            systems = systems.withColumn("knots", uniform_knots("lo", "hi", "k"))
        design = F.concat(F.array("degree", "mean_y", "lo"), "knots", F.array("hi"))
        systems = systems.withColumns(
            {"design": design, "segment": F.lit(0).cast("bigint")}
        )
        splits = trials.each if trials else [FitSplit(0, train=[0])]
        solver = partial(
            _solve_batch, trials=splits, penalty=self.penalty, leverage=self.leverage
        )
        models = solve_batches(systems, solver, ["design", "parts"], _FITS_SCHEMA)
        table = models.select("*", F.inline("fits")).drop("fits")
        if not self.leverage:
            table = table.drop("leverage")
        if trials is None:
            return Curves(table.drop("trial"), self.keys, self.degree, self.max_knots)
        table = table.withColumnRenamed("trial", trials.label)
        return Curves(table, [*self.keys, trials.label], self.degree, self.max_knots)

    def _model_columns(self, df: DataFrame) -> list[str]:
        return list(dict.fromkeys([*self.keys, *get_design_columns(df)]))


@grouped
def fit_spline(
    observations: DataFrame,
    knots: int,
    degree: int = 3,
    by: Sequence[str] = (),
    leverage: bool = False,
) -> Curves:
    """Fit one spline per group with evenly spaced knots, or a polynomial if ``knots`` is 0."""
    cells = with_even_design(observations, knots, degree, by)
    return LeastSquares(by, degree, knots, leverage=leverage).fit(cells).materialized()


def fit_models(
    cells: DataFrame, models: Sequence[ModelSpec], trials: FitSplits | None = None
) -> Curves:
    """Fit all ``models`` over the cells' range in one pass, once or per split in ``trials``."""
    model_cells = explode_models(with_range(cells), models)
    return LeastSquares.of_models(models).fit(model_cells, trials).materialized()


def compute_leverage_curves(curves: Curves) -> Curves:
    """Return leverage (an observation's weight in its own fitted value) as a function of x."""
    coefficients_col, leverage_col = map(
        GroupKeys(curves.by).outside, ["coefficients", "leverage"]
    )
    table = curves.table.drop(coefficients_col).withColumnRenamed(
        leverage_col, coefficients_col
    )
    return replace(curves, table=table, degree=2 * curves.degree)
