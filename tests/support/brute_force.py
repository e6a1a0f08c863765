"""Brute-force reference implementations of the textbook formulas, independent of the library.

Computations are row by row or use dense matrices. A *learner* takes training rows with ``x`` and
``y`` columns and returns a prediction function. NaN means no prediction is available.
"""

import hashlib

import numpy as np
import pandas as pd

NAN = float("nan")


def usable(df: pd.DataFrame, id_col: str, x: str, y: str) -> pd.DataFrame:
    rows = df.assign(id=df[id_col], x=df[x].astype(float), y=df[y])
    return rows[np.isfinite(rows.x) & np.isfinite(rows.y)].reset_index(drop=True)


def groups(rows: pd.DataFrame, key: str):
    grouped = rows.groupby(key, dropna=False)
    return [(None if pd.isna(name) else name, group) for name, group in grouped]


def shuffle_rows(rows: pd.DataFrame, salt: str, seed: int = 26) -> pd.DataFrame:
    digests = [hashlib.md5(f"{salt}|{seed}|{i}".encode()).hexdigest() for i in rows.id]
    return rows.iloc[np.argsort(digests)]


def split(rows: pd.DataFrame, seed: int = 26) -> tuple[pd.DataFrame, pd.DataFrame]:
    shuffled = shuffle_rows(rows, "split", seed)
    n_train = len(rows) * 9 // 10
    return shuffled[:n_train], shuffled[n_train:]


def folds(
    rows: pd.DataFrame, seed: int = 26
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    fold_indices = np.array_split(shuffle_rows(rows, "fold", seed).index, 10)
    return [(rows.drop(indices), rows.loc[indices]) for indices in fold_indices]


def grid(rows: pd.DataFrame) -> np.ndarray:
    return np.linspace(rows.x.min(), rows.x.max(), 400)


def even_knots(x, count: int) -> np.ndarray:
    return x.min() + np.arange(1, count + 1) * (x.max() - x.min()) / (count + 1)


def _inf_to_nan(x) -> np.ndarray:
    return np.where(np.isfinite(x), x, NAN)


def _predict_nan(x) -> np.ndarray:
    return np.full(len(x), NAN)


def basis(x, knots, degree: int, train_x) -> np.ndarray:
    """Return the truncated power basis of x, standardised by the median and range of ``train_x``.

    Knots in the lower half use a mirrored hinge, which spans the same function space with better
    numerical stability.
    """
    centre = np.median(train_x)
    scale = np.ptp(train_x) or 1
    x = _inf_to_nan(x)[:, None]
    active = np.where(np.greater(knots, centre), x >= knots, x < knots)
    powers = ((x - centre) / scale) ** np.arange(degree + 1)
    return np.hstack([powers, active * ((x - knots) / scale) ** degree])


def spline(knots=(), degree: int = 3):
    def fit(train):
        design = (
            basis(train.x, knots, degree, train.x) if len(train) else np.zeros((1, 1))
        )
        norms = np.linalg.norm(design, axis=0)
        if not norms.all() or np.linalg.matrix_rank(design / norms) < design.shape[1]:
            return _predict_nan
        coefs = np.linalg.lstsq(design / norms, train.y)[0] / norms
        return lambda x: basis(x, knots, degree, train.x) @ coefs

    return fit


quadratic = spline(degree=2)


def raw_polynomial(rows: pd.DataFrame, degree: int = 2) -> dict[str, float]:
    coefs = np.full(3, NAN)
    if rows.x.nunique() > degree:
        fitted = np.polynomial.Polynomial.fit(rows.x, rows.y, degree).convert().coef
        coefs[: degree + 1] = np.pad(fitted, (0, degree + 1 - len(fitted)))
    return dict(zip(["c0", "c1", "c2"], coefs))


def deduplicate_by_x(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values("id").drop_duplicates("x").sort_values("x")


def cubic_meets_budget(points: pd.DataFrame) -> bool:
    return error(spline()(points), points) <= 1


def solve_increasing(function, target: float, low: float, high: float) -> float:
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (middle, high) if function(middle) < target else (low, middle)
    return low


def budgeted_spline(train):
    """Fit a spline with a ridge penalty on the hinge coefficients (third-derivative jumps / 6)."""
    points = deduplicate_by_x(train)
    if len(points) < 4:
        return _predict_nan
    if cubic_meets_budget(points):
        return spline()(points)
    x, y = points.x.to_numpy(), points.y.to_numpy()
    cubic, hinges = np.split(basis(x, x[2:-2], 3, x), [4], axis=1)
    null_space = np.linalg.qr(cubic, mode="complete")[0][:, 4:]
    u, s, vt = np.linalg.svd(null_space.T @ hinges)
    y_proj = u.T @ null_space.T @ y

    def rss(log_penalty):
        return ((y_proj / (1 + s**2 / np.exp(log_penalty))) ** 2).sum()

    hinge_coefs = vt.T @ (
        y_proj * s / (s**2 + np.exp(solve_increasing(rss, len(x), -120, 60)))
    )
    coefs = np.r_[np.linalg.lstsq(cubic, y - hinges @ hinge_coefs)[0], hinge_coefs]
    return lambda x_new: basis(x_new, x[2:-2], 3, x) @ coefs


class NaturalSpline:
    """The penalised spline in the value and second-derivative form of Green and Silverman."""

    def __init__(self, train: pd.DataFrame):
        y_stats = train.groupby("x").y.agg(["size", "mean"])
        self.x, self.n, self.y = y_stats.index.to_numpy(), *y_stats.to_numpy().T
        gaps = np.diff(self.x)
        self.q = np.diff(np.diff(np.eye(len(self.x)), axis=0) / gaps[:, None], axis=0)
        self.r = np.diag((gaps[:-1] + gaps[1:]) / 3)
        if len(gaps) > 2:
            self.r += np.diag(gaps[1:-1] / 6, 1) + np.diag(gaps[1:-1] / 6, -1)

    def _bends(self, penalty: float) -> np.ndarray:
        return np.linalg.solve(self.r + penalty * (self.q / self.n) @ self.q.T, self.q)

    def df(self, penalty: float) -> float:
        return len(self.x) - penalty * np.trace(
            (self.q / self.n).T @ self._bends(penalty)
        )

    def curve(self, penalty: float):
        if len(self.x) < 2:
            return _predict_nan
        interior_d2 = self._bends(penalty) @ self.y
        values = self.y - penalty * interior_d2 @ self.q / self.n
        d2 = np.r_[0, interior_d2, 0]

        def predict(x_new):
            clipped = np.clip(np.asarray(x_new), self.x[0], self.x[-1])
            i = np.searchsorted(self.x[1:-1], clipped)
            gap = self.x[i + 1] - self.x[i]
            u = clipped - self.x[i]
            slope = (values[i + 1] - values[i]) / gap - gap * (
                2 * d2[i] + d2[i + 1]
            ) / 6
            d3 = (d2[i + 1] - d2[i]) / gap
            value = values[i] + slope * u + d2[i] * u**2 / 2 + d3 * u**3 / 6
            return value + (slope + d2[i] * u + d3 * u**2 / 2) * (x_new - clipped)

        return predict


def penalized_spline(train: pd.DataFrame, penalty: float):
    """Fit the same spline as ``NaturalSpline`` as a line plus one cubic radial basis term per row.

    This form stays numerically stable when x values are nearly equal.
    """
    origin, scale = train.x.mean(), np.ptp(train.x)
    x = (train.x.to_numpy() - origin) / scale

    def build_design_matrix(points):
        return np.hstack([np.abs(points[:, None] - x) ** 3 / 12, np.vander(points, 2)])

    penalized_design = build_design_matrix(x) + penalty / scale**3 * np.eye(
        len(x), len(x) + 2
    )
    boundary_constraints = np.hstack([np.vander(x, 2).T, np.zeros((2, 2))])
    coefs = np.linalg.solve(
        np.vstack([penalized_design, boundary_constraints]), np.r_[train.y, 0, 0]
    )
    return lambda x_new: build_design_matrix((x_new - origin) / scale) @ coefs


def silverman_bandwidth(x) -> float:
    return 1.06 * np.std(x) * len(x) ** -0.2 if np.ptp(x) else 0.0


# Kernel weight as a function of the distance u >= 0, measured in bandwidths.
KERNEL_PROFILES = {
    "gaussian": lambda u: np.where(
        np.exp(-(u**2) / 2) > 1e-10, np.exp(-(u**2) / 2), 0.0
    ),
    "uniform": lambda u: np.where(u <= 1, 1.0, 0.0),
    "triangular": lambda u: np.maximum(1 - u, 0),
    "epanechnikov": lambda u: np.maximum(1 - u, 0) * (1 + u),
    "biweight": lambda u: (np.maximum(1 - u, 0) * (1 + u)) ** 2,
    "triweight": lambda u: (np.maximum(1 - u, 0) * (1 + u)) ** 3,
    "tricube": lambda u: np.where(u < 1, (1 - u) * (1 + u + u * u), 0.0) ** 3,
    "cosine": lambda u: np.where(u < 1.5, np.cos(u), 0.0),
}


def kernel(x, x0, h: float, name: str = "gaussian") -> np.ndarray:
    """Return the kernel weight matrix, with one row per evaluation point in ``x0``."""
    with np.errstate(all="ignore"):
        return KERNEL_PROFILES[name](
            np.abs(np.subtract.outer(np.asarray(x0), np.asarray(x)) / h)
        )


def weighted_means(weights: np.ndarray, y: pd.Series) -> np.ndarray:
    weight_sums = weights.sum(axis=1)
    return weights @ y.to_numpy() / np.where(weight_sums > 0, weight_sums, NAN)


def leave_one_out_error(
    samples: pd.DataFrame, h: float, name: str = "gaussian"
) -> float:
    loo_weights = kernel(samples.x, samples.x, h, name) * ~np.eye(
        len(samples), dtype=bool
    )
    return ((samples.y - weighted_means(loo_weights, samples.y)) ** 2).mean()


def local(degree: int, multiplier: float = 1.0, h: float | None = None):
    def fit(train):
        x, y = train.x.to_numpy(), train.y.to_numpy()
        bandwidth = h or multiplier * silverman_bandwidth(x)

        def predict_point(x0):
            weights = kernel(x, x0, bandwidth)
            support = np.flatnonzero(weights)
            if len(np.unique(x[support])) <= degree:
                return NAN
            support = support[np.argsort(-weights[support])]
            sqrt_weights = np.sqrt(weights[support])
            origin = x[support[0]]
            q, r = np.linalg.qr(
                np.vander(x[support] - origin, degree + 1) * sqrt_weights[:, None]
            )
            return np.polyval(
                np.linalg.solve(r, q.T @ (sqrt_weights * y[support])), x0 - origin
            )

        def predict(points):
            distinct, inverse = np.unique(_inf_to_nan(points), return_inverse=True)
            return np.array([predict_point(x0) for x0 in distinct])[inverse]

        return predict

    return fit


def error(predict, rows: pd.DataFrame) -> float:
    return ((rows.y - predict(rows.x)) ** 2).mean()


def n_scored(predict, rows: pd.DataFrame) -> int:
    return int(np.isfinite(predict(rows.x)).sum())


def fold_errors(learner, cv_splits) -> pd.Series:
    return pd.Series([error(learner(train), holdout) for train, holdout in cv_splits])


def cv_error(learner, cv_splits) -> float:
    return fold_errors(learner, cv_splits).mean(skipna=False)


def best(scores) -> np.ndarray:
    """Return a mask of the first minimum score, treating rounding differences as ties."""
    scores = pd.Series(list(scores), dtype=float)
    is_min = scores <= scores.min() * (1 + 1e-13) + 1e-18
    return (is_min & (is_min.cumsum() == 1)).to_numpy()


def flag_best(columns: dict, score_col: str) -> pd.DataFrame:
    df = pd.DataFrame(columns)
    return df.assign(is_best=best(df[score_col]))


class Repetition:
    """One repetition of the study: split the data, tune by cross-validation, and evaluate."""

    def __init__(self, rows: pd.DataFrame, seed: int = 26):
        self.train, self.test = split(rows, seed)
        self.folds = folds(self.train, seed)
        scores = [
            cv_error(spline(even_knots(self.train.x, k)), self.folds)
            for k in range(1, 11)
        ]
        self.knots = flag_best({"k": range(1, 11), "cv_mse": scores}, "cv_mse")
        self.degrees = flag_best(
            [self._local_score(degree) for degree in (1, 2)], "cv_mse"
        )
        self.settings = {
            "quadratic": None,
            "regression_spline": next(iter(self.knots.k[self.knots.is_best]), None),
            "smoothing_spline": None,
            "local": next(iter(self.degrees.degree[self.degrees.is_best]), None),
        }
        self.models = {name: self.fit(name, self.train) for name in self.settings}
        self.leaderboard = flag_best(
            {
                "model": list(self.models),
                "setting": list(self.settings.values()),
                "n_scored": [
                    n_scored(model, self.test) for model in self.models.values()
                ],
                "test_mse": [error(model, self.test) for model in self.models.values()],
            },
            "test_mse",
        )

    def _local_score(self, degree: int) -> dict:
        sq_errors = [
            (val.y - local(degree)(train)(val.x)) ** 2 for train, val in self.folds
        ]
        mses = pd.Series([values.mean() for values in sq_errors])
        return {
            "degree": degree,
            "n_scored": pd.concat(sq_errors).count(),
            "cv_mse": mses.mean(),
        }

    def fit(self, model: str, rows: pd.DataFrame):
        if model in ("quadratic", "smoothing_spline"):
            return (quadratic if model == "quadratic" else budgeted_spline)(rows)
        if (setting := self.settings[model]) is None:
            return _predict_nan
        return (
            local(setting) if model == "local" else spline(even_knots(rows.x, setting))
        )(rows)

    def basis_scores(self) -> pd.DataFrame:
        scores = [
            cv_error(learner, self.folds) for learner in (quadratic, budgeted_spline)
        ]
        return flag_best(
            {
                "model": ["quadratic", "smoothing_spline", "regression_spline"],
                "k": [None, None, self.settings["regression_spline"]],
                "cv_mse": [*scores, self.knots.cv_mse.min()],
            },
            "cv_mse",
        )

    def family_scores(self) -> dict[str, float]:
        errors = self.leaderboard.set_index("model").test_mse
        best_spline_mse = errors[["regression_spline", "smoothing_spline"]].min()
        return {
            "basis": best_spline_mse,
            "local": errors.local,
            "polynomial": errors.quadratic,
        }
