"""A safeguarded Newton search for the penalty at which a smoother's statistic reaches a target.

The statistic increases with the penalty, from 0 for interpolation to an upper bound (``ceiling``)
for the unpenalised polynomial, and approaches both limits as a power of the penalty. The log odds
of its ratio to the upper bound are therefore nearly linear in the log penalty, and Newton's method
is applied on those scales. Every trial also narrows a bracket, which guards against divergence.
"""

from typing import NamedTuple, Self

import numpy as np

# The search converges once a trial's log odds are within this tolerance of the target's. The final
# Newton step squares the error and does not need to be evaluated.
TOLERANCE = 1e-5

# With a very large penalty, rounding error may exceed TOLERANCE and make the statistic
# non-monotonic. If that happens within this distance of the target, the search stops.
_MAX_NOISE = 1e-2
_MIN_BRACKET_WIDTH = 1e-7
_MAX_STEP = 25.0
# After this many trials, every other step is a bisection, which guarantees termination.
_MAX_INTERPOLATED_TRIALS = 12
_BRACKET_FRACTIONS = np.linspace(0, 1, 257)


class PenaltyTrial(NamedTuple):
    """A log penalty (``at``), its log-odds residual (``miss``) and the residual's derivative."""

    at: float
    miss: float = np.nan
    slope: float = np.nan


class PenaltySearch(NamedTuple):
    """Search state: ``at`` is the next log penalty to try, or the result once ``is_settled``."""

    at: float
    is_settled: bool
    n_trials: int
    goal: float
    ceiling: float
    low: PenaltyTrial
    high: PenaltyTrial

    @classmethod
    def begin(
        cls,
        initial_guess: float,
        low: float,
        high: float,
        target: float,
        max_statistic: float,
    ) -> Self:
        """Start a search between two log penalties that are known to bracket the root."""
        return cls(
            np.clip(initial_guess, low, high),
            False,
            0,
            target,
            max_statistic,
            PenaltyTrial(low),
            PenaltyTrial(high),
        )

    @classmethod
    def settled(cls, log_penalty: float) -> Self:
        """Return an already converged state for a fixed log penalty."""
        return cls(
            log_penalty,
            True,
            0,
            np.nan,
            np.nan,
            PenaltyTrial(log_penalty),
            PenaltyTrial(log_penalty),
        )

    @classmethod
    def from_row(cls, row: np.ndarray) -> Self:
        """Deserialize a search state from a row produced by ``flat``."""
        return cls(
            row[0],
            bool(row[1]),
            int(row[2]),
            *row[3:5],
            PenaltyTrial(*row[5:8]),
            PenaltyTrial(*row[8:])
        )

    def flat(self) -> np.ndarray:
        """Serialize the search state to a 1-D float array."""
        return np.array([*self[:5], *self.low, *self.high], float)

    def advanced(self, statistic: float, slope: float) -> Self:
        """Return the next state, given the statistic and its derivative at the current penalty."""
        complement = 1 - np.minimum(statistic / self.ceiling, 1)
        residual = (
            np.log(statistic / self.goal)
            - np.log(complement)
            + np.log1p(-self.goal / self.ceiling)
        )
        trial = PenaltyTrial(self.at, residual, slope / (statistic * complement))
        low, high = (trial, self.high) if residual < 0 else (self.low, trial)

        newton_estimate = self.at - np.clip(
            residual / trial.slope, -_MAX_STEP, _MAX_STEP
        )
        tolerance = (
            _MAX_NOISE
            if residual < self.low.miss or residual > self.high.miss
            else TOLERANCE
        )
        is_converged = (
            abs(residual) <= tolerance or not high.at - low.at > _MIN_BRACKET_WIDTH
        )
        if is_converged:
            candidates = [newton_estimate, self.at]
        elif self.n_trials >= _MAX_INTERPOLATED_TRIALS and self.n_trials % 2:
            candidates = []
        elif abs(newton_estimate - self.at) < (high.at - low.at) / 8:
            candidates = [newton_estimate]
        else:
            candidates = [_interpolate_root(low, high), newton_estimate]
        next_log_penalty = next(
            (x for x in candidates if low.at <= x <= high.at), (low.at + high.at) / 2
        )
        return PenaltySearch(
            next_log_penalty,
            bool(is_converged),
            self.n_trials + 1,
            self.goal,
            self.ceiling,
            low,
            high,
        )


def _interpolate_root(low: PenaltyTrial, high: PenaltyTrial) -> float:
    """Estimate the root by cubic Hermite interpolation, clipping slopes to ensure monotonicity."""
    width = high.at - low.at
    rise = high.miss - low.miss
    low_excess, high_excess = (
        np.clip([low.slope * width, high.slope * width], 0, 3 * rise) - rise
    )
    cubic = low.miss + _BRACKET_FRACTIONS * (
        rise
        + (1 - _BRACKET_FRACTIONS)
        * ((1 - _BRACKET_FRACTIONS) * low_excess - _BRACKET_FRACTIONS * high_excess)
    )
    return (
        low.at + width * np.interp(0, cubic, _BRACKET_FRACTIONS)
        if np.isfinite(cubic).all()
        else np.nan
    )
