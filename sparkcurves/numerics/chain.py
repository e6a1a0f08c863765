"""Banded least squares by nested dissection.

The unknowns are grouped into a sequence of *joints* (separators) of ``JOINT_SIZE`` values each. A
*link* is the augmented matrix ``[left joint | right joint | right-hand side]`` that couples two
adjacent joints. Eliminating the joint shared by two links yields one link of the same shape, so any
contiguous block of a chain reduces to a single link. This allows one exact solve to be distributed
across tasks.

An *estimate* is a column vector with the values of a link's two joints.
"""

import numpy as np

JOINT_SIZE = 4
LINK_SHAPE = (2 * JOINT_SIZE, 2 * JOINT_SIZE + 1)


def triangularize(equations: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition, sorting rows by descending norm for stability."""
    squared_norms = np.einsum(
        "...i,...i->...", equations[..., :-1], equations[..., :-1]
    )
    order = np.argsort(-squared_norms, axis=-1)
    return np.linalg.qr(
        np.take_along_axis(equations, order[..., None], axis=-2), mode="r"
    )


def back_substitute(upper: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve upper triangular systems. A singular system yields NaN without affecting the others."""
    solution = rhs + np.zeros_like(upper[..., :1])
    for row in reversed(range(upper.shape[-2])):
        solution[..., row, :] /= upper[..., row, row, None]
        solution[..., :row, :] -= (
            upper[..., :row, row, None] * solution[..., row, None, :]
        )
    return solution


def stack_link_pairs(links: np.ndarray) -> np.ndarray:
    """Stack each pair of links into one system, with joints ordered shared, left, right."""
    upper, lower = np.zeros(
        (2, len(links) // 2, *links.shape[1:-1], 3 * JOINT_SIZE + 1)
    )
    upper[..., np.r_[JOINT_SIZE : 2 * JOINT_SIZE, :JOINT_SIZE, -1]] = links[0::2]
    lower[..., np.r_[:JOINT_SIZE, 2 * JOINT_SIZE : 3 * JOINT_SIZE, -1]] = links[1::2]
    return np.concatenate([upper, lower], axis=-2)


def _solve_eliminated_joint(
    factor: np.ndarray, estimate: np.ndarray
) -> list[np.ndarray]:
    """Solve for an eliminated joint and return the estimates of its two adjacent links."""
    shared_joint = back_substitute(
        factor, factor[..., -1:] - factor[..., JOINT_SIZE:-1] @ estimate
    )
    values = np.concatenate(
        [estimate[..., :JOINT_SIZE, :], shared_joint, estimate[..., JOINT_SIZE:, :]],
        axis=-2,
    )
    return [values[..., : 2 * JOINT_SIZE, :], values[..., JOINT_SIZE:, :]]


class Chain:
    """Pairwise reduction of consecutive links, along the first axis, to a single ``link``."""

    def __init__(self, links: np.ndarray):
        self._levels = []
        while len(links) > 1:
            n_paired = len(links) // 2 * 2
            factor = triangularize(stack_link_pairs(links[:n_paired]))
            self._levels.append(factor[..., :JOINT_SIZE, :])
            links = np.concatenate(
                [
                    factor[..., JOINT_SIZE : 3 * JOINT_SIZE, JOINT_SIZE:],
                    links[n_paired:],
                ]
            )
        self.link = links[0]

    def free_ends(self) -> np.ndarray:
        """Solve for the two boundary joints, assuming the chain is the complete system."""
        factor = triangularize(self.link)
        return back_substitute(factor, factor[..., -1:])

    def estimates(self, boundary_values: np.ndarray) -> np.ndarray:
        """Return every link's estimate, given the values of the two boundary joints."""
        solved = boundary_values[None]
        for factor in reversed(self._levels):
            child_estimates = np.stack(
                _solve_eliminated_joint(factor, solved[: len(factor)]), axis=1
            )
            solved = np.concatenate(
                [
                    child_estimates.reshape(-1, *boundary_values.shape),
                    solved[len(factor) :],
                ]
            )
        return solved
