"""Per-task kernel of the embedding similarity join: find the similar pairs between two tiles of vectors.

Dot products are accumulated over the leading dimensions first. By Cauchy-Schwarz, the rest adds at most the product
of the suffix norms, so a vector is pruned as soon as none of its cosine similarities can reach the threshold. Sums
use single precision; pairs within rounding error of the threshold are rechecked in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PANEL_ROWS, _PANEL_COLUMNS = 512, 1024


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes (as columns) and their explained variance ratios, for vectors of one dimensionality."""

    rotation: np.ndarray
    shares: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and rotate onto these axes. A dimension mismatch skips the rotation, which only affects speed."""
        unit_vectors = normalize_vectors(vectors)
        return (
            unit_vectors @ self.rotation
            if vectors.shape[1] == len(self.rotation)
            else unit_vectors
        )

    def stages(self, dim: int, threshold: float) -> list[int]:
        """Return the prefix lengths at which to prune, starting where unrelated vectors are well separated."""
        variance_ratios = (
            self.shares if dim == len(self.shares) else np.full(dim, 1 / dim)
        )
        first_stage = (
            int(np.searchsorted(np.cumsum(variance_ratios), 4 * (1 - threshold))) + 1
        )
        return sorted(
            {min(first_stage << shift, dim) for shift in range(dim.bit_length() + 1)}
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_similar_blocks(
    left: np.ndarray, right: np.ndarray, axes: PrincipalAxes, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``left`` indices, ``right`` indices and a mask of the pairs with cosine similarity >= ``threshold``.

    Each similar pair is in exactly one cache-sized block, so large groups of near-duplicates are never expanded
    into pair lists. In a self-join (``right is left``), only pairs with left index < right index are marked.
    """
    stages = axes.stages(left.shape[1], threshold)
    left_factors = _build_stage_factors(axes.rotate(left), stages)
    right_factors = _build_stage_factors(axes.rotate(right), stages, sign=-1)
    # Rounding error bound: a stage's terms sum to at most 3 in magnitude, and each is rounded to 24 bits.
    tolerance = 4 * (left.shape[1] + 4 * len(stages)) / (1 << 24)
    for row_start in range(0, len(left), _PANEL_ROWS):
        for column_start in range(
            row_start if right is left else 0, len(right), _PANEL_COLUMNS
        ):
            rows, columns, similarities = _prune_panel(
                left_factors,
                right_factors,
                row_start,
                column_start,
                threshold - tolerance,
            )
            is_similar = similarities >= threshold - tolerance
            if right is left and column_start < row_start + _PANEL_ROWS:
                is_similar &= rows[:, None] < columns
            borderline = np.flatnonzero(
                is_similar & (similarities < threshold + tolerance)
            )
            for start in range(0, len(borderline), _PANEL_COLUMNS):
                row, column = np.divmod(
                    borderline[start : start + _PANEL_COLUMNS], len(columns)
                )
                is_similar[row, column] = (
                    _cosine_similarities(left[rows[row]], right[columns[column]])
                    >= threshold
                )
            if is_similar.any():
                yield rows, columns, is_similar


def _prune_panel(
    left_factors: list[np.ndarray],
    right_factors: list[np.ndarray],
    row_start: int,
    column_start: int,
    cutoff: float,
) -> tuple:
    """Return the rows and columns whose maximum upper bound stays >= ``cutoff``, and their approximate similarities."""
    bounds = (
        left_factors[0][row_start : row_start + _PANEL_ROWS]
        @ right_factors[0][column_start : column_start + _PANEL_COLUMNS].T
    )
    rows = row_start + np.arange(bounds.shape[0])
    columns = column_start + np.arange(bounds.shape[1])
    for left_factor, right_factor in zip(left_factors[1:], right_factors[1:]):
        is_candidate = bounds.max(axis=1, initial=-1) >= cutoff
        rows = rows[is_candidate]
        bounds = bounds[is_candidate]
        is_candidate = bounds.max(axis=0, initial=-1) >= cutoff
        columns = columns[is_candidate]
        bounds = bounds if is_candidate.all() else bounds.compress(is_candidate, axis=1)
        bounds += left_factor[rows] @ right_factor[columns].T
    return rows, columns, bounds


def _build_stage_factors(
    unit_vectors: np.ndarray, stages: list[int], sign: int = 1
) -> list[np.ndarray]:
    """Build per-stage factors whose products accumulate to the partial dot product plus the suffix norm product.

    Each factor holds the stage's coordinates, its suffix norm, and the previous stage's suffix norm.
    One side negates the latter via ``sign``, which cancels the previous stage's suffix term.
    """
    factors = []
    prev_suffix_norms = np.zeros(len(unit_vectors))
    for start, stop in zip([0, *stages], stages):
        suffix_norms = np.linalg.norm(unit_vectors[:, stop:], axis=1)
        factors.append(
            np.column_stack(
                [unit_vectors[:, start:stop], suffix_norms, sign * prev_suffix_norms]
            ).astype(np.float32)
        )
        prev_suffix_norms = suffix_norms
    return factors


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale exactly by powers of two, so that squaring does not overflow or underflow."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
