"""Map vectors to positions on multiple Hilbert curves, each with its own random projection and shifted grid."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

AXES, BITS = 15, 4
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. The first dimension of ``cells`` holds the coordinates.

    Each level's reflections and swaps are undone from the top down, and the interleaved bits are then decoded
    as a Gray code (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = cells.astype(np.uint8)
    code = np.zeros(cells.shape[1:], np.int64)
    for level in reversed(range(bits)):
        low_mask = np.uint8(2**level - 1)
        for axis in axes:
            bit = (axis >> level) & 1
            code = code << 1 | bit
            swap_mask = (axes[0] ^ axis) & ((1 - bit) * low_mask)
            axes[0] ^= bit * low_mask | swap_mask
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        code ^= code >> shift
    return code


@dataclass(frozen=True)
class HilbertCurves:
    """Per-curve projections and grid shifts, plus sorted sample keys (``milestones``) used as quantile boundaries."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray
    milestones: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, seed: int = 0) -> HilbertCurves:
        """Generate ``count`` random curves, scaled so that the unit vectors in ``sample`` fill their grids."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        n_dims = sample.shape[1]
        directions = np.linalg.qr(rng.normal(size=(count, max(n_dims, AXES), AXES)))[0][
            :, :n_dims
        ].transpose(0, 2, 1)
        std_devs = np.array(
            [(axes @ sample.T).std(axis=1, keepdims=True) for axes in directions]
        )
        shifts = rng.uniform(0, MAX_SHIFT, (count, AXES, 1))
        curves = cls(
            centre, directions / (std_devs + 1e-12), shifts, np.empty((count, 0))
        )
        return replace(
            curves,
            milestones=np.array(
                [np.sort(curves.keys(sample, curve)) for curve in range(count)]
            ),
        )

    def __len__(self) -> int:
        return len(self.projections)

    def keys(self, unit_vectors: np.ndarray, curve: int) -> np.ndarray:
        # Approximate the normal CDF to distribute the projected values uniformly over the grid.
        uniform_coords = 0.5 + 0.5 * np.tanh(
            0.85 * (self.projections[curve] @ (unit_vectors - self.centre).T)
        )
        return hilbert_keys(
            (uniform_coords + self.shifts[curve]) / (1 + MAX_SHIFT) * 2**BITS, BITS
        )

    def positions(
        self, unit_vectors: np.ndarray, jitter: np.ndarray, curve: int
    ) -> np.ndarray:
        """Estimate each vector's quantile rank on a curve: the fraction of all vectors that precede it.

        Ties within a quantile interval are broken by ``jitter``, with values from 0 to 1. This keeps positions
        uniform under skew, even if a third of the vectors share one key.
        """
        keys = self.keys(unit_vectors, curve)
        boundaries = self.milestones[curve]
        lower = np.searchsorted(boundaries, keys)
        upper = np.searchsorted(boundaries, keys, side="right")
        return (lower + jitter * (2 * curve + 1) % 1 * (upper - lower + 1)) / (
            len(boundaries) + 1
        )
