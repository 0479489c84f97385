"""A low-dimensional matrix product that prunes most row pairs before the full one in ``distances``.

The full product needs three terms per column, two of them only for missing values. Columns that
tend to be missing together, like those of one questionnaire, can share those two terms as a bundle,
and a few principal axes capture most of its variance. A bundle adds to the distance only if it is
complete in both rows, while every column they may share adds to the threshold. So no pair within
the search radius is pruned, however poorly the bundles fit the data.
"""

from typing import NamedTuple

import numpy as np

from tallyleaf.operators.neighbours.distances import mean_sq_thresholds, rounding_margin

# The minimum that a column or axis must add to half the mean squared distance to justify its term,
# and the maximum of that quantity that merging two bundles may lose in order to save two terms.
_MIN_GAIN = 0.3
_MAX_LOSS = 0.1

# Values are clipped to this distance from the median, which only reduces distances.
_CLIP_LIMIT = 3.0


class Sketch(NamedTuple):
    """A projection: its ``centre``, and column-by-bundle, column-by-axis, axis-by-bundle matrices."""

    centre: np.ndarray
    bundles: np.ndarray
    axes: np.ndarray
    bundle_of_axis: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Sketch | None":
        """Fit bundles and principal axes to standardised rows. Return None if variance is too low."""
        present = ~np.isnan(sample)
        centre = np.nanmedian(np.where(present.any(axis=0), sample, 0.0), axis=0)
        values = _centre_and_clip(sample, centre)
        axes = []
        bundle_ids = []
        bundles = _bundle_columns(
            present, values.var(axis=0) / np.maximum(present.mean(axis=0), 1e-9)
        )
        for bundle_id, columns in enumerate(bundles.T):
            complete = present[:, columns].all(axis=1)
            rows = values[complete][:, columns]
            variances, directions = np.linalg.eigh(
                np.atleast_2d(np.cov(rows.T, bias=True))
            )
            for direction in directions.T[variances * complete.mean() ** 2 > _MIN_GAIN]:
                axes.append(np.zeros(len(centre)))
                axes[-1][columns] = direction
                bundle_ids.append(bundle_id)
        if not axes:
            return None
        return cls(
            centre,
            bundles * 1.0,
            np.array(axes).T,
            np.eye(bundles.shape[1])[bundle_ids],
        )

    @property
    def n_terms(self) -> int:
        """The number of terms in the screening product."""
        return self.axes.shape[1] + 2 * self.bundles.shape[1] + 1

    def donor_terms(self, donors: np.ndarray) -> np.ndarray:
        """Build the donor matrix of the screening product."""
        counts, complete, projected, sq_norms = self._parts(donors)
        n_unbundled = np.count_nonzero(~np.isnan(donors), axis=1) - (
            counts * complete
        ).sum(axis=1)
        return np.hstack(
            [complete, n_unbundled[:, None], projected, sq_norms], dtype=np.float32
        )

    def query_terms(self, queries: np.ndarray, sq_radius: np.ndarray) -> np.ndarray:
        """Build rows whose product with ``donor_terms`` is negative for all donors in the radius."""
        counts, complete, projected, sq_norms = self._parts(queries)
        thresholds = (1 + rounding_margin(self.n_terms)) * mean_sq_thresholds(
            sq_radius, queries.shape[1]
        )
        offsets = sq_norms - thresholds * counts
        return np.hstack(
            [offsets, -thresholds, -2 * projected, complete], dtype=np.float32
        )

    def _parts(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return per-bundle non-missing counts, completeness, projections and squared norms."""
        counts = ~np.isnan(rows) @ self.bundles
        complete = counts == self.bundles.sum(axis=0)
        projected = (_centre_and_clip(rows, self.centre) @ self.axes) * (
            complete @ self.bundle_of_axis.T
        )
        sq_norms = (1 - rounding_margin(self.n_terms)) * (
            projected**2 @ self.bundle_of_axis
        )
        return counts, complete, projected, sq_norms


def _centre_and_clip(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.where(
        np.isnan(rows), 0.0, np.clip(rows - centre, -_CLIP_LIMIT, _CLIP_LIMIT)
    )


def _bundle_columns(present: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return a column-by-bundle mask, merging greedily until the loss exceeds ``_MAX_LOSS``."""
    useful = variances * present.mean(axis=0) ** 2 > _MIN_GAIN
    bundles = np.eye(len(useful), dtype=bool)[:, useful]
    complete = np.float32(present[:, useful])
    while bundles.shape[1] > 1:
        coverage = (complete.T @ complete / len(complete)) ** 2
        weight = variances @ bundles
        gain = weight * coverage.diagonal()
        loss = np.add.outer(gain, gain) - np.add.outer(weight, weight) * coverage
        loss[(coverage == 0) | np.eye(len(loss), dtype=bool)] = np.inf
        target, source = np.unravel_index(loss.argmin(), loss.shape)
        if loss[target, source] > _MAX_LOSS:
            break
        bundles[:, target] |= bundles[:, source]
        complete[:, target] *= complete[:, source]
        bundles = np.delete(bundles, source, axis=1)
        complete = np.delete(complete, source, axis=1)
    return bundles
