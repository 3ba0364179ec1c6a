"""Sparse ordinal regression with a cumulative logit link (McCullagh, 1980) on binary hashed features.

All grades share a single score: P(grade > grades[k]) = sigmoid(score - thresholds[k]).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from jobtide.llm.batches import chunk_ranges_by_size, lengths_to_offsets

L1_PENALTY = 0.7
MAX_PASSES = 20
FEATURES_PER_PASS = 48
MIN_EXAMPLES = 3
_NEWTON_STEPS = 8
_NEGLIGIBLE_THRESHOLD = 0.02
_ENTRIES_PER_BATCH = 1 << 20


class OrdinalModel(NamedTuple):
    """Model parameters: ascending `grades` and `thresholds`, and sorted `features` with their `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, ratings: np.ndarray
    ) -> "OrdinalModel":
        """Maximize the L1-penalized likelihood; `offsets` delimit each example's distinct `features`.

        Each pass adds the features with the largest estimated loss reduction to the active set, refits
        all active weights and the thresholds by Newton's method, and prunes features with negligible weights.
        """
        grades, labels = np.unique(ratings, return_inverse=True)
        cumulative_counts = np.cumsum(np.bincount(labels))[:-1]
        thresholds = np.log(cumulative_counts / (len(labels) - cumulative_counts))
        matrix = _SparseFeatureMatrix(features, offsets)
        active = np.empty(0, np.int64)
        weights = np.empty(0)
        design = matrix.columns(active)
        for _ in range(MAX_PASSES if len(grades) > 1 else 0):
            cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
            scores = design @ weights
            p_above = _sigmoid(scores - cutpoints[labels + 1])
            p_below = _sigmoid(cutpoints[labels] - scores)
            gradient, hessian_diag = matrix.sums(
                p_above - p_below, p_above * (1 - p_above) + p_below * (1 - p_below)
            )
            gain = np.maximum(np.abs(gradient) - L1_PENALTY, 0) ** 2 / (
                hessian_diag + 1
            )
            gain[active] = 0
            candidates = np.argsort(-gain, kind="stable")[
                : min(FEATURES_PER_PASS, np.count_nonzero(gain > _NEGLIGIBLE_THRESHOLD))
            ]
            if not len(candidates):
                break
            active = np.append(active, candidates)
            design = np.hstack([design, matrix.columns(candidates)])
            weights, thresholds = _refit(
                design, labels, np.pad(weights, (0, len(candidates))), thresholds
            )
            keep_mask = np.abs(weights) > _NEGLIGIBLE_THRESHOLD
            active = active[keep_mask]
            weights = weights[keep_mask]
            design = design[:, keep_mask]
        order = np.argsort(active)
        return cls(grades, thresholds, matrix.features[active[order]], weights[order])

    def scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each example."""
        matched_indices = np.flatnonzero(
            np.isin(features >> 16, self.features >> 16, kind="table")
        )
        matched_indices = matched_indices[
            np.isin(features[matched_indices], self.features)
        ]
        weights = self.weights[
            np.searchsorted(self.features, features[matched_indices])
        ]
        return np.bincount(
            np.searchsorted(offsets, matched_indices, "right") - 1,
            weights,
            len(offsets) - 1,
        )

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade, with one row per score."""
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


class _SparseFeatureMatrix:
    """A sparse binary matrix over the features that occur in at least `MIN_EXAMPLES` examples."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray) -> None:
        self.features = _find_frequent_features(features)
        self.count = len(offsets) - 1
        self._blocks = []
        feature_index = pd.Index(self.features)
        for start, end in chunk_ranges_by_size(offsets, _ENTRIES_PER_BATCH):
            codes = feature_index.get_indexer(features[offsets[start] : offsets[end]])
            sizes = np.diff(
                lengths_to_offsets(codes >= 0)[
                    offsets[start : end + 1] - offsets[start]
                ]
            )
            self._blocks.append(
                (np.arange(start, end), sizes, codes[codes >= 0].astype(np.int32))
            )

    def sums(self, *values: np.ndarray) -> np.ndarray:
        """Sum each array of per-example values over the examples that contain each feature."""
        totals = np.zeros((len(values), len(self.features)))
        for rows, sizes, codes in self._blocks:
            for total, value in zip(totals, values):
                total += np.bincount(codes, np.repeat(value[rows], sizes), len(total))
        return totals

    def columns(self, indices: np.ndarray) -> np.ndarray:
        """Return the columns at `indices` as a dense matrix."""
        matrix = np.zeros((self.count, len(indices)), np.int8)
        column_map = np.full(len(self.features), -1, np.int16)
        column_map[indices] = np.arange(len(indices))
        for rows, sizes, codes in self._blocks:
            entries = np.flatnonzero(column_map[codes] >= 0)
            matrix[
                rows[np.searchsorted(np.cumsum(sizes), entries, "right")],
                column_map[codes[entries]],
            ] = 1
        return matrix


def _find_frequent_features(features: np.ndarray) -> np.ndarray:
    """Return the sorted features that occur at least `MIN_EXAMPLES` times.

    Counts one eighth of the hash space at a time.
    """
    frequent = []
    for range_start in range(0, 1 << 32, 1 << 29):
        distinct, counts = np.unique(
            features[(features >= range_start) & (features < range_start + (1 << 29))],
            return_counts=True,
        )
        frequent.append(distinct[counts >= MIN_EXAMPLES])
    return np.concatenate(frequent)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _refit(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refit the weights and thresholds with damped Newton steps.

    An example's loss is a logistic loss at each threshold adjacent to its grade, plus a log barrier
    on the gap between the two, which keeps the thresholds ordered.
    """
    identity = np.eye(len(thresholds), dtype=np.int8)
    n_features = len(weights)
    has_upper = labels < len(thresholds)
    has_lower = labels > 0
    margins = np.block(
        [
            [-design[has_upper], identity[labels[has_upper]]],
            [design[has_lower], -identity[labels[has_lower] - 1]],
        ]
    ).astype(float)
    gaps = np.pad(np.diff(identity, axis=0), ((0, 0), (n_features, 0)))
    interior_counts = np.bincount(labels)[1:-1]

    def compute_loss(params: np.ndarray) -> float:
        if (gaps @ params <= 0).any():
            return np.inf
        barrier = interior_counts @ np.log(-np.expm1(-gaps @ params))
        return (
            np.logaddexp(0, -(margins @ params)).sum()
            - barrier
            + L1_PENALTY * np.abs(params[:n_features]).sum()
        )

    params = np.append(weights, thresholds)
    for _ in range(_NEWTON_STEPS):
        # Use a local quadratic approximation of the L1 penalty. New weights use magnitude 1 so they can leave zero.
        magnitudes = np.where(params[:n_features] == 0, 1, np.abs(params[:n_features]))
        ridge = np.append(
            L1_PENALTY / np.maximum(magnitudes, 1e-6), np.full(len(thresholds), 1e-3)
        )
        residuals = _sigmoid(-(margins @ params))
        barrier_grad = 1 / np.expm1(gaps @ params)
        gradient = (
            ridge * params
            - residuals @ margins
            - (interior_counts * barrier_grad) @ gaps
        )
        scaled = np.multiply(
            margins, np.sqrt(residuals * (1 - residuals))[:, None], dtype=np.float32
        )
        hessian = (
            scaled.T @ scaled
            + (gaps.T * interior_counts * barrier_grad * (1 + barrier_grad)) @ gaps
        )
        step, current_loss = np.linalg.solve(
            hessian + np.diag(ridge), gradient
        ), compute_loss(params)
        trials = (params - step / 2**halvings for halvings in range(20))
        params = next(
            (trial for trial in trials if compute_loss(trial) < current_loss), params
        )
    return params[:n_features], params[n_features:]
