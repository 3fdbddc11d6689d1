"""Train the subtree below a forest node locally, in the task that Spark has shuffled the node's rows to.

Uses histogram subtraction: only the smaller child's histogram is built, and its sibling's is derived from the parent's.
Nodes that can't be split further are dropped from the active set along with their rows.
"""

import numpy as np

from hazecast.models.splits import (
    NO_CUT,
    GAIN_TOLERANCE,
    Splits,
    find_best_splits,
    discard_negligible_splits,
    tallies,
)

# Batch sizes for split search and histogram building, chosen so that each batch fits in the CPU cache.
NODES_PER_SEARCH = 48
ROWS_PER_COUNT = 16_384
# Rows in finished nodes are dropped once the fraction of active rows falls below this threshold.
_MIN_ACTIVE_FRACTION = 0.7

# Split feature and cut per node, prediction per node of the last level, and error reduction per feature.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def create_empty_tree(depth: int, features: int) -> Tree:
    num_leaves = 1 << depth
    return (
        np.zeros(num_leaves, np.uint8),
        np.full(num_leaves, NO_CUT, np.uint8),
        np.zeros(num_leaves),
        np.zeros(features),
    )


class RegionRows:
    """The binned training rows of a region, shared by all trees that reach it.

    A histogram has one cell per bin present in the region, ordered by feature and bin. Histograms are cumulative: each
    cell holds the row count and label sum of its bin and all lower bins of the same feature.
    """

    def __init__(self, bins: np.ndarray, labels: np.ndarray):
        self.bins = bins
        self.tallies = tallies(labels)
        self.label_range = (labels.min(), labels.max())
        candidate_features = np.union1d(
            [0], np.flatnonzero((bins != bins[:, :1]).any(axis=1))
        )
        bin_masks = [np.bincount(bins[feature]) > 0 for feature in candidate_features]
        widths = [np.count_nonzero(mask) for mask in bin_masks]
        self.ranks = np.column_stack(
            [
                (mask.cumsum() - 1).astype(np.uint8).take(bins[feature])
                for feature, mask in zip(candidate_features, bin_masks)
            ]
        )
        self.spans = [
            slice(end - width, end)
            for width, end in zip(widths, np.cumsum(widths).tolist())
        ]
        self.cell_features = np.repeat(candidate_features, widths)
        self.cell_bins = np.concatenate([np.flatnonzero(mask) for mask in bin_masks])

    def subtree(self, weights: np.ndarray, depth: int, leaf_rows: int) -> Tree:
        """Grow a tree level by level on a sample that contains each row ``weights`` times.

        Every node has a slot in the histogram buffer. The larger child of a split reuses its parent's slot, so only the
        rows of the smaller child are reassigned.
        """
        features, cuts, values, gains = tree = create_empty_tree(depth, len(self.bins))
        rows = np.flatnonzero(weights > 0)
        weighted_stats = self.tallies * weights
        histograms = np.empty(
            (min(1 << (depth - 1), len(rows) + 1), len(self.cell_bins)), complex
        )
        nodes, slots, row_slots, num_slots, num_retained = (
            np.ones(1, int),
            np.zeros(1, int),
            np.zeros_like(rows),
            1,
            weights.sum(),
        )
        self._count(rows, row_slots, weighted_stats, histograms[:1])
        for levels_below in reversed(range(depth)):
            splits, ambiguous = self._best_splits(histograms, slots, leaf_rows)
            if ambiguous.any():
                selected = np.flatnonzero(
                    _scatter_to_slots(ambiguous, slots, num_slots)[row_slots]
                )
                node_indices = _scatter_to_slots(
                    ambiguous.cumsum() - 1, slots, num_slots
                )[row_slots[selected]]
                recomputed = self._recounted(
                    rows[selected],
                    node_indices,
                    weighted_stats,
                    splits.feature[ambiguous],
                    leaf_rows,
                )
                for field, recomputed_field in zip(splits, recomputed):
                    field[ambiguous] = recomputed_field
            features[nodes], cuts[nodes] = splits.feature, splits.cut
            gains += np.bincount(splits.feature, splits.gain, len(gains))
            children = 2 * nodes[:, None] + [0, 1]
            values[(children << levels_below) - (1 << depth)] = splits.means.clip(
                *self.label_range
            ) * (splits.rows > 0)
            splittable = (splits.rows >= 2 * leaf_rows) & (splits.cut != NO_CUT)[
                :, None
            ]
            if not levels_below or not splittable.any():
                break

            active = splittable.any(axis=1)
            parents, splittable, splits = (
                slots[active],
                splittable[active],
                Splits(*(field[active] for field in splits)),
            )
            smaller_child, offsets = splits.rows.argmin(axis=1), np.arange(len(parents))
            selected = self._on_side(
                rows,
                row_slots,
                *(
                    _scatter_to_slots(field, parents, num_slots)
                    for field in _child_bin_ranges(splits, smaller_child)
                ),
            )
            row_offsets = _scatter_to_slots(offsets, parents, num_slots)[
                row_slots[selected]
            ]
            child_histograms = histograms[num_slots : num_slots + len(parents)]
            self._count(rows[selected], row_offsets, weighted_stats, child_histograms)
            histograms[parents] -= child_histograms
            row_slots[selected] = num_slots + row_offsets
            slots = np.where(
                smaller_child[:, None] == [0, 1],
                num_slots + offsets[:, None],
                parents[:, None],
            )[splittable]
            nodes, num_slots = children[active][splittable], num_slots + len(parents)

            if (
                num_active := splits.rows[splittable].sum()
            ) < _MIN_ACTIVE_FRACTION * num_retained:
                active_indices = np.flatnonzero(
                    _scatter_to_slots(np.ones(len(slots), bool), slots, num_slots)[
                        row_slots
                    ]
                )
                rows = rows[active_indices]
                row_slots = row_slots[active_indices]
                num_retained = num_active
        return tree

    def _on_side(
        self,
        rows: np.ndarray,
        slots: np.ndarray,
        feature: np.ndarray,
        lowest: np.ndarray,
        width: np.ndarray,
    ) -> np.ndarray:
        """Return the indices into ``rows`` whose bin is in their slot's range. Lower bins wrap around as unsigned bytes."""
        flat_indices = (feature * self.bins.shape[1])[slots]
        flat_indices += rows
        return np.flatnonzero(
            self.bins.take(flat_indices) - lowest.take(slots) < width.take(slots)
        )

    def _count(
        self,
        rows: np.ndarray,
        node_indices: np.ndarray,
        weighted_stats: np.ndarray,
        histograms: np.ndarray,
    ) -> None:
        """Build cumulative ``histograms`` in place. ``node_indices`` maps each of ``rows`` to its histogram."""
        histograms[:] = 0
        cells = histograms.ravel()
        for start in range(0, len(rows), ROWS_PER_COUNT):
            batch = slice(start, start + ROWS_PER_COUNT)
            offsets = node_indices[batch] * len(self.cell_bins)
            row_stats = weighted_stats.take(rows[batch])
            for span, ranks in zip(self.spans, self.ranks.take(rows[batch], axis=0).T):
                cell_indices = ranks.astype(np.intp)
                cell_indices += offsets
                np.add.at(cells[span.start :], cell_indices, row_stats)
        for span in self.spans:
            np.cumsum(histograms[:, span], axis=1, out=histograms[:, span])

    def _recounted(
        self,
        rows: np.ndarray,
        node_indices: np.ndarray,
        weighted_stats: np.ndarray,
        features: np.ndarray,
        leaf_rows: int,
    ) -> Splits:
        """Recompute each node's best split on its chosen feature. Fresh histograms avoid subtraction rounding errors."""
        num_bins = self.cell_bins.max() + 1
        row_stats = weighted_stats[rows]
        histograms = np.zeros((len(features), num_bins), complex)
        np.add.at(
            histograms.ravel(),
            node_indices * num_bins + self.bins[features[node_indices], rows],
            row_stats,
        )
        return find_best_splits(
            [(histograms.real, histograms.imag)], leaf_rows
        )._replace(feature=features)

    def _best_splits(
        self, histograms: np.ndarray, slots: np.ndarray, leaf_rows: int
    ) -> tuple[Splits, np.ndarray]:
        """Return each node's best split and whether it is ambiguous: near-zero gain, or a tie within its feature."""
        batches = (
            slots[start : start + NODES_PER_SEARCH]
            for start in range(0, len(slots), NODES_PER_SEARCH)
        )
        cell, gain, tied = map(
            np.concatenate,
            zip(*(self._best_cells(histograms[batch], leaf_rows) for batch in batches)),
        )
        left = histograms[slots, cell]
        total = histograms[slots, -1]
        candidates = (self.cell_features[cell], self.cell_bins[cell], gain * total.real)
        splits = discard_negligible_splits(
            *candidates, (left.real, left.imag), (total.real, total.imag)
        )
        low_gain = gain <= np.square(GAIN_TOLERANCE * np.abs(self.label_range).max())
        return splits, (tied | low_gain) & (splits.cut != NO_CUT)

    def _best_cells(
        self, histograms: np.ndarray, leaf_rows: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left_rows = histograms.real.copy()
        left_sum = histograms.imag
        total_rows = left_rows[:, -1:]
        right_rows = total_rows - left_rows
        gains = left_rows * (left_sum[:, -1:] / np.maximum(total_rows, 1))
        gains -= left_sum
        gains *= gains
        gains *= (left_rows >= leaf_rows) & (right_rows >= leaf_rows)
        gains /= np.maximum(left_rows * right_rows, 1)
        near_best = gains >= (1 - GAIN_TOLERANCE) * gains.max(axis=1, keepdims=True)
        nodes = np.arange(len(gains))
        best = near_best.argmax(axis=1)
        near_best &= (self.cell_features == self.cell_features[best, None]) & (
            left_rows != left_rows[nodes, best, None]
        )
        return best, gains[nodes, best], near_best.any(axis=1)


def _child_bin_ranges(
    splits: Splits, is_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, lowest bin and number of bins for the selected child of each split."""
    return (
        splits.feature,
        np.where(is_right, splits.cut + 1, 0),
        np.where(is_right, NO_CUT - splits.cut, splits.cut + 1),
    )


def _scatter_to_slots(values: np.ndarray, slots: np.ndarray, size: int) -> np.ndarray:
    scattered = np.zeros(size, values.dtype)
    scattered[slots] = values
    return scattered
