"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell bit-packs its score, match count and alignment start column, so a single max propagates all three
# and no traceback is needed.
_FIELD_BITS = 20
_ONE_MATCH = 1 << _FIELD_BITS
_ONE_POINT = 1 << 2 * _FIELD_BITS


class Alignments(NamedTuple):
    """Score, matching word count and passage span of the best alignment for each pair."""

    score: np.ndarray
    matches: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(items: pa.ListArray, passages: pa.ListArray) -> Alignments:
    """Align each item with its passage. Score ties are broken by most matches, then by latest start position."""
    (item_words, item_mask), (passage_words, passage_mask) = _pad_sequences(
        items
    ), _pad_sequences(passages)
    pair_indices = np.arange(len(items))
    col_indices = np.arange(passage_words.shape[1] + 1)
    gap_penalties = GAP * _ONE_POINT * col_indices
    row = np.tile(col_indices, (len(pair_indices), 1))
    best = np.zeros_like(pair_indices)
    end = np.zeros_like(pair_indices)
    for word, word_mask in zip(item_words.T, item_mask.T, strict=True):
        is_match = (passage_words == word[:, None]) & passage_mask & word_mask[:, None]
        diagonal = row[:, :-1] + np.where(
            is_match, MATCH * _ONE_POINT + _ONE_MATCH, MISMATCH * _ONE_POINT
        )
        row[:, 1:] = np.maximum(diagonal, row[:, 1:] + GAP * _ONE_POINT)
        # A cumulative maximum evaluates horizontal gaps of every length in one pass.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        row = np.where(row < _ONE_POINT, col_indices, row)
        best_col = row.argmax(axis=1)
        improved = row[pair_indices, best_col] > np.maximum(best, _ONE_POINT - 1)
        best = np.where(improved, row[pair_indices, best_col], best)
        end = np.where(improved, best_col, end)
    return Alignments(
        best // _ONE_POINT, best % _ONE_POINT // _ONE_MATCH, best % _ONE_MATCH, end
    )


def _pad_sequences(sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = sequences.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    padded = np.zeros(mask.shape, np.int64)
    padded[mask] = sequences.flatten().to_numpy()
    return padded, mask
