"""Vectorized Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010).

The top 4 bits of each 64-bit word select how many equal-width codes are packed into its 60-bit payload. An id is
encoded as id + 1. Code 0 is an escape: the id is the next entry in a separate array, so one large id doesn't increase
the bit width of its neighbours. Words never span blocks of ``IDS_PER_BLOCK`` ids, and each block's word and escape
offsets are stored, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from hazecast.llm.text import lengths_to_offsets

IDS_PER_BLOCK = 960

# Codes per word and bits per code, indexed by selector. The two zero-width selectors encode runs of id 0.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = np.uint64(60)


class PackedBlocks(NamedTuple):
    """Simple-8b encoded blocks. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, escape_bits: int = 15) -> PackedBlocks:
    """Pack ``ids`` greedily, escaping any id whose code needs more than ``escape_bits`` bits."""
    is_escaped = ids >= (1 << escape_bits) - 1
    codes = np.where(is_escaped, np.uint32(0), ids.astype(np.uint32) + np.uint32(1))
    starts, selectors = _split_into_words(_densest_selectors(codes))

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        code_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= codes[code_offsets + slot].astype(np.uint64) << np.uint64(
                slot * width
            )
        words[word_indices] |= payload

    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    escape_positions = np.flatnonzero(is_escaped)
    return PackedBlocks(
        words,
        ids[escape_positions],
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_positions, block_offsets),
    )


def decode(
    packed: PackedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the ids from ``first_block`` up to ``end_block`` (exclusive). Defaults to all blocks."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    codes = np.ones(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        code_offsets = starts[word_indices]
        payload = words[word_indices]
        mask = np.uint64((1 << width) - 1)
        for slot in range(count):
            codes[code_offsets + slot] = (payload >> np.uint64(slot * width)) & mask
    ids = codes - np.uint32(1)
    ids[codes == 0] = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, codes per word, bits per code) for each selector in use with a non-zero width."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    )
    return [
        (
            np.flatnonzero(selectors == selector),
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
        )
        for selector in used_selectors
    ]


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most codes without crossing a block boundary."""
    num_codes = len(codes)
    best_selectors = np.full(num_codes, len(COUNTS) - 1, np.uint8)
    remaining_in_block = np.resize(
        np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.int16), num_codes
    )
    max_widths = np.where(codes < 2, 1 - codes, np.frexp(codes)[1]).astype(np.uint8)
    window_size = 1
    for count, width in zip(
        COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist(), strict=True
    ):
        # Each count is at most twice the previous one, so two overlapping windows cover the larger window.
        max_widths = np.maximum(
            max_widths[: window_size - count], max_widths[count - window_size :]
        )
        window_size = count
        fits = (max_widths <= width) & (remaining_in_block[: len(max_widths)] >= count)
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _split_into_words(best_selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and selector of each word. The scan is vectorized across blocks."""
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), IDS_PER_BLOCK)
    block_ends = np.minimum(positions + IDS_PER_BLOCK, len(best_selectors))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        in_bounds = positions < block_ends
        positions = positions[in_bounds]
        block_ends = block_ends[in_bounds]
    starts = np.flatnonzero(is_word_start)
    return starts, best_selectors[starts]
