"""Simple-8b word-aligned encoding of unsigned 32-bit ids.

The top four bits of each 64-bit word select how many equal-width codes the other 60 bits hold, least
significant first (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010). An id is encoded as id + 1.
Code 0 marks an id that is too large to pack and is stored in a separate escape array, so a rare large id
never increases its neighbours' bit width. Words never cross a block of ``BLOCK_IDS`` ids, and each block's
word and escape offsets are stored, so any range can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 512

# Maximum bit width of a packed code, which allows at least four codes per word.
ESCAPE_BITS = 15

# Codes per word and bits per code, indexed by selector.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60]
_PAYLOAD_BITS = 60


class PackedBlocks(NamedTuple):
    """Simple-8b encoded ids. Each offset array has one entry per block, plus a final end offset."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray, escape_bits: int = ESCAPE_BITS) -> PackedBlocks:
    """Encode ``ids``, greedily packing as many consecutive codes as fit into each word."""
    ids = ids.astype(np.uint32, copy=False)
    escape_indices = np.flatnonzero(ids >= 2**escape_bits - 1)
    codes = ids + np.uint32(1)
    codes[escape_indices] = 0

    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    selector_by_position = _densest_selectors(codes)
    starts = _word_starts(selector_by_position, block_offsets)
    selectors = selector_by_position[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        group_starts = starts[word_indices]
        group_words = words[word_indices]
        for slot in range(_COUNTS[selector]):
            group_words |= codes[group_starts + slot].astype(np.uint64) << (
                slot * _WIDTHS[selector]
            )
        words[word_indices] = group_words
    escapes = ids[escape_indices].astype(np.min_scalar_type(ids.max(initial=0)))
    return PackedBlocks(
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
        words,
        escapes,
    )


def unpack(packed: PackedBlocks, start: int, end: int) -> np.ndarray:
    """Decode the ids in ``[start, end)``, reading only the overlapping blocks, one selector at a time."""
    start_block = start // BLOCK_IDS
    end_block = -(-end // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = _COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    codes = np.zeros(counts.sum(), np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        group_starts = starts[word_indices]
        group_words = words[word_indices]
        width = _WIDTHS[selector]
        for slot in range(_COUNTS[selector]):
            codes[group_starts + slot] = (group_words >> (slot * width)) & (
                2**width - 1
            )
    ids = codes - np.uint32(1)
    ids[codes == 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[end_block]
    ]
    return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each position. If one fits, so do all wider ones."""
    selectors = np.full(len(codes), len(_COUNTS) - 1, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(codes)
    )
    window_max, window_size = codes, 1
    for selector in reversed(range(len(_COUNTS) - 1)):
        count = int(_COUNTS[selector])
        shift = count - window_size
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        window_size = count
        fits = (window_max < 2 ** _WIDTHS[selector]) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(
    selector_by_position: np.ndarray, block_offsets: np.ndarray
) -> np.ndarray:
    """Return the position of each word's first code, vectorized across blocks."""
    is_start = np.zeros(len(selector_by_position), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNTS[selector_by_position[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
