"""Compute Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

Suffixes are sorted only within a shard. The merge derives the interleaving of the shards' rows from the
BWTs alone, sorting by one more symbol per pass (Holt and McMillan, "Merging of Multi-String BWTs with
Applications", 2014). The pass in which two adjacent rows first differ gives the length of their longest
common prefix (LCP). Rows in their final position are skipped in later passes (Egidi and Manzini,
"Lightweight BWT and LCP Merging via the Gap Algorithm", 2017).

A symbol is a byte value plus 1. Every string ends in the sentinel ``END``, which never matches any symbol,
including another ``END``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyroll.llm.batches import changes, slice_by_offsets, flatten, lengths_to_offsets

END = 0

# Small enough to sort a shard within the CPU cache, with three ranks per sort key.
SHARD_SYMBOLS = 30_000

_ROW_BITS = 27
_ROW_SHIFT = _ROW_BITS + 8

# Marks an LF-mapping entry whose target row is already in its final position.
_SKIPPED = -1


class BurrowsWheelerTransform(NamedTuple):
    """BWT and suffix array: the preceding symbol and start offset of each suffix, in sorted order."""

    symbols: np.ndarray
    suffixes: np.ndarray


class MergedTransform(NamedTuple):
    """``interleave`` holds the global row indices of all shards in merged order. ``common`` is the LCP
    array: each row's common prefix length with the previous row, capped at the merge depth.
    """

    interleave: np.ndarray
    common: np.ndarray


def compute_bwt(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by prefix doubling. The shard must have under two million symbols."""
    size, is_end = len(text), text == END
    ranks = np.where(is_end, np.cumsum(is_end), is_end.sum() + text).astype(np.uint64)
    bits = (size + 257).bit_length()
    # Pack the position and as many ranks as fit into one 64-bit key, so a plain integer sort is enough.
    ranks_per_key, prefix_length = 64 // bits - 1, 1
    if ranks_per_key < 2:
        raise ValueError("the shard is too large")
    while True:
        keys = ranks << bits
        for step in range(1, ranks_per_key):
            shifted_ranks = ranks[step * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks
            keys <<= bits
        keys = np.sort(keys | np.arange(size, dtype=np.uint64))
        suffixes = (keys & (2**bits - 1)).view(np.int64)
        is_new_rank = changes(keys >> bits)
        if is_new_rank.all():
            return BurrowsWheelerTransform(text[suffixes - 1], suffixes)
        ranks[suffixes] = np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_length *= ranks_per_key


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Interleave the shards' BWTs until rows are sorted by their first ``depth`` symbols.

    Rows with the same prefix so far form a block. Each pass applies the LF mapping to the active rows, in
    their current order, to reach the suffixes one symbol longer. This refines each block by one symbol.
    """
    symbols = np.concatenate(shards)
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    if len(symbols) >= 2**_ROW_BITS:
        raise ValueError("too many symbols for one merge")
    inverse_lf = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(offsets, shards)
        ]
    )
    first_symbols = symbols[inverse_lf]
    positions = np.arange(len(symbols))
    # Each entry packs the target row, bits reserved for the source row's block ID, and the byte value.
    packed_lf = np.empty(len(symbols), np.int64)
    packed_lf[inverse_lf] = positions << _ROW_SHIFT | (first_symbols - 1).astype(
        np.uint8
    )

    rows = np.argsort(first_symbols, kind="stable")
    is_boundary = changes(first_symbols[rows]) | (first_symbols[rows] == END)
    interleave = np.empty_like(rows)
    lcp = np.where(is_boundary, 0, depth)
    for prefix_length in range(1, depth):
        is_active = ~(is_boundary & np.append(is_boundary[1:], True))
        if not is_active.any():
            break
        resolved = np.flatnonzero(~is_active)
        interleave[positions[resolved]] = rows[resolved]
        packed_lf[inverse_lf[rows[resolved]]] = _SKIPPED
        steps = np.cumsum(is_boundary.astype(np.int64)) << 8 | packed_lf.take(rows)
        steps = steps[steps != _SKIPPED]
        steps = steps.take(np.argsort(steps.astype(np.uint8), kind="stable"))
        positions = positions[is_active]
        rows = steps >> _ROW_SHIFT
        next_is_boundary = changes(steps & (2**_ROW_SHIFT - 1))
        lcp[positions[np.flatnonzero(next_is_boundary != is_boundary[is_active])]] = (
            prefix_length
        )
        is_boundary = next_is_boundary
    interleave[positions] = rows
    return MergedTransform(interleave, lcp)


def find_repeated_substrings(
    strings: pa.Array, length: int, shard_symbols: int = SHARD_SYMBOLS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string indices and offsets, in sorted order, of ``length``-byte substrings that also occur earlier.

    An earlier occurrence is in a preceding string or at a lower offset in the same string. The duplicates
    are all but the earliest row of each interval of the merged BWT that shares a prefix of ``length``.
    """
    data, offsets = flatten(strings)
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    shards, suffixes = [], []
    for shard_slice in slice_by_offsets(offsets[:-1], shard_symbols):
        shard = compute_bwt(
            text[offsets[shard_slice.start] : offsets[shard_slice.stop]]
        )
        shards.append(shard.symbols)
        suffixes.append(shard.suffixes + offsets[shard_slice.start])

    merged = merge(shards, length)
    positions = np.concatenate(suffixes)[merged.interleave]
    is_boundary = merged.common < length
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_boundary))
    duplicate_positions = np.sort(
        positions[positions != first_positions[np.cumsum(is_boundary) - 1]]
    )
    string_indices = np.searchsorted(offsets, duplicate_positions, side="right") - 1
    return string_indices, duplicate_positions - offsets[string_indices]
