"""Task-local grouping and pairing of keys by deletion variant. See ``operators.short_keys``.

Keys are treated as right-padded with NUL characters. False positives are possible, but false negatives are not.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CANDIDATES_AT_ONCE = 2**18

# Initial cap on candidates per variant when only a limited number of neighbours is needed.
_FIRST_REACH = 16

_HASH_FACTOR = 0x5851F42D4C957F2D


def in_groups(
    batches: Iterable[pa.RecordBatch],
    max_dist: int,
    first_depth: int,
    divided: Sequence[Sequence[int]],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per variant prefix (``_start``) of each ``_key``, with its minimum deletion count (``_deleted``).

    A prefix is ``_depth`` UTF-32 characters, hashed to form the row's ``_group``. It starts at ``first_depth``
    characters and grows by one whenever its group is listed in ``divided`` for that depth.
    """
    for batch in filter(len, batches):
        code_points = _to_code_points(
            batch["_key"], first_depth + len(divided) + max_dist
        )
        count = len(batch)
        prefixes = [
            np.arange(count),
            batch["_group"].to_numpy(),
            np.empty((count, 0), "u4"),
            np.zeros(count, np.int32),
        ]
        for depth in range(1, first_depth + len(divided) + 1):
            prefixes = _extend_prefixes(code_points, *prefixes, max_dist)
            if depth < first_depth:
                continue
            is_split = np.isin(
                prefixes[1], np.array([*divided, []][depth - first_depth], np.int64)
            )
            row, group, prefix, deletions = (column[~is_split] for column in prefixes)
            prefixes = [column[is_split] for column in prefixes]
            encoded = pa.py_buffer(prefix.astype(">u4").tobytes())
            prefix_bytes = pa.Array.from_buffers(
                pa.binary(4 * depth), len(row), [None, encoded]
            )
            group_cols = {
                "_group": group,
                "_start": prefix_bytes.cast(pa.binary()),
                "_depth": np.full_like(deletions, depth),
            }
            input_cols = {name: batch[name].take(row) for name in batch.schema.names}
            yield pa.record_batch({**input_cols, **group_cols, "_deleted": deletions})


def candidate_pairs(
    keys: pa.Array,
    is_left: np.ndarray,
    group: np.ndarray,
    depth: np.ndarray,
    deletions: np.ndarray,
    max_dist: int,
    stop_after: int | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of left indices, right indices and early-stop flags.

    The search for a left row may stop early once it has at least ``stop_after`` candidates.
    A row's ``group`` identifies the first ``depth`` characters of its variants, reached with ``deletions`` deletions.
    Equal keys are only guaranteed to be paired in the group they reach with no deletions.
    """
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    code_points = _to_code_points(encoded.dictionary, max_dist + 1)[codes]
    low_bytes = np.ascontiguousarray(code_points.astype(np.uint8).T)
    mask = (1 << len(keys).bit_length()) - 1
    shared = _filter_shared_variants(
        _hash_deletion_variants(
            code_points, group, depth + deletions, max_dist - deletions, mask
        ),
        codes,
        mask,
    )
    exact_hashes = (group + codes.astype(np.int64) * (mask + 1)) & ~mask | np.arange(
        len(keys)
    )
    variants = np.sort(np.concatenate([shared, exact_hashes[deletions == 0]]))
    probes, indexed = (variants[side[variants & mask]] for side in (is_left, ~is_left))
    first = np.searchsorted(indexed, probes & ~mask)
    count = np.searchsorted(indexed, probes | mask, "right") - first
    order = np.sort((probes & mask) << 32 | np.arange(len(probes)))
    row, first, count = (
        order >> 32,
        first[order & 0xFFFFFFFF],
        count[order & 0xFFFFFFFF],
    )

    scan_limit = _FIRST_REACH if stop_after else len(indexed)
    while len(row):
        sizes, is_pending = (
            np.minimum(count, scan_limit),
            np.bincount(row[count > scan_limit], minlength=len(keys)) > 0,
        )
        offsets = np.cumsum(sizes) - sizes
        splits = np.searchsorted(
            row,
            row[
                np.searchsorted(
                    offsets, np.arange(0, offsets[-1] + 1, _CANDIDATES_AT_ONCE)
                )
            ],
        )
        for chunk in (
            slice(*bounds) for bounds in pairwise([*np.unique(splits), len(row)])
        ):
            indices = (
                np.repeat(first[chunk] - offsets[chunk], sizes[chunk])
                + offsets[chunk.start]
                + np.arange(sizes[chunk].sum())
            )
            pairs = _distinct(
                np.repeat(row[chunk], sizes[chunk]) << 32 | indexed[indices] & mask
            )
            pairs = pairs[
                _may_be_within_distance(
                    low_bytes.take(pairs >> 32, 1),
                    low_bytes.take(pairs & mask, 1),
                    max_dist,
                )
            ]
            left, right = pairs >> 32, pairs & mask
            is_truncated = is_pending[left]
            if is_truncated.any():
                is_pending &= np.bincount(left, minlength=len(keys)) < stop_after
            is_done = ~is_pending[left]
            yield left[is_done], right[is_done], is_truncated[is_done]
        row, first, count = [column[is_pending[row]] for column in (row, first, count)]
        scan_limit *= 4


def _to_code_points(keys: pa.Array, padding: int) -> np.ndarray:
    """Return one row of code points per key, with at least ``padding`` trailing zeros."""
    try:
        keys.validate(full=True)
    except pa.ArrowInvalid:
        keys = pa.array(
            [key.decode(errors="replace") for key in keys.cast(pa.binary()).to_pylist()]
        )
    width = pc.max(pc.utf8_length(keys)).as_py() + padding
    padded = pa.ListArray.from_arrays(
        [0, len(keys)], pc.utf8_rpad(keys.cast(pa.string()), width, "\0")
    )
    text = pc.binary_join(padded, "")[0].as_py()
    return np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, width)


def _extend_prefixes(
    code_points: np.ndarray,
    row: np.ndarray,
    group: np.ndarray,
    start: np.ndarray,
    deletions: np.ndarray,
    max_dist: int,
) -> list[np.ndarray]:
    """Extend each prefix with every distinct next character reachable within the remaining deletion budget."""
    extensions = []
    for skipped in range(max_dist + 1):
        eligible = np.flatnonzero(deletions + skipped <= max_dist)
        offsets = (
            row[eligible] * code_points.shape[1] + start.shape[1] + deletions[eligible]
        )
        next_chars = code_points.take(offsets + skipped)
        is_new = np.ones(len(eligible), bool)
        for i in range(skipped):
            is_new &= code_points.take(offsets + i) != next_chars
        eligible = eligible[is_new]
        next_chars = next_chars[is_new]
        hashes = (group[eligible] ^ next_chars) * _HASH_FACTOR
        extended = np.column_stack([start.take(eligible, 0), next_chars])
        extensions.append(
            (
                row[eligible],
                hashes ^ hashes >> 32,
                extended,
                deletions[eligible] + skipped,
            )
        )
    return [np.concatenate(column) for column in zip(*extensions, strict=True)]


def _hash_deletion_variants(
    code_points: np.ndarray,
    group: np.ndarray,
    offsets: np.ndarray,
    budget: np.ndarray,
    mask: int,
) -> np.ndarray:
    """Return sorted hashes of the suffixes starting at ``offsets``, with up to ``budget`` characters deleted.

    The low bits selected by ``mask`` hold the row index.
    """
    width = code_points.shape[1]
    factors = np.random.default_rng(0).integers(-(2**63), 2**63, width)
    lengths = ((code_points != 0) * np.arange(1, width + 1, dtype=np.int16)).max(1)
    shapes = (offsets.astype(np.int64) * width + budget) * width + lengths
    hashes = [np.empty(0, np.int64)]
    for shape in _distinct(shapes):
        rows = np.flatnonzero(shapes == shape)
        suffixes = code_points[rows, offsets[rows[0]] : shape % width].astype(np.int64)
        deletion_sets = [
            positions
            for size in range(budget[rows[0]] + 1)
            for positions in combinations(range(suffixes.shape[1]), size)
        ]
        keep_mask = np.ones((len(deletion_sets), suffixes.shape[1]), bool)
        keep_mask.put(
            [
                i * suffixes.shape[1] + pos
                for i, positions in enumerate(deletion_sets)
                for pos in positions
            ],
            False,
        )
        hashed = (
            suffixes @ (factors[keep_mask.cumsum(1) - 1] * keep_mask).T
            + group[rows, None]
        )
        hashes.append((hashed & ~mask | rows[:, None]).ravel())
    return _distinct(np.concatenate(hashes))


def _filter_shared_variants(
    variants: np.ndarray, codes: np.ndarray, mask: int
) -> np.ndarray:
    """Keep the sorted ``variants`` shared by keys with different ``codes``. Most are unique to one key."""
    hashes = variants & ~mask
    key_codes = codes[variants & mask]
    shared = _distinct(
        hashes[1:][(hashes[1:] == hashes[:-1]) & (key_codes[1:] != key_codes[:-1])]
    )
    first = np.searchsorted(hashes, shared)
    end = np.searchsorted(hashes, shared, "right")
    count = end - first
    return variants[np.repeat(end - np.cumsum(count), count) + np.arange(count.sum())]


def _may_be_within_distance(
    first: np.ndarray, second: np.ndarray, max_dist: int
) -> np.ndarray:
    """Prefilter pairs with a vectorized banded Levenshtein check, one key pair per column."""
    shifts = range(-max_dist, max_dist + 1)
    costs = {
        shift: np.full(first.shape[1], shift if shift >= 0 else max_dist + 1, np.int16)
        for shift in shifts
    }
    for i in range(len(first) - max_dist):
        for shift in shifts:
            costs[shift] += first[i] != second[max(i + shift, 0)]
            for adjacent in costs.keys() & {shift - 1, shift + 1}:
                np.minimum(costs[shift], costs[adjacent] + 1, out=costs[shift])
    return np.min(list(costs.values()), 0) <= max_dist


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
