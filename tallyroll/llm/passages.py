"""Split texts into overlapping passages so that identical windows share a partition key.

A *window* is any substring of ``length`` bytes. Its *minimizer* is its substring of a third of that length
with the smallest hash, so identical windows have the same minimizer regardless of position. Consecutive
windows usually share a minimizer and form one *passage*, keyed by the minimizer's hash (Li et al.,
"Memory Efficient Minimum Substring Partitioning", 2013). Hashes are used only for partitioning; window
equality is always checked by comparing bytes.

A passage table has ``key``, ``text`` and the ``SPAN_SCHEMA`` columns, which locate each passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyroll.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    changes,
    flatten,
    prefix_mask,
    lengths_to_offsets,
    positions_within_runs,
    gather_padded_windows,
    mix64,
)

SPAN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int64(), "start": pa.int32(), "size": pa.int32()}
)
CORPUS_ORDER = [("doc", "ascending"), ("variant", "ascending"), ("start", "ascending")]

_WINDOWS_PER_BATCH = 2**17


def cut(texts: pa.RecordBatch, length: int) -> Iterator[pa.Table]:
    """Yield passage tables for rows of ``doc``, ``variant`` and ``text``. Each window is in exactly one passage."""
    data, offsets = flatten(texts["text"])
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + length - 1]
        in_chunk = slice(
            *np.searchsorted(boundaries, [base, base + len(chunk) - length + 1])
        )
        keys, starts, window_counts = _group_windows(
            chunk, length, boundaries[in_chunk] - base
        )
        rows = np.searchsorted(offsets, base + starts, side="right") - 1
        in_bounds = base + starts + length <= offsets[rows + 1]
        if in_bounds.any():
            keys = keys[in_bounds]
            starts = starts[in_bounds]
            sizes = window_counts[in_bounds] + length - 1
            rows = rows[in_bounds]
            span_columns = [
                texts["doc"].take(rows),
                texts["variant"].take(rows),
                base + starts - offsets[rows],
                sizes,
            ]
            yield _build_passage_table(span_columns, keys, chunk, starts)


def explode_windows(
    passages: pa.Table, length: int, partition: int = 0, num_partitions: int = 1
) -> Iterator[pa.Table]:
    """Emit each window as a separate passage, keyed by the hash of all its bytes.

    This reduces skew from a line that appears in many texts with different surrounding context. Windows
    are hashed into ``num_partitions`` partitions, and only those in ``partition`` are returned.
    """
    for batch in passages.to_batches(max_chunksize=_WINDOWS_PER_BATCH // length + 1):
        data, offsets = flatten(batch["text"])
        window_counts = np.diff(offsets) - length + 1
        rows = np.repeat(np.arange(len(batch)), window_counts)
        shifts = positions_within_runs(window_counts)
        keys = mix64(_rolling_hashes(data, length)[offsets[rows] + shifts])
        selected = np.flatnonzero(keys % num_partitions == partition)
        rows = rows[selected]
        shifts = shifts[selected]
        sizes = np.full(len(selected), length)
        span_columns = [
            batch["doc"].take(rows),
            batch["variant"].take(rows),
            batch["start"].to_numpy()[rows] + shifts,
            sizes,
        ]
        yield _build_passage_table(
            span_columns, keys[selected], data, offsets[rows] + shifts
        )


def deduplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each passage by corpus order, and the merged spans of the duplicates."""
    codes = passages["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    rows = np.flatnonzero(np.bincount(codes)[codes] > 1)
    sort_keys = [passages[name].to_numpy()[rows] for name, _ in reversed(CORPUS_ORDER)]
    rows = rows[np.lexsort([*sort_keys, codes[rows]])]
    is_duplicate = np.zeros(len(passages), bool)
    is_duplicate[rows] = ~changes(codes[rows])
    return passages.filter(~is_duplicate), merge_spans(
        passages.select(SPAN_SCHEMA.names).filter(is_duplicate)
    )


def merge_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each text and return them in corpus order."""
    if not len(spans):
        return spans
    doc, variant, starts, sizes = (
        column.to_numpy() for column in spans.sort_by(CORPUS_ORDER).columns
    )
    # Put the text index in the upper 32 bits so a single running maximum works across all texts.
    global_starts = (np.cumsum(changes(doc) | changes(variant)) << 32) + starts
    max_ends = np.maximum.accumulate(global_starts + sizes)
    first_rows = np.flatnonzero(np.append(True, global_starts[1:] > max_ends[:-1]))
    merged_sizes = np.maximum.reduceat(max_ends, first_rows) - global_starts[first_rows]
    return pa.table(
        [doc[first_rows], variant[first_rows], starts[first_rows], merged_sizes],
        schema=SPAN_SCHEMA,
    )


def _group_windows(
    data: np.ndarray, length: int, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's key, first window and window count. Every boundary starts a new passage."""
    minimizer_length = -(-length // 3)
    hashes = _rolling_hashes(data, minimizer_length)
    minimizer_positions = _sliding_argmin(hashes, length - minimizer_length + 1)
    is_start = changes(minimizer_positions)
    is_start[boundaries] = True
    starts = np.flatnonzero(is_start)
    return (
        mix64(hashes[minimizer_positions[starts]]),
        starts,
        np.diff(starts, append=len(minimizer_positions)),
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(length):
        multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), shift, 2**64))
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return hashes * GOLDEN_RATIO_64


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(width):
        packed = np.minimum(packed[:-shift], packed[shift:])
    return (packed & index_mask).view(np.int64)


def _doubling_shifts(target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from width 1 to ``target_width`` by repeated doubling."""
    width = 1
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _build_passage_table(
    span_columns: list, keys: np.ndarray, data: np.ndarray, starts: np.ndarray
) -> pa.Table:
    """Build a passage table from the ``SPAN_SCHEMA`` columns and each passage's start offset in ``data``."""
    sizes = span_columns[-1]
    width = int(sizes.max(initial=1))
    text = binary_array(
        gather_padded_windows(data, starts, width)[prefix_mask(sizes, width)],
        lengths_to_offsets(sizes),
    )
    return (
        pa.table(span_columns, schema=SPAN_SCHEMA)
        .append_column("key", pa.array(keys))
        .append_column("text", text)
    )
