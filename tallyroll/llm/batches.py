"""NumPy helpers for processing Arrow text batches as a contiguous byte buffer with offsets."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Odd 64-bit hash multiplier with no regular bit pattern: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Intermediate arrays use tens of bytes per input byte, so batches are processed in slices.
_SLICE_BYTES = 2**20

# Several copies of each batch are held off-heap, and a larger batch would be sliced anyway.
BATCH_BYTES = 2 * _SLICE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and make this package importable on Python workers.

    The project root is added to the workers' ``PYTHONPATH`` so that jobs can run from a source checkout.
    Executors without access to that directory need the package installed or shipped with ``--py-files``.

    Both settings persist for the session. Jobs that use Python workers call this first; operators never do.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` to ``text`` (as binary) and ``extra_columns`` in slices of about 1 MiB. Texts are never split."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0]):
                yield func(*(column[row_slice] for column in columns))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_slices, return_type)(
        F.struct(text.cast("binary"), *extra_columns)
    )


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes each. A longer text is kept whole."""
    return slice_by_offsets(flatten(texts)[1][:-1], size)


def slice_by_offsets(starts: np.ndarray, size: int) -> Iterator[slice]:
    """Group items by their ascending ``starts`` offsets into slices that each span about ``size``."""
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(starts)])
    )


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of all text bytes, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def gather_padded_windows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of ``width`` values per index in ``starts``, zero-padded past the end of ``values``."""
    return sliding_window_view(np.append(values, np.zeros(width, values.dtype)), width)[
        starts
    ]


def prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first ``counts[i]`` elements of row i. Counts must not exceed ``width``."""
    return sliding_window_view(np.arange(2 * width) < width, width)[width - counts]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on ASCII whitespace and text boundaries."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = _is_non_whitespace(data)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def code_point_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``word_spans``, but treat each code point as a word, for scripts written without spaces."""
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    non_whitespace = np.flatnonzero(_is_non_whitespace(data[boundaries[:-1]]))
    return boundaries[non_whitespace], boundaries[non_whitespace + 1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, chunk_counts)
        chunk_offsets = 8 * (positions_within_runs(chunk_counts) + 1)
        chunks = (
            u64_view[starts[span] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - chunk_offsets, 8)]
        )
        chunk_hashes = mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
        )
    return hashes


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
