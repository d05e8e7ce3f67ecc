"""Line features for the quality model, based on structure rather than vocabulary to stay language-agnostic."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyroll.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    changes,
    slice_by_offsets,
    flatten,
    hash_spans,
    lengths_to_offsets,
    word_spans,
)

FEATURES = (
    "length",
    "upper_case",
    "digits",
    "stops",
    "commas",
    "symbols",
    "spaces",
    "word_length",
    "short_words",
    "capitalized_words",
    "words_ending_in_symbol",
    "stuttered_words",
    "repeated_words",
    "repeated_word_pairs",
    "ends_sentence",
    "blank",
    "repeats_earlier_line",
)

# Bounds memory use: feature extraction takes about 400 bytes per line, and a text can have one line per byte.
_BYTES_AT_ONCE = 2**18

_PLAIN, _UPPER, _DIGIT, _STOP, _COMMA, _SYMBOL, _SPACE = _CLASSES = range(7)
_CLASS_OF = np.full(256, _PLAIN, np.uint8)
_CLASS_OF[[*range(0x20), *string.punctuation.encode()]] = _SYMBOL
_CLASS_OF[list(string.ascii_uppercase.encode())] = _UPPER
_CLASS_OF[list(string.digits.encode())] = _DIGIT
_CLASS_OF[list(b".!?")] = _STOP
_CLASS_OF[list(b",;:'\"()-")] = _COMMA
_CLASS_OF[list(string.whitespace.encode())] = _SPACE


class LineFeatures(NamedTuple):
    """The feature vector and byte size of each line, and the number of lines per text."""

    features: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features per line, splitting on line feeds like ``str.split``.

    Line sizes include the line terminator, so they are never 0.
    """
    data, offsets, line_offsets = _split_lines(texts)
    sizes = np.diff(line_offsets)
    num_lines = len(line_offsets) - 1
    line_counts = np.diff(np.searchsorted(line_offsets, offsets))

    classes = _CLASS_OF.take(data)
    bins = np.repeat(np.arange(num_lines) * len(_CLASSES), sizes) + classes
    byte_ratios = (
        np.bincount(bins, minlength=num_lines * len(_CLASSES)).reshape(
            -1, len(_CLASSES)
        )
        / sizes[:, None]
    )

    starts, ends = word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, line_offsets)
    word_counts = np.diff(word_offsets)
    line_ids = np.repeat(np.arange(num_lines), word_counts)
    hashes = hash_spans(data, starts, ends)

    def smoothed_mean(word_values: np.ndarray) -> np.ndarray:
        """Average per-word values over each line, smoothed so that short lines do not get extreme values."""
        return np.bincount(line_ids, word_values, num_lines) / (word_counts + 2)

    def repeat_ratio(values: np.ndarray) -> np.ndarray:
        return smoothed_mean(
            ~changes(np.sort(line_ids.astype(np.uint64) << 32 | values >> 32))
        )

    last_classes = np.append(_SPACE, classes[ends - 1])
    columns = {
        "length": np.log(sizes) / 8,
        "upper_case": byte_ratios[:, _UPPER],
        "digits": byte_ratios[:, _DIGIT],
        "stops": byte_ratios[:, _STOP],
        "commas": byte_ratios[:, _COMMA],
        "symbols": byte_ratios[:, _SYMBOL],
        "spaces": byte_ratios[:, _SPACE],
        "word_length": np.log1p(smoothed_mean(ends - starts)) / 4,
        "short_words": smoothed_mean(ends - starts <= 3),
        "capitalized_words": smoothed_mean(classes[starts] == _UPPER),
        "words_ending_in_symbol": smoothed_mean(last_classes[1:] == _SYMBOL),
        "stuttered_words": smoothed_mean(~changes(hashes) & ~changes(line_ids)),
        "repeated_words": repeat_ratio(hashes),
        "repeated_word_pairs": repeat_ratio(
            np.where(changes(line_ids), 0, np.roll(hashes, 1)) * GOLDEN_RATIO_64
            + hashes
        ),
        "ends_sentence": (word_counts > 0) & (last_classes[word_offsets[1:]] == _STOP),
        "blank": word_counts == 0,
        "repeats_earlier_line": _is_duplicate_line(data, line_offsets, line_counts),
    }
    return LineFeatures(
        np.stack([columns[name] for name in FEATURES], axis=1, dtype=np.float32),
        sizes,
        line_counts,
    )


def with_neighbour_features(lines: LineFeatures) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines, zero-padded at text boundaries."""
    offsets = lengths_to_offsets(lines.per_text)
    prev_features = np.roll(lines.features, 1, axis=0)
    next_features = np.roll(lines.features, -1, axis=0)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.hstack([lines.features, prev_features, next_features], dtype=np.float64)


def project_line_features(texts: pa.Array, weights: np.ndarray) -> LineFeatures:
    """Like ``extract_line_features``, but return one score per line: ``with_neighbour_features(lines) @ weights``.

    Features are computed one chunk of lines at a time to bound memory, however many lines a text has.
    """
    data, offsets, line_offsets = _split_lines(texts)
    first_lines = np.searchsorted(line_offsets, offsets)
    is_duplicate = _is_duplicate_line(data, line_offsets, np.diff(first_lines))
    own_score, score_for_next, score_for_prev = partial_scores = np.empty(
        (3, len(line_offsets) - 1)
    )
    for chunk in slice_by_offsets(line_offsets[:-1], _BYTES_AT_ONCE):
        chunk_bytes = data[line_offsets[chunk.start] : line_offsets[chunk.stop] - 1]
        features = extract_line_features(
            binary_array(chunk_bytes, np.array([0, len(chunk_bytes)]))
        ).features
        features[:, FEATURES.index("repeats_earlier_line")] = is_duplicate[chunk]
        partial_scores[:, chunk] = weights.reshape(3, -1) @ features.T
    score_for_next[first_lines[1:] - 1] = score_for_prev[first_lines[:-1]] = 0
    return LineFeatures(
        own_score + np.roll(score_for_next, 1) + np.roll(score_for_prev, -1),
        np.diff(line_offsets),
        np.diff(first_lines),
    )


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes with a line feed appended to each text, the text offsets and the line offsets."""
    data, offsets = flatten(texts)
    data = np.insert(data, offsets[1:], 0x0A)
    return (
        data,
        offsets + np.arange(len(offsets)),
        np.append(0, np.flatnonzero(data == 0x0A) + 1),
    )


def _is_duplicate_line(
    data: np.ndarray, line_offsets: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Flag lines with more than one byte of content that duplicate an earlier line in the same text."""
    hashes = np.repeat(
        np.arange(len(line_counts), dtype=np.uint64) * GOLDEN_RATIO_64, line_counts
    )
    hashes += hash_spans(data, line_offsets[:-1], line_offsets[1:])
    is_duplicate = np.diff(line_offsets) > 2
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return is_duplicate
