"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity for a batch of texts."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from tallyroll.llm.batches import (
    GOLDEN_RATIO_64,
    changes,
    code_point_spans,
    flatten,
    hash_spans,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
    word_spans,
)

_GRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are candidates if all ``rows`` MinHashes match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band (fewest false positives) that reach ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                return cls(
                    (
                        1
                        if threshold == 1
                        else ceil(log(1 - recall) / log(1 - threshold**rows))
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the LSH bucket for each text and band: a hash of the band index and its MinHashes."""
        num_hashes = self.bands * self.rows
        multipliers = (
            mix64(
                np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        hashes32 = ngrams.astype(np.uint32) | 1
        signatures = np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in multipliers
            ],
            axis=1,
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in np.split(signatures, self.rows, axis=1):
            buckets = mix64(buckets * GOLDEN_RATIO_64 + row)
        return buckets.view(np.int64)


def hash_ngrams(
    texts: pa.Array, n: int, code_points: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all n-grams of words (or ``code_points``), and each text's offset into them.

    A text with fewer than ``n`` tokens, even none, yields a single n-gram of all its tokens.
    """
    data, offsets = flatten(texts)
    starts, ends = (code_point_spans if code_points else word_spans)(data, offsets)
    token_counts = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = lengths_to_offsets(np.maximum(token_counts, n))
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[
        np.repeat(padded_offsets[:-1], token_counts)
        + positions_within_runs(token_counts)
    ] = hash_spans(data, starts, ends)
    hashes = padded[:-n]
    for step in range(1, n):
        hashes = hashes * GOLDEN_RATIO_64 + padded[step : step - n]
    ngram_counts = np.maximum(token_counts - n + 1, 1)
    return mix64(
        hashes[
            np.repeat(padded_offsets[:-1], ngram_counts)
            + positions_within_runs(ngram_counts)
        ]
    ), lengths_to_offsets(ngram_counts)


def pairwise_jaccard(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of every pair of texts using incidence matrix products."""
    num_texts = len(offsets) - 1
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_ids = np.repeat(np.arange(num_texts), np.diff(offsets))[order]
    is_distinct = changes(ngrams) | changes(text_ids)
    is_new_ngram = changes(ngrams[is_distinct])
    text_ids = text_ids[is_distinct]
    sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_new_ngram[is_shared]) - 1
    intersections = np.zeros((num_texts, num_texts))
    for start in range(0, columns.max(initial=-1) + 1, _GRAMS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _GRAMS_PER_PRODUCT]))
        incidence = np.zeros((num_texts, columns[chunk][-1] - start + 1), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
