"""Importance resampling to select the documents most similar to a target corpus.

Both corpora are modelled by their hashed n-gram frequencies. A document's weight is the log-likelihood ratio
of its n-grams, target over source. Adding Gumbel noise and taking the top scores samples without replacement
in proportion to the likelihood ratio (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Logarithms are stored as fixed-point thousandths, so sums do not depend on summation order.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A feature is an n-gram
of one to ``MAX_NGRAM_SIZE`` words, joined by spaces, and is assigned to a bucket by its CRC-32 (see ``crc``).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.batches import (
    flatten,
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
    word_spans,
)
from tallyroll.llm.corpus import (
    packed_row,
    materialize_with_tie_breakers,
    unpack_row,
    text_or_empty,
)
from tallyroll.llm.crc import crc32_of_spans
from tallyroll.operators.ranking import with_position

BUCKETS = 10_000
MAX_NGRAM_SIZE = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42

_FIXED_POINT_SCALE = 1000
_WORDS_PER_BATCH = 2**17

# Only the top scores are sorted. The cut-off quantile is lowered by this margin, 100 times its maximum error.
_CUT_OFF_MARGIN, _CUT_OFF_ACCURACY = 0.01, 10_000

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
    ).lower(),
    np.uint8,
)


def resample(
    documents: DataFrame, target: DataFrame, percent: float = PERCENT, seed: int = SEED
) -> DataFrame:
    """Sample rows of ``documents`` that resemble ``target`` using ``draw``, and return them unchanged."""
    packed = documents.select(packed_row(), "doc_id", "text")
    ranked = draw(
        with_importance_weights(packed, fit_log_ratios(documents, target)).drop("text"),
        percent,
        seed=seed,
    )
    return unpack_row(ranked.filter(F.col("rank").isNotNull()))


def fit_log_ratios(
    documents: DataFrame, target: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in ``target`` to that in ``documents``.

    Every row is counted, including duplicates. Add-one smoothing is applied, so either input may be empty.
    """
    source_df, target_df = (
        _count_features(corpus, num_buckets) for corpus in (documents, target)
    )
    combined = source_df.withColumn("side", F.lit(0)).union(
        target_df.withColumn("side", F.lit(1))
    )
    totals = combined.groupBy("side", "bucket").sum("features").toArrow()
    side, bucket, feature_counts = (column.to_numpy() for column in totals.columns)
    counts = np.ones((2, num_buckets), np.int64)
    counts[side, bucket] += feature_counts
    (source_counts, target_counts), (source_sum, target_sum) = counts.astype(
        float
    ), counts.sum(axis=1).astype(float)
    return np.floor(
        _FIXED_POINT_SCALE
        * np.log(target_counts * source_sum / (source_counts * target_sum))
    ).astype(np.int64)


def with_importance_weights(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios. All are 0 for null text."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        words = _WordBuffer(texts)
        weights = np.zeros(len(texts), np.int64)
        for text_ids, hashes in words.features():
            np.add.at(weights, text_ids, log_ratios[hashes % len(log_ratios)])
        feature_counts = sum(
            np.maximum(words.counts - offset, 0) for offset in range(MAX_NGRAM_SIZE)
        )
        return pa.StructArray.from_arrays(
            [words.counts, feature_counts, weights], field_names
        )

    field_names = ["n_words", "n_features", "weight"]
    stats = map_texts(
        compute_weights,
        ", ".join(f"{name} long" for name in field_names),
        text_or_empty(),
    )
    return documents.withColumns({name: stats[name] for name in field_names})


def draw(
    weighted: DataFrame,
    percent: float = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``score``, the weight plus Gumbel noise from ``seed`` and ``doc_id``, and a ``rank`` for sampled rows.

    Samples ``percent`` of the rows with at least ``min_words``, rounded down. These are ranked from 1 by descending
    score, then by ``doc_id``; other rows have a null rank. Rows sharing a ``doc_id`` get the same noise but are
    sampled individually. A null ``doc_id`` is a valid ID that sorts last. All columns are materialized once.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    score = F.col("score")
    is_eligible = F.col("row.n_words") >= min_words
    scored = materialize_with_tie_breakers(
        weighted.select(
            packed_row(), (F.col("weight") + _gumbel_noise(seed)).alias("score")
        )
    )
    quantile = F.percentile_approx(
        score, max(1 - percent / 100 - _CUT_OFF_MARGIN, 0.0), _CUT_OFF_ACCURACY
    )
    num_eligible, cut_off = (
        scored.filter(is_eligible).agg(F.count("*"), quantile).first()
    )

    is_candidate = is_eligible & (score >= (cut_off or 0))
    sort_keys = (
        score.desc(),
        F.col("row.doc_id").asc_nulls_last(),
        F.col("tie"),
        F.col("serial"),
    )
    position = F.col("position")
    ranked = with_position(scored.filter(is_candidate), *sort_keys).withColumn(
        "rank", F.when(position <= int(percent * num_eligible // 100), position)
    )
    return unpack_row(
        ranked.unionByName(scored.filter(~is_candidate), allowMissingColumns=True),
        "score",
        "rank",
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "doc_id"), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _count_features(documents: DataFrame, num_buckets: int) -> DataFrame:
    """Return each partition's partial count of ``features`` per ``bucket``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in (
            batch[0][rows] for batch in batches for rows in slice_by_bytes(batch[0])
        ):
            for _, hashes in _WordBuffer(texts).features():
                counts += np.bincount(hashes % num_buckets, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    return documents.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        count_partition, "bucket long, features long"
    )


class _WordBuffer:
    """A buffer of the words in a batch of texts, each followed by a space, so every n-gram is a contiguous span."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        data = _BYTE_NORMALIZATION_TABLE[data]
        starts, ends = word_spans(data, offsets)
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self._starts = lengths_to_offsets(ends - starts + 1)
        is_word_byte = np.ones(self._starts[-1], bool)
        is_word_byte[self._starts[1:] - 1] = False
        self._joined = np.full(len(is_word_byte), _SPACE, np.uint8)
        self._joined[is_word_byte] = data[data != _SPACE]

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and CRC-32 of every n-gram, in batches of bounded size."""
        text_ids = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        for n in range(1, MAX_NGRAM_SIZE + 1):
            num_positions = len(text_ids) - n + 1
            for batch_start in range(0, num_positions, _WORDS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + _WORDS_PER_BATCH, num_positions)
                )
                positions = positions[
                    text_ids[positions] == text_ids[positions + n - 1]
                ]
                starts = self._starts[positions]
                ends = self._starts[positions + n] - 1
                yield text_ids[positions], crc32_of_spans(self._joined, starts, ends)
