"""Bottom-k sketches of word shingles, using only built-in functions.

A sketch is the sorted array of the k smallest distinct hashes of a text's shingles (Broder, "On the
Resemblance and Containment of Documents", 1997). Merging sketches gives the sketch of the union of their
sets. A set of fewer than k shingles is stored in full, so estimates from such sets are exact.

Words are separated by ASCII whitespace. A text shorter than a shingle counts as one shingle, and a null or
blank text has an empty sketch. Sketches depend only on the text, so identical texts have identical sketches,
and a null or duplicate ``doc_id`` has no effect.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.llm.corpus import WORD, text_or_empty

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

# Token pattern for scripts written without spaces: each non-whitespace code point is a word.
CODE_POINT = r"[^\x20\x09-\x0D]"

# Long texts are sketched in chunks of this many shingles to bound the number of hashes in memory.
_SHINGLES_PER_CHUNK = 2048


def sketch(
    text: Column,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    word: str = WORD,
) -> Column:
    """Compute the sketch of a text, tokenized by the ``word`` regex. Each word is hashed once."""

    def sketch_words(word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            # An out-of-range index returns null, which xxhash64 ignores.
            return F.xxhash64(
                *(F.get(word_hashes, start + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        empty = F.array().cast("array<long>")
        chunk_starts = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(word_hashes) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _evaluate_once(
        F.transform(
            F.regexp_extract_all(text, F.lit(word), 0), lambda x: F.xxhash64(x)
        ),
        sketch_words,
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1. Two empty sets have a similarity of 1."""
    sample_size = _count_comparable(F.array_union(left, right), left, right, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), sample_size), F.lit(1.0)
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``query``'s shingles that are also in ``reference``; 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that no hash of ``query`` falls within its sketch's range.
    """
    fraction = F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_comparable(query, query, reference, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(fraction)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the kth smallest hash."""
    normalized_kth_hash = F.get(hashes, k - 1) / 2.0**64 + 0.5
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(
        F.try_divide(F.lit(k - 1), normalized_kth_hash)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def with_sketches(
    documents: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    word: str = WORD,
) -> DataFrame:
    """Add ``sketch`` and ``distinct_shingles`` to every row."""
    sketched = documents.withColumn(
        "sketch", sketch(text_or_empty(), k, shingle_words, word)
    )
    return sketched.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def merge_sketches_by_group(
    sketched: DataFrame, *keys: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per group, such as a source or the chapters of a book.

    Spark limits a ranking window to k rows per group in each task before the shuffle, so groups
    can be arbitrarily large.
    """
    hashes = sketched.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    group_window = Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    ranked = hashes.distinct().withColumn("rank", F.row_number().over(group_window))
    merged = F.sort_array(F.collect_list("hash")).alias("sketch")
    return (
        ranked.filter(F.col("rank") <= k)
        .groupBy("group")
        .agg(merged)
        .select("group.*", "sketch")
    )


def _count_comparable(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Count the ``hashes`` that fall within the hash range covered by both sketches."""
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(2**63 - 1))
    return _evaluate_once(
        threshold,
        lambda max_hash: F.size(F.filter(hashes, lambda value: value <= max_hash)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if ``func`` references it in a loop."""
    return F.transform(F.array(value), func)[0]
