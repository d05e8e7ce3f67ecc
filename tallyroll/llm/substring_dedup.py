"""Exact deduplication of long substrings using merged Burrows-Wheeler transforms (BWT).

A single BWT over the whole corpus would need one shuffle per merge pass. Instead, suffixes are partitioned
once, so that all suffixes with the same ``min_length``-byte prefix are in the same *bucket*:

1. Split texts into keyed passages (see ``passages``). Passages are deduplicated before and after the
   shuffle, keeping the earliest, so each distinct passage is transformed only once.
2. Compress the passages and shuffle them to their buckets (see ``parcels``). Hot keys, which have very many
   distinct passages, are detected up front from a uniform sample of byte ranges and split into single windows.
3. Within a bucket, skip passages with a unique key, since they cannot match another. Transform the rest in
   shards, merge the shards, and derive the spans to remove from the repeated intervals (see ``bwt``). Any
   key that is still oversized is split here, so merge size never depends on the sample.
4. Join the spans back to their texts.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyroll.llm import bwt
from tallyroll.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    changes,
    slice_by_offsets,
    flatten,
    hash_spans,
    map_texts,
    lengths_to_offsets,
    mix64,
    slice_by_bytes,
)
from tallyroll.llm.corpus import (
    eager_shuffle_cleanup,
    join_salted_by_partition,
    packed_row,
    unpack_row,
    text_or_empty,
)
from tallyroll.llm.parcels import PARCEL_SCHEMA, ParcelCodec, fit_dictionary
from tallyroll.llm.passages import (
    CORPUS_ORDER,
    SPAN_SCHEMA,
    cut,
    deduplicate_passages,
    merge_spans,
    explode_windows,
)
from tallyroll.operators.sizing import get_shuffle_partitions, use_all_cores
from tallyroll.storage.scratch import materialize

MIN_LENGTH = 100
CROWDED_PASSAGES = 10_000

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_HELD_BYTES = 24 * 2**20

# A merge ends with the key that exceeds the per-merge target. Keys over the per-key limit are never merged.
_SYMBOLS_PER_MERGE = 4 * bwt.SHARD_SYMBOLS
_SYMBOLS_PER_KEY = 2**20

# A key is hot if the sample has this many distinct passages for it. Only the hottest keys are broadcast
# (8 MB at most); the list affects how passages are partitioned, never what is removed.
_SIGHTINGS = 50
_MAX_CROWDED_KEYS = 1_000_000
_WINDOWS_PER_STRETCH = 512


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    crowded_passages: int = CROWDED_PASSAGES,
) -> DataFrame:
    """Add ``removed`` (maximal duplicate byte ranges as ``start`` and ``end``) and ``kept`` (the remaining bytes).

    A byte of the UTF-8 text is removed if it is part of a ``min_length``-byte substring that also occurs
    earlier: in a text with a smaller ``doc_id``, or at a lower offset in the same text. Occurrences may
    overlap but never cross texts, and a range boundary may split a multi-byte character.

    Rows with a null ``doc_id`` sort last. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. A hot key with well over
    ``crowded_passages`` passages is distributed across all tasks, even if they come from only a few texts.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    spark = documents.sparkSession
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc")
    text = text_or_empty().cast("binary").alias("text")
    n_rows, n_distinct_ids, total_bytes = documents.agg(
        F.count("*"), F.count_distinct(doc), F.sum(F.length(text))
    ).first()
    # When ids are unique, use a constant variant so that it takes no space in the compressed shuffle data.
    variant = (
        F.lit(0).cast("long") if n_distinct_ids == n_rows else F.xxhash64(text)
    ).alias("variant")

    texts = documents.select(doc, variant, text).where(F.length("text") >= min_length)
    dictionary = fit_dictionary(texts, n_rows)
    texts = (
        use_all_cores(texts, "doc") if n_distinct_ids == n_rows else texts.distinct()
    )
    n_buckets = max(
        ceil((total_bytes or 0) / _TEXT_BYTES_PER_BUCKET), get_shuffle_partitions(spark)
    )
    with eager_shuffle_cleanup(spark):
        spans = materialize(
            _find_duplicate_spans(
                texts, min_length, crowded_passages, n_buckets, dictionary
            )
        )
    join_keys = ["doc", "variant"]
    packed = documents.select(packed_row(), doc, variant)
    spans_by_text = spans.groupBy(join_keys).agg(
        F.collect_list(F.struct("start", "size")).alias("spans")
    )
    if n_distinct_ids == n_rows:
        joined = packed.join(spans_by_text, join_keys, "left")
    else:
        joined = join_salted_by_partition(packed, materialize(spans_by_text), join_keys)
    result_schema = "removed array<struct<start: int, end: int>>, kept binary"
    result = map_texts(
        _remove_spans, result_schema, F.coalesce("row.text", F.lit("")), F.col("spans")
    )
    return unpack_row(
        joined.withColumns({name: result[name] for name in ("removed", "kept")}),
        "removed",
        "kept",
    )


def _find_duplicate_spans(
    texts: DataFrame,
    length: int,
    crowded_passages: int,
    n_buckets: int,
    dictionary: bytes,
) -> DataFrame:
    hot_keys, n_hot_windows = _find_hot_keys(texts, length, crowded_passages)
    hot_keys_broadcast = texts.sparkSession.sparkContext.broadcast(hot_keys)
    n_buckets += int(n_hot_windows * length / _HELD_BYTES)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = ParcelCodec(dictionary).pack
        for table in _deduplicate_in_batches(
            passages for batch in batches for passages in cut(batch, length)
        ):
            keys = table["key"].to_numpy()
            sorted_hot_keys = hot_keys_broadcast.value
            is_hot = np.searchsorted(sorted_hot_keys, keys) < np.searchsorted(
                sorted_hot_keys, keys, side="right"
            )
            is_hot &= table["text"].is_valid().to_numpy()
            yield pack(table, np.flatnonzero(~is_hot), n_buckets)
            for windows in _deduplicate_in_batches(
                explode_windows(table.filter(is_hot), length)
            ):
                yield pack(windows, np.arange(len(windows)), n_buckets)

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = ParcelCodec(dictionary).unpack
        unpacked = (
            unpack(batch["parcel"][rows])
            for batch in batches
            for rows in slice_by_bytes(batch["parcel"])
        )
        distinct = []
        for table in _batch_tables(unpacked):
            earliest, duplicates = deduplicate_passages(
                pa.concat_tables([*distinct, table.filter(table["has_text"])])
            )
            distinct = [earliest]
            passthrough_spans = table.select(SPAN_SCHEMA.names).filter(
                pc.invert(table["has_text"])
            )
            yield from pa.concat_tables([passthrough_spans, duplicates]).to_batches()
        for spans in _merge_and_search(distinct[0], length):
            yield from spans.to_batches()

    packed = texts.mapInArrow(pack_partition, PARCEL_SCHEMA)
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    by_bucket = packed.repartitionById(n_partitions, F.col("bucket")).groupBy("bucket")
    return by_bucket.applyInArrow(search_bucket, from_arrow_schema(SPAN_SCHEMA))


def _find_hot_keys(
    texts: DataFrame, length: int, crowded_passages: int
) -> tuple[np.ndarray, float]:
    """Return the sorted hot keys and an estimate of their total window count."""

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _deduplicate_in_batches(
            passages for batch in batches for passages in cut(batch, length)
        ):
            distinct = table.drop_null()
            data, offsets = flatten(distinct["text"].combine_chunks())
            hashes = distinct["key"].to_numpy(), hash_spans(
                data, offsets[:-1], offsets[1:]
            )
            columns = [
                *(values.view(np.int64) for values in hashes),
                np.diff(offsets) - length + 1,
            ]
            yield pa.record_batch(columns, ["key", "passage", "windows"])

    sampling_factor = max(crowded_passages // _SIGHTINGS, 1)
    starts = F.sequence(
        F.lit(1), F.length("text") - length + 1, F.lit(_WINDOWS_PER_STRETCH)
    )
    sampled_starts = F.filter(
        starts, lambda start: F.xxhash64("doc", "variant", start) % sampling_factor == 0
    )
    chunks = F.transform(
        sampled_starts,
        lambda start: F.substring("text", start, _WINDOWS_PER_STRETCH + length - 1),
    )
    sample = texts.select("doc", "variant", F.explode(chunks).alias("text"))
    sampled_passages = sample.mapInArrow(
        extract_keys, "key long, passage long, windows long"
    ).distinct()
    key_counts = sampled_passages.groupBy("key").agg(
        F.count("*").alias("passages"), F.sum("windows").alias("windows")
    )
    hot_keys = materialize(
        key_counts.where(F.col("passages") * sampling_factor >= crowded_passages)
    )
    if hot_keys.count() > _MAX_CROWDED_KEYS:
        hot_keys = hot_keys.orderBy(F.desc("passages")).limit(_MAX_CROWDED_KEYS)
    keys, _, window_counts = (
        column.to_numpy() for column in hot_keys.toArrow().columns
    )
    return np.sort(keys.view(np.uint64)), window_counts.sum() * sampling_factor


def _deduplicate_in_batches(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Deduplicate before and after batching, so that a repetitive text cannot fill a batch with duplicates."""
    return map(
        _replace_duplicates_with_spans,
        _batch_tables(map(_replace_duplicates_with_spans, tables)),
    )


def _replace_duplicates_with_spans(passages: pa.Table) -> pa.Table:
    """Replace duplicate passages with removal spans: null-text rows that can pass through any bucket."""
    is_span = passages["text"].is_null()
    earliest, duplicates = deduplicate_passages(passages.filter(pc.invert(is_span)))
    keys = mix64(
        duplicates["doc"].to_numpy().view(np.uint64) * GOLDEN_RATIO_64
        + duplicates["start"].to_numpy().view(np.uint32)
    )
    duplicates = duplicates.append_column("key", pa.array(keys))
    return pa.concat_tables(
        [earliest, passages.filter(is_span), duplicates], promote_options="default"
    )


def _batch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables into batches of about ``_HELD_BYTES`` bytes."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= _HELD_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _merge_and_search(passages: pa.Table, length: int) -> Iterator[pa.Table]:
    """Yield the duplicate spans among a bucket's distinct passages, processing batches of whole keys."""
    _, group_ids, group_sizes = np.unique(
        passages["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_oversized = (
        np.bincount(group_ids, passages["size"].to_numpy() + 1)[group_ids]
        > _SYMBOLS_PER_KEY
    )
    yield from _find_duplicate_windows(passages.filter(is_oversized), length)
    candidates = passages.filter((group_sizes[group_ids] > 1) & ~is_oversized).sort_by(
        "key"
    )
    if not len(candidates):
        return
    symbol_offsets = lengths_to_offsets(candidates["size"].to_numpy() + 1)[:-1]
    key_starts = np.maximum.accumulate(
        symbol_offsets * changes(candidates["key"].to_numpy())
    )
    for batch_slice in slice_by_offsets(key_starts, _SYMBOLS_PER_MERGE):
        batch = candidates[batch_slice].sort_by(CORPUS_ORDER)
        rows, offsets = bwt.find_repeated_substrings(
            batch["text"].combine_chunks(), length
        )
        starts = batch["start"].to_numpy()[rows] + offsets
        columns = [
            batch["doc"].take(rows),
            batch["variant"].take(rows),
            starts,
            np.full(len(rows), length),
        ]
        yield merge_spans(pa.table(columns, schema=SPAN_SCHEMA))


def _find_duplicate_windows(passages: pa.Table, length: int) -> Iterator[pa.Table]:
    """Yield duplicate spans for keys too large to merge, by deduplicating their windows in batches."""
    n_batches = ceil(
        (passages["size"].to_numpy() - length + 1).sum() * length / _HELD_BYTES
    )
    for batch_index in range(n_batches):
        yield deduplicate_passages(
            pa.concat_tables(explode_windows(passages, length, batch_index, n_batches))
        )[1]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, offsets = flatten(texts)
    rows = np.repeat(
        np.arange(len(texts)), pc.fill_null(spans.value_lengths(), 0).to_numpy()
    )
    merged_spans = merge_spans(
        pa.table([rows, rows, *spans.flatten().flatten()], schema=SPAN_SCHEMA)
    )
    rows, _, starts, sizes = (column.to_numpy() for column in merged_spans.columns)
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    boundaries = np.stack(
        [offsets[rows] + starts, offsets[rows] + starts + sizes], axis=1
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    kept = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(sizes)[span_offsets]
    ).cast(pa.binary())
    removed = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
    fields = [
        pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), removed),
        kept,
    ]
    return pa.StructArray.from_arrays(fields, ["removed", "kept"])
