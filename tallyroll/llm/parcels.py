"""Encode and decode parcels: compressed batches of passages that a task sends to one bucket.

Passages overlap, so they take about four times the space of their source texts. A larger corpus has more
buckets and fewer passages per parcel, down to a single passage, which would not compress on its own. All
parcels therefore share one Zstandard dictionary. It affects only the compressed size, never the content.

A parcel has two frames: the byte-transposed passage headers (all first bytes, all second bytes, etc.) and the texts.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.batches import binary_array, changes, flatten, lengths_to_offsets
from tallyroll.llm.passages import SPAN_SCHEMA

PARCEL_SCHEMA = "bucket int, parcel binary"

# Maximum number and size of the excerpts used to train the dictionary (2 MB in total).
_EXCERPTS, _EXCERPT_BYTES = 4096, 512
_DICTIONARY_BYTES = 2**16
_COMPRESSION_LEVEL = 3

# Omit the magic number to save four bytes per frame.
_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS

# Per-passage metadata. The upper 32 bits of a key select the bucket, so only the lower 32 are serialized.
_PASSAGE_HEADER_DTYPE = np.dtype(
    {
        "names": [*SPAN_SCHEMA.names, "key", "has_text"],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<u4", "?"],
    }
)


def fit_dictionary(texts: DataFrame, approx_rows: int) -> bytes:
    """Train a compression dictionary on the binary ``text`` column. Return empty bytes if there is too little data."""
    start = (
        F.pmod(
            F.xxhash64("text"), F.greatest(F.length("text") - _EXCERPT_BYTES, F.lit(1))
        ).cast("int")
        + 1
    )
    sample = texts.sample(_EXCERPTS / max(approx_rows, _EXCERPTS), seed=0)
    excerpts = (
        sample.select(F.substring("text", start, _EXCERPT_BYTES))
        .limit(_EXCERPTS)
        .toArrow()[0]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, excerpts, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


class ParcelCodec:
    """Packs and unpacks parcels with a dictionary from ``fit_dictionary``. Create one instance per task."""

    def __init__(self, dictionary: bytes):
        self._dictionary = zstandard.ZstdCompressionDict(dictionary)

    def pack(
        self, passages: pa.Table, row_indices: np.ndarray, num_buckets: int
    ) -> pa.RecordBatch:
        """Bucket the selected ``passages`` by key and compress each bucket into one ``PARCEL_SCHEMA`` row."""
        buckets = (
            (passages["key"].to_numpy()[row_indices] >> 32) % num_buckets
        ).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        passages, buckets = passages.take(row_indices[order]), buckets[order]
        passages = passages.append_column("has_text", passages["text"].is_valid())
        headers = np.rec.fromarrays(
            [passages[name].to_numpy() for name in _PASSAGE_HEADER_DTYPE.names],
            _PASSAGE_HEADER_DTYPE,
        )
        byte_planes = (
            headers.view(np.uint8, np.ndarray)
            .reshape(-1, _PASSAGE_HEADER_DTYPE.itemsize)
            .T
        )
        data, offsets = flatten(passages["text"].combine_chunks())

        params = zstandard.ZstdCompressionParameters(
            compression_level=_COMPRESSION_LEVEL, format=_FORMAT, write_dict_id=False
        )
        compress_headers = zstandard.ZstdCompressor(compression_params=params).compress
        compress_texts = zstandard.ZstdCompressor(
            compression_params=params, dict_data=self._dictionary
        ).compress
        bucket_starts = np.flatnonzero(changes(buckets))
        parcels = [
            compress_headers(byte_planes[:, start:end].tobytes())
            + compress_texts(data[offsets[start] : offsets[end]])
            for start, end in pairwise([*bucket_starts.tolist(), len(buckets)])
        ]
        return pa.record_batch(
            {"bucket": buckets[bucket_starts], "parcel": pa.array(parcels, pa.binary())}
        )

    def unpack(self, parcels: pa.Array) -> pa.Table:
        """Decompress ``parcels`` into passages, with the lower 32 bits of each ``key`` and a ``has_text`` flag."""
        header_decompressor = zstandard.ZstdDecompressor(format=_FORMAT)
        text_decompressor = zstandard.ZstdDecompressor(self._dictionary, format=_FORMAT)
        byte_planes, texts = [], []
        for parcel in parcels.to_numpy(False):
            header_stream = header_decompressor.decompressobj()
            byte_planes.append(
                np.frombuffer(header_stream.decompress(parcel), np.uint8).reshape(
                    _PASSAGE_HEADER_DTYPE.itemsize, -1
                )
            )
            texts.append(
                text_decompressor.decompressobj().decompress(header_stream.unused_data)
            )
        headers = np.frombuffer(
            np.hstack(byte_planes).T.tobytes(), _PASSAGE_HEADER_DTYPE
        )
        text = binary_array(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets(headers["size"] * headers["has_text"]),
        )
        return pa.table(
            {
                **{name: headers[name].copy() for name in _PASSAGE_HEADER_DTYPE.names},
                "text": text,
            }
        )
