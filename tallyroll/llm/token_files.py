"""Read and write a tokenized corpus as Simple-8b encoded binary files, in ascending ``doc_id`` order.

A dataset directory contains ``.s8b`` files and a Parquet ``manifest`` that maps each ``file`` to its ``start``
offset in the global token stream. Each task attempt uses unique file names, and only successful attempts are
recorded in the manifest. A lost executor may therefore leave orphan files, but cannot corrupt the dataset.

Ids are packed as their frequency rank within the file, so frequent ids take few bits regardless of how the
tokenizer numbers them. The file layout is little-endian throughout:

    header           8-byte ``MAGIC``; then, as uint64, the counts of documents, blocks, words,
                     distinct ids and escapes, and the escape width in bytes
    doc_ids          int64 per document
    id offsets       int64 per document, plus a final end offset
    word offsets     int64 per block, plus a final end offset
    escape offsets   int64 per block, plus a final end offset
    words            uint64 each
    vocabulary       uint32 per distinct id, in descending order of frequency
    escapes          unsigned integers of the width given in the header
    null mask        one byte per document: 1 if its doc_id is null

Tasks access the directory through ``pyarrow.fs``, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyroll.llm import simple8b
from tallyroll.llm.batches import (
    slice_by_offsets,
    flatten,
    lengths_to_offsets,
    slice_by_bytes,
)
from tallyroll.llm.corpus import eager_shuffle_cleanup, text_or_empty
from tallyroll.llm.ordered import with_exclusive_prefix_sum
from tallyroll.llm.pieces import ID_TYPE, PieceEncoder
from tallyroll.operators.sizing import get_shuffle_partitions
from tallyroll.storage import filesystem
from tallyroll.storage.scratch import materialize, scratch_scope

MAGIC = b"S8BTOK02"
IDS_PER_FILE = 4_000_000

_HEADER = struct.Struct("<8s6Q")
_IDS_PER_BATCH = 500_000
_PIECES_PER_CALL = 256
_READ_FIELDS = {
    "doc_id": "long",
    "start": "long",
    "n_tokens": "long",
    "ids_crc32": "long",
    "ids": "array<int>",
}


class TokenFile(NamedTuple):
    doc_ids: pa.Array
    id_offsets: np.ndarray
    vocabulary: np.ndarray
    packed: simple8b.PackedBlocks

    @classmethod
    def from_ids(
        cls, doc_ids: pa.Array, id_offsets: np.ndarray, ids: np.ndarray
    ) -> "TokenFile":
        counts = np.bincount(ids)
        vocabulary = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.uint32)
        ranks = np.zeros(len(counts), np.uint32)
        ranks[vocabulary] = np.arange(len(vocabulary))
        return cls(doc_ids, id_offsets, vocabulary, simple8b.pack(ranks[ids]))

    def to_bytes(self) -> bytes:
        *block_offsets, words, escapes = self.packed
        n_blocks = len(self.packed.word_offsets) - 1
        counts = (
            len(self.doc_ids),
            n_blocks,
            len(words),
            len(self.vocabulary),
            len(escapes),
            escapes.itemsize,
        )
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        null_mask = self.doc_ids.is_null().to_numpy(False)
        sections = (
            doc_ids,
            self.id_offsets,
            *block_offsets,
            words,
            self.vocabulary,
            escapes,
            null_mask,
        )
        little_endian_sections = (
            section.astype(section.dtype.newbyteorder("<"), copy=False)
            for section in sections
        )
        return b"".join([_HEADER.pack(MAGIC, *counts), *little_endian_sections])

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        """Deserialize a token file as views into ``content``, which may be memory-mapped."""
        magic, n_documents, n_blocks, n_words, vocab_size, n_escapes, escape_bytes = (
            _HEADER.unpack_from(content)
        )
        if magic != MAGIC:
            raise ValueError(f"not a token file of the format {MAGIC.decode()}")
        counts = (
            n_documents,
            n_documents + 1,
            n_blocks + 1,
            n_blocks + 1,
            n_words,
            vocab_size,
            n_escapes,
            n_documents,
        )
        dtypes = "<i8", "<i8", "<i8", "<i8", "<u8", "<u4", f"<u{escape_bytes}", "?"
        sections, offset = [], _HEADER.size
        for count, dtype in zip(counts, dtypes, strict=True):
            sections.append(np.frombuffer(content, dtype, count, offset))
            offset += sections[-1].nbytes
        doc_ids, id_offsets, *block_sections, vocabulary, escapes, null_mask = sections
        return cls(
            pa.array(doc_ids, mask=null_mask),
            id_offsets,
            vocabulary,
            simple8b.PackedBlocks(*block_sections, escapes),
        )

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of documents ``[start_doc, end_doc)`` without decoding the whole file."""
        return self.vocabulary[
            simple8b.unpack(
                self.packed,
                int(self.id_offsets[start_doc]),
                int(self.id_offsets[end_doc]),
            )
        ]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize each text with a byte-level BPE from ``tokenizers``, append ``eos_id``, and write to ``path``.

    Special-token strings are encoded as ordinary text. A null or empty text yields only ``eos_id``. All
    rows are written: null ``doc_id`` values sort last, and ties are broken by text hash. Files roll over
    after about ``ids_per_file`` ids, always at a document boundary. A completed dataset is never overwritten.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    uri = filesystem.resolve_arrow_uri(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        fs.create_dir(base_path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex
        for file_index, token_file in enumerate(
            _build_token_files(batches, _load(definition), eos_id, ids_per_file)
        ):
            name = f"tokens-{partition_id:06d}-{file_index:05d}-{attempt_id}.s8b"
            with fs.open_output_stream(f"{base_path}/{name}") as stream:
                stream.write(token_file.to_bytes())
            counts = {
                "n_documents": len(token_file.doc_ids),
                "n_tokens": int(token_file.id_offsets[-1]),
            }
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "number": file_index, "file": name, **counts}]
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    # The partition id sort key lets duplicate rows be split across tasks, and is stable across retries.
    written_files = texts.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.spark_partition_id()
    ).mapInArrow(
        write_partition,
        "part long, number long, file string, n_documents long, n_tokens long",
    )
    with scratch_scope(), eager_shuffle_cleanup(spark):
        sort_keys = [F.col("part"), F.col("number")]
        manifest = with_exclusive_prefix_sum(
            materialize(written_files), "start", F.col("n_tokens"), sort_keys
        )
        manifest.drop("part", "number").write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's offset in the global token stream. The checksum covers the decoded ids as
    little-endian 32-bit integers. If ``with_ids`` is false, the ids are still decoded but not returned.
    """
    column_names = [name for name in _READ_FIELDS if with_ids or name != "ids"]
    uri = filesystem.resolve_arrow_uri(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_stream(f"{base_path}/{entry['file']}") as stream:
                    token_file = TokenFile.from_bytes(stream.read())
                yield from (
                    doc_batch.select(column_names)
                    for doc_batch in _iter_document_batches(token_file, entry["start"])
                )

    manifest = spark.read.parquet(f"{path}/manifest").select("file", "start")
    return manifest.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).mapInArrow(
        read_partition,
        ", ".join(f"{name} {_READ_FIELDS[name]}" for name in column_names),
    )


def _build_token_files(
    batches: Iterable[pa.RecordBatch],
    encoder: PieceEncoder,
    eos_id: int,
    ids_per_file: int,
) -> Iterator[TokenFile]:
    def build_file(chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> TokenFile:
        doc_ids, lengths, ids = zip(*chunks, strict=True)
        return TokenFile.from_ids(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            np.concatenate(ids),
        )

    chunks = []
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][rows])
            chunks.append(
                (
                    batch["doc_id"][rows],
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], eos_id),
                )
            )
            if sum(len(ids) for *_, ids in chunks) >= ids_per_file:
                yield build_file(chunks)
                chunks = []
    if chunks:
        yield build_file(chunks)


def _iter_document_batches(
    token_file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for rows in slice_by_offsets(token_file.id_offsets[:-1], _IDS_PER_BATCH):
        ids = token_file.ids(rows.start, rows.stop).astype(ID_TYPE, copy=False)
        file_offsets = token_file.id_offsets[rows.start : rows.stop + 1]
        offsets = file_offsets - file_offsets[0]
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view("<i4")
        )
        columns = [
            token_file.doc_ids[rows],
            file_start + file_offsets[:-1],
            np.diff(offsets),
            checksums,
            id_lists,
        ]
        yield pa.record_batch(columns, list(_READ_FIELDS))


@lru_cache(maxsize=1)
def _load(definition: str) -> PieceEncoder:
    """Build the encoder once per worker. Tokenizer parallelism defaults to off, as Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not getattr(pre_tokenizer, "use_regex", False)
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "the tokenizer must be byte-level, with neither normalizer nor prefix space"
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        """Encode pieces in batches. Tokens have one character per byte, so their lengths give piece boundaries."""
        piece_batches = list(batched(pieces, _PIECES_PER_CALL))
        encodings = tokenizer.encode_batch_fast(
            piece_batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            flatten(pa.array(pieces, pa.string()))[1],
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    return PieceEncoder(encode_pieces, len(token_lengths) - 1)
