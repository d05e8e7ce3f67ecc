"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that are already in the vocabulary. Other pre-tokens are
merged from their bytes, using a linked list and a min-heap of adjacent pairs ordered by rank. Token IDs
match those produced by tiktoken for the same ranks and ``SPLIT_PATTERN``.

Rows are encoded independently, regardless of ``doc_id``, and without a shuffle. There are no special
tokens. The rank file is read on the driver and shipped to the executors in the UDF closure.
"""

import base64
import hashlib
import heapq
from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tallyroll.llm.batches import binary_array, flatten, map_texts, lengths_to_offsets
from tallyroll.llm.corpus import text_or_empty
from tallyroll.llm.perfect_hash import PerfectHash
from tallyroll.llm.pieces import SPLIT_PATTERN, PieceEncoder

_PIECE_CACHE_SIZE = 2**20
_NO_TOKEN = -1
_ENCODED_FIELDS = {
    "ids": "array<int>",
    "n_tokens": "long",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add the text's token IDs as ``ids``. Null or empty text produces an empty array."""
    rank_file = Path(ranks_path).read_bytes()
    ids = map_texts(
        lambda texts: _load(rank_file).encode(texts), "array<int>", text_or_empty()
    )
    return documents.withColumn("ids", ids)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null produces empty bytes; an unknown ID raises an error.

    The column is binary rather than string because a truncated sequence may end mid-character.
    """
    rank_file = Path(ranks_path).read_bytes()

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _load(rank_file).decode(ids).cast(pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("ids"))


def encode_with_checksums(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and round-trip checksums, encoding and decoding in a single pass.

    ``ids_sha256`` hashes the IDs as little-endian 32-bit integers. ``decoded_sha256`` hashes the decoded
    bytes, so it matches the SHA-256 of the text if the round trip is lossless.
    """
    rank_file = Path(ranks_path).read_bytes()

    def round_trip(texts: pa.Array) -> pa.Array:
        vocabulary = _load(rank_file)
        ids = vocabulary.encode(texts)
        fields = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            _sha256(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()),
            _sha256(*flatten(vocabulary.decode(ids))),
        ]
        return pa.StructArray.from_arrays(fields, list(_ENCODED_FIELDS))

    encoded = map_texts(
        round_trip, ", ".join(map(" ".join, _ENCODED_FIELDS.items())), text_or_empty()
    )
    return documents.withColumns({name: encoded[name] for name in _ENCODED_FIELDS})


class Vocabulary:
    """Batch BPE encoder and decoder. ``ranks`` must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._ids = np.array(list(ranks.values()))
        self._token_of_id = np.full(self._ids.max() + 1, -1)
        self._token_of_id[self._ids] = np.arange(len(ranks))
        self._whole_tokens = PerfectHash(self._tokens)
        # tokenizers is used only for its regex engine, whose letter and number classes match tiktoken's.
        self._split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        self._pieces = PieceEncoder(
            self._encode_pieces, self._ids.max(), _PIECE_CACHE_SIZE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._pieces.encode(texts)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_indices = pa.array(self._token_of_id).take(ids.flatten())
        data, token_offsets = flatten(self._tokens.take(token_indices))
        return binary_array(
            data,
            token_offsets[
                lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
            ],
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        matches = [self._split(piece) for piece in pieces]
        pre_tokens = [match.encode() for match, _ in chain.from_iterable(matches)]
        token_indices = self._whole_tokens.find(pa.array(pre_tokens, pa.large_binary()))
        pre_token_ranks = np.where(
            token_indices >= 0, self._ids[token_indices], -1
        ).tolist()
        encoded = (
            [rank] if rank >= 0 else merge_bytes(pre_token, self._ranks)
            for pre_token, rank in zip(pre_tokens, pre_token_ranks, strict=True)
        )
        ids_per_piece = [
            list(chain.from_iterable(islice(encoded, len(piece_matches))))
            for piece_matches in matches
        ]
        return pa.array(ids_per_piece, pa.list_(pa.uint32()))


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair is in the vocabulary.

    Parts are identified by start offset. Each heap entry packs a pair into one integer, ``rank * size + offset``.
    Entries invalidated by a merge are skipped when popped, so a word of n bytes takes O(n log n) steps.
    """
    size = len(word)
    next_start = array("i", range(1, size + 1))
    prev_start = array("i", range(-1, size))
    pair_ranks = array(
        "i",
        (ranks.get(word[start : start + 2], _NO_TOKEN) for start in range(size - 1)),
    )
    heap = [
        rank * size + start
        for start, rank in enumerate(pair_ranks)
        if rank != _NO_TOKEN
    ]
    heapq.heapify(heap)
    pair_ranks.append(_NO_TOKEN)

    def update_pair(left: int, right: int) -> None:
        pair_ranks[left] = rank = (
            ranks.get(word[left : next_start[right]], _NO_TOKEN)
            if right < size
            else _NO_TOKEN
        )
        if rank != _NO_TOKEN:
            heapq.heappush(heap, rank * size + left)

    while heap:
        rank, left = divmod(heapq.heappop(heap), size)
        if pair_ranks[left] == rank:
            right = next_start[left]
            end = next_start[right]
            next_start[left], next_start[right], pair_ranks[right], prev_start[end] = (
                end,
                -1,
                _NO_TOKEN,
                left,
            )
            update_pair(left, end)
            if left:
                update_pair(prev_start[left], left)
    return [ranks[word[start:end]] for start, end in enumerate(next_start) if end >= 0]


@lru_cache(maxsize=1)
def _load(rank_file: bytes) -> Vocabulary:
    """Parse the vocabulary, once per worker. Each line holds a Base64-encoded token and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.string())
