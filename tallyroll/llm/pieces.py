"""Cached encoding of distinct text pieces, for tokenizers that split by ``SPLIT_PATTERN``.

Some positions always end a match of the pattern, regardless of context. Splitting there gives pieces,
mostly single words, that encode to the same token ids alone as in the full text. Nearly all pieces recur.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyroll.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten,
    prefix_mask,
    lengths_to_offsets,
    gather_padded_windows,
    mix64,
)

# Pre-tokenization pattern used by byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

# Each cache slot holds a piece shorter than _SLOT_BYTES with at most _SLOT_IDS token ids. The cache takes
# 100 MB for a vocabulary of 16-bit ids.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 2**21, 24, 12

# Number of slot collisions a frequently used piece survives before it can be evicted.
_MAX_CREDIT = 3

_LETTER, _PUNCTUATION, _MAYBE_SPACE = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
# Control characters, space, and the UTF-8 lead bytes of other whitespace characters.
_BYTE_CLASSES[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts with ``encode_pieces`` and stores the results in a fixed-size, direct-mapped cache.

    Each piece hashes to one slot, which stores the piece's bytes so that collisions never cause false hits.
    A hit increments the entry's credit and a collision decrements it. Entries with no credit can be evicted.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        max_token_id: int,
        num_slots: int = _SLOTS,
    ):
        self._encode_pieces = encode_pieces
        self._keys = np.zeros((num_slots, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros((num_slots, _SLOT_IDS), np.min_scalar_type(max_token_id))
        self._counts, self._credit = np.zeros((2, num_slots), np.int8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, plus the final end."""
        data, offsets = flatten(texts)
        split_points = _find_safe_split_points(data, offsets)
        pieces = binary_array(data, split_points).dictionary_encode()
        id_bytes, piece_offsets = flatten(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            piece_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``pieces`` as bytes, encoding any cache misses."""
        keys, slots = self._keys_and_slots(pieces)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hit_slots = slots[is_hit]
        counts = self._counts[slots[is_hit]]
        self._credit[hit_slots] = np.minimum(self._credit[hit_slots] + 1, _MAX_CREDIT)
        cached = _as_bytes(
            self._ids.take(hit_slots, axis=0)[prefix_mask(counts, _SLOT_IDS)],
            lengths_to_offsets(counts),
        )

        misses = [
            piece.decode(errors="replace")
            for piece in pieces.filter(~is_hit).to_numpy(False)
        ]
        encoded = self._encode_pieces(misses)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        self._remember(keys[~is_hit], slots[~is_hit], ids, offsets)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(hit_slots) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, _as_bytes(ids, offsets)]).take(indices)

    def _keys_and_slots(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache key and slot. A key is the zero-padded piece with its length in the last byte."""
        data, offsets = flatten(pieces)
        lengths = np.minimum(np.diff(offsets), _SLOT_BYTES)
        keys = gather_padded_windows(data, offsets[:-1], _SLOT_BYTES) * prefix_mask(
            lengths, _SLOT_BYTES
        )
        keys[:, -1] = lengths
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.view(np.uint64).T:
            hashes = mix64(hashes * GOLDEN_RATIO_64 + part)
        return keys.view(np.uint64), (hashes % len(self._keys)).view(np.int64)

    def _remember(
        self, keys: np.ndarray, slots: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        counts = np.diff(offsets)
        credit = self._credit[slots]
        self._credit[slots] = np.maximum(credit - 1, 0)
        eligible = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _SLOT_BYTES)
            & (counts <= _SLOT_IDS)
            & (credit == 0)
        )
        slots, first_indices = np.unique(slots[eligible], return_index=True)
        selected = eligible[first_indices]
        self._keys[slots], self._counts[slots] = keys[selected], counts[selected]
        self._ids[slots] = gather_padded_windows(ids, offsets[selected], _SLOT_IDS)


def _as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(
        ids.astype(ID_TYPE), offsets.astype(np.int64) * ID_TYPE.itemsize
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries, between a letter and punctuation, and, when a visible
    character follows, before a space and on both sides of a line feed."""
    byte_classes = _BYTE_CLASSES.take(data)
    is_visible = np.append(byte_classes != _MAYBE_SPACE, False)
    is_visible[offsets] = False
    is_last_line_feed = (data == 0x0A) & is_visible[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-1] = (data == 0x20) & is_visible[1:] | is_last_line_feed
    is_split[1:] |= is_last_line_feed
    is_split[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
