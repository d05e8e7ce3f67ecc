"""Build the partial prefix trie for one shard. Runs on executors; see ``prefix_trie`` for strands and shards.

Each node is *owned* by the last strand, in sort order, that passes through it. Every count is then a sum over
strands: the owner increments the parent's child count and counts the node as a leaf if it ends there, while
every other strand counts the node's tokens as saved. Each shard is followed by a *fence* (a boundary row): the
first strand of the next shard. The fence owns the nodes that extend past this shard and contributes nothing to
its counts, so the per-shard counts sum to the exact totals.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyroll.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
)
from tallyroll.llm.double_array import DoubleArray

KEY_BYTES = 16

# Each row holds either a node, or the counts for one ``strand`` of a long conversation with its nodes in ``along``.
PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "parent", "turn_key"], pa.binary()),
        **dict.fromkeys(["depth", "size", "conv_id", "parent_conv_id"], pa.int64()),
        **dict.fromkeys(
            ["n_convs", "n_children", "n_leaves", "saved_tokens"], pa.int64()
        ),
        **dict.fromkeys(["is_shared", "has_shared_parent"], pa.bool_()),
        "ends": pa.list_(pa.int64()),
        "strand": pa.int64(),
        "along": pa.list_(pa.binary()),
    }
)


def describe(
    batches: Iterable[pa.RecordBatch], strand_turns: int, shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Convert sorted strands to ``PARTIAL_NODE_SCHEMA`` batches, in shards of up to roughly ``shard_turns`` turns."""
    for strands, has_fence in _split_into_shards(batches, shard_turns):
        shard = _Shard(strands, has_fence, strand_turns)
        for columns in (shard.nodes(), shard.long_strands()):
            num_rows = len(columns["conv_id"])
            yield pa.record_batch(
                [
                    columns.get(name, pa.nulls(num_rows))
                    for name in PARTIAL_NODE_SCHEMA.names
                ],
                PARTIAL_NODE_SCHEMA.names,
            ).cast(PARTIAL_NODE_SCHEMA)


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_turns: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Split at each fence row from another task, or when a shard is full, using the next strand as its fence."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        while True:
            is_fence = buffered["is_fence"].to_numpy(False)
            is_boundary = is_fence | (
                lengths_to_offsets(buffered["path"].value_lengths().to_numpy())[:-1]
                >= shard_turns
            )
            if not is_boundary.any():
                break
            boundary_idx = int(is_boundary.argmax())
            yield buffered[: boundary_idx + 1], True
            buffered = buffered[boundary_idx + int(is_fence[boundary_idx]) :]
    if buffered:
        yield buffered, False


class _Shard:
    """A trie over one shard's strands. A *step* is one symbol of a strand: its stem (first symbol) or a turn."""

    def __init__(self, strands: pa.RecordBatch, has_fence: bool, strand_turns: int):
        self._strands = strands
        self._strand_turns = strand_turns
        self._symbols = strands["path"].flatten()
        self._sizes = strands["sizes"].flatten().to_numpy()
        self._numbers = strands["strand"].to_numpy()
        self._continues = strands["continues"].to_numpy(False)
        self._counts = np.arange(len(strands)) < len(strands) - has_fence
        lengths = strands["path"].value_lengths().to_numpy()
        self._offsets = lengths_to_offsets(lengths)
        self._rows = np.repeat(np.arange(len(strands)), lengths)
        self._levels = positions_within_runs(lengths)

        codes = self._dense_ids()
        self._trie = DoubleArray(codes, self._offsets)
        self._cells = self._trie.walk(codes, self._offsets)
        self._last_step = np.full(len(self._trie.check), -1)
        np.maximum.at(self._last_step, self._cells, np.arange(len(codes)))
        self._owns = self._last_step[self._cells] == np.arange(len(codes))

        # A continuation strand's stem is the previous strand's last node, where the conversation is already counted.
        self._is_member = self._counts[self._rows] & (
            (self._levels > 0) | (self._numbers[self._rows] == 0)
        )
        self._makes_leaf = self._owns[self._offsets[1:] - 1] & ~self._continues
        cumulative_saved = lengths_to_offsets(self._sizes * ~self._owns)
        self._saved_from = (
            cumulative_saved[self._offsets[1:]][self._rows] - cumulative_saved[:-1]
        )
        self._keys = self._prefix_keys()

    def nodes(self) -> dict[str, pa.Array | np.ndarray]:
        """Return the nodes visited by this shard's strands (excluding the fence), with their partial counts."""
        rows = self._rows
        is_counted = self._counts[self._rows]
        nodes = np.flatnonzero(self._per_cell(is_counted))
        steps = self._last_step[nodes]
        parents = self._trie.check[nodes]
        turn_indices = pa.array(steps, mask=self._levels[steps] == 0)

        conv_ids = self._strands["conv_id"]
        min_conv_ids = np.full(len(self._trie.check), np.iinfo(np.int64).max)
        np.minimum.at(
            min_conv_ids,
            self._cells,
            conv_ids.fill_null(min_conv_ids[0]).to_numpy()[rows],
        )
        has_no_id = self._per_cell(conv_ids.is_valid().to_numpy(False)[rows]) == 0
        is_shared = (
            self._per_cell((rows == 0) | ~self._is_member | self._continues[rows]) > 0
        )
        child_counts = np.bincount(
            self._trie.check[self._cells[self._owns & is_counted]],
            minlength=len(min_conv_ids),
        )

        terminal_rows = np.flatnonzero(self._counts & ~self._continues)
        end_cells = self._cells[self._offsets[1:][terminal_rows] - 1]
        end_offsets = lengths_to_offsets(
            np.bincount(end_cells, minlength=len(min_conv_ids))[nodes]
        )
        return {
            "node": self._keys.take(steps),
            "parent": self._keys.take(
                pa.array(steps - 1, mask=self._levels[steps] == 0)
            ),
            "turn_key": self._symbols.take(turn_indices),
            "depth": self._numbers[rows[steps]] * self._strand_turns
            + self._levels[steps],
            "size": self._sizes[steps],
            "conv_id": pa.array(min_conv_ids[nodes], mask=has_no_id[nodes]),
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=has_no_id[parents]),
            "n_convs": self._per_cell(self._is_member)[nodes],
            "n_children": child_counts[nodes],
            "n_leaves": self._per_cell(self._is_member & self._makes_leaf[rows])[nodes],
            "saved_tokens": self._per_cell(self._is_member * self._saved_from)[nodes],
            "is_shared": is_shared[nodes],
            "has_shared_parent": is_shared[parents],
            "ends": pa.LargeListArray.from_arrays(
                end_offsets,
                conv_ids.take(terminal_rows[np.argsort(end_cells, kind="stable")]),
            ),
        }

    def long_strands(self) -> dict[str, pa.Array | np.ndarray]:
        """Return per-strand counts for multi-strand conversations. Later strands must still be added to earlier ones."""
        rows = np.flatnonzero(self._counts & (self._continues | (self._numbers > 0)))
        pending_steps = np.flatnonzero(self._is_member & self._continues[self._rows])
        pending_offsets = lengths_to_offsets(
            np.bincount(self._rows[pending_steps], minlength=len(self._strands))[rows]
        )
        return {
            "conv_id": self._strands["conv_id"].take(rows),
            "strand": self._numbers[rows],
            "n_leaves": self._makes_leaf[rows],
            "saved_tokens": self._saved_from[self._offsets[rows]],
            "along": pa.LargeListArray.from_arrays(
                pending_offsets, self._keys.take(pending_steps)
            ),
        }

    def _per_cell(self, step_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self._trie.check), np.int64)
        np.add.at(sums, self._cells, step_values.astype(np.int64))
        return sums

    def _dense_ids(self) -> np.ndarray:
        """Dictionary-encode the symbols in level order, so that new siblings get consecutive IDs."""
        level_order = np.argsort(self._levels, kind="stable")
        codes = np.empty(len(self._levels), np.int64)
        codes[level_order] = (
            self._symbols.take(level_order).dictionary_encode().indices.to_numpy()
        )
        return codes

    def _prefix_keys(self) -> pa.Array:
        """Hash the strand prefix ending at each step. The hashes are consistent across shards."""

        def to_uint64_pairs(keys: pa.Array) -> np.ndarray:
            return np.frombuffer(flatten(keys)[0].tobytes(), np.uint64).reshape(
                -1, KEY_BYTES // 8
            )

        symbols = to_uint64_pairs(self._symbols)
        stem_steps = self._offsets[:-1]
        step_hashes = mix64(
            symbols + self._levels.astype(np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        keys = np.cumsum(step_hashes, axis=0)
        keys -= (keys - step_hashes)[stem_steps][self._rows]
        tip_steps = np.flatnonzero(self._levels == self._strand_turns)
        keys[stem_steps], keys[tip_steps] = symbols[stem_steps], to_uint64_pairs(
            self._strands["tip"].take(self._rows[tip_steps])
        )
        return binary_array(
            keys.view(np.uint8).ravel(), np.arange(len(keys) + 1) * KEY_BYTES
        )
