"""A double-array trie of integer sequences (Aoe, "An Efficient Digital Search Algorithm by Using a
Double-Array Structure", 1989).

Each state is an array index. Its transition on ``code`` leads to index ``base[state] + code``, provided that
``check`` at that index equals the state. Sequences are passed as a flat ``codes`` array plus ``offsets``, the
start of each sequence and the end of the last. Insertion and traversal are vectorized, one level at a time.
"""

from collections.abc import Iterator

import numpy as np

from tallyroll.llm.batches import changes

ROOT_STATE = 0
ABSENT = -1

# Sentinel ``check`` values for an unused slot and for the root, which has no parent.
_FREE, _NO_PARENT = -2, -3


class DoubleArray:
    """A trie of the given sequences. It is most compact when codes are dense and sibling codes are close."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        self.base = np.zeros(len(codes) + 1, np.int64)
        self.check = np.full(len(codes) + 1, _FREE)
        self.check[ROOT_STATE] = _NO_PARENT
        self._cursor = 0
        states = np.full(len(offsets) - 1, ROOT_STATE)
        alphabet_size = int(codes.max(initial=0)) + 1
        for seq_ids, positions in _levels(offsets):
            self._add_children(
                *np.divmod(
                    np.unique(states[seq_ids] * alphabet_size + codes[positions]),
                    alphabet_size,
                )
            )
            states[seq_ids] = self.step(states[seq_ids], codes[positions])

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the next state for each state and code, or ``ABSENT`` if there is no such transition."""
        slots = self.base[states] + codes
        exists = (
            (slots >= 0)
            & (slots < len(self.check))
            & (self.check.take(slots, mode="clip") == states)
        )
        return np.where(exists, slots, ABSENT)

    def walk(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state reached after each code, or ``ABSENT`` from a sequence's first mismatch onwards."""
        states = np.full(len(offsets) - 1, ROOT_STATE)
        visited = np.empty(len(codes), np.int64)
        for seq_ids, positions in _levels(offsets):
            visited[positions] = states[seq_ids] = self.step(
                states[seq_ids], codes[positions]
            )
        return visited

    def _add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Insert sorted edges. Siblings go first, as they need a pattern of free slots; single children fill gaps."""
        group_starts = np.flatnonzero(changes(parents))
        sizes = np.diff(group_starts, append=len(parents))
        for start, size in zip(
            group_starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True
        ):
            deltas = codes[start : start + size] - codes[start]
            self._advance_to_room(deltas.tolist())
            self.base[parents[start]] = self._cursor - codes[start]
            self.check[self._cursor + deltas] = parents[start]
        singletons = group_starts[sizes == 1]
        free_slots = np.flatnonzero(self.check == _FREE)[: len(singletons)]
        self.base[parents[singletons]], self.check[free_slots] = (
            free_slots - codes[singletons],
            parents[singletons],
        )

    def _advance_to_room(self, deltas: list[int]) -> None:
        """Advance the cursor until the slot at ``cursor + delta`` is free for every delta."""
        window_size = 16
        while True:
            self._reserve(self._cursor + window_size + deltas[-1])
            slots = np.arange(self._cursor, self._cursor + window_size)
            for delta in deltas:
                if not len(slots := slots[self.check[slots + delta] == _FREE]):
                    break
            else:
                self._cursor = int(slots[0])
                return
            self._cursor, window_size = self._cursor + window_size, 2 * window_size

    def _reserve(self, capacity: int) -> None:
        if capacity > len(self.check):
            padding = (0, capacity * 5 // 4 - len(self.check))
            self.base, self.check = np.pad(self.base, padding), np.pad(
                self.check, padding, constant_values=_FREE
            )


def _levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each trie level, the indices of the sequences that reach it and the positions of their codes."""
    lengths = np.diff(offsets)
    seq_ids = np.arange(len(lengths))
    for level in range(lengths.max(initial=0)):
        seq_ids = seq_ids[lengths[seq_ids] > level]
        yield seq_ids, offsets[seq_ids] + level
