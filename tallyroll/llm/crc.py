"""Vectorized CRC-32 over many overlapping spans of one buffer, using a positional lookup table.

A CRC is linear: it is the XOR of a length-dependent constant and each byte's contribution, which depends
only on its value and distance from the end. The table holds the contributions within one ``BLOCK``.
Longer spans combine per-block results, each advanced by the number of blocks that follow it.
"""

import numpy as np

from tallyroll.llm.batches import (
    slice_by_offsets,
    lengths_to_offsets,
    positions_within_runs,
)

BLOCK = 64

# The CRC-32 polynomial in reflected (bit-reversed) form.
_POLYNOMIAL = np.uint32(0xEDB88320)

# Number of byte contributions gathered per chunk, sized to fit in the CPU cache.
_BYTES_AT_ONCE = 2**16


def _build_zero_shift_table(registers: np.ndarray) -> np.ndarray:
    """Build a table whose row n holds ``registers`` after n zero bytes, for n from 0 to ``BLOCK``."""
    rows = [registers]
    for _ in range(8 * BLOCK):
        rows.append(rows[-1] >> 1 ^ (rows[-1] & 1) * _POLYNOMIAL)
    return np.stack(rows[::8])


_BY_DISTANCE_AND_BYTE = _build_zero_shift_table(np.arange(256, dtype=np.uint32))[1:]
_BY_LENGTH = _build_zero_shift_table(~np.zeros(1, np.uint32)).ravel()


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the unsigned CRC-32 of each ``data[start:end]``."""
    num_blocks, head_lengths = np.divmod(ends - starts, BLOCK)
    registers = (
        _xor_contributions(data, starts + head_lengths, head_lengths)
        ^ _BY_LENGTH[head_lengths]
    )
    if len(long_spans := np.flatnonzero(num_blocks)):
        num_blocks = num_blocks[long_spans]
        shifts = positions_within_runs(num_blocks)
        block_crcs = _xor_contributions(
            data,
            np.repeat(ends[long_spans], num_blocks) - shifts * BLOCK,
            np.full(len(shifts), BLOCK),
        )
        combined = np.bitwise_xor.reduceat(
            _advance_registers(block_crcs, shifts), lengths_to_offsets(num_blocks)[:-1]
        )
        registers[long_spans] = (
            _advance_registers(registers[long_spans], num_blocks) ^ combined
        )
    return ~registers


def _xor_contributions(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """XOR the byte contributions of each span of at most ``BLOCK`` bytes, reading backwards from its end."""
    xor_sums = np.zeros(len(ends), np.uint32)
    non_empty = np.flatnonzero(lengths)
    for chunk in slice_by_offsets(
        lengths_to_offsets(lengths[non_empty])[:-1], _BYTES_AT_ONCE
    ):
        spans = non_empty[chunk]
        sizes = lengths[spans]
        distances = positions_within_runs(sizes)
        indices = distances << 8 | data.take(
            np.repeat(ends[spans] - 1, sizes) - distances
        )
        xor_sums[spans] = np.bitwise_xor.reduceat(
            _BY_DISTANCE_AND_BYTE.take(indices), lengths_to_offsets(sizes)[:-1]
        )
    return xor_sums


def _advance_registers(registers: np.ndarray, num_blocks: np.ndarray) -> np.ndarray:
    """Advance each register by its ``num_blocks`` blocks of zeros, using exponentiation by squaring."""

    def apply_shift(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [row[values >> 8 * byte & 0xFF] for byte, row in enumerate(table)]
        )

    # A register is equivalent to four bytes at the start of the next block.
    shift_table = _BY_DISTANCE_AND_BYTE[:-5:-1]
    for bit in range(int(num_blocks.max()).bit_length()):
        registers = np.where(
            num_blocks >> bit & 1, apply_shift(shift_table, registers), registers
        )
        shift_table = apply_shift(shift_table, shift_table)
    return registers
