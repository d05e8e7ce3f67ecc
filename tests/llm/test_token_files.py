import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroll.llm import simple8b
from tallyroll.llm.token_files import TokenFile

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 400)), max_size=12)


def assert_valid_token_stream(rows: list) -> None:
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id))


@settings(deadline=None)
@given(RUNS, st.sampled_from([1, 8, 15, 32]), st.data())
def test_pack_unpack_round_trips_any_slice(runs, escape_bits, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[0, 2**32 - 1], *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    )
    packed = simple8b.pack(ids, escape_bits)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, end).tolist() == ids[start:end].tolist()


def test_large_id_is_escaped_without_increasing_bit_width():
    packed = simple8b.pack(np.array([2] * 14 + [50_000] + [2] * 15))
    assert packed.words.tolist() == [3 << 60 | (2**60 - 1) & ~(3 << 28)]
    assert packed.escapes.tolist() == [50_000]


def test_frequent_ids_compress_well_regardless_of_magnitude():
    ids = np.concatenate(
        [np.tile([70_000, 80_000, 90_000], 300_000), np.arange(40_000)]
    )
    serialized = TokenFile.from_ids(
        pa.array([1, None]), np.array([0, 5, len(ids)]), ids
    ).to_bytes()
    token_file = TokenFile.from_bytes(serialized)
    assert len(serialized) < len(ids) and len(token_file.packed.escapes) > 0
    assert (
        token_file.ids(0, 2).tolist() == ids.tolist()
        and token_file.ids(1, 2).tolist() == ids[5:].tolist()
    )
