"""Columnar compression of rows shuffled between tasks. See ``operators.short_keys``.

For a short key with a few labels, Spark's shuffle format takes about four times the bytes of a packed payload.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce the input into non-empty batches of about ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def partition_by_range(
    batch: pa.RecordBatch, sort_keys: np.ndarray, width: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Sort rows by their 31-bit ``sort_keys`` and yield ``(index, rows)`` for each key range of size ``width``."""
    order = np.sort(sort_keys << 32 | np.arange(len(sort_keys)))
    partition_ids = (order >> 32) // width
    for partition in np.split(order, np.flatnonzero(np.diff(partition_ids)) + 1):
        yield int(partition[0] >> 32) // width, batch.take(partition & 0xFFFFFFFF)


def pack(batch: pa.RecordBatch, key: str) -> bytes:
    """Serialize a batch to Parquet, dictionary-encoding all but the high-cardinality string column ``key``."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_batches([batch]),
        sink,
        compression="zstd",
        use_dictionary=[name for name in batch.schema.names if name != key],
        column_encoding={key: "DELTA_LENGTH_BYTE_ARRAY"},
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(payloads: Iterable[bytes]) -> pa.RecordBatch:
    """Deserialize one or more Parquet payloads into a single batch."""
    tables = (
        pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
        for payload in payloads
    )
    return pa.concat_batches(
        [batch for table in tables for batch in table.to_batches()]
    )
