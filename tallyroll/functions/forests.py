"""Task-local connected components over edges in columns ``a`` and ``b``. See ``operators.components``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_component_roots(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to its component root using union-find with path compression."""
    table = pa.Table.from_batches(list(batches))
    endpoints = pa.concat_arrays(
        table["a"].chunks + table["b"].chunks
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    root = np.arange(len(endpoints.dictionary))
    while (root[src] != root[dst]).any():
        low, high = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch(
        [endpoints.dictionary, endpoints.dictionary.take(root)], ["a", "b"]
    )


def thinned(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Reduce the input to node-to-root edges with the same connectivity, buffering about ``size`` bytes.

    A spanning forest larger than half of ``size`` is flushed, so its nodes may reappear in later batches.
    """
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            forest = _build_spanning_forest(buffer)
            buffer, buffered_bytes = [forest], forest.nbytes
            if 2 * buffered_bytes > size:
                yield forest
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_spanning_forest(buffer)


def _build_spanning_forest(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    nodes = find_component_roots(batches)
    return nodes.filter(pc.not_equal(nodes["a"], nodes["b"]))
