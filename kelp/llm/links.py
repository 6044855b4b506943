"""Group similar texts: from shared keys to verified, connected groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kelp.llm.components import connected_components, tiled

TILE_ROWS = 256


def blocks(batches: Iterator[pa.RecordBatch], column: str = "block") -> Iterator[pa.Table]:
    """The rows of each block, from batches sorted by ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
        if held and held[-1].column(column)[-1].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        for i, j in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(i, j - i)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def whole_keys(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``column`` so that no key is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(column).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(key, key[-1]))
        if cut or held and held[-1].column(column)[-1].as_py() != key[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def spanning_links(priority: np.ndarray, side: np.ndarray | None, similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Verified links that connect all that similar pairs connect.

    Rows i and j are candidates if ``priority[i, j]`` is above 0. The highest
    come first, and a pair is left out only if verified links connect it already.
    """
    n = len(priority)
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    if side is not None:
        priority = priority * (side[:, None] != side[None, :])
    i, j = np.nonzero(np.triu(priority, 1))
    order = np.argsort(-priority[i, j].astype(np.int16), kind="stable")
    found, groups = [], n
    for a, b in zip(i[order].tolist(), j[order].tolist()):
        p, q = find(a), find(b)
        if p != q and similar(a, b):
            root[max(p, q)] = min(p, q)
            found.append((a, b))
            groups -= 1
            if groups == 1:
                break
    return found


def verified_groups(rows: DataFrame, verify: Callable[[pa.Table], tuple[np.ndarray, Callable[[int, int], bool]]],
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """(node, component) of the nodes that are similar to another one.

    ``rows`` has node (bigint, unique), component (what candidate links
    connect) and what ``verify`` needs. ``verify`` takes the rows of a block
    and returns the priority of each two of them, 0 if they aren't candidates,
    and their exact test. Large components are compared in tiles.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            block = block.combine_chunks()
            side = None if block.column("side").null_count else np.array(block.column("side"))
            node = np.array(block.column("node"))
            priority, similar = verify(block)
            if found := spanning_links(priority, side, similar):
                i, j = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[j])], ["a", "b"])

    return connected_components(tiled(rows, "component", "node", tile_rows).repartition("block")
                                .sortWithinPartitions("block").mapInArrow(link, "a bigint, b bigint"))
