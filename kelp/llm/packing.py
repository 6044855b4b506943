"""Pack documents into training sequences of several permitted lengths.

Best fit seen from the bin: each bin starts with the longest piece left and
takes, again and again, the piece that leaves it the least room. All permitted
lengths are tried for each bin, and the one with the least cost per token
filled is opened. In the end a bin shrinks to the smallest length that holds
its contents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kelp.llm.words import slices, split_words

CAPACITIES = (512, 1024, 2048, 4096, 8192)
BLOCK_PIECES = 100_000  # packed together; bounds a task's memory

BIN = ("bin_id bigint, capacity int, used int, "
       "pieces array<struct<doc_id: bigint, start: bigint, length: int>>")


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
         cost: Callable[[int], float] = float) -> list[tuple[int, list[int]]]:
    """(capacity, pieces) of each bin; pieces are positions in ``lengths``.

    No length may exceed the largest capacity. ``cost`` is what a sequence of a
    given capacity costs; of equally good capacities the largest is opened.
    """
    capacities = sorted(capacities)
    waiting: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        waiting.setdefault(lengths[i], []).append(i)
    sizes = sorted(waiting)

    def fill(capacity: int) -> tuple[int, list[int]]:
        """Tokens and lengths that best fit puts into a bin."""
        room, chosen, at, taken = capacity - sizes[-1], [sizes[-1]], len(sizes) - 1, 1
        while room:
            place = bisect_right(sizes, room, 0, at + 1) - 1
            if place != at:
                at, taken = place, 0
            if at >= 0 and taken == len(waiting[sizes[at]]):
                at, taken = at - 1, 0
            if at < 0:
                break
            n = min(room // sizes[at], len(waiting[sizes[at]]) - taken)
            chosen += [sizes[at]] * n
            taken += n
            room -= n * sizes[at]
        return capacity - room, chosen

    bins = []
    while sizes:
        options = [(c, *fill(c)) for c in capacities if c >= sizes[-1]]
        _, used, chosen = min(options, key=lambda o: (cost(o[0]) / o[1], -o[0]))
        bins.append((next(c for c in capacities if c >= used), [waiting[size].pop() for size in chosen]))
        for size in set(chosen):
            if not waiting[size]:
                del waiting[size]
                del sizes[bisect_right(sizes, size) - 1]
    return bins


def word_lengths(texts: pa.Array) -> np.ndarray:
    """Words of each text and one end mark."""
    return np.diff(split_words(texts).first) + 1


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES,
                   cost: Callable[[int], float] = float,
                   measure: Callable[[pa.Array], np.ndarray] = word_lengths) -> DataFrame:
    """One row per bin: bin_id, capacity, used, and its pieces (doc_id, start, length).

    ``measure`` gives the length of each text, by default its words and one end
    mark; pass a tokenizer's counts to pack tokens. A text longer than the largest
    capacity is cut into pieces of that length and a rest; ``start`` says where a
    piece begins. Every row of ``docs`` is packed once, also repeated rows and
    those with a null doc_id; null and empty texts have length 1. Other columns
    are ignored.

    Each partition packs its own documents, so no row is shuffled.
    """
    largest = max(capacities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 33
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

        def bins() -> pa.RecordBatch:
            nonlocal made
            doc, known, start, length = (np.concatenate(part) for part in zip(*held))
            packed = pack(length.tolist(), capacities, cost)
            order = np.array([i for _, pieces in packed for i in pieces])
            at = np.cumsum([0, *(len(pieces) for _, pieces in packed)])
            pieces = pa.StructArray.from_arrays([pa.array(doc[order], mask=~known[order]), pa.array(start[order]), pa.array(
                length[order].astype(np.int32))], ["doc_id", "start", "length"])
            made += len(packed)
            return pa.RecordBatch.from_arrays([
                pa.array(np.arange(made - len(packed), made)), pa.array([c for c, _ in packed], pa.int32()),
                pa.array(np.add.reduceat(length[order], at[:-1]).astype(np.int32)),
                pa.ListArray.from_arrays(at.astype(np.int32), pieces)], ["bin_id", "capacity", "used", "pieces"])

        for batch in slices(batches):
            total = measure(batch.column("text"))
            n = -(-total // largest)
            row = np.repeat(np.arange(len(total)), n)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * largest
            ids = batch.column("doc_id")
            held.append((np.array(ids.fill_null(0))[row], np.array(ids.is_valid())[row], start,
                         np.minimum(total[row] - start, largest)))
            if sum(len(x[0]) for x in held) >= BLOCK_PIECES:
                yield bins()
                held = []
        if held:
            yield bins()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, BIN)
