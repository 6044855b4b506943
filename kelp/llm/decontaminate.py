"""Find documents that hold passages of a benchmark.

Windows of a document as long as a benchmark item are fingerprinted by SimHash
and looked up in an index of the items' fingerprints, which is cut into blocks
so that every fingerprint within the radius is found. What is found is verified
by the exact similarity of the word shingles. A window can only be that
similar if it shares shingles with the item, so windows are laid where a
shingle of the benchmark occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.words import SHINGLE_WORDS, bag_similarity, bags, shingles, simhash, slices, split_words

SIMILARITY = 0.8
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
ITEM_BYTES = 8 << 20


class _Items(NamedTuple):
    """A part of the benchmark, indexed."""

    ids: list
    size: np.ndarray  # words of each item
    bits: np.ndarray  # SimHash of each item
    bag: list  # (shingles, counts) of each item
    shingle: np.ndarray  # sorted shingles of all items, with their items and places
    item: np.ndarray
    place: np.ndarray
    key: np.ndarray  # sorted (size, block, value) of all fingerprints, with their items
    key_item: np.ndarray


def _block_keys(size: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """(n, blocks) integers that are equal if size, block and the block's value are."""
    block = np.arange(64 // BLOCK_BITS, dtype=np.uint64)
    value = (bits[:, None] >> (block * np.uint64(BLOCK_BITS))) & np.uint64((1 << BLOCK_BITS) - 1)
    return (size.astype(np.uint64)[:, None] << np.uint64(16)) | (block << np.uint64(8)) | value


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) for each position in first[row]:last[row]."""
    n = last - first
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]


def _index(ids: list, texts: pa.Array) -> _Items:
    words = split_words(texts, "plain")
    text, hashes = shingles(words)
    size = np.diff(words.first)
    bits = simhash(words.text, words.hash, len(ids))
    owner, shingle, count = bags(text, hashes)
    at = np.searchsorted(owner, np.arange(len(ids) + 1))
    order = np.argsort(hashes, kind="stable")
    place = np.arange(len(text)) - np.searchsorted(text, text)
    keys = _block_keys(size, bits)
    by_key = np.argsort(keys.ravel(), kind="stable")
    return _Items(ids, size, bits, [(shingle[i:j], count[i:j]) for i, j in zip(at[:-1], at[1:])], hashes[order],
                  text[order], place[order], keys.ravel()[by_key], by_key // keys.shape[1])


def find_items(items: _Items, texts: pa.Array) -> list[tuple[int, int, int, float]]:
    """(text, item, first word, similarity): the best window for each item found in a text."""
    words = split_words(texts, "plain")
    text, hashes = shingles(words)
    if not len(text) or not len(items.shingle):
        return []
    seen = np.zeros(1 << 20, bool)
    seen[items.shingle >> np.uint64(44)] = True
    at = np.flatnonzero(seen[hashes >> np.uint64(44)])
    low, high = np.searchsorted(items.shingle, hashes[at]), np.searchsorted(items.shingle, hashes[at], "right")
    hit, entry = _ranges(low, high)
    count = np.diff(words.first)
    n_shingles = np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
    before = np.cumsum(n_shingles) - n_shingles  # shingles of earlier texts
    owner, size = text[at[hit]], items.size[items.item[entry]]
    start = at[hit] - before[owner] - items.place[entry]
    start = np.maximum(np.minimum(start, count[owner] - size), 0)
    if not len(start):
        return []
    owner, start, size = np.unique(np.stack([owner, start, size]), axis=1)
    first = words.first[owner] + start
    last = np.minimum(first + size, words.first[owner + 1])
    window, word = _ranges(first, last)
    bits = simhash(window, words.hash[word], len(owner))
    key = _block_keys(size, bits)
    row, position = _ranges(np.searchsorted(items.key, key.ravel()), np.searchsorted(items.key, key.ravel(), "right"))
    pairs = np.unique(row // key.shape[1] * len(items.ids) + items.key_item[position])
    window, item = pairs // len(items.ids), pairs % len(items.ids)
    close = np.bitwise_count(bits[window] ^ items.bits[item]) <= RADIUS
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for w, k in zip(window[close].tolist(), item[close].tolist()):
        part = words._replace(hash=words.hash[first[w]: last[w]], first=np.array([0, last[w] - first[w]]))
        _, shingle, n = bags(*shingles(part))
        similarity = bag_similarity((shingle, n), items.bag[k])
        found = (int(owner[w]), k)
        if similarity >= SIMILARITY and similarity > best.get(found, (0.0, 0))[0]:
            best[found] = (similarity, int(start[w]))
    return [(i, k, at, similarity) for (i, k), (similarity, at) in sorted(best.items())]


def _parts(benchmark: DataFrame) -> Iterator[_Items]:
    """The benchmark in indexed parts of about ITEM_BYTES of text, read one at a time."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size > ITEM_BYTES:
            yield _index(ids, pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield _index(ids, pa.array(texts, pa.string()))


def _matcher(items: _Items, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if found := find_items(items, batch.column("text")):
                row, item, start, similarity = zip(*found)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row)), pa.array([items.ids[i] for i in item], kind),
                    pa.array(start, pa.int64()), pa.array(similarity, pa.float64())],
                    ["doc_id", "item_id", "first_word", "similarity"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, similarity for each item that a document holds.

    An item is held if a window of as many words has a weighted Jaccard
    similarity of 0.8 or more to it, over shingles of five words in lower case
    without punctuation. ``first_word`` counts the document's words from 0, for
    the best window; of equal ones, the first. A row of ``docs`` that repeats
    another gives its rows again.

    Null, empty and blank texts match nothing. An item of fewer than five words
    is only found in a document that has the same words and no others. Other
    columns are ignored. The benchmark is sent to the executors in parts of
    bounded size, with a pass over the documents for each.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id bigint, first_word bigint, similarity double"
    texts, out = docs.select("doc_id", "text"), None
    for items in _parts(benchmark):
        part = texts.mapInArrow(_matcher(items, pa.int64()), schema)
        out = part if out is None else out.union(part)
    return docs.sparkSession.createDataFrame([], schema) if out is None else out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold an item of ``benchmark``."""
    def clean(items: _Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[i for i, *_ in find_items(items, batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))
        return run

    for items in _parts(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
