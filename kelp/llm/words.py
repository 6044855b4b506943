"""Words and hashes of a whole Arrow batch at once, in numpy.

The operators of this package look at every word of a corpus, so nothing here
loops over words in Python: a batch's UTF-8 bytes are hashed as one array.
Words are runs of bytes other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5
BAGS = 1 << 20  # texts that one call of bags can tell apart
SEPARATORS = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(form: str) -> np.ndarray:
    """A random value for each byte, equal where ``form`` makes no difference; 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if form != "exact":
        values[65:91] = values[97:123]
    if form == "plain":
        values[48:58] = values[48]
        values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    values[list(SEPARATORS)] = 0
    return values


_VALUES = {form: _byte_values(form) for form in ("exact", "lower", "plain")}


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n of ``base`` modulo 2**64, kept from call to call."""
    if len(_powers[base]) <= n:
        grown = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown, dtype=np.uint64)
    return _powers[base]


class Words(NamedTuple):
    """The words of some texts, in order. ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # all bytes of the texts
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(at, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return at - at[0], data[at[0]: at[-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        at, _ = utf8(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def split_words(texts: pa.Array, form: str = "lower") -> Words:
    """Find and hash the words of each text.

    ``form`` "exact" tells all words apart, "lower" folds A-Z into a-z, and
    "plain" also takes all digits as equal and ASCII punctuation as white space.
    """
    at, data = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(at), np.int64))
    values = _VALUES[form][data]
    inside = values != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    values *= _power(_BASE, len(data))[: len(data)]
    hashes = np.add.reduceat(values, start) if len(start) else np.zeros(0, np.uint64)
    hashes = mix(hashes * _power(_INVERSE, len(data))[start])
    return Words(data, start, end, hashes, np.searchsorted(start, at))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each run of ``size`` words. A text with fewer words has
    one shingle, of all its words; a text without words has none."""
    count = np.diff(words.first)
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + words.first[:-1][text]
    last = words.first[1:][text]
    total = np.zeros(len(text), np.uint64)
    padded = np.append(words.hash, np.zeros(size, np.uint64))
    for k in range(size):
        total *= np.uint64(_BASE)
        total += np.where(at + k < last, padded[at + k], np.uint64(0))
    return text, mix(total)


def bags(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct hashes of each text, sorted by both.
    Hashes keep 44 bits, so that one sort of plain integers does it for up to BAGS texts."""
    key = np.sort((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(key)))
    key = key[new]
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1), count


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags (sorted hashes, counts)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    union = a[1].sum() + b[1].sum() - both
    return float(both / union) if union else 0.0


def simhash(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """64-bit SimHash of each text's features; ``text`` must ascend. 0 without features."""
    out = np.zeros(n_texts, np.uint64)
    if not len(hashes):
        return out
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    size = np.diff(np.append(first, len(text)))
    # Eight counters of one byte fit into an integer, so a text is summed in runs of up to 255 features.
    runs = -(-size // 255)
    run = np.cumsum(runs) - runs  # the first of each text
    start = np.repeat(first, runs) + 255 * (np.arange(runs.sum()) - np.repeat(run, runs))
    counts = np.empty((len(start), 8, 8), np.uint8)  # by byte, then by bit from the highest
    lowest = np.uint64(0x0101010101010101)
    for k in range(8):
        counts[:, :, 7 - k] = np.add.reduceat((hashes >> np.uint64(k)) & lowest, start).view(np.uint8).reshape(-1, 8)
    ones = np.add.reduceat(counts.reshape(-1, 64), run, axis=0, dtype=np.int32)
    out[text[first]] = np.packbits(2 * ones > size[:, None], axis=1).view(np.uint64).ravel()
    return out
