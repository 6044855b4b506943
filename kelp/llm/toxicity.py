"""Toxicity scores that see through disguised spelling.

Words written with leetspeak (``1d!ot``), spaced letters (``i d i o t``) or
repeated ones (``idiooot``) are read as lattices of the letters they may stand
for, and a Viterbi search under a character language model restores them. The
restored text is scored by word and prefix evidence learned from labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.components import stored
from kelp.llm.quality import FOLDS, fold
from kelp.llm.words import _BASE, _INVERSE, _VALUES, _power, mix, slices, split_words, utf8

# what each sign may stand for
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
LETTERS = 28  # a to z, any other letter, and the edge of a word
EDGE = 27
PATHS = 4  # readings kept for each state of the search
SPAN = 64  # characters read at once; longer spans are read in overlapping parts
PREFIXES = (4, 5, 6)
TOXIC_ROWS, CLEAN_ROWS = 5_000, 10_000  # labelled documents to learn from, at most
LEAST_DOCUMENTS = 3
BUCKETS = 1 << 22

_LETTER = np.full(256, EDGE)
_LETTER[97:123] = _LETTER[65:91] = np.arange(26)
_LETTER[128:] = 26
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LEET]] = True
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-]{1,2}[^\W_]){3,}(?![^\W_])")


def _letter(c: str) -> int:
    return ord(c) - 97 if "a" <= c <= "z" else 26 if c > "\x7f" else EDGE


def restore(span: str, cost: np.ndarray) -> list[str]:
    """The likeliest readings of a disguised span, best first.

    Each character is one step of a lattice: a sign gives the letters it may
    stand for, a separator nothing or a word's edge, and a run of three or more
    equal letters one or two of them. ``cost[a, b, c]`` is minus the log
    probability of letter c after a and b.
    """
    steps: list[tuple[str, ...]] = []
    for run in re.finditer(r"(.)\1*", span.lower(), re.S):
        c, n = run.group(1), len(run.group())
        options = tuple(LEET.get(c, c if c.isalpha() else ""))
        if not options:
            steps.append(("", " "))
        elif n < 3:
            steps.extend([options] * n)
        else:
            steps.append((*options, *(o * 2 for o in options)))
    paths = {(EDGE, EDGE): [(0.0, "")]}
    for options in [*steps, (" ",)]:
        after: dict[tuple[int, int], list[tuple[float, str]]] = {}
        for (a, b), found in paths.items():
            for option in options:
                x, y, more = a, b, 0.0
                for c in option:
                    z = _letter(c)
                    more += cost[x, y, z]
                    x, y = y, z
                after.setdefault((x, y), []).extend((total + more, text + option) for total, text in found)
        paths = {state: sorted(found)[:PATHS] for state, found in after.items()}
    return [text.strip() for _, text in sorted(x for found in paths.values() for x in found)[:PATHS]]


def disguised(texts: pa.Array) -> list[tuple[int, str]]:
    """(text, span) of what may be a disguised word: letters with signs before or
    between them, three equal letters in a row, or four and more single letters."""
    at, data = utf8(texts)
    if len(data) < 3:
        return []
    words = split_words(texts)
    letter = _LETTER[data] < EDGE
    odd = np.zeros(len(data), bool)
    odd[:-1] = _SIGN[data[:-1]] & letter[1:]
    last = _SIGN[data] & (data != 33) & (data != 124)  # signs that may end a word, up to two of them
    odd[1:-1] |= letter[:-2] & last[1:-1] & ~_SIGN[data[2:]]
    odd[1:-2] |= letter[:-3] & last[1:-2] & last[2:-1] & ~_SIGN[data[3:]]
    folded = _LETTER[data]
    odd[2:] |= letter[2:] & (folded[2:] == folded[1:-1]) & (folded[1:-1] == folded[:-2]) & (folded[2:] < 26)
    word = np.unique(np.searchsorted(words.start, np.flatnonzero(odd), "right") - 1)
    word = word[word >= 0]
    owner, raw = words.text, data.tobytes()
    found = [(int(owner[w]), raw[words.start[w]: words.end[w]].decode("utf-8", "replace")) for w in word]
    # texts with four single letters close together
    single = np.zeros(len(data) + 2, bool)
    single[1:-1] = letter
    alone = np.flatnonzero(single[1:-1] & ~single[:-2] & ~single[2:])
    near = np.flatnonzero(alone[3:] - alone[:-3] <= 9) if len(alone) > 3 else []
    for i in np.unique(np.searchsorted(at, alone[near], "right") - 1) if len(near) else []:
        found.extend((int(i), m.group()) for m in _SPACED.finditer(raw[at[i]: at[i + 1]].decode("utf-8", "replace")))
    return [(i, span[k: k + SPAN]) for i, span in found for k in range(0, max(len(span) - SPAN // 2, 1), SPAN // 2)]


def evidence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of the words of each text and of their prefixes."""
    words = split_words(texts, "plain")
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.append(np.uint64(0), np.cumsum(_VALUES["plain"][words.data] * _power(_BASE, len(words.data))[: len(words.data)]))
    back = _power(_INVERSE, len(words.data))[words.start]
    owner, all_text, all_hash = words.text, [words.text], [words.hash]
    for k in PREFIXES:
        long = words.end - words.start > k
        start = words.start[long]
        all_text.append(owner[long])
        all_hash.append(mix((total[start + k] - total[start]) * back[long] + np.uint64(k)))
    return np.concatenate(all_text), (np.concatenate(all_hash) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Learned evidence and the cost of letters; small enough to send to every task."""

    cost: np.ndarray
    bucket: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # ascending
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))
    curve: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -4.6]))  # of the logistic function; 0.01 until fitted
    _read: dict = field(default_factory=dict)
    _table: np.ndarray | None = None

    def restored(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """(text, reading) for each reading of a disguised span."""
        rows, readings = [], []
        for i, span in disguised(texts):
            if span not in self._read:
                if len(self._read) > 200_000:
                    self._read.clear()
                self._read[span] = restore(span, self.cost)
            rows.extend([i] * len(self._read[span]))
            readings.extend(self._read[span])
        return np.array(rows, np.int64), pa.array(readings, pa.string())

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Evidence of each text and of what its disguised words restore to."""
        text, bucket = evidence(texts)
        rows, readings = self.restored(texts)
        more, hidden = evidence(readings)
        return np.concatenate([text, rows[more]]), np.concatenate([bucket, hidden])

    def signals(self, texts: pa.Array) -> np.ndarray:
        """(texts, 3): the strongest evidence, how many distinct pieces there are (5 at most), and 1."""
        if self._table is None:
            self._table = np.zeros(BUCKETS, np.float32)
            self._table[self.bucket] = self.weight
        text, bucket = self.buckets(texts)
        hit = self._table[bucket] > 0
        pairs = np.unique(text[hit] * BUCKETS + bucket[hit])
        text, weight = pairs // BUCKETS, self._table[pairs % BUCKETS]
        top = np.zeros(len(texts))
        np.maximum.at(top, text, weight)
        return np.column_stack([top, np.minimum(np.bincount(text, minlength=len(texts)), 5), np.ones(len(texts))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.signals(texts) @ self.curve)))


def letter_costs(docs: DataFrame) -> np.ndarray:
    """Minus the log probability of each letter after two others, from all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in slices(batches):
            letter = np.concatenate([[EDGE, EDGE], _LETTER[utf8(batch.column("text"))[1]], [EDGE]])
            total += np.bincount((letter[:-2] * LETTERS + letter[1:-1]) * LETTERS + letter[2:], minlength=LETTERS**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["k", "n"])

    sums = docs.select("text").mapInArrow(count, "k bigint, n bigint").groupBy("k").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(LETTERS**3)
    total[sums["k"].to_numpy(int)] = sums["n"]
    total = total.reshape(LETTERS, LETTERS, LETTERS)
    pairs = total.sum(axis=0) + 1  # shorter contexts smooth the longer ones
    pairs /= pairs.sum(axis=1, keepdims=True)
    return -np.log((total + 5 * pairs[None]) / (total.sum(axis=2, keepdims=True) + 5))


def _learn(model: ToxicityModel):
    """Evidence from every other document, the curve from the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n, rest = np.zeros((2, BUCKETS), np.int32), np.zeros(2), []
        for batch in slices(batches):
            label, half = np.array(batch.column("label")), np.array(batch.column("half"))
            text, bucket = model.buckets(batch.column("text"))
            pairs = np.unique(text * BUCKETS + bucket)
            text, bucket = pairs // BUCKETS, pairs % BUCKETS
            for k in (0, 1):
                learn = (label == k) & (half == 0)
                n[k] += learn.sum()
                np.add.at(seen[k], bucket[learn[text]], 1)
            rest.append(batch.select(["text", "label"]).filter(pa.array(half == 1)))
        share = (seen + 0.5) / (n[:, None] + 1)
        weight = np.where(seen[1] >= LEAST_DOCUMENTS, np.log(share[1] / share[0]), 0)
        model.bucket = np.flatnonzero(weight > 2)
        model.weight, model._table = weight[model.bucket], None
        signals = [(model.signals(b.column("text")), np.array(b.column("label"))) for b in rest if b.num_rows]
        if signals:
            x, y = (np.concatenate(part) for part in zip(*signals))
            curve = np.zeros(3)
            for _ in range(25):  # Newton's method
                p = 1 / (1 + np.exp(-x @ curve))
                curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * curve)
            model.curve = curve
        yield pa.RecordBatch.from_arrays([pa.array([x.tolist()], pa.list_(pa.float64())) for x in (
            model.bucket, model.weight, model.curve)], ["bucket", "weight", "curve"])
    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic), without the ids of fold 0.

    At most TOXIC_ROWS and CLEAN_ROWS documents of either label are used, those
    with the smallest hashes of their ids, so one task can fit the model. The
    character language model counts all texts.
    """
    model = ToxicityModel(letter_costs(docs))
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label")).where(
        fold("doc_id", FOLDS) != 0).withColumn("order", F.xxhash64("doc_id"))
    some = known.where("label = 1").orderBy("order").limit(TOXIC_ROWS).union(
        known.where("label = 0").orderBy("order").limit(CLEAN_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select(
        "text", "label", (F.pmod("order", F.lit(2))).cast("int").alias("half"))
    fitted = sample.repartition(1).mapInArrow(_learn(model), "bucket array<double>, weight array<double>, curve array<double>").first()
    if fitted:
        model.bucket, model.weight, model.curve = np.array(fitted.bucket, np.int64), np.array(fitted.weight), np.array(fitted.curve)
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score, predicted for each row of ``docs``.

    ``score`` is the probability of toxicity label 1, from the whole text
    alone; ``predicted`` is 1 from ``threshold`` on, and ``held_out`` marks the
    ids that are never learned from. Null texts are scored as empty ones.
    Without any label each score is 0.01, so nothing is flagged. Repeated rows get equal scores, and
    other columns are ignored.
    """
    model = fit_toxicity(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double").select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
