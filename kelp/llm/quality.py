"""Quality scores: kernel ridge regression on document statistics.

Random Fourier features turn ridge regression on them into regression with a
Gaussian kernel. Its normal equations are sums over documents, so partitions
add them up, and one small system is solved. Isotonic regression on documents
that the fit has not seen turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelp.llm.components import stored
from kelp.llm.words import bags, shingles, slices, split_words, utf8

FEATURES = 160
PENALTY = 1e-3
BINS = 500
FOLDS = 5
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:", "!?",
            "|#$%&*+=<>@^~_{}[]\\/", "'\"()-"]


def _class_matrix() -> np.ndarray:
    """(256, classes): which kind of character each byte belongs to; the last is non-ASCII."""
    out = np.zeros((256, len(_CLASSES) + 1))
    for k, characters in enumerate(_CLASSES):
        out[[ord(c) for c in characters], k] = 1
    out[128:, -1] = 1
    return out


_MATRIX = _class_matrix()


def statistics(texts: pa.Array) -> np.ndarray:
    """(texts, statistics): lengths, kinds of characters, and how much repeats."""
    at, data = utf8(texts)
    counts = np.array([np.bincount(data[i:j], minlength=256) for i, j in zip(at[:-1], at[1:])]).reshape(-1, 256)
    words = split_words(texts)
    n_bytes, n_words = np.maximum(np.diff(at), 1), np.diff(words.first)
    n_lines = counts[:, 10] + 1
    text, hashes = shingles(words)
    distinct = [np.bincount(bags(owner, h)[0], minlength=len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                for owner, h in ((words.text, words.hash), (text, hashes))]
    top = counts[:, [ord(c) for c in "|#$%&*!"]].max(axis=1)
    return np.column_stack([
        np.log1p(n_bytes), np.log1p(n_words), n_bytes / np.maximum(n_words, 1), np.log1p(n_words / n_lines), *distinct,
        np.sqrt(top / np.maximum(n_words, 1)), np.sqrt(counts @ _MATRIX / n_bytes[:, None])])


@dataclass
class QualityModel:
    """A fitted scorer; small enough to send to every task."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None  # of the Fourier features and the constant; None without labels
    raw: np.ndarray  # calibration: raw scores, ascending, and their probabilities
    probability: np.ndarray
    seed: int = 1

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -5, 5)
        random = np.random.default_rng(self.seed)
        directions = random.standard_normal((x.shape[1], FEATURES)) / np.sqrt(x.shape[1])
        shift = random.uniform(0, 2 * np.pi, FEATURES)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(x @ directions + shift), np.ones(len(x))])

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(stats), 0.5)
        raw = self.raw_score(stats)
        # a small part of the raw score keeps the order within a step
        return 0.999 * np.interp(raw, self.raw, self.probability) + 0.001 * np.clip(raw, 0, 1)


def fold(doc_id: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``value`` in weighted squares."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        stats = statistics(batch.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(0, stats.size + 1, stats.shape[1], dtype=np.int32), pa.array(stats.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "stats"])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return np.array(column.flatten()).reshape(rows, -1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, stats (array of double) for each row of ``docs``."""
    return docs.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {dict(docs.dtypes)['doc_id']}, stats array<double>")


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``stats`` (from ``document_statistics``) and ``labels`` (doc_id, quality).

    Rows whose id falls into fold 0 are never learned from, those of fold 1
    calibrate, and the other three make the fit. Null labels are ignored.
    """
    size = len(_CLASSES) + 8
    moments = stats.agg(*(f(F.get("stats", k)) for f in (F.avg, F.stddev_pop) for k in range(size))).first()
    mean, scale = (np.array([x or 0 for x in part], float) for part in (moments[:size], moments[size:]))
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1), None, np.zeros(1), np.zeros(1))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    known = stored(stats.withColumn("fold", fold("doc_id", FOLDS)).where("fold != 0").join(known, "doc_id"), "labelled")

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = np.column_stack([model.features(_matrix(batch.column("stats"), batch.num_rows)), np.array(batch.column("label"))])
                total += z.T @ z
        upper = total[np.triu_indices(len(total))]
        yield pa.RecordBatch.from_arrays([pa.array([upper.tolist()], pa.list_(pa.float64()))], ["sums"])

    sums = (known.where("fold != 1").mapInArrow(normal_equations, "sums array<double>")
            .select(F.posexplode("sums").alias("k", "x")).groupBy("k").agg(F.sum("x").alias("x")).toPandas())
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    total[tuple(i[sums["k"]] for i in np.triu_indices(len(total)))] = sums["x"]
    total = np.triu(total) + np.triu(total, 1).T
    n = total[-2, -2]  # the constant's square sums to the number of rows
    if not n:
        return model
    model.weights = np.linalg.solve(total[:-1, :-1] + PENALTY * n * np.eye(FEATURES + 1) / FEATURES, total[:-1, -1])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = np.clip(model.raw_score(_matrix(batch.column("stats"), batch.num_rows)), -1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * BINS).astype(np.int64)), batch.column("label")], ["bin", "label"])

    bins = (known.where("fold = 1").select("stats", "label").mapInArrow(raw_scores, "bin bigint, label double")
            .groupBy("bin").agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("bin").toPandas())
    if len(bins):
        model.raw, model.probability = bins["bin"].to_numpy() / BINS, isotonic(bins["label"].to_numpy(), bins["n"].to_numpy())
    else:
        model.raw = model.probability = np.array([0.0, 1.0])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score, predicted for each row of ``docs``.

    ``score`` is the probability of quality label 1, from statistics of the
    whole text alone; ``predicted`` is 1 from ``threshold`` on, and
    ``held_out`` marks the ids that are never learned from. Null texts are
    scored as empty ones. Without any label each score is 0.5. Repeated rows
    get equal scores, and other columns are ignored.
    """
    stats = stored(document_statistics(docs), "document_statistics")
    model = fit_quality(stats, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch.column("stats"), batch.num_rows))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return stats.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double").select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``, all columns as they were."""
    model = fit_quality(stored(document_statistics(docs), "document_statistics"), labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(statistics(batch.column("text"))) >= threshold))

    return docs.mapInArrow(good, docs.schema)
