"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is the bag of its five-word shingles, each with its number of
occurrences as weight. The signature estimates the weighted Jaccard similarity
of two bags without bias: every shingle owns a Poisson process over its weight,
which is cut into the levels [0, 1), [1, 2), [2, 4), [4, 8) and so on, so that
a heavier shingle has all the points of a lighter one and few more need to be
drawn. Each point falls to one component of the signature, which keeps the
earliest. Only points that can still be the earliest are drawn.

Documents that agree in one band of the signature are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.components import connected_components, stored
from kelp.llm.links import verified_groups
from kelp.llm.words import bag_similarity, bags, mix, shingles, slices, split_words

SIMILARITY = 0.8
BANDS, ROWS = 24, 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int,
               size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, (n_texts, size) earliest times; infinite for empty bags."""
    out = np.full((n_texts, size), np.inf)
    weight = np.bincount(text, count, n_texts)
    # levels: shingle of count c has level 0, and level k for every 2**(k-1) < c
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    width = np.where(level > 0, low, 1)
    inside = np.minimum((count[item] - low) / width, 1)  # share of the level that the weight covers
    seed = mix(shingle[item] + level.astype(np.uint64) * _STEP)
    owner, rate = text[item], width * size
    limit = np.divide(np.log(size) + 3, weight, out=np.zeros(n_texts), where=weight > 0)
    open_ = weight > 0
    while open_.any():
        on = np.flatnonzero(open_[owner])
        draw, time = seed[on], np.zeros(len(on))
        while len(on):
            draw = mix(draw + _STEP)
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate[on]
            keep = time <= limit[owner[on]]
            on, draw, time = on[keep], draw[keep], time[keep]
            place = mix(draw ^ _STEP)
            valid = (place >> np.uint64(32)).astype(np.float64) * 2.0**-32 < inside[on]
            component = (place & np.uint64(0xFFFFFFFF)) % np.uint64(size)
            np.minimum.at(out.reshape(-1), owner[on[valid]] * size + component[valid].astype(np.int64), time[valid])
        open_ = open_ & np.isinf(out).any(axis=1)  # a component without a point yet: look further
        limit[open_] *= 2
    return out


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit hash for each band of ``rows`` components."""
    bits = signature.view(np.uint64).reshape(len(signature), -1, rows)
    key = np.zeros(bits.shape[:2], np.uint64)
    for k in range(rows):
        key = mix(key * _STEP + bits[:, :, k])
    return key.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        bag = bags(*shingles(words))
        keys = band_keys(signatures(*bag, batch.num_rows))
        empty = np.diff(words.first) == 0
        lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))
        lists = pa.array(lists.to_pylist(), pa.list_(pa.int64()), mask=empty) if empty.any() else lists
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "row", "node")), lists],
                                         ["doc_id", "row", "node", "keys"])


def _same_bags(block: pa.Table):
    text, shingle, count = bags(*shingles(split_words(block.column("text").combine_chunks())))
    at = np.searchsorted(text, np.arange(block.num_rows + 1))
    bag = [(shingle[i:j], count[i:j]) for i, j in zip(at[:-1], at[1:])]
    keys = np.array(block.column("keys").combine_chunks().flatten()).reshape(block.num_rows, -1)
    common = np.zeros((len(keys), len(keys)), np.uint8)
    for band in keys.T:
        common += band[:, None] == band[None, :]
    return common, lambda i, j: bag_similarity(bag[i], bag[j]) >= SIMILARITY


def with_keys(docs: DataFrame) -> DataFrame:
    """doc_id, text, ``node`` (hash of the text) and ``row`` (hash of id and text)."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.xxhash64("text").alias("node"), F.xxhash64("doc_id", "text").alias("row"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, group_id, kept, row: the group of near duplicates of each document.

    Two documents are linked if the weighted Jaccard similarity of their
    five-word shingles is 0.8 or more; groups are what links connect. A group
    is named by its smallest doc_id, and the document that has it is kept.
    Words are compared in lower case, without regard to white space.

    Documents without words (null, empty or blank) are alone in their groups.
    Rows without a doc_id are grouped like others and are kept only if no row
    of the group has an id. A row that repeats another one's id and text gets
    the same answer, with the same ``row``. Other columns are not looked at.
    """
    signed = stored(with_keys(docs).mapInArrow(_sign, "doc_id bigint, row bigint, node bigint, keys array<bigint>"),
                    "signatures")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    texts = stored(signed.where("keys is not null").groupBy("node").agg(
        F.min(order).alias("first"), F.first("keys").alias("keys")), "distinct_texts")

    bands = texts.select("node", F.posexplode("keys").alias("band", "value")).select(
        "node", F.xxhash64("band", "value").alias("key"))
    shared = bands.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    near = connected_components(bands.join(shared, "key").select(F.col("node").alias("a"), "b"))
    wanted = texts.join(near, "node").select("component", "keys", F.col("first.row").alias("row"))
    rows = with_keys(docs).join(wanted, "row").dropDuplicates(["node"]).select("node", "component", "keys", "text")
    groups = verified_groups(stored(rows, "candidates"), _same_bags)
    named = texts.select("node", "first").join(groups, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    best = named.groupBy("component").agg(F.min("first").alias("best"))
    answer = named.join(best, "component").select("node", "best")
    return signed.select("doc_id", "row", "node", F.col("keys").isNull().alias("blank")).join(answer, "node", "left").select(
        "doc_id", F.when(F.col("blank"), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("group_id"),
        (F.col("blank") | (F.col("row") == F.col("best.row"))).alias("kept"), "row")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns as they were.

    Documents without words stay, and so does one of several rows with the same id
    and text. An empty table stays empty."""
    kept = near_duplicates(docs).where("kept").select("row").distinct()
    key = F.xxhash64(F.col("doc.doc_id").cast("bigint"), F.coalesce("doc.text", F.lit("")))
    rows = docs.select(F.struct("*").alias("doc")).select(key.alias("row"), "doc")  # the document's columns may have any names
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
