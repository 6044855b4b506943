"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes make a hash that
vectors at a small angle are likely to share. Several tables of such hashes
find the candidates, whose cosine is then computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.components import connected_components, stored, tiled
from kelp.llm.links import blocks

COSINE = 0.95
RECALL = 0.99
TILE_ROWS = 512


def table_shape(rows: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(tables, bits): hashes long enough to hold about 16 of ``rows`` unrelated
    vectors each, and tables enough to find a pair at ``cosine`` with
    probability ``recall``."""
    bits = min(62, max(6, math.ceil(math.log2(max(rows, 2))) - 4))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), bits


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of unit length, from lists of equal length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.array(flat.flatten(), np.float64).reshape(len(flat), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _hash(tables: int, bits: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((batch.num_rows, tables), np.int64)
            vectors = batch.column("vector")
            sizes = np.diff(np.array(vectors.offsets))
            for size in np.unique(sizes):  # vectors of different lengths never meet
                rows = np.flatnonzero(sizes == size)
                planes = np.random.default_rng([seed, int(size)]).standard_normal((size, tables * bits))
                signs = (_matrix(vectors.take(pa.array(rows))) @ planes > 0).reshape(len(rows), tables, bits)
                keys[rows] = signs @ (1 << np.arange(bits, dtype=np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n"), vectors, lists],
                                             ["node", "n", "vector", "keys"])
    return run


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            x = _matrix(block.column("vector"))
            table = block.column("table")[0].as_py()
            node, n = np.array(block.column("node")), np.array(block.column("n"))
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            if not block.column("side").null_count:
                side = np.array(block.column("side"))
                near &= side[:, None] != side[None, :]
            if not near.any():
                continue
            keys = np.array(block.column("keys").combine_chunks().flatten()).reshape(len(x), -1)
            for earlier in range(table):  # a pair counts in the first table that it shares
                near &= keys[:, None, earlier] != keys[None, :, earlier]
            root, before = np.arange(len(x)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(near, root[None, :], len(x)).min(axis=1))
                root = root[root]
            hit = near.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(node[hit]), pa.array(node[root[hit]]), pa.array((near @ n)[hit])],
                                             ["a", "b", "links"])
    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, seed: int = 1) -> DataFrame:
    """vec_id, n_links, component_id, kept for each row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows found with a cosine of ``cosine`` or
    more, ``component_id`` is the smallest vec_id that links reach, and
    ``kept`` tells whether it is the row's own. A pair at the threshold is
    found with probability ``recall``, a closer one more surely; no pair below
    it is linked.

    Vectors that are null, empty or zero, or hold null or non-finite elements,
    link with nothing, and neither do vectors of different lengths. Equal
    vectors are compared once and counted as often as they occur; rows with a
    null vec_id link as others do but never name a component. Other columns
    are ignored.
    """
    usable = ("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
              " and exists(embedding, x -> x != 0)")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").withColumn(
        "node", F.when(F.expr(usable), F.xxhash64("embedding")))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("n"), F.first("embedding").alias("vector"))
    distinct = stored(distinct, "distinct_vectors")
    tables, bits = table_shape(distinct.count(), cosine, recall)
    hashed = stored(distinct.select("node", "n", "vector").mapInArrow(
        _hash(tables, bits, seed), f"node bigint, n bigint, vector {dict(distinct.dtypes)['vector']}, keys array<bigint>"),
        "hashed_vectors")
    buckets = hashed.select("node", F.posexplode("keys").alias("table", "value"), F.size("vector").alias("length")).select(
        "node", "table", F.xxhash64("table", "value", "length").alias("bucket"))
    found = (tiled(buckets, "bucket", "node", TILE_ROWS).join(hashed, "node").repartition("block")
             .sortWithinPartitions("block").mapInArrow(_compare(cosine), "a bigint, b bigint, links bigint"))
    found = stored(found, "vector_links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (distinct.select("node", "least", "n").join(links, "node", "left")
             .join(connected_components(found.select("a", "b")), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(names, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
