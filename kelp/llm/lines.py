"""Fuzzy line deduplication across documents.

Lines that say the same in almost the same letters are kept once. Normalised lines
are joined on blocks: runs of letters of which each line has more than edits are
likely to touch, so that similar lines have whole ones in common (the pigeonhole
principle). Within a block, each line is linked to those with the closest SimHashes,
and the edit distance verifies these links. So texts are copied in proportion to the
links, however large a group of similar lines is. Where such a link fails, all other
candidates of its group are compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.components import connected_components, stored, tiled
from kelp.llm.links import blocks, whole_keys
from kelp.llm.words import _byte_values, mix, simhash, slices, split_words, utf8

SIMILARITY = 0.8
RADIUS = 92  # of 256 bits between SimHashes; unrelated lines are about 115 apart
GRAM = 6  # letters in each feature of a SimHash
MIN_WORDS = 3
TILE_ROWS = 1024
BROADCAST_KEYS = 1_000_000  # shared keys are sent to all executors up to this number, else joined
ANCHOR, DIRECT = 32, 5000  # letters: of what splits long texts, and of texts compared as a whole
BITS = ("bits_1", "bits_2", "bits_3", "bits_4")  # of a line's SimHash
KEYS = ("keys_1", "keys_2", "keys_3", "keys_4")  # of a line's blocks, dealt by their value
PASS_LINES = 1_000_000  # more lines than these are joined on one column of keys after another, which takes less disk at a time
LINES = ("doc_id bigint, row bigint, line int, node bigint, length int, " + "".join(f"{name} bigint, " for name in BITS)
         + ", ".join(f"{name} array<int>" for name in KEYS))


def shared_start(a: str, b: str) -> int:
    """How many characters both texts begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, one integer operation for a whole column (Myers, Hyyro).
    What both texts begin and end with makes no difference, so it is cut first."""
    same = shared_start(a, b)
    a, b = a[same:], b[same:]
    same = shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - same], b[: len(b) - same]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for c in b:
        match = where.get(c, 0)
        vertical = match | down
        across = (((match & up) + up) ^ up) | match
        plus, minus = down | ~(across | up) & every, up & across
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1 | 1) & every, minus << 1 & every
        up, down = minus | ~(vertical | plus) & every, plus & vertical
    return distance


def _anchors(a: str, b: str) -> list[tuple[int, int]]:
    """Places in both texts, ascending, where the same ANCHOR letters stand that occur once in each."""
    def once(text: str, step: int) -> dict[str, int]:
        found: dict[str, int] = {}
        for i in range(0, len(text) - ANCHOR + 1, step):
            gram = text[i: i + ANCHOR]
            found[gram] = -1 if gram in found else i
        return found

    there = once(b, 1)
    pairs = [(i, there[gram]) for gram, i in once(a, ANCHOR).items() if i >= 0 and there.get(gram, -1) >= 0]
    ends, last, before = [], [], {}  # the longest run that ascends in both
    for i, j in pairs:
        k = bisect_left(ends, j)
        ends[k: k + 1], last[k: k + 1] = [j], [(i, j)]
        before[i, j] = last[k - 1] if k else None
    out, at = [], last[-1] if last else None
    while at:
        out.append(at)
        at = before[at]
    return out[::-1]


def long_distance(a: str, b: str) -> int:
    """The edit distance of short texts; for long ones at least that, and seldom more:
    they are cut at what they share, and pieces that share nothing count in full."""
    if min(len(a), len(b)) <= DIRECT and max(len(a), len(b)) <= 4 * DIRECT:
        return edit_distance(a, b)
    cuts = _anchors(a, b)
    total, i, j = 0, 0, 0
    for x, y in [*cuts, (len(a), len(b))]:
        if x >= i and y >= j:
            left, right = a[i:x], b[j:y]
            total += edit_distance(left, right) if max(len(left), len(right)) <= 4 * DIRECT else max(len(left), len(right))
            i, j = x + ANCHOR, y + ANCHOR
    return total


def edit_similarity(a: str, b: str) -> float:
    """1 - edit distance / length of the longer text; 1 for two empty ones."""
    longest = max(len(a), len(b))
    if min(len(a), len(b)) < SIMILARITY * longest - 1:  # far apart by their lengths alone
        return min(len(a), len(b)) / longest
    return 1 - long_distance(a, b) / longest if longest else 1.0


def normal_line(line: str) -> str:
    """Lower case, digits as 0, other ASCII characters than letters and digits as one space."""
    folded = "".join(c if c > "\x7f" else "0" if c.isdigit() else c.lower() if c.isalpha() else " " for c in line)
    return " ".join(word for word in folded.split(" ") if word)


class Blocks(NamedTuple):
    """Which runs of letters stand for lines of some lengths: those with the least hashes."""

    size: int
    together: int  # runs that make a key
    keys: int
    shortest: int
    longest: int


# Short lines have few long runs. The lengths overlap by more than SIMILARITY allows
# two lines to differ, so each pair of similar lines has keys of the same kind.
FORMS = (Blocks(8, 2, 20, 40, 1 << 62), Blocks(4, 2, 16, 0, 52))


def _runs(letters: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` letters from each place on."""
    run = np.zeros(max(0, len(letters) - size + 1), np.uint32)
    for k in range(size):
        run *= np.uint32(0x9E3779B1)
        run += letters[k: k + len(run)]
    run ^= run >> np.uint32(15)
    run *= np.uint32(0x85EBCA77)
    run ^= run >> np.uint32(13)
    return run


def _places(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of ``count`` places from each ``start`` on."""
    row = np.repeat(np.arange(len(start)), count)
    return row, np.arange(len(row)) + np.repeat(start - (np.cumsum(count) - count), count)


def _block_keys(letters: np.ndarray, start: np.ndarray, end: np.ndarray, form: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the lines at ``letters[start:end]``, at most ``form.keys`` a line."""
    wanted = form.keys * form.together
    count = np.maximum(end - start - form.size + 1, 0)
    row, place = _places(start, count)
    run = _runs(letters, form.size)[place] if len(place) else np.zeros(0, np.uint32)
    # More than enough runs lie below this limit, so only these few are sorted.
    limit = np.minimum((1 << 32) * (3 * wanted + 30) / np.maximum(count, 1), (1 << 32) - 1).astype(np.uint32)
    low = np.flatnonzero(run <= limit[row])
    least = np.sort(row[low].astype(np.uint64) << np.uint64(32) | run[low])
    least = least[np.append(True, least[1:] != least[:-1])[: len(least)]]  # np.unique takes several times as long
    row = (least >> np.uint64(32)).astype(np.int64)
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    key = mix(least & np.uint64(0xFFFFFFFF))
    if form.together == 2:  # each run with the next in rank
        pair = np.flatnonzero((row[1:] == row[:-1]) & (rank[1:] <= form.keys))
        return row[pair], (mix(key[pair] + key[pair + 1] * np.uint64(3)) >> np.uint64(32)).astype(np.uint32)
    kept = rank < wanted
    return row[kept], (key[kept] >> np.uint64(32)).astype(np.uint32)


def _find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line of MIN_WORDS words or more."""
    step = np.uint64(0x9E3779B97F4A7C15)
    for batch in slices(batches):
        at, data = utf8(batch.column("text"))
        words = split_words(batch.column("text"), "plain")
        if not len(words.start):
            continue
        breaks = np.flatnonzero(data == 10)
        text = words.text
        number = np.searchsorted(breaks, words.start)  # of the line in the batch
        line = number + text  # lines of two texts differ
        first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        size = np.diff(np.append(first, len(line)))
        place = (np.arange(len(line)) - np.repeat(first, size)).astype(np.uint64)
        node = mix(np.add.reduceat(mix(words.hash + place * step), first))
        long = size >= MIN_WORDS
        first, size, node = first[long], size[long], node[long]
        owner = text[first]

        values = _byte_values("plain")[data]
        kept = np.append(values != 0, False)
        kept[words.end] = True  # one separator after each word
        place = np.cumsum(kept) - 1
        letters = (values[kept[:-1]] >> np.uint64(32)).astype(np.uint32)
        start, end = place[words.start[first]], place[words.end[first + size - 1] - 1] + 1
        whole = np.cumsum(kept[:-1] & (data & 0xC0 != 0x80))  # characters, not bytes
        length = whole[words.end[first + size - 1] - 1] - whole[words.start[first]] + 1
        row, place = _places(start, np.maximum(end - start - GRAM + 1, 0))
        grams = mix(_runs(letters, GRAM).astype(np.uint64)[place]) if len(row) else np.zeros(0, np.uint64)
        bits = []
        for _ in BITS:
            bits.append(simhash(row, grams, len(first)))
            grams = mix(grams)
        found = []
        for k, form in enumerate(FORMS):
            own = np.flatnonzero((end - start >= form.shortest) & (end - start <= form.longest))
            row, key = _block_keys(letters, start[own], end[own], form)
            found.append((own[row], key & np.uint32(0xFFFFFFFE) | np.uint32(k)))
        row, key = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(row, kind="stable")
        row, key = row[order], key[order]
        keys = []
        for k in range(len(KEYS)):
            own = (key >> np.uint32(1)) % len(KEYS) == k
            keys.append(pa.ListArray.from_arrays(np.searchsorted(row[own], np.arange(len(first) + 1)).astype(np.int32), pa.array(key[own].view(np.int32))))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(owner)), batch.column("row").take(pa.array(owner)),
            pa.array((number[first] - np.searchsorted(breaks, at[owner])).astype(np.int32)),
            pa.array(node.view(np.int64)), pa.array(length.astype(np.int32)), *(pa.array(x.view(np.int64)) for x in bits), *keys],
            ["doc_id", "row", "line", "node", "length", *BITS, *KEYS])


def _bits(table: pa.Table) -> np.ndarray:
    return np.column_stack([np.array(table.column(name)).view(np.uint64) for name in BITS])


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits differ."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int16)


def _may_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether texts of these lengths can be similar at all, as in ``edit_similarity``."""
    return np.minimum(a, b) >= SIMILARITY * np.maximum(a, b) - 1


def connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows, the first row that the links (a, b) connect it to."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    return root


def closest_links(a: np.ndarray, b: np.ndarray, distance: np.ndarray, n: int) -> np.ndarray:
    """Which of the links (a, b) between ``n`` rows connect all that the links connect, at
    the least distances: each row's closest link, then that of each connected group."""
    root, kept, left = np.arange(n), [], np.arange(len(a))
    while len(left):
        group = np.concatenate([root[a[left]], root[b[left]]])
        link = np.tile(left, 2)
        order = np.lexsort((link, distance[link], group))
        best = np.unique(link[order][np.flatnonzero(np.append(True, np.diff(group[order]) != 0))])
        kept.append(best)
        root = connected(root[a[best]], root[b[best]], n)[root]
        left = left[root[a[left]] != root[b[left]]]
    return np.concatenate(kept) if kept else np.zeros(0, np.int64)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The closest links between the lines of each block whose lengths allow it and whose SimHashes are within RADIUS.
    ``grp`` names the lines that the links of a block connect: the same lines have the same name in each block."""
    for table in whole_keys(batches, "block"):
        node, bits, block = np.array(table.column("node")), _bits(table), np.array(table.column("block"))
        side, length = np.array(table.column("side").fill_null(-1)), np.array(table.column("length"))
        found, step = [], 1
        while len(i := np.flatnonzero(block[step:] == block[:-step])):
            i = i[_may_match(length[i], length[i + step]) & ((side[i] < 0) | (side[i] != side[i + step]))]
            away = _distance(bits[i], bits[i + step])
            near = away <= RADIUS
            found.append((i[near], i[near] + step, away[near]))
            step += 1
        if found:
            i, j, away = (np.concatenate(x) for x in zip(*found))
            kept = closest_links(i, j, away, len(node))
            i, j = i[kept], j[kept]
            root, total = connected(i, j, len(node)), np.zeros(len(node), np.uint64)
            np.add.at(total, root, mix(node.view(np.uint64)))
            a, b = node[i], node[j]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(total[root[i]].view(np.int64))], ["a", "b", "grp"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links between lines that are similar letter by letter."""
    for batch in batches:
        texts = zip(batch.column("line_text").to_pylist(), batch.column("other_text").to_pylist())
        same = [edit_similarity(normal_line(x), normal_line(y)) >= SIMILARITY for x, y in texts]
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def _other_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All candidates among the lines of each group that aren't connected yet."""
    for group in blocks(batches, "grp"):
        group = group.combine_chunks()
        node, length, bits, known = np.array(group.column("node")), np.array(group.column("length")), _bits(group), np.array(group.column("component"))
        for k in range(len(node) - 1):
            rest = slice(k + 1, None)
            j = k + 1 + np.flatnonzero((known[rest] != known[k]) & _may_match(length[rest], length[k]) & (_distance(bits[rest], bits[k]) <= RADIUS))
            if len(j):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[j], node[k])), pa.array(np.maximum(node[j], node[k]))], ["a", "b"])


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))


def _near_lines(distinct: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """What ``_near`` finds among the lines that share a key in one of ``columns``."""
    keys = distinct.select("node", F.explode(F.concat(*columns)).alias("key"))
    shared = stored(keys.groupBy("key").count().where("count > 1").select("key"), "shared_keys")
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_KEYS else shared
    rows = stored(keys.join(shared, "key"), "lines_by_key")
    near = (tiled(rows, "key", "node", TILE_ROWS).join(distinct.select("node", "length", *BITS), "node").select("block", "side", "node", "length", *BITS)
            .repartition("block").sortWithinPartitions("block").mapInArrow(_near, "a bigint, b bigint, grp bigint"))
    return stored(near.distinct(), "near_lines")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(row, lines): the numbers, from 0, of the lines that repeat an earlier one.

    ``row`` is the hash of a document's id and text. Of each group of similar
    lines the first counts as the original: that with the smallest doc_id (null
    last), then the smallest line number. Lines of fewer than three words are
    never repeats.
    """
    lines = stored(_rows(docs).mapInArrow(_find_lines, LINES), "lines")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "line")
    same = (F.first(c).alias(c) for c in ("length", *BITS, *KEYS))
    distinct = stored(lines.groupBy("node").agg(F.min(order).alias("first"), *same), "distinct_lines")

    passes = [KEYS] if distinct.count() <= PASS_LINES else [(name,) for name in KEYS]
    near = reduce(DataFrame.union, [_near_lines(distinct, columns) for columns in passes]).distinct()

    ends = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
    wanted = distinct.join(ends, "node").groupBy(F.col("first.row").alias("row")).agg(
        F.collect_list(F.struct("node", F.col("first.line").alias("line"))).alias("wanted"))
    texts = _rows(docs).join(wanted, "row").dropDuplicates(["row"]).select(F.split("text", "\n").alias("text"), "wanted")
    texts = texts.select("text", F.explode("wanted").alias("w")).select("w.node", F.expr("text[w.line]").alias("line_text"))
    texts = stored(texts, "similar_lines")

    def similar(pairs: DataFrame) -> DataFrame:
        return pairs.join(texts.withColumnRenamed("node", "a"), "a").join(
            texts.withColumnsRenamed({"node": "b", "line_text": "other_text"}), "b").mapInArrow(_verify, "a bigint, b bigint")

    closest = near.select("a", "b").distinct()
    groups = connected_components(similar(closest))

    # A line whose closest candidate failed may still be similar to another one.
    known = stored(ends.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "known_groups")
    # Groups of two have no other.
    failed = (near.join(known.toDF("a", "one"), "a").join(known.toDF("b", "other"), "b").groupBy("grp")
              .agg(F.bool_or(F.col("one") != F.col("other")).alias("failed"), F.count("*").alias("n")).where("failed and n > 1").select("grp"))
    rest = near.join(failed, "grp").select("grp", F.explode(F.array("a", "b")).alias("node")).distinct()
    rest = rest.join(known, "node").join(distinct.select("node", "length", *BITS), "node").repartition("grp").sortWithinPartitions("grp")
    # Groups overlap, so each pair is compared once for all of them.
    rest = stored(rest.mapInArrow(_other_links, "a bigint, b bigint").distinct().join(closest, ["a", "b"], "left_anti"), "other_links")
    groups = connected_components(known.toDF("a", "b").union(similar(rest)))

    named = distinct.select("node", "first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    best = named.groupBy("component").agg(F.min("first").alias("best"))
    original = named.join(best, "component").select("node", "best.row", "best.line")
    return (lines.join(original.withColumnsRenamed({"row": "first_row", "line": "first_line"}), "node")
            .where("row != first_row or line != first_line")
            .groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("lines")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones (see ``repeated_lines``).

    All columns stay; ``n_chars``, where there is one, is counted anew. A
    document that loses lines and has no words left goes, since others hold all
    of it; one that was empty before stays as it is. Rows that repeat another
    row's id and text are treated like it.
    """
    key = F.xxhash64(F.col("doc.doc_id").cast("bigint"), F.coalesce("doc.text", F.lit("")))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "lines")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(numbers, lambda i: F.get("all", i)), "\n"))
    rows = docs.select(F.struct("*").alias("doc")).select(key.alias("row"), "doc")  # the document's columns may have any names
    # A generator makes each text once; as a plain column, the filter below would make it again.
    rows = (rows.join(repeated_lines(docs), "row", "left").withColumn("all", F.when(F.col("lines").isNotNull(), F.split("doc.text", "\n")))
            .select("doc", "lines", F.explode(F.array(text)).alias("text")).where("lines is null or text rlike '[^ \\\\t-\\\\r]'"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("lines").isNull(), F.col("doc.n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
