"""Repair conversations: at most one system message first, then user and assistant in turn.

Each message is kept, given the other role or deleted, and empty messages may be
inserted. The cheapest such edits are found by depth-first branch and bound: a
suffix's bound is what the rest costs at least, the incumbent is the best repair
so far, and a prefix that reaches a place no cheaper than an earlier one is cut.

A conversation passes through one task in order, as its hash demands, but only one
byte and one digest a message are held there, never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.components import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping is free
MUST_GO, CUT_OFF = 4, 8  # flags of a message's code, beside its role
SYSTEM, USER, ASSISTANT, OTHER = range(4)  # roles; the first three are also the states after such a message
START = 3  # the state before any message
NEXT = (USER, ASSISTANT, USER, USER)  # the role that must follow each state
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = ("system", "user", "assistant")
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
SPACES = " \\t\\n\\u000b\\f\\r"

PLAN = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,"
        " cost bigint, audit string")
REPAIRED = "conv_id bigint, place bigint, edit string, turn bigint, role string, text string"


def _moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a message, in the order of the edits' letters."""
    moves = [("D", DELETE, state)]
    if not code & MUST_GO:
        role, extra = code & 3, TRUNCATED if code & CUT_OFF else 0
        if role == NEXT[state] or (role == SYSTEM and state == START):
            moves.append(("K", extra, role))
        moves.append(("R", REROLE + extra, NEXT[state]))
    return moves


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair of a conversation, one letter an edit: D delete,
    I insert, K keep, R change the role. Of equally cheap ones, the first in ASCII order.

    ``codes`` holds a role and flags for each message.
    """
    n = len(codes)
    # bound[4 * i + state]: what messages i and later cost at least
    bound = array("q", bytes(32 * (n + 1)))
    for i in range(n, -1, -1):
        for state in range(4):
            bound[4 * i + state] = (min(cost + bound[4 * i + 4 + after] for _, cost, after in _moves(codes[i], state))
                                    if i < n else 0 if state in (START, ASSISTANT) else INSERT * (2 if state == SYSTEM else 1))
        user, assistant = bound[4 * i + USER], bound[4 * i + ASSISTANT]
        bound[4 * i + USER] = min(user, INSERT + assistant)
        bound[4 * i + ASSISTANT] = min(assistant, INSERT + user)
        for state in (SYSTEM, START):
            bound[4 * i + state] = min(bound[4 * i + state], INSERT + bound[4 * i + USER])

    best, audit = None, ""
    reached = array("q", [-1]) * (4 * n + 4)  # least cost of the prefixes that came to each place
    edits: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        i, state, cost, depth, edit = stack.pop()
        place = 4 * i + state
        # Branches of equal bounds are searched in the order of their letters, so a later prefix or repair of equal cost never wins.
        if best is not None and cost + bound[place] >= best or 0 <= reached[place] <= cost:
            continue
        reached[place] = cost
        if depth:
            edits[depth - 1:] = [edit]
        if i == n and state in (START, ASSISTANT):
            best, audit = cost, "".join(edits)
            continue
        moves = [(letter, cost + more, i + 1, after) for letter, more, after in _moves(codes[i], state)] if i < n else []
        moves.append(("I", cost + INSERT, i, NEXT[state]))
        moves.sort(key=lambda m: (m[1] + bound[4 * m[2] + m[3]], m[0]), reverse=True)
        stack += [(at, after, total, depth + 1, letter) for letter, total, at, after in moves]
    return best, audit


def _ordered(messages: DataFrame) -> DataFrame:
    """Messages with nulls replaced, and what they are sorted by within a conversation."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return messages.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                           role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def plan_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, text): its faults and cheapest edits.

    Messages go by turn, null first, and equal turns by role and the MD5 of their
    text. ``blank`` counts messages without text, ``duplicate`` those whose role and
    text came before, ``truncated`` those that don't end in ``.``, ``!`` or ``?``; only
    the first of these faults counts. ``gaps`` counts missing turns and ``illegal``
    neighbours whose roles can't follow each other. Blank and duplicate messages must
    be deleted (4), a changed role or an inserted message costs 3, and so does a
    truncated message that stays. ``audit`` has a letter for each edit (see
    ``cheapest_edits``). Null roles and texts count as one space. Other columns are
    ignored.
    """
    last = F.expr(f"right(trim(TRAILING '{SPACES}' FROM text), 1)")
    rows = _ordered(messages).select("conv_id", "turn", "role", "digest", last.alias("last"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, seen, counts, turns, before = None, bytearray(), set(), [0, 0, 0, 0], [None, None, 0], None

        def row() -> tuple:
            low, high, distinct = turns
            gaps = 0 if low is None else high - low + 1 - distinct
            return current[0], gaps, *counts, *cheapest_edits(bytes(codes))

        names = [part.split()[0] for part in PLAN.split(", ")]
        types = [pa.int64()] * 7 + [pa.string()]
        for batch in batches:
            done = []
            for conv, turn, role, digest, end in _runs(batch):
                if current != (conv,):
                    if current is not None:
                        done.append(row())
                    current, codes, seen, counts, turns, before = (conv,), bytearray(), set(), [0, 0, 0, 0], [None, None, 0], None
                if turn is not None and turn != turns[1]:
                    turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
                code, key = ROLES.get(role[:1], OTHER), (role, bytes.fromhex(digest))
                if before is not None and (before, code) not in LEGAL:
                    counts[3] += 1
                before = code
                fault = 0 if not end else 1 if key in seen else 2 if end not in ".!?" else None
                seen.add(key)
                if fault is not None:
                    counts[fault] += 1
                    code |= CUT_OFF if fault == 2 else MUST_GO
                codes.append(code)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done), types)], names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row(), types)], names)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").mapInArrow(plan, PLAN))


def apply_repairs(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages that remain, with changed roles and inserted messages, after the
    edits of ``plans`` (see ``plan_repairs``, which must have seen the same messages).

    ``place`` numbers a conversation's messages from 0; inserted ones have no turn. A
    conversation's rows follow each other in one partition.
    """
    edits = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                         F.lit("").alias("digest"), "audit")
    rows = edits.union(_ordered(messages).withColumn("audit", F.lit(None).cast("string")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, 0
        names = [part.split()[0] for part in REPAIRED.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]

        def inserted(conv: int | None) -> Iterator[tuple]:
            nonlocal at, state, place
            while audit[at: at + 1] == "I":
                state = NEXT[state]
                yield conv, place, "I", None, NAMES[state], ""
                at, place = at + 1, place + 1

        for batch in batches:
            done = []
            for conv, turn, role, text, _, edits in _runs(batch):
                if edits is not None:
                    audit, at, state, place = edits, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = NEXT[state] if edit == "R" else ROLES[role[:1]]
                        done.append((conv, place, edit, turn, NAMES[state] if edit == "R" else role, text))
                        place += 1
                done += inserted(conv)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done), types)], names)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .mapInArrow(apply, REPAIRED))


def text_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of what ``apply_repairs`` gives: the SHA-256 of each
    conversation's ``role:text``, joined by newlines. One without messages has no row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for conv, role, text in _runs(batch):
                if current != (conv,):
                    if current is not None:
                        done.append((current[0], total.hexdigest()))
                    current, total = (conv,), hashlib.sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current[0]], pa.int64()), pa.array([total.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "role", "text").mapInArrow(add, "conv_id bigint, repaired_sha256 string")


def repair_reports(messages: DataFrame) -> DataFrame:
    """``plan_repairs`` with the hash of each repaired conversation (see ``text_hashes``)."""
    plans = stored(plan_repairs(messages), "repairs")
    hashes = text_hashes(apply_repairs(messages, plans))
    return (plans.alias("p").join(hashes.alias("h"), F.expr("p.conv_id <=> h.conv_id"), "left")
            .select("p.*", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
