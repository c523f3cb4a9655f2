"""Repair the turn structure of conversations with the cheapest edits.

A conversation is well formed when its roles are an optional system turn and then
user and assistant in turns.  Keeping a turn is free; changing its role or inserting
an empty one costs 2, deleting one 3, and keeping or changing a truncated turn 1 more.
Blank and repeated turns have to go.  Of equally cheap repairs the one whose edit
letters (D, I, K, R) come first in ASCII order is taken.

The cost of finishing from each of four states (last role: none, system, user,
assistant) is known at the end of a conversation and follows backwards turn by turn.
These cost vectors are kept only where a block of turns ends, about as many as a block
has turns.  The repair then walks forward, computing each block's vectors anew.

Texts are never gathered: a conversation goes through the search as two letters for
each turn, and its edits are applied block by block.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

SPACE = " \t\n\v\f\r"
MIN_BLOCK_BITS = 6
TURNS_A_BATCH = 2_000

# States are the last role: 0 none, 1 system, 2 user, 3 assistant.
_WANTED = (2, 2, 3, 2)
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ROLES = ("", "system", "user", "assistant")
_FINISH = (0, 4, 2, 0)
_LAST_INSERTS = ("", "II", "I", "")
Costs = tuple[int, int, int, int]


def _choices(role: str, fault: str, after: Costs, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that deal with a turn: letter, cost with everything after it, next state."""
    yield "D", 3 + after[state], state
    if fault not in "bd":
        late = int(fault == "t")
        if role in _KEPT[state]:
            yield "K", late + after[_KEPT[state][role]], _KEPT[state][role]
        yield "R", 2 + late + after[_WANTED[state]], _WANTED[state]


@cache
def _costs(role: str, fault: str, after: Costs) -> Costs:
    """Cheapest cost from each state, given those behind this turn."""
    costs = [min(cost for _, cost, _ in _choices(role, fault, after, state)) for state in range(4)]
    for _ in range(2):  # an inserted turn, and a second one before it
        costs = [min(cost, 2 + costs[_WANTED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def _relative(role: str, fault: str, after: Costs) -> Costs:
    """As :func:`_costs`, less the smallest.  Only differences decide, and so few vectors occur."""
    costs = _costs(role, fault, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def _edits(role: str, fault: str, after: Costs, state: int) -> tuple[str, int]:
    """The ASCII-least tight edits of a turn, inserts before it included, and the next state."""
    costs, letters = _costs(role, fault, after), ""
    while True:
        tight = {letter: follow for letter, cost, follow in _choices(role, fault, after, state) if cost == costs[state]}
        if 2 + costs[_WANTED[state]] == costs[state]:
            tight["I"] = _WANTED[state]
        letter = min(tight)
        letters, state = letters + letter, tight[letter]
        if letter != "I":
            return letters, state


def repair_blocks(blocks: list[tuple[str, str]]) -> list[tuple[int, str]]:
    """For each block the state before it and its edits.

    A block is the role initials of its turns and their faults: b blank, d duplicate,
    t truncated, - none."""
    after, checkpoints = _FINISH, []
    for roles, faults in reversed(blocks):
        checkpoints.append(after)
        for role, fault in zip(reversed(roles), reversed(faults)):
            after = _relative(role, fault, after)
    state, found = 0, []
    for (roles, faults), after in zip(blocks, reversed(checkpoints)):
        ahead = [after]
        for role, fault in zip(reversed(roles[1:]), reversed(faults[1:])):
            ahead.append(_relative(role, fault, ahead[-1]))
        first, letters = state, []
        for role, fault in zip(roles, faults):
            edits, state = _edits(role, fault, ahead.pop(), state)
            letters.append(edits)
        found.append((first, "".join(letters)))
    if found:
        found[-1] = (found[-1][0], found[-1][1] + _LAST_INSERTS[state])
    return found


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn with ``at``, a number that rises within each conversation, and ``block``.

    Sorted in ranges of many tasks, so one long conversation is spread over several,
    equal rows too.  Missing turn numbers come first; ties are ordered by role and text.
    A block holds about as many turns as the longest conversation has blocks."""
    keys = ["conv_id", "turn", "role", "head", "tail", "dealt"]
    cut = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        "role",
        "text",
        F.substring("text", 1, 64).alias("head"),
        F.xxhash64("text").alias("tail"),
        F.spark_partition_id().alias("dealt"),
    )
    ordered = cut.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = saved(ordered.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("at")), "turns")
    longest = ordered.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    return ordered.withColumn("block", F.shiftright("at", max(MIN_BLOCK_BITS, (longest.bit_length() + 1) // 2)))


def _faults(turns: DataFrame) -> DataFrame:
    """Role initial and fault of every turn, without its text."""
    last = F.coalesce(F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)), F.lit(""))
    initial = F.substring("role", 1, 1)
    rows = turns.select(
        "conv_id",
        "block",
        "at",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
        F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
        F.when(last != "", F.sha2(F.to_json(F.struct("role", "text")), 256)).alias("said"),
    )
    # Counted per task first, so a turn repeated very often is no hot group.
    repeated = rows.where("said IS NOT NULL").groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    repeated = repeated.select(F.col("conv_id").alias("in_conv"), F.col("said").alias("again"), "first")
    joined = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("again")), "left")
    fault = F.when(F.col("at") > F.col("first"), "d").otherwise(F.col("fault"))
    return joined.select("conv_id", "block", "at", "role", fault.alias("fault"))


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, TURNS_A_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _repair(conv_id: object, blocks: list[dict]) -> tuple:
    """One row of :func:`find_repairs`."""
    repairs = repair_blocks([(b["role"], b["fault"]) for b in blocks])
    roles, faults = "".join(b["role"] for b in blocks), "".join(b["fault"] for b in blocks)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    audit, places, before = "".join(edits for _, edits in repairs), [], 0
    for b, (state, edits) in zip(blocks, repairs):
        places.append({"block": b["block"], "before": before, "state": state, "edits": edits})
        before += len(edits) - edits.count("D")
    late = sum(fault == "t" and edit != "D" for fault, edit in zip(faults, audit.replace("I", "")))
    cost = 3 * audit.count("D") + 2 * (audit.count("I") + audit.count("R")) + late
    return conv_id, *map(faults.count, "bdt"), illegal, cost, audit, places


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of :func:`ordered_turns`.

    Returns ``conv_id``, the counts ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` (neighbouring roles that may not follow each other), ``cost``, ``audit``
    (all edit letters) and ``blocks``: for each block of turns its number, the turns
    that the repaired conversation has before it, the state there and its edits."""
    letters = lambda name: F.array_join(F.transform("rows", lambda r: r[name]), "").alias(name)
    blocks = (
        _faults(turns)
        .groupBy("conv_id", "block")
        .agg(F.array_sort(F.collect_list(F.struct("at", "role", "fault"))).alias("rows"))
        .select("conv_id", "block", letters("role"), letters("fault"))
    )
    # Two letters a turn, the size of the audit itself.
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "role", "fault"))).alias("blocks"))
    place = pa.struct({"block": pa.int64(), "before": pa.int64(), "state": pa.int32(), "edits": pa.string()})
    counts = {name: pa.int64() for name in ("blank", "duplicate", "truncated", "illegal", "cost")}
    out = pa.schema({"conv_id": _arrow_type(turns, "conv_id"), **counts, "audit": pa.string(), "blocks": pa.list_(place)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_repair(row["conv_id"], row["blocks"]) for batch in batches for row in batch.to_pylist()), out)

    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in counts)
    places = "array<struct<block: long, before: long, state: int, edits: string>>"
    return saved(whole.mapInArrow(run, f"conv_id {kind}, {columns}, audit string, blocks {places}"), "repairs")


def _edited(rows: Iterable[dict]) -> Iterator[tuple]:
    """Repaired turns from a stream in which the edits of each block stand before its turns."""
    conv, place, state, edits = None, 0, 0, deque()
    for row in chain(rows, [None]):
        while edits and edits[0] == "I":
            edits.popleft()
            state = _WANTED[state]
            yield conv, place, "I", _ROLES[state], ""
            place += 1
        if row is None:
            return
        if row["edits"] is not None:
            conv, place, state, edits = row["conv_id"], row["before"], row["state"], deque(row["edits"])
            continue
        edit, role = edits.popleft(), row["role"]
        if edit != "D":
            state = _WANTED[state] if edit == "R" else _KEPT[state][role[0]]
            yield conv, place, edit, _ROLES[state] if edit == "R" else role, row["text"]
            place += 1


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``
    (I, K or R), ``role`` and ``text``.

    ``turns`` and ``repairs`` come from :func:`ordered_turns` and :func:`find_repairs`."""
    edits = repairs.select("conv_id", F.inline("blocks")).withColumn("at", F.lit(-1).cast("long"))
    stream = turns.select("conv_id", "block", "at", "role", "text").unionByName(edits, allowMissingColumns=True)
    stream = stream.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "at")
    out = pa.schema({"conv_id": _arrow_type(turns, "conv_id"), "place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_edited(row for batch in batches for row in batch.to_pylist()), out)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return stream.mapInArrow(run, f"conv_id {kind}, place long, edit string, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by line feeds.

    ``turns`` has ``conv_id``, ``place`` (from 0), ``role`` and ``text``.  A digest needs
    its turns one after another: they stream through one task, a batch at a time."""
    stream = turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    out = pa.schema({"conv_id": _arrow_type(turns, "conv_id"), "digest": pa.string()})

    def digests(rows: Iterator[dict]) -> Iterator[tuple]:
        conv, digest = None, None
        for row in rows:
            line = f"{row['role']}:{row['text']}".encode()
            if row["place"]:
                digest.update(b"\n" + line)
                continue
            if digest:
                yield conv, digest.hexdigest()
            conv, digest = row["conv_id"], hashlib.sha256(line)
        if digest:
            yield conv, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digests(row for batch in batches for row in batch.to_pylist()), out)

    return stream.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of every conversation.

    ``turns`` has ``conv_id``, ``turn`` (whole number), ``role`` and ``text``; other
    columns are ignored.  ``conversations`` may name in ``conv_id`` further ones to list.
    Of several faults of a turn the first counts: blank (no character but white space),
    duplicate (same role and text earlier in the conversation), truncated (last
    character other than white space is none of ``.!?``).  Returns ``conv_id``, ``gaps``
    (missing turn numbers between the smallest and the largest), ``blank``,
    ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit`` and
    ``repaired_sha256``.

    A null text is blank; a null role is one that never fits; null turn numbers come
    first and leave no gap; null ids form one conversation.  A conversation without
    turns has zeros, no edits and the digest of no text.  An empty table gives no rows.
    """
    numbers = turns.select("conv_id", F.col("turn").cast("long").alias("turn")).distinct()
    gaps = numbers.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    ordered = ordered_turns(turns)
    repairs = find_repairs(ordered)
    digests = conversation_digests(repaired_turns(ordered, repairs))
    listed = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    report = listed.distinct()
    for part in (gaps, repairs.drop("blocks"), digests):
        part = part.withColumnRenamed("conv_id", "_of")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("_of")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.lit(hashlib.sha256(b"").hexdigest())
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", empty).alias("repaired_sha256"))
