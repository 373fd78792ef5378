"""Conversations with lost, empty, repeated or mislabelled turns, put in order by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every turn is kept, given another role or
deleted, and empty turns can be inserted.  A path through a graph of (turn,
last role) nodes stands for one way to do that.  The weight of an edit is one
whole number: its cost in the high digits, its letter in a low digit of its
own.  The letters' digits come in the order of the edits, and places behind the
last edit stay zero.  The smallest sum is therefore the cheapest way, and among
equally cheap ones that whose letters come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

DELETE, INSERT, KEEP, REROLE = range(1, 5)
LETTERS = {"1": "D", "2": "I", "3": "K", "4": "R"}
# Last roles: none yet, system, user, assistant; and which of them each role may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
MAY_FOLLOW = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
# What else is known of a turn, beside its role.
MUST_GO, TRUNCATED = 4, 8

# Turns decided with one set of digits; an octal digit holds a letter.
STRETCH = 256
PLACES = 2 * STRETCH + 2
BITS = 3
RANK = BITS * PLACES
COST = RANK + BITS
ROWS_AT_ONCE = 50_000


def _weight(cost: int, letter: int, place: int) -> int:
    return (cost << COST) + (letter << BITS * (PLACES - 1 - place))


def _offer(paths: list, role: int, path: tuple[int, int], cost: int, letter: int) -> None:
    """Extends a path (sum, number of letters) by one edit, and keeps it if it is the best that ends in `role`."""
    total = path[0] + _weight(cost, letter, path[1])
    if paths[role] is None or total < paths[role][0]:
        paths[role] = (total, path[1] + 1)


def _with_inserts(paths: list) -> list:
    """The best paths if empty turns may be added at their ends."""
    paths = list(paths)
    for role in (USER, ASSISTANT):
        for last in MAY_FOLLOW[role]:
            if paths[last]:
                _offer(paths, role, paths[last], 2, INSERT)
    return paths


def _after_turn(paths: list, turn: int) -> list:
    """The best paths after one more turn."""
    after = [None] * 4
    for last, path in enumerate(_with_inserts(paths)):
        if path is None:
            continue
        _offer(after, last, path, 3, DELETE)
        if turn & MUST_GO:
            continue
        extra = 1 if turn & TRUNCATED else 0
        if last in MAY_FOLLOW.get(turn & 3, ()):
            _offer(after, turn & 3, path, extra, KEEP)
        for role in (USER, ASSISTANT):
            if last in MAY_FOLLOW[role]:
                _offer(after, role, path, 2 + extra, REROLE)
    return after


def _letters(path: tuple[int, int]) -> str:
    digits = f"{path[0] & (1 << RANK) - 1:0{PLACES}o}"[: path[1]]
    return digits.translate(str.maketrans(LETTERS))


def cheapest_edits(turns: bytes) -> str:
    """The letters of the cheapest edits: D delete, I insert, K keep, R give another role.

    A turn is a byte: its role from 0 (none of the three) to `ASSISTANT`, plus
    `MUST_GO` and `TRUNCATED`.

    Long conversations are decided in stretches.  Between two of them each
    path's letters are replaced by their rank in the alphabet.  All paths then
    cover the same turns and end with one, so none of them is the beginning of
    another, and their ranks stay right whatever follows.  Time and memory grow
    with the number of turns.
    """
    paths: list = [(0, 0), None, None, None]
    ranked = [START]
    stretches = []
    for start in range(0, len(turns), STRETCH):
        for turn in turns[start : start + STRETCH]:
            paths = _after_turn(paths, turn)
        if start + STRETCH < len(turns):
            stretches.append({role: (ranked[path[0] >> RANK & 7], _letters(path)) for role, path in enumerate(paths) if path})
            ranked = sorted(stretches[-1], key=lambda role: paths[role][0] & (1 << COST) - 1)
            for rank, role in enumerate(ranked):
                paths[role] = (paths[role][0] >> COST << COST | rank << RANK, 0)
    last = min(path for role, path in enumerate(_with_inserts(paths)) if path and role in (START, ASSISTANT))
    pieces, role = [_letters(last)], ranked[last[0] >> RANK & 7]
    for stretch in reversed(stretches):
        role, letters = stretch[role]
        pieces.append(letters)
    return "".join(reversed(pieces))


def checked_turns(conversations: DataFrame) -> DataFrame:
    """`conv_id, turn, role, text, place, fault, joins` for every row of `conversations`.

    NULL roles and texts count as one blank.  `place` numbers the rows of a
    conversation from 1 by `turn`, NULL first, equal ones by role and text.
    `fault` is the first that applies: `blank` (nothing but white space),
    `duplicate` (role and text seen earlier) or `truncated` (no `.`, `!` or `?`
    at the end).  `joins` says whether the role may follow the one before it.
    """
    lines = conversations.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    ).repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    in_order = Window.partitionBy("conv_id").orderBy(by_turn, "role", "text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    body = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(body == "", "blank").when(F.col("again"), "duplicate").when(~F.right(body, F.lit(1)).isin(*".!?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    return lines.withColumn("again", again).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.row_number().over(in_order).cast("long").alias("place"),
        fault.alias("fault"),
        F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au").alias("joins"),
    )


def _edited(turns: bytes) -> dict[str, np.ndarray]:
    """The cheapest edits of one conversation as columns; 0 stands for none."""
    edits = np.frombuffer(cheapest_edits(turns).encode(), np.uint8)
    given, stays = edits != ord("I"), edits != ord("D")
    place = np.where(given, np.cumsum(given), 0)
    known = np.concatenate(([0], np.frombuffer(turns, np.uint8)))[place]
    position = np.where(stays, np.cumsum(stays), 0)
    system = bool((known[position == 1] & 3 == SYSTEM).any() and edits[position == 1][0] == ord("K"))
    role = np.where((position - system) % 2 == 1, USER, ASSISTANT)
    cost = np.select([edits == ord("D"), edits == ord("K")], [3, 0], 2) + (stays & (known & TRUNCATED > 0))
    new_role = np.where(np.isin(edits, [ord("I"), ord("R")]), role, 0)
    return {"step": np.arange(1, len(edits) + 1), "edit": edits, "place": place, "role": new_role, "position": position, "cost": cost}


def planned_edits(checked: DataFrame) -> DataFrame:
    """`conv_id, step, edit, place, new_role, position, cost`: the cheapest edits of each conversation, in order.

    `place` is that of the turn in `checked`, NULL for inserted ones;
    `position` is its place afterwards, NULL for deleted ones.  `new_role` is
    set where a role is given.  Tasks read a conversation as a stream, of which
    they hold one byte for each turn.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    known = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", TRUNCATED)
    signs = checked.select("conv_id", "place", (role + F.coalesce(known, F.lit(0))).cast("int").alias("sign"))
    conv_id = checked.schema["conv_id"].dataType.simpleString()

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[dict] = []
        ids: list = []
        rows = 0

        def columns() -> pa.RecordBatch:
            of = {name: np.concatenate([one[name] for one in ready]) for name in ready[0]}
            numbers = pa.array(np.repeat(np.arange(len(ids)), [len(one["step"]) for one in ready]))
            names = {"edit": np.array([chr(code) for code in range(128)]), "role": np.array(["", "system", "user", "assistant"])}
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, batch.schema.field("conv_id").type).take(numbers),
                    pa.array(of["step"]),
                    pa.array(names["edit"][of["edit"]]),
                    pa.array(of["place"], mask=of["place"] == 0),
                    pa.array(names["role"][of["role"]], mask=of["role"] == 0),
                    pa.array(of["position"], mask=of["position"] == 0),
                    pa.array(of["cost"].astype(np.int64)),
                ],
                ["conv_id", "step", "edit", "place", "new_role", "position", "cost"],
            )

        for conversation, turns, batch in _streamed(batches, "sign"):
            ready.append(_edited(bytes(turns)))
            ids.append(conversation)
            rows += len(ready[-1]["step"])
            if rows >= ROWS_AT_ONCE:
                yield columns()
                ready, ids, rows = [], [], 0
        if ready:
            yield columns()

    ordered = signs.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    schema = f"conv_id {conv_id}, step long, edit string, place long, new_role string, position long, cost long"
    return ordered.mapInArrow(decide, schema)


def _streamed(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple]:
    """Each conversation of sorted batches, with all its values of a small number column as bytes."""
    current, values, batch = None, None, None
    for batch in batches:
        ids, column = batch["conv_id"].to_pylist(), bytes(batch[name].to_pylist())
        start = 0
        for at in range(1, len(ids) + 1):
            if at < len(ids) and ids[at] == ids[start]:
                continue
            if values is not None and ids[start] != current:
                yield current, values, batch
                values = None
            current, values = ids[start], (values or bytearray()) + column[start:at]
            start = at
    if values is not None:
        yield current, values, batch


def repaired_turns(checked: DataFrame, edits: DataFrame) -> DataFrame:
    """`edits` with the `role` and `text` that their turns have afterwards; deleted turns keep theirs."""
    given = checked.select("conv_id", "place", "role", "text")
    return edits.join(given, ["conv_id", "place"], "left").select(
        *edits.columns, F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """`conv_id, cost, audit, repaired_sha256` per conversation, hashed as its turns stream by."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "cost", "audit", "repaired_sha256"]
        current = None
        for batch in batches:
            done = []
            for conv_id, edit, cost, line in zip(*(batch[name].to_pylist() for name in ("conv_id", "edit", "cost", "line"))):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = [conv_id, 0, bytearray(), hashlib.sha256(), b""]
                current[1] += cost
                current[2] += edit.encode()
                if line is not None:
                    current[3].update(current[4] + line)
                    current[4] = b"\n"
            yield finished(done, batch.schema, names)
        if current:
            yield finished([current], batch.schema, names)

    def finished(done: list, schema: pa.Schema, names: list[str]) -> pa.RecordBatch:
        rows = [(conv_id, cost, audit.decode(), hashed.hexdigest()) for conv_id, cost, audit, hashed, _ in done]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    line = F.when(F.col("position").isNotNull(), F.concat("role", F.lit(":"), "text").cast("binary"))
    ordered = repaired.select("conv_id", "step", "edit", "cost", line.alias("line"))
    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    return (
        ordered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(digest, f"conv_id {conv_id}, cost long, audit string, repaired_sha256 string")
    )


def _filled(column: str, value: object) -> Column:
    return F.coalesce(column, F.lit(value)).alias(column)


def repair_report(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row for each `conv_id` of `conversations`, and of `expected` if given: faults, and what repair does.

    `gaps` counts turn numbers missing between the first and the last, `blank`,
    `duplicate` and `truncated` the rows by fault, `illegal` the rows whose role
    may not follow the one before.  `cost` is that of the cheapest edits and
    `audit` their letters; `repaired_sha256` is the hash of the repaired
    conversation, written as lines of `role:text`.  A conversation without rows
    has zeros, an empty audit and the hash of the empty string.
    """
    checked = staged(checked_turns(conversations), "checked-turns")
    repaired = repaired_turns(checked, staged(planned_edits(checked), "conversation-edits"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = checked.groupBy("conv_id").agg(
        span.alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("joins")).alias("illegal"),
    )
    ids = (conversations if expected is None else expected).select("conv_id").distinct()
    found = ids.join(faults, "conv_id", "left").join(_digests(repaired), "conv_id", "left")
    return found.select(
        "conv_id",
        *[_filled(name, 0) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        _filled("audit", ""),
        _filled("repaired_sha256", hashlib.sha256().hexdigest()),
    )


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """`conv_id, turn, role, text`: all conversations in order, with turns numbered from 0."""
    checked = staged(checked_turns(conversations), "checked-turns")
    repaired = repaired_turns(checked, planned_edits(checked)).where("position is not null")
    return repaired.select("conv_id", (F.col("position") - 1).alias("turn"), "role", "text")
