"""Repairing the turn structure of conversations at least cost.

A conversation should be an optional system turn followed by pairs of a user and
an assistant turn. Every turn can be kept, given another role or deleted, and
empty turns can be inserted; the cheapest edits are found by dynamic programming
over the four states of that pattern.

The vector of what is still to pay from each state, less its minimum, takes only
a few values. So its change over every block of ``BLOCK`` turns is computed once
and looked up afterwards (the method of the Four Russians). A conversation is
walked from its end in whole blocks; then each block is opened again, first to
last, to choose the edits. As all later costs are known by then, ties always go
to the edits that sort first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

#: Role classes by initial, and faults in the order in which they count.
ROLES = "sua"
FINE, CUT_OFF, REPEATED, BLANK = range(4)

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, 0): _SYSTEM, (_START, 1): _USER, (_SYSTEM, 1): _USER, (_ASSISTANT, 1): _USER, (_USER, 2): _ASSISTANT}
_WANTED = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_END = (0, 2 * INSERT, INSERT, 0)

# A turn's code is 4 * fault + role; roles that are none of ROLES are 3.
_CODES, _SKIP = 16, 16


def edits(state: int, code: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and next state, in the order of the letters."""
    fault, role = divmod(code, 4)
    yield "D", DELETE, state
    if fault < REPEATED:
        extra = TRUNCATED if fault == CUT_OFF else 0
        if (state, role) in _AFTER:
            yield "K", extra, _AFTER[state, role]
        yield "R", REROLE + extra, _WANTED[state]


class Transitions:
    """Changes of the normalised cost vector over single turns and over all blocks of turns."""

    def __init__(self, block: int = BLOCK):
        self.block, self.vectors, known = block, [_END], {_END: 0}
        steps, costs = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for code in range(_CODES):
                found = [min(cost + vector[to] for _, cost, to in edits(state, code)) for state in range(4)]
                for _ in range(2):  # one or two turns may be inserted before this one
                    found = [min(cost, INSERT + found[_WANTED[state]]) for state, cost in enumerate(found)]
                least = min(found)
                found = tuple(cost - least for cost in found)
                if found not in known:
                    known[found] = len(self.vectors)
                    self.vectors.append(found)
                row.append((known[found], least))
            row.append((known[vector], 0))  # filling in front of the first turn
            steps.append([to for to, _ in row])
            costs.append([cost for _, cost in row])
        self.step, self.step_cost = np.array(steps), np.array(costs)
        self.jump, self.jump_cost = self.step, self.step_cost
        for _ in range(block - 1):
            first = np.arange(_CODES + 1)[None, :, None]
            self.jump_cost = (self.jump_cost[:, None] + self.step_cost[self.jump[:, None], first]).reshape(len(steps), -1)
            self.jump = self.step[self.jump[:, None], first].reshape(len(steps), -1)

    def cheapest(self, codes: np.ndarray) -> tuple[int, str]:
        """Least cost of a conversation and the letters of its edits."""
        filled = np.concatenate([np.full(-len(codes) % self.block, _SKIP), codes]).reshape(-1, self.block)
        blocks = filled @ (_CODES + 1) ** np.arange(self.block)[::-1]
        at, cost, behind = 0, 0, []
        for block in blocks[::-1].tolist():
            behind.append(at)
            cost += int(self.jump_cost[at, block])
            at = int(self.jump[at, block])
        cost += self.vectors[at][_START]
        state, letters = _START, []
        for turns, after in zip(filled.tolist(), reversed(behind)):
            inside = [after]
            for code in reversed(turns):
                inside.append(int(self.step[inside[-1], code]))
            for i, code in enumerate(turns):
                if code != _SKIP:
                    state = self._choose(letters, state, code, inside[-1 - i], inside[-2 - i])
        while _END[state]:
            letters.append("I")
            state = _WANTED[state]
        return cost, "".join(letters)

    def _choose(self, letters: list[str], state: int, code: int, here: int, after: int) -> int:
        before, behind = self.vectors[here], self.vectors[after]
        gained = int(self.step_cost[after, code])
        while True:
            for letter, cost, to in edits(state, code):
                if letter > "I" and before[state] == INSERT + before[_WANTED[state]]:
                    break
                if before[state] + gained == cost + behind[to]:
                    letters.append(letter)
                    return to
            letters.append("I")
            state = _WANTED[state]


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with unknown roles and texts as one space, and a digest that tells equal ones."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    return turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
    )


def _code(role: Column, text: Column, repeated: Column) -> Column:
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", BLANK).when(repeated, REPEATED).when(~last.isin(".", "!", "?"), CUT_OFF).otherwise(FINE)
    )
    kind = F.lit(len(ROLES))
    for i, initial in enumerate(ROLES):
        kind = F.when(role.startswith(initial), i).otherwise(kind)
    return (4 * fault + kind).cast("tinyint")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Parts of batches that belong to one conversation; a long one comes in several parts."""
    for batch in batches:
        if batch.num_rows:
            ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            for low, high in zip(cuts, cuts[1:]):
                yield ids[low], batch.slice(low, high - low)


PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _plan(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    table, current, parts = Transitions(), None, []
    names = ["conv_id", *(column.split()[0] for column in PLAN.split(", "))]

    def finished() -> pa.RecordBatch:
        codes = np.concatenate([codes for codes, _ in parts])
        turns = np.concatenate([turns for _, turns in parts])  # ascending
        faults, roles = codes // 4, codes % 4
        pairs = roles[:-1] * 4 + roles[1:]
        gaps = int(turns[-1] - turns[0] - np.count_nonzero(np.diff(turns))) if len(turns) else 0
        counts = [int(np.count_nonzero(faults == fault)) for fault in (BLANK, REPEATED, CUT_OFF)]
        row = [gaps, *counts, int(np.count_nonzero(~np.isin(pairs, [1, 6, 9]))), *table.cheapest(codes)]
        return pa.record_batch([pa.array([current], kind), *([x] for x in row)], names=names)

    for conversation, part in _stretches(batches):
        if parts and conversation != current:
            yield finished()
            parts = []
        current = conversation
        codes = part.column("code").to_numpy().astype(np.int64)
        parts.append((codes, part.column("turn").drop_null().to_numpy()))
    if parts:
        yield finished()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns (conv_id, turn, role, text)``.

    Turns are taken in ascending order, those without a number first, equal
    numbers by role. Each turn's first fault counts: ``blank`` (no visible
    character), ``duplicate`` (role and text stood earlier), ``truncated`` (the
    last visible character does not end a sentence). ``gaps`` is how many turn
    numbers are missing, ``illegal`` how many neighbours have roles that may not
    follow each other. ``audit`` has a letter for each edit: Keep, Delete,
    Rerole or Insert. A null role or text is taken as one space; rows without a
    conversation are ignored, as are other columns.
    """
    rows = _ordered(turns)
    earlier = Window.partitionBy("conv_id", "digest").orderBy("turn")
    coded = (
        rows.select("conv_id", "turn", F.substring("role", 1, 64).alias("role"), "digest", _code(F.col("role"), F.col("text"), F.lit(False)).alias("code"))
        .repartition("conv_id")
        .withColumn("nth", F.row_number().over(earlier))
        .withColumn("code", F.expr(f"cast(if(nth > 1 and code < {4 * REPEATED}, {4 * REPEATED} + code % 4, code) as tinyint)"))
        .sortWithinPartitions("conv_id", "turn", "role", "digest")
        .select("conv_id", "turn", "code")
    )
    kind = turns.schema["conv_id"].dataType
    arrow = pa.string() if kind.simpleString() == "string" else pa.int64()
    return coded.mapInArrow(lambda batches: _plan(batches, arrow), f"conv_id {kind.simpleString()}, {PLAN}")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit streamed turns; the row before a conversation's first turn holds its letters."""
    letters, at, tail, state = "", 0, 0, _START
    for _, part in _stretches(batches):
        out: list[tuple[int, str, str, str]] = []

        def insert(row: int) -> None:
            nonlocal at, state
            while letters[at : at + 1] == "I":
                state, at = _WANTED[state], at + 1
                out.append((row, _NAMES[state], "", "I"))

        columns = (part.column(name).to_pylist() for name in ("kind", "role", "text"))
        for row, (kind, role, text) in enumerate(zip(*columns)):
            if kind == 0:
                letters, at, tail, state = text, 0, len(text.rstrip("I")), _START
                continue
            insert(row)
            letter, at = letters[at], at + 1
            if letter == "K":
                state = _AFTER[state, ROLES.index(role[0])]
            elif letter == "R":
                state = _WANTED[state]
                role = _NAMES[state]
            if letter != "D":
                out.append((row, role, text, letter))
            if at == tail:  # turns inserted at the end
                insert(row)
        if out:
            rows, *found = (pa.array(column) for column in zip(*out))
            yield pa.record_batch([part.column("conv_id").take(rows), *found], names=["conv_id", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, role, text, edit``, the turns of each in order.

    ``plans`` comes from :func:`plan_repairs`. Turns are streamed, so a
    conversation of any length needs no more memory than its letters.
    """
    rows = _ordered(turns).withColumn("kind", F.lit(1))
    nothing = F.lit(None)
    first = plans.select(
        "conv_id", nothing.cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
        nothing.cast("binary").alias("digest"), F.lit(0).alias("kind"),
    )
    ordered = rows.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(_apply, f"conv_id {kind}, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, found = None, None
    for conversation, part in _stretches(batches):
        if found is None or conversation != current:
            if found is not None:
                yield pa.record_batch([last, [found.hexdigest()]], names=["conv_id", "repaired_sha256"])
            current, found = conversation, hashlib.sha256()
        else:
            found.update(b"\n")
        lines = zip(part.column("role").to_pylist(), part.column("text").to_pylist())
        found.update("\n".join(f"{role}:{text}" for role, text in lines).encode())
        last = part.column("conv_id").slice(0, 1)
    if found is not None:
        yield pa.record_batch([last, [found.hexdigest()]], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Plan and checksum of the repaired text for each ``conv_id`` of ``conversations``.

    The checksum is over lines of ``role:text``. A conversation without turns
    needs no edits and has the checksum of an empty text.
    """
    plans = plan_repairs(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    sums = repaired_turns(turns, plans).mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string")
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    found = ids.join(plans, "conv_id", "left").join(sums, "conv_id", "left")
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
