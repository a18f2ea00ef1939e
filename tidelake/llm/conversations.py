"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A conversation should be an optional system turn, then user and assistant in turn, ending
with the assistant. The cheapest edits that make it so are found by a Viterbi search over the turns:
for every state of that pattern one survivor is kept, the cheapest edits that lead to it.

Survivors share a tree of edits, each pointing back to the one before it. As soon as all
survivors go back to one edit, everything up to it is settled: it is written out and
forgotten. A conversation of any length thus needs memory for its unsettled turns only. Of equally
cheap edits the first in the order of their initials wins, compared over all that is unsettled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: The pattern ``(s?(ua)+)?``: after nothing, the system, the user and the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
COMPLETE = (START, ASSISTANT)
WANTED = ["user", "user", "assistant", "user"]  # the role that continues each state
LEGAL = {"su", "ua", "au"}


class Edit:
    """One edit, the one before it and those that follow; ``line`` is the turn it leaves."""

    __slots__ = ("before", "kind", "line", "depth", "after")

    def __init__(self, before: Edit | None, kind: str = "", line: str | None = None):
        self.before, self.kind, self.line, self.after = before, kind, line, set()
        self.depth = before.depth + 1 if before else 0
        if before:
            before.after.add(self)


def comes_first(a: Edit, a_kind: str, b: Edit, b_kind: str) -> bool:
    """Whether the edits up to ``a``, then ``a_kind``, are the smaller string of initials."""
    x, y = [a_kind], [b_kind]
    while a is not b:
        if a.depth >= b.depth:
            x.append(a.kind)
            a = a.before
        else:
            y.append(b.kind)
            b = b.before
    return x[::-1] < y[::-1]


class Repair:
    """The search over the turns of one conversation, fed in order."""

    def __init__(self):
        self.root = Edit(None)
        self.best: list[tuple[int, Edit] | None] = [(0, self.root), None, None, None]
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0
        self.insert()

    def add(self, role: str, text: str, delete: bool, truncated: bool) -> None:
        """Every edit of the next turn, from every survivor."""
        found: list[tuple[int, Edit, str, str | None] | None] = [None] * 4

        def offer(state: int, cost: int, before: Edit, kind: str, line: str | None) -> None:
            held = found[state]
            if held is None or cost < held[0] or cost == held[0] and comes_first(before, kind, held[1], held[2]):
                found[state] = (cost, before, kind, line)

        for state, survivor in enumerate(self.best):
            if survivor is None:
                continue
            cost, before = survivor
            offer(state, cost + DELETE_COST, before, DELETE, None)
            if not delete:
                kept = NEXT[state].get(role[:1])
                if kept is not None:
                    offer(kept, cost + truncated * TRUNCATED_COST, before, KEEP, f"{role}:{text}")
                wanted = WANTED[state]
                offer(NEXT[state][wanted[0]], cost + REROLE_COST + truncated * TRUNCATED_COST, before, REROLE, f"{wanted}:{text}")
        old = [s[1] for s in self.best if s]
        self.best = [f and (f[0], Edit(*f[1:])) for f in found]
        for edit in old:
            self.release(edit)
        self.insert()
        self.settle()

    def insert(self) -> None:
        """Empty turns after the present one; a second one can only be the assistant's answer."""
        for states in ((START, SYSTEM, ASSISTANT), (USER,)):
            for state in states:
                if self.best[state] is None:
                    continue
                cost, before = self.best[state]
                wanted = WANTED[state]
                to, cost = NEXT[state][wanted[0]], cost + INSERT_COST
                held = self.best[to]
                if held is None or cost < held[0] or cost == held[0] and comes_first(before, INSERT, held[1], ""):
                    self.best[to] = (cost, Edit(before, INSERT, f"{wanted}:"))
                    if held:
                        self.release(held[1])

    def release(self, edit: Edit) -> None:
        """Forget an edit that no survivor goes back to, and those before it that only it needed."""
        while not edit.after and edit.before and all(s is None or s[1] is not edit for s in self.best):
            edit.before.after.discard(edit)
            edit = edit.before

    def settle(self) -> None:
        """Write out the edits that all survivors share."""
        while len(self.root.after) == 1 and all(s is None or s[1] is not self.root for s in self.best):
            (self.root,) = self.root.after
            self.root.before = None
            self.write(self.root)

    def write(self, edit: Edit) -> None:
        self.audit.append(edit.kind)
        if edit.line is not None:
            self.digest.update(("\n" if self.lines else "").encode() + edit.line.encode())
            self.lines += 1

    def end(self) -> tuple[int, str, str]:
        """Cost, initials of the edits, and the digest of the repaired turns."""
        last = None
        for state in COMPLETE:
            found = self.best[state]
            if found and (last is None or found[0] < last[0] or found[0] == last[0] and comes_first(found[1], "", last[1], "")):
                last = found
        edit, rest = last[1], []
        while edit is not self.root:
            rest.append(edit)
            edit = edit.before
        for edit in reversed(rest):
            self.write(edit)
        return last[0], "".join(self.audit), self.digest.hexdigest()


class Conversation:
    """Counts of faults and the repair of one conversation."""

    def __init__(self):
        self.repair, self.faults, self.illegal = Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}, 0
        self.last_role = self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in LEGAL
        self.last_role = role
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        cost, audit, digest = self.repair.end()
        return gaps, *self.faults.values(), self.illegal, cost, audit, digest


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    Turns are taken by ``turn``, nulls first, ties by role and text. A turn is ``blank`` without any text,
    ``duplicate`` if the same role said the same before, ``truncated`` if it ends without ``.``, ``!``
    or ``?``; the first that holds counts. Blank and duplicate turns are deleted. ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours that can't follow each other. ``audit`` has one letter per edit:
    K keeps a turn, R gives it another role, D deletes it and I inserts an empty one.

    A null role or text counts as one space. A repeated row is a duplicate turn. Roles are told apart by
    their first letter. An empty table gives an empty table; other columns play no part.

    The digest covers a whole conversation in order, so its turns pass through one task, one by one.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"),
    )
    said = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = rows.withColumn("again", F.row_number().over(said) > 1).withColumn(
        "fault", F.when(ending == "", "blank").when(F.col("again"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    )
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text", "again").drop("again")
    schema = f"conversation {rows.schema['conversation'].dataType.simpleString()}, {RESULT}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = None, None
        key, open_ = None, None
        for batch in batches:
            names, types = names or [f.split()[0] for f in schema.split(", ")], types or batch.schema.field(0).type
            done = []
            for own, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if open_ is None or own != key:
                    if open_:
                        done.append((key, *open_.row()))
                    key, open_ = own, Conversation()
                open_.add(*row)
            yield table(done, names, types)
        if open_:
            yield table([(key, *open_.row())], names, types)

    return rows.mapInArrow(run, schema).withColumnRenamed("conversation", conversation)


def table(rows: list[tuple], names: list[str], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)
