"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. Logs lose turns, repeat them, empty them, cut them off or mix up roles.
The cheapest edits that lead back to a sound conversation are found in one pass over its
turns (Viterbi): for each state a conversation can be in, the cheapest edits so far survive.

All survivors hang in one tree of edits, whose nodes count what refers to them. An edit that
no survivor descends from is freed at once. As soon as all survivors share an ancestor, the
edits up to it are settled and leave the tree. So a task holds only the last few, unsettled
turns of a conversation, however long it is. Equally cheap edits are compared letter by
letter along their whole unsettled ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What it costs to leave a turn in that breaks off.
TRUNCATED_COST = 3
#: States after the turns so far, and where a role's initial leads from each of them.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {"u": "user", "a": "assistant"}
SOUND_ENDS = (EMPTY, ASSISTANT)
#: Neighbouring roles that may follow each other.
SOUND_PAIRS = ("su", "ua", "au")

SPACE = " \t\n\x0b\x0c\r"
EDITS_DDL = "step long, edit string, cost long, turn long, role string, text string, fault string, illegal boolean"


class _Edit:
    """A node of the tree: an edit, the one before it, and how many edits and survivors
    refer to it."""

    __slots__ = ("before", "letter", "cost", "role", "row", "refs")

    def __init__(self, before: _Edit | None, letter: str, cost: int, role: str | None, row: tuple | None) -> None:
        self.before, self.letter, self.cost, self.role, self.row, self.refs = before, letter, cost, role, row, 0
        if before is not None:
            before.refs += 1


class Repair:
    """The cheapest edits of one conversation, whose turns are given one after another."""

    def __init__(self) -> None:
        self.settled = _Edit(None, "", 0, None, None)
        self.settled.refs = 1
        self.survivors: dict[int, tuple[int, _Edit]] = {EMPTY: (0, self.settled)}
        self._insert(self.survivors)

    def _letters(self, edit: _Edit) -> str:
        letters = []
        while edit is not self.settled:
            letters.append(edit.letter)
            edit = edit.before
        return "".join(reversed(letters))

    def _offer(self, states: dict[int, tuple[int, _Edit]], state: int, total: int, before: _Edit, letter: str, cost: int, role: str | None, row: tuple | None) -> bool:
        """Let an edit survive in a state if it is the cheapest there, or the first by its
        letters of those equally cheap."""
        old = states.get(state)
        total += cost
        if old and (old[0] < total or (old[0] == total and self._letters(old[1]) <= self._letters(before) + letter)):
            return False
        edit = _Edit(before, letter, cost, role, row)
        edit.refs = 1
        states[state] = total, edit
        if old:
            self._release(old[1])
        return True

    def _release(self, edit: _Edit) -> None:
        edit.refs -= 1
        while not edit.refs and edit is not self.settled:
            edit = edit.before
            edit.refs -= 1

    def _insert(self, states: dict[int, tuple[int, _Edit]]) -> None:
        """Let empty turns follow, as long as that reaches a state more cheaply."""
        changed = True
        while changed:
            changed = False
            for initial, role in ROLES.items():
                for state, reached in LEADS[initial].items():
                    if state in states:
                        changed |= self._offer(states, reached, *states[state], INSERT, COST[INSERT], role, None)

    def add(self, row: tuple, role: str, fault: str | None) -> Iterator[_Edit]:
        """Take the next turn, and return the edits that are settled by it."""
        states: dict[int, tuple[int, _Edit]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (total, edit) in self.survivors.items():
            self._offer(states, state, total, edit, DELETE, COST[DELETE], role, row)
            if fault in ("blank", "duplicate"):
                continue
            if state in (leads := LEADS.get(role[:1], {})):
                self._offer(states, leads[state], total, edit, KEEP, extra, role, row)
            for initial, new in ROLES.items():
                if state in LEADS[initial]:
                    self._offer(states, LEADS[initial][state], total, edit, REROLE, COST[REROLE] + extra, new, row)
        self._insert(states)
        # After an assistant's turn all can follow that can follow a system turn, and also what
        # can follow nothing, if one more turn is deleted. Dearer survivors can never win.
        whole = states[ASSISTANT][0]
        for state, margin in ((SYSTEM, 0), (EMPTY, COST[DELETE])):
            if state in states and states[state][0] > whole + margin:
                self._release(states.pop(state)[1])
        for _, edit in self.survivors.values():
            self._release(edit)
        self.survivors = states
        return self._settle(states[ASSISTANT][1]) if self.settled.refs == 1 else iter(())

    def _settle(self, edit: _Edit) -> Iterator[_Edit]:
        path = []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        while path and self.settled.refs == 1:
            self.settled = path.pop()
            self.settled.before = None
            yield self.settled

    def end(self) -> Iterator[_Edit]:
        """The remaining edits of the cheapest sound conversation."""
        ends = [self.survivors[s] for s in SOUND_ENDS if s in self.survivors]
        _, edit = min(ends, key=lambda e: (e[0], self._letters(e[1])))
        path = []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        return reversed(path)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` with each turn's first fault: 'blank' (no text),
    'duplicate' (role and text stand earlier in the conversation), 'truncated' (the text
    does not end a sentence), or null."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    said = F.rtrim("text", F.lit(SPACE))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(said == "", "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("fault", fault)


def repair_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns`` (``conv_id, turn, role,
    text``) sound: ``conv_id``, ``step`` (from 0), ``edit``, its ``cost``, and the turn it
    leaves: ``turn, role, text``, with the turn's ``fault`` and whether its role may not
    follow the one before it (``illegal``).

    'K' keeps a turn, 'R' gives it another role, 'D' deletes it, 'I' inserts an empty turn.
    Blank and repeated turns are always deleted. Of equally cheap edits those come first
    whose letters do. Turns stand in the order of ``turn``, nulls first, then of role and
    text. A null role or text counts as an empty one, and null conversation ids are one
    conversation. Other columns are ignored, an empty table gives an empty result.

    A conversation passes through one task in order, but never stands in memory as a whole."""
    order = [F.asc_nulls_first("turn"), "role", "text", F.col("fault").eqNullSafe("duplicate")]
    faults = with_faults(turns)
    ordered = faults.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    schema = StructType([faults.schema["conv_id"], *StructType.fromDDL(EDITS_DDL)])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, repair, step, last_role, out, id_type = None, None, 0, None, [], pa.int64()

        def note(settled: Iterator[_Edit]) -> None:
            nonlocal step
            for e in settled:
                turn, text, fault, illegal = e.row or (None, "", None, None)
                out.append((now, step, e.letter, e.cost, turn, e.role, text, fault, illegal))
                step += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 9
            types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, turn, role, text, fault in zip(*([v.as_py() for v in c] for c in batch.columns), strict=True):
                if repair is None or conv_id != now:
                    if repair is not None:
                        note(repair.end())
                    now, repair, step, last_role = conv_id, Repair(), 0, None
                illegal = last_role is not None and last_role[:1] + role[:1] not in SOUND_PAIRS
                last_role = role
                note(repair.add((turn, text, fault, illegal), role, fault))
                if len(out) >= 2000:
                    yield batch_of(out)
                    out.clear()
        if repair is not None:
            note(repair.end())
        yield batch_of(out)

    return ordered.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", "fault").mapInArrow(edits, schema)


def repair_summary(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired: ``conv_id``; ``gaps``,
    turn numbers missing between the first and the last; the turns that were ``blank``,
    ``duplicate`` or ``truncated``; ``illegal`` neighbours; ``cost`` and ``audit`` (letters of
    the edits); and a digest of the repaired turns."""
    step = F.struct("step", "edit", F.concat_ws(":", "role", "text").alias("told"))
    all_steps = repair_edits(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(step)).alias("steps"),
    )
    left = F.filter("steps", lambda s: s["edit"] != DELETE)
    return all_steps.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.col("steps.edit"), "").alias("audit"),
        F.sha2(F.array_join(left["told"], "\n"), 256).alias("repaired_sha256"),
    )
