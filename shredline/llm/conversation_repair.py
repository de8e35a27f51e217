"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns are kept, given another role or deleted, and empty turns are inserted,
so that the costs are least. Blank and repeated turns always go.

Two passes stream the conversations, so no task ever holds one whole. The first reads turns
last to first and carries, for each state that the turns before may leave, the cost of the best
way on. It writes one number per turn, the best edit for each state, to the shared work folder.
The second reads the turns first to last beside these numbers and edits as they say. Texts are
shuffled once, for the second pass.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .inputs import written

#: Costs of the edits; keeping a turn is free.
CHANGE_ROLE, DELETE, INSERT, KEEP_CUT_OFF = 3, 4, 3, 3

#: What the turns so far leave: nothing, a system turn, an open user turn, complete pairs.
EMPTY, SYSTEM, USER, PAIRS = range(4)
#: State after the turn that each state waits for, and the role of that turn.
NEXT = (USER, USER, PAIRS, USER)
ROLES = ("user", "user", "assistant", "user")
#: Edits by their initials' order, which settles ties.
EDITS = "DIKR"
FAULTS = ("blank", "duplicate", "truncated")
#: Cost of completing each state at the end, by insertions.
AT_END = (0, 2 * INSERT, INSERT, 0)


@lru_cache(maxsize=100_000)
def _step(onward: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs onward from before a turn, less the least of them, and the best edits as base-4 digits.

    ``onward`` are the costs after the turn. They differ by a few units at most, so there are
    few different steps and nearly all come from the cache.
    """
    must_go = fault in ("blank", "duplicate")
    kept = KEEP_CUT_OFF if fault == "truncated" else 0
    best = []
    for state in range(4):
        ways = [(DELETE + onward[state], "D")]
        if not must_go:
            ways.append((CHANGE_ROLE + kept + onward[NEXT[state]], "R"))
            if initial == ROLES[state][0]:
                ways.append((kept + onward[NEXT[state]], "K"))
            elif initial == "s" and state == EMPTY:
                ways.append((kept + onward[SYSTEM], "K"))
        best.append(min(ways))
    for _ in range(3):  # an insertion leads to another state before the same turn
        best = [min(best[state], (INSERT + best[NEXT[state]][0], "I")) for state in range(4)]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), sum(EDITS.index(edit) << 2 * i for i, (_, edit) in enumerate(best))


def _plan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``edits`` to turns that come last to first."""
    conversation, onward = None, AT_END
    for batch in batches:
        edits = []
        for conv, initial, fault in zip(batch["conv"], batch["initial"], batch["fault"], strict=True):
            if conv != conversation:
                conversation, onward = conv, AT_END
            onward, best = _step(onward, initial, fault or None)
            edits.append(best)
        yield batch.drop(columns="initial").assign(edits=edits)


class Edit(NamedTuple):
    conv: str
    step: int
    turn: str | None
    edit: str
    old_role: str | None
    role: str | None
    text: str
    fault: str | None
    cost: int


def _edited(batches: Iterable[pd.DataFrame]) -> Iterator[list[Edit]]:
    """The edits in order; each turn comes after its row of the plan."""
    conversation, state, step = None, EMPTY, 0
    planned: deque[tuple[int, str]] = deque()  # more than one only for equal turns

    def insert() -> Edit:
        nonlocal state, step
        role, state, step = ROLES[state], NEXT[state], step + 1
        return Edit(conversation, step, None, "I", None, role, "", None, INSERT)

    for batch in batches:
        out = []
        for conv, turn, edits, fault, role, text in zip(
                *(batch[c] for c in ("conv", "turn", "edits", "fault", "role", "text")), strict=True):
            if conv != conversation:
                while state in (SYSTEM, USER):
                    out.append(insert())
                conversation, state, step = conv, EMPTY, 0
            if edits >= 0:
                planned.append((edits, fault))
                continue
            edits, fault = planned.popleft()
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                out.append(insert())
            new, cost, step = role, 0, step + 1
            if edit == "D":
                new, cost = None, DELETE
            else:
                if edit == "R":
                    new, cost = ROLES[state], CHANGE_ROLE
                cost += KEEP_CUT_OFF if fault == "truncated" else 0
                state = SYSTEM if edit == "K" and state == EMPTY and role[:1] == "s" else NEXT[state]
            out.append(Edit(conv, step, turn, edit, role, new, text, fault or None, cost))
        yield out
    rest = []
    while state in (SYSTEM, USER):
        rest.append(insert())
    yield rest


def _edit_frames(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (pd.DataFrame(edits, columns=Edit._fields) for edits in _edited(batches))


class _Summary:
    """Counts and digest of one conversation, edit by edit."""

    def __init__(self, conv: str):
        self.conv, self.first, self.last, self.turns, self.before = conv, None, None, 0, None
        self.counts = dict.fromkeys((*FAULTS, "illegal", "cost"), 0)
        self.audit, self.text, self.any = [], hashlib.sha256(), False

    def add(self, e: Edit) -> None:
        self.audit.append(e.edit)
        self.counts["cost"] += e.cost
        if e.fault:
            self.counts[e.fault] += 1
        if e.edit != "I":
            initial = e.old_role[:1]
            self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if e.turn is not None and e.turn != self.last:
                self.first, self.last, self.turns = self.first or e.turn, e.turn, self.turns + 1
        if e.edit != "D":
            self.text.update(f"{chr(10) if self.any else ''}{e.role}:{e.text}".encode())
            self.any = True

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.counts.values(), "".join(self.audit), self.text.hexdigest())


def _summaries(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    current = None
    for edits in _edited(batches):
        done = []
        for e in edits:
            if current is None or e.conv != current.conv:
                if current:
                    done.append(current.row())
                current = _Summary(e.conv)
            current.add(e)
        yield pd.DataFrame(done, columns=columns)
    if current:
        yield pd.DataFrame([current.row()], columns=columns)


def _streams(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns first to last, each after its row of the plan, whole conversations in one task."""
    turns = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{id_col}`").cast("string")), F.lit("")).alias("conv"),
        F.col(f"`{turn_col}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    ).withColumn("same", F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)))

    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    copies = Window.partitionBy("conv", "same").orderBy("turn")
    facts = turns.select("conv", "turn", "same", F.substring("role", 1, 1).alias("initial"), last.alias("last")).withColumn(
        "copy", F.row_number().over(copies)).withColumn(
        "fault", F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    backwards = facts.repartition("conv").sortWithinPartitions("conv", F.desc("turn"), F.desc("same"), F.desc("copy"))
    plan = written(
        # turns travel as text, as pandas would turn a column with nulls into inexact numbers
        backwards.select("conv", F.col("turn").cast("string").alias("turn"), "same", "copy", "fault", "initial")
        .mapInPandas(_plan, "conv string, turn string, same binary, copy int, fault string, edits int"), "edits")

    planned = plan.select("conv", F.col("turn").cast("long").alias("turn"), "same", "copy", "edits", "fault",
                          F.lit("").alias("role"), F.lit("").alias("text"))
    texts = turns.select("conv", "turn", "same", F.lit(1 << 30).alias("copy"), F.lit(-1).alias("edits"),
                         F.lit("").alias("fault"), "role", "text")
    return planned.unionByName(texts).repartition("conv").sortWithinPartitions("conv", "turn", "same", "copy").select(
        "conv", F.col("turn").cast("string").alias("turn"), "edits", "fault", "role", "text")


def _restored(df: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    conv = F.when(F.col("conv") != "", F.expr("substring(conv, 2)")).cast(rows.schema[id_col].dataType)
    return df.select(conv.alias(id_col), *[c for c in df.columns if c != "conv"])


def repair_edits(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """The cheapest edits of every conversation, in order by ``step`` from 1.

    ``edit`` is K (keep), R (another role), D (delete) or I (insert an empty turn); where several
    ways cost the same, the one whose initials come first in ASCII order is taken. ``old_role``
    is null for inserted turns and ``role`` for deleted ones, so the repaired conversation is the
    rows with a role. ``fault`` is the first that applies: ``blank`` (white space only),
    ``duplicate`` (role and text came earlier), ``truncated`` (does not end in ``.``, ``!`` or ``?``).

    Turns with a null number come first; turns of the same number stand in a fixed order that
    depends on what they say alone. A null role or text is empty, null ids make one
    conversation, and an empty table gives no rows. Other columns are not read.
    """
    schema = ("conv string, step int, turn string, edit string, old_role string, role string, text string, "
              "fault string, cost int")
    edits = _streams(rows, id_col, turn_col, role_col, text_col).mapInPandas(_edit_frames, schema)
    return _restored(edits.withColumn("turn", F.col("turn").cast("long")), rows, id_col)


def repair_summary(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation: what was wrong, what the repair cost and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours
    that may not follow each other. ``audit`` joins the initials of :func:`repair_edits`, and
    ``repaired_sha256`` digests the repaired turns as ``role:text`` lines.
    """
    counts = ", ".join(f"{c} long" for c in ("gaps", *FAULTS, "illegal", "cost"))
    summaries = _streams(rows, id_col, turn_col, role_col, text_col).mapInPandas(
        _summaries, f"conv string, {counts}, audit string, repaired_sha256 string")
    return _restored(summaries, rows, id_col)
