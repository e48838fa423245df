"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  That pattern has four states, and the repair grammar has a symbol
for each pair of them: ``(p, r)`` derives any rows that can be edited to lead from
``p`` to ``r``.  Its rules are in Chomsky normal form: ``(p, r) -> (p, q) (q, r)`` for
every ``q``, and ``(p, q)`` becomes one row by keeping, renaming or deleting it.
Inserted turns are unit rules, closed beforehand.

Every span of rows has a cell with the cheapest edits for each symbol, and cells are
combined bottom-up by the length of their spans.  As ``q`` may be any state, a span
can be derived whole from any cut in two, so one cut for each span is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfold.llm.staging import stage

#: Costs of renaming a turn's role, of deleting or inserting a turn, and of keeping one that is cut off.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: From which state a role's initial leads to which.
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SHORT_SPAN = 8

Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together: least cost, then the first audit in the alphabet."""
    out: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for (at, r), (more, rest) in right.items():
            if at == q and ((p, r) not in out or (cost + more, audit + rest) < out[p, r]):
                out[p, r] = cost + more, audit + rest
    return out


def _closure() -> Cell:
    """What can be reached by inserted turns alone."""
    one = {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    stay = {(p, p): (0, "") for p in range(4)}
    closed = stay
    for _ in range(4):
        longer = combine(closed, one)
        closed = {step: min(cell[step] for cell in (closed, longer) if step in cell) for step in closed | longer}
    return closed


INSERTED = _closure()


def row_cell(code: str) -> Cell:
    """The cell of one row.

    ``code`` is the initial of its role, as a capital if its text is cut off, ``x`` for
    other roles, or ``d`` for a row that must be deleted.
    """
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if code != "d":
        extra = CUT_OFF if code.isupper() else 0
        cell |= {step: (RENAME + extra, "R") for role in "ua" for step in STEPS[role]}
        cell |= {step: (extra, "K") for step in STEPS.get(code.lower(), [])}
    return combine(combine(INSERTED, cell), INSERTED)


def _doubled(cells: list[Cell]) -> Cell:
    """One cell of many neighbours: spans double in length until one is left."""
    while len(cells) > 1:
        cells = [combine(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=1 << 15)
def _short(codes: str) -> Cell:
    return _doubled([row_cell(code) for code in codes])


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given a letter for each row as in :func:`row_cell`.

    The audit has a letter for each edit: K keep, R rename, D delete, I insert.
    """
    if not codes:
        return 0, ""
    cell = _doubled([_short(codes[k : k + SHORT_SPAN]) for k in range(0, len(codes), SHORT_SPAN)])
    return min(cell[START, end] for end in (START, ASSISTANT) if (START, end) in cell)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("print")]


def with_prints(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, print``: the rows with a digest of their text; a null role or text is one blank."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text"))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumn("print", F.md5("text"))


def examine(rows: DataFrame) -> DataFrame:
    """Faults of each conversation, and its ``codes`` for :func:`cheapest`, from rows of :func:`with_prints`.

    One shuffle serves all steps.  Only a letter for each row is gathered.
    """
    blank, sound = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.substring("role", 1, 1)
    narrow = rows.select("conv_id", "turn", "role", "print", initial.alias("initial"), blank.alias("blank"), (~sound).alias("cut")).repartition("conv_id")
    whole = Window.partitionBy("conv_id").orderBy(*_order())
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy(F.col("turn").asc_nulls_first())) > 1
    narrow = narrow.withColumn("again", again)
    narrow = narrow.withColumns({"place": F.row_number().over(whole), "before": F.lag("initial").over(whole), "last_turn": F.lag("turn").over(whole)})
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut"), "truncated")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    gone = F.col("blank") | F.col("again")
    code = F.when(gone, "d").when(F.col("cut"), F.upper(known)).otherwise(known)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))
    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    narrow = narrow.withColumns({"fault": fault, "code": code, "new_turn": new_turn, "illegal": illegal})
    return narrow.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.expr("listagg(code, '') within group (order by place)").alias("codes"),
    )


def plan_repairs(examined: DataFrame) -> DataFrame:
    """Replace ``codes`` by ``cost`` and ``audit`` of the cheapest repair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest(codes or "") for codes in batch["codes"].to_pylist()]
            kept = batch.drop_columns(["codes"])
            columns = [*kept.columns, pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "cost", "audit"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in examined.schema if f.name != "codes")
    return examined.mapInArrow(run, f"{fields}, cost long, audit string")


class _Editor:
    """Applies one conversation's audit to its rows as they come by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, START

    def _step(self, role: str | None = None) -> str:
        """The role of the next turn of the sound pattern."""
        if role is not None and role[:1] == "s" and self.state == START:
            self.state = SYSTEM
            return role
        self.state = ASSISTANT if self.state == USER else USER
        return ROLES[self.state] if role is None else role

    def inserted(self) -> Iterator[tuple[str, str]]:
        """Turns inserted before the next row, or after the last one."""
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._step(), ""

    def row(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._step(role if edit == "K" else None), text


def repair(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, place, role, text``, from rows of :func:`with_prints` and their ``audit``.

    Each conversation passes through one task in order, after its audit; only the
    audit is held in memory.  Partitions come out sorted by conversation and place.
    """
    heads = plans.select("conv_id", F.lit(False).alias("is_row"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("print"), F.col("audit").alias("text"))
    both = heads.unionByName(rows.withColumn("is_row", F.lit(True)))
    order = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *_order()).select("conv_id", "is_row", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, conv, place = _Editor(""), None, 0
        for batch in batches:
            out = []
            for new, is_row, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "is_row", "role", "text")), strict=True):
                if is_row:
                    turns = editor.row(role, text)
                else:
                    out += [(conv, place + k, *turn) for k, turn in enumerate(editor.inserted())]
                    editor, conv, place, turns = _Editor(text), new, 0, ()
                for turn in turns:
                    out.append((conv, place, *turn))
                    place += 1
            yield _turns(out, batch.schema.field("conv_id").type)
            last = batch.schema.field("conv_id").type
        if editor.audit:
            yield _turns([(conv, place + k, *turn) for k, turn in enumerate(editor.inserted())], last)

    return order.mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


def _turns(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()), strict=True)], ["conv_id", "place", "role", "text"])


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a digest of each conversation's ``role:text`` lines, from the result of :func:`repair`."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for new, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = new, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_rows(done, batch.schema.field("conv_id").type)
            last = batch.schema.field("conv_id").type
        if digest:
            yield _digest_rows([(conv, digest.hexdigest())], last)

    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.string()), strict=True)], ["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the result.

    Reads ``conv_id, turn, role, text`` and returns ``conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit, repaired_sha256``.  Rows are taken by turn, null
    turns first, then by role and text digest, so repeated rows stand side by side and
    all but one are duplicates.  A null role or text is one blank, and rows with a null
    ``conv_id`` are one conversation.  ``gaps`` counts turn numbers that are missing
    between the first and the last.
    """
    rows = with_prints(conversations)
    plans = stage(plan_repairs(examine(rows)), "repair-plans")
    found = digests(repair(rows, plans)).withColumnRenamed("conv_id", "_conv")
    nothing = hashlib.sha256().hexdigest()
    joined = plans.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(nothing)))

