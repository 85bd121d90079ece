"""Repair of chat conversations by weighted interval parsing.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns by turns: ``(s?(ua)+)?`` by the initials of the roles.
Keeping a turn is free, another role costs 3, deleting it 4, inserting an
empty turn 3, and each truncated turn that stays 3 more.  Blank and repeated
turns must go.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import batched, chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.common import stored

KEEP, REROLE, INSERT, DELETE = "KRID"
COSTS = {KEEP: 0, REROLE: 3, INSERT: 3, DELETE: 4}
TRUNCATED_COST = 3
BLANKS = " \t\n\v\f\r"

# The nonterminals of the grammar name what stands before and after a span: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = AROUND = range(4)
TURNS = {"s": [(NOTHING, SYSTEM)], "u": [(NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
NEW_TURNS = TURNS["u"] + TURNS["a"]
WHOLE = [(NOTHING, NOTHING), (NOTHING, ASSISTANT)]
# Turns parsed as one span by one task; longer conversations are put together from such spans.
SPAN = 4096

# Cheapest repair of a span for each nonterminal: its cost and its edits.
Cell = dict[tuple[int, int], tuple[int, str]]


def _add(cell: Cell, pair: tuple[int, int], repair: tuple[int, str]) -> None:
    if pair not in cell or repair < cell[pair]:
        cell[pair] = repair


def _join(left: Cell, right: Cell) -> Cell:
    """Cheapest repairs of two neighbouring spans together; of equal costs, the edits that sort first."""
    both: Cell = {}
    for (before, middle), (cost, edits) in left.items():
        for after in AROUND:
            if repair := right.get((middle, after)):
                _add(both, (before, after), (cost + repair[0], edits + repair[1]))
    return both


def _insertions() -> Cell:
    """Closure of the insertions between two turns."""
    nothing: Cell = {(s, s): (0, "") for s in AROUND}
    closure = one = nothing | {pair: (COSTS[INSERT], INSERT) for pair in NEW_TURNS}
    for _ in AROUND:
        closure = _join(closure, one)
    return closure


INSERTIONS = _insertions()


@lru_cache
def _turn(initial: str, fault: str) -> Cell:
    """Repairs of one turn, with the insertions before it."""
    cell: Cell = {(s, s): (COSTS[DELETE], DELETE) for s in AROUND}
    if fault in "-t":
        extra = TRUNCATED_COST * (fault == "t")
        for pair in TURNS.get(initial, []):
            _add(cell, pair, (COSTS[KEEP] + extra, KEEP))
        for pair in NEW_TURNS:
            _add(cell, pair, (COSTS[REROLE] + extra, REROLE))
    return _join(INSERTIONS, cell)


def _combine(cells: list[Cell]) -> Cell:
    """Join neighbouring spans until one is left.

    As the nonterminals name both sides, every derivation can be cut between
    any two turns, so one cut of each span finds the same minimum as all cuts.
    """
    while len(cells) > 1:
        cells = [_join(*pair) if len(pair) == 2 else pair[0] for pair in batched(cells, 2)]
    return cells[0]


@lru_cache(maxsize=10_000)
def parse_span(initials: str, faults: str) -> Cell:
    """Cheapest repairs of a span, from one character a turn: the role's initial, and ``-`` or the fault's initial."""
    return _combine([_turn(*turn) for turn in zip(initials, faults)])


def whole_repair(cells: list[Cell]) -> tuple[int, str]:
    """Cost and edits of the best repair of a conversation, from the cells of its spans."""
    cell = _combine([*cells, INSERTIONS])
    return min(cell[pair] for pair in WHOLE if pair in cell)


def _ordered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with their ``place`` in the order of conversation, turn, role and text.

    The sort is dealt out by ranges, so a long conversation is spread over several tasks.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"))
    return stored(rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 50))
                  .sortWithinPartitions("id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")


def _with_faults(ordered: DataFrame) -> DataFrame:
    """``id``, ``place``, ``initial`` of the role and first ``fault`` of each turn: blank, duplicate, truncated or none (-)."""
    said = F.rtrim("text", F.lit(BLANKS))
    turns = ordered.select("id", "place", F.substring("role", 1, 1).alias("initial"),
                           F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said"), (said == "").alias("blank"),
                           F.substring(said, -1, 1).isin(".", "!", "?").alias("ended"))
    first = turns.groupBy("id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(~F.col("ended"), "t").otherwise("-")
    return turns.join(first, "place", "left").select(
        "id", "place", F.when(F.col("initial").isin(*TURNS), F.col("initial")).otherwise("x").alias("initial"), fault.alias("fault"))


def _findings(ordered: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest repair."""
    cell_type = "array<struct<before:int,after:int,cost:long,edits:string>>"

    @F.pandas_udf(cell_type)
    def parse(initials: pd.Series, faults: pd.Series) -> pd.Series:
        return pd.Series([[(*pair, *repair) for pair, repair in parse_span(*span).items()] for span in zip(initials, faults)])

    @F.pandas_udf("struct<illegal:long,cost:long,audit:string>")
    def finish(initials: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = []
        for roles, cells in zip(initials, spans):
            cost, audit = whole_repair([{(c["before"], c["after"]): (c["cost"], c["edits"]) for c in cell["cells"]} for cell in cells])
            found.append((sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))), cost, audit))
        return pd.DataFrame(found, columns=["illegal", "cost", "audit"])

    def text(column: str, part: str):
        return F.array_join(F.transform(column, lambda row: row[part]), "")

    spans = (_with_faults(ordered).groupBy("id", F.floor(F.col("place") / SPAN).alias("span"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("rows"))
             .select("id", "span", text("rows", "initial").alias("initials"), text("rows", "fault").alias("faults")))
    parsed = (spans.withColumn("cells", parse("initials", "faults")).groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("span", "initials", "faults", "cells"))).alias("spans"))
              .select("id", text("spans", "initials").alias("initials"), text("spans", "faults").alias("faults"), "spans")
              .withColumn("repair", finish("initials", F.transform("spans", lambda s: F.struct(s["cells"].alias("cells"))))))
    counts = [F.length(F.regexp_replace("faults", f"[^{kind[0]}]", "")).cast("long").alias(kind) for kind in ("blank", "duplicate", "truncated")]
    turns = ordered.groupBy("id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return stored(turns.join(parsed.select("id", *counts, "repair.*"), "id"), "findings")


def _apply(rows):
    """Repaired turns, from rows sorted by conversation and led by its edits (at place -1)."""
    conversation, edits, at, number, role_due = None, "", 0, 0, "user"
    for key, place, role, text in chain(rows, [(None, -1, None, "")]):
        while edits[at:at + 1] == INSERT:
            yield conversation, number, INSERT, role_due, ""
            at, number, role_due = at + 1, number + 1, "assistant" if role_due == "user" else "user"
        if place < 0:
            conversation, edits, at, number, role_due = key, text, 0, 0, "user"
            continue
        if edits[at] != DELETE:
            role = role if edits[at] == KEEP else role_due
            yield conversation, number, edits[at], role, text
            number, role_due = number + 1, "assistant" if role[0] == "u" else "user"
        at += 1


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Findings per conversation, and the turns of the repaired conversations.

    Findings: ``id_col``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``
    (the edits in order: K, R, I, D).  Repaired turns: ``id_col``, ``number``,
    ``edit``, ``role``, ``text``; those of a conversation follow each other in
    one task.

    Turns are taken by turn number, without one first, equal ones by role and
    text.  Null roles and texts count as empty; a role that begins with none
    of s, u, a must change.  Rows without an id are left out.
    """
    ordered = _ordered(turns, id_col, turn_col, role_col, text_col)
    findings = _findings(ordered)

    def edit(batches):
        kinds = []

        def rows():
            for batch in batches:
                kinds.append(batch.schema.field(0).type)
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for part in batched(_apply(rows()), 1000):
            ids, *columns = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kinds[0]), pa.array(columns[0], pa.int64()), *map(pa.array, columns[1:])],
                                             ["id", "number", "edit", "role", "text"])

    kind = ordered.schema["id"].dataType.simpleString()
    led = findings.select("id", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    repaired = (led.union(ordered.select("id", "place", "role", "text")).repartition("id").sortWithinPartitions("id", "place")
                .mapInArrow(edit, f"id {kind}, number long, edit string, role string, text string"))
    return findings.withColumnRenamed("id", id_col), repaired.withColumnRenamed("id", id_col)


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``; reads the turns one by one."""
    def digest(batches):
        current, total = None, None
        for batch in batches:
            ids, digests = [], []
            for key, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if number == 0:
                    if total:
                        ids.append(current)
                        digests.append(total.hexdigest())
                    current, total = key, hashlib.sha256()
                total.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], ["id", "digest"])
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([total.hexdigest()])], ["id", "digest"])

    kind = repaired.schema[id_col].dataType.simpleString()
    return repaired.select(id_col, "number", "role", "text").mapInArrow(digest, f"id {kind}, digest string").withColumnRenamed("id", id_col)
