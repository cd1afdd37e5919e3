"""Cheapest edits that give a conversation its proper order of turns.

A proper conversation is empty, or alternates user and assistant, from a user to an assistant turn, after at most one
system turn. Turns are kept, get another role, are deleted, or empty ones are inserted; blank and repeated turns must go.

The edits are a shortest path over a lattice: a node is a place between two turns with what may come next, an arc is an
edit with its whole-number cost. The path is found by auction. Every node has a price, at most its cost to the end. A path
grows from the start along arcs that its last node's price pays for exactly; where none does, that price rises to the
cheapest arc and the path gives the node up. Nodes of a finished path have converged: their price is their cost. Arcs that
converged prices pay for are tight, and the edits follow the tight arcs, the alphabetically first edit each time.

Long conversations are solved in blocks of turns. A first pass from the last block to the first gives each block the
prices after it, so memory does not grow with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perinatal.llm.streams import batches_of, rows_of

#: Turns per block.
BLOCK = 64
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = r"\x20\x09-\x0D"

# what came last decides what may follow
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Cost of ending after each state: empty turns are added until an assistant turn is last.
END_PRICES = (0, 2 * INSERT, INSERT, 0)

Turn = tuple[str, str | None]  # role and fault
Node = tuple[int, int]  # turns done and state


class Lattice:
    """Prices of one block's nodes; ``prices_after`` are the converged ones behind its last turn."""

    def __init__(self, turns: list[Turn], prices_after: Iterable[int]):
        self.turns = turns
        after = list(prices_after)
        self.price: dict[Node, int] = {(len(turns), state): p for state, p in enumerate(after)}
        self.converged: set[Node] = set(self.price)
        bound = min(after)
        for k in range(len(turns) - 1, -1, -1):
            bound += {None: 0, TRUNCATED: UNFINISHED}.get(turns[k][1], DELETE)
            self.price |= {(k, state): bound for state in range(4)}

    def arcs(self, node: Node) -> list[tuple[str, int, Node]]:
        """The edits possible at a node, in alphabetical order: (initial, cost, next node)."""
        k, state = node
        role, fault = self.turns[k]
        following = _AFTER[state, _NEXT_ROLE[state][0]]
        arcs = [("D", DELETE, (k + 1, state)), ("I", INSERT, (k, following))]
        if fault not in (BLANK, DUPLICATE):
            extra = UNFINISHED if fault else 0
            kept = _AFTER.get((state, role[:1]))
            if kept is not None:
                arcs.append(("K", extra, (k + 1, kept)))
            arcs.append(("R", RELABEL + extra, (k + 1, following)))
        return arcs

    def converge(self, origin: Node) -> int:
        """Auction from ``origin`` until its path meets a converged node; returns the origin's final price."""
        path = [origin]
        while path[-1] not in self.converged:
            node = path[-1]
            cheapest, target = min((cost + self.price[n], n) for _, cost, n in self.arcs(node))
            if self.price[node] < cheapest:
                self.price[node] = cheapest
                if len(path) > 1:
                    path.pop()
            else:
                path.append(target)
        self.converged.update(path)
        return self.price[origin]

    def edits(self, state: int) -> Iterator[tuple[str, int, int, int]]:
        """The cheapest edits from ``state`` on, alphabetically first among equals: (initial, cost, turn's place, state before)."""
        node = (0, state)
        self.converge(node)
        while node[0] < len(self.turns):
            for initial, cost, target in self.arcs(node):
                if self.price[node] == cost + self.price[target] and self.price[target] == self.converge(target):
                    yield initial, cost, *node
                    node = target
                    break
        self.last_state = node[1]


def _with_prices(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Add the prices after each turn's block; turns come from the last to the first."""

    def priced() -> Iterator[tuple]:
        for _, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            prices, block = list(END_PRICES), []
            for row in rows:
                yield *row, prices
                block.append((row[3], row[5]))
                if row[1] % BLOCK == 0 and row[1]:
                    lattice, block = Lattice(block[::-1], prices), []
                    prices = [lattice.converge((0, state)) for state in range(4)]

    return batches_of(priced(), schema)


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation, turns coming from the first to the last."""

    def edits() -> Iterator[tuple]:
        for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            state, number = START, 0
            for _, block in groupby(rows, key=lambda row: row[1] // BLOCK):
                turns = list(block)
                lattice = Lattice([(row[3], row[5]) for row in turns], turns[0][6])
                for initial, cost, k, before in lattice.edits(state):
                    _, _, turn, role, text, fault, _ = turns[k]
                    new_role = role if initial in "KD" else _NEXT_ROLE[before]
                    given = (None, None, "", None) if initial == "I" else (turn, role, text, fault)
                    yield conv_id, number, initial, cost, new_role, given[2], given[0], given[1], given[3]
                    number += 1
                state = lattice.last_state
            while state in (SYSTEM, USER):
                yield conv_id, number, "I", INSERT, _NEXT_ROLE[state], "", None, None, None
                state, number = _AFTER[state, _NEXT_ROLE[state][0]], number + 1

    return batches_of(edits(), schema)


_TURN = [("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]
_PRICED = pa.schema([*_TURN, ("prices", pa.list_(pa.int64()))])
_EDIT = pa.schema(
    [("conv_id", pa.int64()), ("number", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string()),
     ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string())]
)
_EDIT_COLUMNS = "conv_id long, number long, edit string, cost long, role string, text string, turn long, old_role string, fault string"


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row each in the order of ``number``.

    ``conversations`` has (conv_id, turn, role, text). ``edit`` is K (keep), R (give another role), D (delete) or I (insert an
    empty turn). ``role`` and ``text`` are the turn after the edit; ``turn``, ``old_role`` and ``fault`` are null for inserted
    turns. A turn's fault is the first that holds of: blank (only white space), duplicate (same role and text as an earlier
    turn), truncated (does not end in ``.``, ``!`` or ``?``).

    Turns come by number, those without one first, ties by role and text. Null texts are blank, null roles are unknown and
    replaced, and rows without a conv_id are left out, as they belong to no conversation.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "seen")
    turns = turns.repartition("conv_id").withColumn("seen", F.row_number().over(seen)).withColumn("place", F.row_number().over(in_order).cast("long") - 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK)
        .when(F.col("seen") > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), TRUNCATED)
    )
    turns = turns.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))
    priced = turns.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(
        lambda batches: _with_prices(batches, _PRICED), "conv_id long, place long, turn long, role string, text string, fault string, prices array<long>"
    )
    return priced.sortWithinPartitions("conv_id", "place").mapInArrow(lambda batches: _edited(batches, _EDIT), _EDIT_COLUMNS)


_REPORT = pa.schema(
    [("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and the result's hash, from the rows of :func:`repair`.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours in the old order whose roles may not follow each other, and
    ``audit`` strings the edits' initials together. The hash is of the repaired turns as ``role:text`` lines.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]):
                faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
                illegal = total = distinct = 0
                audit, digest, joint = [], hashlib.sha256(), b""
                first = last = before = None
                for _, _, edit, cost, role, text, turn, old_role, fault in rows:
                    total += cost
                    audit.append(edit)
                    if edit != "D":
                        digest.update(joint + f"{role}:{text}".encode())
                        joint = b"\n"
                    if edit == "I":
                        continue
                    if fault:
                        faults[fault] += 1
                    illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                    before = old_role[:1]
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                gaps = last - first + 1 - distinct if first is not None else 0
                yield conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

        return batches_of(reports(), _REPORT)

    kinds = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return edits.select(_EDIT.names).repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInArrow(add_up, kinds)
