"""Repairs conversations so that turns alternate, with the fewest and cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Turns are kept, given the other role, deleted or
inserted.  A dynamic program goes through the turns and keeps the cheapest edits
for each state that the conversation can be in.

Its edits are written as letters, and equal costs are decided by the letters' order.
The letters form a tree in which edits that begin alike share nodes.  Each node knows
its ancestors 1, 2, 4, ... letters back and a rolling hash of the letters down to
it, so two lists of edits are compared by finding where they part in a few jumps.
The letters before that place are then compared too, as far as they are not shared.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tapewire.functions.shipping import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

# States of a conversation: nothing yet, after the system's, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Costs beyond those of another state from which a state can no longer win: whatever
# follows it can follow the other one too, for that much more at most.
_LEADS = {(START, ASSISTANT): 3, (START, USER): 5, (SYSTEM, ASSISTANT): 0, (SYSTEM, USER): 2}
# Letters in the tree from which those that all states share are settled.
SETTLE_AT = 1 << 12

PRIME = (1 << 61) - 1
BASE = 1_000_003


class EditTree:
    """Lists of edits that share what they begin with; a list is the number of its last node."""

    def __init__(self, base: int = BASE):
        self.base = base
        self.parent, self.letter, self.size, self.hash, self.back = [0], [""], [0], [0], [()]

    def add(self, edits: int, letter: str) -> int:
        """``edits`` followed by one more."""
        back, k = [edits], 0
        while k < len(self.back[back[k]]):
            back.append(self.back[back[k]][k])
            k += 1
        self.parent.append(edits)
        self.letter.append(letter)
        self.size.append(self.size[edits] + 1)
        self.hash.append((self.hash[edits] * self.base + ord(letter)) % PRIME)
        self.back.append(tuple(back))
        return len(self.parent) - 1

    def first(self, edits: int, size: int) -> int:
        """The first ``size`` of ``edits``."""
        while self.size[edits] > size:
            edits = self.back[edits][(self.size[edits] - size).bit_length() - 1]
        return edits

    def sorts_before(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` sort before those of ``b``."""
        size = min(self.size[a], self.size[b])
        x, y = self.first(a, size), self.first(b, size)
        parted = None
        if self.hash[x] != self.hash[y]:
            k = len(self.back[x])
            while k:
                k -= 1
                if k < len(self.back[x]) and self.hash[self.back[x][k]] != self.hash[self.back[y][k]]:
                    x, y = self.back[x][k], self.back[y][k]
            parted, x, y = (x, y), self.parent[x], self.parent[y]
        # Equal hashes are no proof: look at all letters up to the node that both share.
        while x != y:
            if self.letter[x] != self.letter[y]:
                parted = x, y
            x, y = self.parent[x], self.parent[y]
        if parted is None:
            return self.size[a] < self.size[b]
        return self.letter[parted[0]] < self.letter[parted[1]]

    def letters(self, edits: int) -> str:
        out = []
        while edits:
            out.append(self.letter[edits])
            edits = self.parent[edits]
        return "".join(reversed(out))


class Repair:
    """The cheapest edits of one conversation, whose turns are told one by one."""

    def __init__(self, settle_at: int = SETTLE_AT):
        self.tree, self.settle_at, self.limit = EditTree(), settle_at, settle_at
        self.best: dict[int, tuple[int, int]] = {START: (0, 0)}
        self._insert()

    def _offer(self, best: dict[int, tuple[int, int]], state: int, cost: int, edits: int, letter: str) -> None:
        known = best.get(state)
        if known and known[0] < cost:
            return
        edits = self.tree.add(edits, letter)
        if not known or cost < known[0] or self.tree.sorts_before(edits, known[1]):
            best[state] = cost, edits

    def _insert(self) -> None:
        # One more round of insertions would return to a state for a higher cost.
        before = dict(self.best)
        for state in (START, SYSTEM, ASSISTANT):
            if state in before:
                self._offer(self.best, USER, before[state][0] + COSTS[INSERT], before[state][1], INSERT)
        cost, edits = self.best[USER]
        self._offer(self.best, ASSISTANT, cost + COSTS[INSERT], edits, INSERT)

    def turn(self, initial: str, unusable: bool, truncated: bool) -> str:
        """Take the next turn: its role's initial, whether it must go, and whether it breaks off.

        Returns the edits that are settled by now and were not returned before.
        """
        best: dict[int, tuple[int, int]] = {}
        for state, (cost, edits) in self.best.items():
            self._offer(best, state, cost + COSTS[DELETE], edits, DELETE)
            if unusable:
                continue
            cost += TRUNCATED_COST * truncated
            wanted, then = ("a", ASSISTANT) if state == USER else ("u", USER)
            if initial == wanted:
                self._offer(best, then, cost + COSTS[KEEP], edits, KEEP)
            elif initial == "s" and state == START:
                self._offer(best, SYSTEM, cost + COSTS[KEEP], edits, KEEP)
            self._offer(best, then, cost + COSTS[REROLE], edits, REROLE)
        self.best = best
        self._insert()
        for (state, other), lead in _LEADS.items():
            if state in self.best and self.best[state][0] > self.best[other][0] + lead:
                del self.best[state]
        return self._settle() if len(self.tree.parent) > self.limit else ""

    def _settle(self) -> str:
        """The letters that all states share; a new tree starts behind them."""
        texts = {state: self.tree.letters(edits) for state, (_, edits) in self.best.items()}
        low, high = min(texts.values()), max(texts.values())
        shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), len(low))
        self.tree, nodes = EditTree(), {}
        for state, text in texts.items():
            edits = 0
            for letter in text[shared:]:
                edits = nodes.get((edits, letter)) or nodes.setdefault((edits, letter), self.tree.add(edits, letter))
            self.best[state] = self.best[state][0], edits
        self.limit = self.settle_at + 2 * len(self.tree.parent)
        return low[:shared]

    def result(self) -> tuple[int, str]:
        """Cost of the cheapest edits that leave the conversation complete, and those not settled before."""
        cost, edits = self.best[ASSISTANT]
        if START in self.best:
            other, empty = self.best[START]
            if other < cost or (other == cost and self.tree.sorts_before(empty, edits)):
                cost, edits = other, empty
        return cost, self.tree.letters(edits)


class _Conversation:
    """One conversation on its way through a task: takes its turns and gives the repaired ones."""

    def __init__(self, conv_id):
        self.conv_id, self.repair, self.faults = conv_id, Repair(), dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.waiting: deque[tuple[str, str]] = deque()
        self.audit, self.last_initial, self.place = [], None, 0
        self.role_before, self.first_number, self.last_number, self.numbers = None, None, None, 0

    def add(self, number: int | None, role: str, text: str, blank: bool, repeated: bool, ended: bool) -> list[tuple]:
        if number is not None and number != self.last_number:
            self.first_number = number if self.first_number is None else self.first_number
            self.last_number, self.numbers = number, self.numbers + 1
        fault = "blank" if blank else "duplicate" if repeated else None if ended else "truncated"
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.role_before is not None and self.role_before + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.role_before = initial
        self.waiting.append((role, text))
        return self._edited(self.repair.turn(initial, blank or repeated, fault == "truncated"))

    def _edited(self, edits: str) -> list[tuple]:
        """Rows of the repaired turns that ``edits`` leave."""
        self.audit.append(edits)
        rows = []
        for edit in edits:
            due = "assistant" if self.last_initial == "u" else "user"
            role, text = (due, "") if edit == INSERT else self.waiting.popleft()
            if edit != DELETE:
                role = due if edit == REROLE else role
                self.last_initial = role[:1]
                rows.append((self.conv_id, self.place, role, text, None))
                self.place += 1
        return rows

    def end(self) -> list[tuple]:
        cost, edits = self.repair.result()
        rows = self._edited(edits)
        gaps = self.last_number - self.first_number + 1 - self.numbers if self.numbers else 0
        report = {"gaps": gaps, **self.faults, "cost": cost, "audit": "".join(self.audit)}
        return [*rows, (self.conv_id, None, None, None, report)]


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = f"struct<{', '.join(f'{c}: long' for c in _COUNTS)}, audit: string>"
_REPORT = pa.struct([*((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, report``: the repaired turns, and a report on each conversation.

    ``conversations`` has the columns ``conv_id, turn, role, text``; others are not
    looked at.  Turns are taken by number, those without one first; turns that share
    a number follow by role and text.  A turn's first fault counts: it is blank,
    repeats the role and text of an earlier one, or does not end with a full stop,
    question or exclamation mark.  Blank and repeated turns have to go.

    The rows of a conversation follow one another.  ``place`` counts its repaired
    turns from 0.  Its last row has only a ``report``: the numbers of turns with each
    fault, of missing turn numbers (``gaps``) and of neighbours whose roles cannot follow
    each other (``illegal``), the ``cost``, and the ``audit``, a letter for each edit: D
    deletes, K keeps, R gives a turn the role that is due, I inserts an empty turn.

    NULL roles and texts count as empty; rows with a NULL id are one conversation.
    An empty table gives none.  A conversation streams through one task, which
    holds only the turns whose edits are not settled yet.
    """
    ship_package(conversations.sparkSession)
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    judged = turns.select(
        "*",
        (trimmed == "").alias("blank"),
        (F.row_number().over(alike) > 1).alias("repeated"),
        F.right(trimmed, F.lit(1)).isin(*SENTENCE_ENDS).alias("ended"),
    ).sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    id_type = conversations.schema["conv_id"].dataType

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            types = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.string(), _REPORT]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "place", "role", "text", "report"])

        current = None
        for batch in batches:
            rows = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    rows += current.end() if current else []
                    current = _Conversation(conv_id)
                rows += current.add(*turn)
            yield rows_out(rows)
        if current:
            yield rows_out(current.end())

    return judged.mapInArrow(repair, f"conv_id {id_type.simpleString()}, place long, role string, text string, report {REPORT}")
