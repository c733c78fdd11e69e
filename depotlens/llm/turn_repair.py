"""Cheapest repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A repaired conversation has an optional system turn and then user and
assistant turns in alternation, the assistant last; or nothing at all.  The
turns of a conversation are read once, in order.  For each role that the
repaired conversation can end with so far, the cheapest edits that lead there
survive.  Survivors share their beginnings: each is a leaf of one tree of
edits, which counts the paths through every edit.  Once all survivors go
through the same edit it can't change any more, so it is passed on and
forgotten, and only the unresolved ends of a conversation are held in memory.
Equally cheap edits are compared over their whole unresolved ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
KEPT_TRUNCATED = 5
MADE = {"u": "user", "a": "assistant"}
# The role initials that may follow each one; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
# What it costs at most to go on from the second role just as from the first:
# where the first would keep a system turn the second deletes it, and after a
# user turn an assistant turn is inserted.
REPLACES = [("", "a", COST[DELETE]), ("", "u", COST[DELETE] + COST[INSERT]), ("s", "a", 0), ("s", "u", COST[INSERT])]

EDITS = "conv_id bigint, turn bigint, fault string, edit string, old_role string, role string, text string"
SUMMARY = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,"
    " cost bigint, audit string, repaired_sha256 string"
)
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000


class _Edit:
    """One edit of a tree of edits; ``next`` holds the edits after it that survivors go through."""

    __slots__ = ("before", "kind", "row", "depth", "next", "leaf")

    def __init__(self, before: _Edit | None, kind: str, row: tuple | None):
        self.before, self.kind, self.row = before, kind, row
        self.depth = before.depth + 1 if before else 0
        self.next: list[_Edit] = []
        self.leaf = False
        if before:
            before.next.append(self)


def _precedes(a: tuple, b: tuple) -> bool:
    """Whether path ``a`` comes before ``b``, each an edit and the kind of one more edit after it."""
    (x, last_x), (y, last_y) = a, b
    ends = [last_x], [last_y]
    while x is not y:
        if x.depth >= y.depth:
            ends[0].append(x.kind)
            x = x.before
        else:
            ends[1].append(y.kind)
            y = y.before
    # The initials of the kinds sort as the kinds do.
    return ends[0][::-1] < ends[1][::-1]


class _Repair:
    """The surviving edits of one conversation."""

    def __init__(self):
        self.root = _Edit(None, "", None)
        self.leaves = {"": (0, self.root)}
        self.root.leaf = True
        self._insert()

    def _offer(self, best: dict, state: str, cost: int, before: _Edit, kind: str, row: tuple) -> None:
        old = best.get(state)
        if old is None or cost < old[0] or (cost == old[0] and _precedes((before, kind), old[1:3])):
            best[state] = (cost, before, kind, row)

    def _set(self, leaves: dict[str, tuple[int, _Edit]]) -> None:
        """Make ``leaves`` the survivors, and forget edits that led to others only."""
        for _, edit in leaves.values():
            edit.leaf = True
        kept = {id(edit) for _, edit in leaves.values()}
        for _, edit in self.leaves.values():
            if id(edit) not in kept:
                edit.leaf = False
                while not edit.leaf and not edit.next and edit.before:
                    edit.before.next.remove(edit)
                    edit = edit.before
        self.leaves = leaves

    def _insert(self) -> None:
        """Let survivors insert turns where that is cheaper than what led to a role so far."""
        changed = True
        while changed:
            changed = False
            for state in list(self.leaves):
                cost, edit = self.leaves[state]
                for role in FOLLOWS[state]:
                    if role not in MADE:
                        continue
                    total, old = cost + COST[INSERT], self.leaves.get(role)
                    better = old is None or total < old[0]
                    if not better and total == old[0] and old[1].before:
                        better = _precedes((edit, INSERT), (old[1].before, old[1].kind))
                    if better:
                        made = _Edit(edit, INSERT, (None, None, None, MADE[role], ""))
                        self._set({**self.leaves, role: (total, made)})
                        changed = True

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        best: dict = {}
        for state, (cost, edit) in self.leaves.items():
            self._offer(best, state, cost + COST[DELETE], edit, DELETE, (turn, fault, role, None, None))
            if fault in (BLANK, DUPLICATE):
                continue
            cost += KEPT_TRUNCATED if fault == TRUNCATED else 0
            for to in FOLLOWS[state]:
                if role[:1] == to:
                    self._offer(best, to, cost, edit, KEEP, (turn, fault, role, role, text))
                elif to in MADE:
                    self._offer(best, to, cost + COST[REROLE], edit, REROLE, (turn, fault, role, MADE[to], text))
        self._set({state: (cost, _Edit(*rest)) for state, (cost, *rest) in best.items()})
        self._insert()
        alive = dict(self.leaves)
        for state, other, extra in REPLACES:
            if state in alive and other in alive and alive[state][0] > alive[other][0] + extra:
                del alive[state]
        if len(alive) < len(self.leaves):
            self._set(alive)

    def settled(self) -> Iterator[tuple]:
        """The edits that all survivors now share, each given once."""
        while not self.root.leaf and len(self.root.next) == 1:
            self.root = self.root.next[0]
            self.root.before = None
            yield (self.root.kind, self.root.row)

    def finish(self) -> Iterator[tuple]:
        """The rest of the cheapest edits that leave a complete conversation."""
        ends = [self.leaves[s] for s in COMPLETE if s in self.leaves]
        best = ends[0]
        for cost, edit in ends[1:]:
            if cost < best[0] or (cost == best[0] and _precedes((edit, ""), (best[1], ""))):
                best = (cost, edit)
        path, edit = [], best[1]
        while edit is not self.root:
            path.append((edit.kind, edit.row))
            edit = edit.before
        return reversed(path)


def _fault(text: str, copy: bool) -> str | None:
    bare = text.rstrip(SPACE)
    if not bare:
        return BLANK
    if copy:
        return DUPLICATE
    return None if bare[-1] in ".!?" else TRUNCATED


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = ["conv_id", "turn", "fault", "edit", "old_role", "role", "text"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 5]
    out: list[tuple] = []
    held = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], schema)

    def take(conv, edits) -> None:
        nonlocal held
        for kind, (turn, fault, old_role, role, text) in edits:
            out.append((conv, turn, fault, kind, old_role, role, text))
            held += len(text or "")

    repair = current = None
    for rows in batches:
        for conv, turn, role, text, copy in zip(*(c.to_pylist() for c in rows.columns)):
            if repair is None or conv != current:
                if repair:
                    take(current, repair.finish())
                repair, current = _Repair(), conv
            repair.add(turn, role, text, _fault(text, copy))
            take(conv, repair.settled())
            if len(out) >= BATCH_ROWS or held >= BATCH_CHARS:
                yield batch()
                out, held = [], 0
    if repair:
        take(current, repair.finish())
    if out:
        yield batch()


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair the conversations in ``turns``, one row per edit.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    The turns of a conversation are taken by ``turn``, nulls first, and by role
    and text where that repeats.  A null role or text counts as one space, and
    turns without a ``conv_id`` as one conversation.  The first fault of a turn
    counts: ``blank`` (nothing but white space), ``duplicate`` (the same role
    and text came earlier in the conversation), ``truncated`` (the last
    character other than white space is none of ``.!?``).

    Edits are ``Keep`` (free), ``Rerole`` to user or assistant (costs 1),
    ``Delete`` (2, and required for blank and duplicate turns) and ``Insert``
    of an empty user or assistant turn (5); a truncated turn that stays costs 5
    more.  Among equally cheap edits those first in alphabetical order are
    taken.  An empty table gives no edits.

    Returns ``conv_id, turn, fault, edit, old_role, role, text``: the last two
    are the turn after its edit, null where it was deleted.  A conversation's
    edits stand together and in order.  All its turns pass through one task,
    which holds the unresolved ones only, so its length and that of its texts
    don't matter.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    # One shuffle serves the search for duplicates and the repair, and both sort within it.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same) > 1)
    in_order = marked.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return in_order.mapInArrow(_repaired, EDITS)


class _Summary:
    def __init__(self, conv):
        self.conv = conv
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None
        self.audit: list[str] = []
        self.digest = None

    def add(self, turn, fault, edit, old_role, role, text) -> None:
        self.audit.append(edit[0])
        self.cost += COST[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += KEPT_TRUNCATED if fault == TRUNCATED and edit != DELETE else 0
        if edit != INSERT:
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            if self.digest:
                self.digest.update(b"\n")
            else:
                self.digest = hashlib.sha256()
            self.digest.update(f"{role}:{text}".encode())

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        digest = self.digest or hashlib.sha256()
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), digest.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SUMMARY.split(",")]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    summary = None
    for rows in batches:
        out = []
        for conv, *edit in zip(*(c.to_pylist() for c in rows.columns)):
            if summary is None or conv != summary.conv:
                if summary:
                    out.append(summary.row())
                summary = _Summary(conv)
            summary.add(*edit)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    if summary:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(summary.row(), types)], names)


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which must come straight from ``repair``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns; ``illegal``, the neighbouring turns whose roles can't follow each
    other; the ``cost`` of the edits and their initials in order, ``audit``;
    and ``repaired_sha256``, a digest of the lines ``role:text`` that result.
    The rows are read in passing, so no conversation is gathered.
    """
    return edits.mapInArrow(_summaries, SUMMARY)
