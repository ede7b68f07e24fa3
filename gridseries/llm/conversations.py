r"""Repair of conversations whose structure is damaged, by iterative-deepening A*.

A sound conversation is empty, or has an optional system turn and then user and assistant in turn,
``(s?(ua)+)?`` in initials. Turns are kept, given another role, deleted or inserted, at the costs
below. The cheapest repair is searched depth first: edits are tried in ASCII order under a cost
bound that rises until a path is accepted, so the first one found is the cheapest, and the least in
ASCII order of equally cheap ones. States from which the rest of the bound did not suffice are
remembered, and turns that can't stay as they are give a lower bound for what is left to pay.

The search sees one letter for each turn. Its time grows with the square of a conversation's length:
400 turns take some hundredths of a second, 10,000 about half a minute. Texts are never gathered. They
are sorted, and hashed one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gridseries.session import stash

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: States of a conversation so far: nothing, a system turn, ends with the user, with the assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND = (0, 3)
BLANK = r"\A[\x20\x09-\x0D]*\z"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _moves(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn in ASCII order: initial, turns used up, next state and cost.

    A turn is the initial of its role, in upper case if it is truncated; ``-`` must go; no turn is
    the end.
    """
    after = {role: NEXT[state, role] for role in "sua" if (state, role) in NEXT}
    moves = [("D", 1, state, DELETE)] if turn else []
    moves += [("I", 0, after[role], INSERT) for role in "ua" if role in after]
    if turn and turn != "-":
        cut = TRUNCATED if turn.isupper() else 0
        moves += [("K", 1, after[turn.lower()], cut)] if turn.lower() in after else []
        moves += [("R", 1, after[role], REROLE + cut) for role in "ua" if role in after]
    return moves


MOVES = {turn: [_moves(turn, state) for state in range(4)] for turn in ["", "-", *"suaxSUAX"]}


def lower_bounds(turns: str) -> list[int]:
    """For each turn and the end, the least that the rest can cost.

    Every faulty turn costs its deletion. Two sound turns that follow each other, but for faulty
    ones, and whose roles can't, cost one more edit; no turn counts in two such pairs.
    """
    bounds, faulty, later = [0] * (len(turns) + 1), 0, ""
    pairs = without = 0  # of the turns after this one: all, and all but the next sound one
    for at in range(len(turns) - 1, -1, -1):
        turn = turns[at]
        if turn in "sua":
            clash = later and turn + later not in ("su", "ua", "au")
            pairs, without, later = max(pairs, without + 1 if clash else 0), pairs, turn
        elif turn == "x":
            faulty, later = faulty + REROLE, ""  # it may take the role that is missing between its neighbours
        else:
            faulty += DELETE
        bounds[at] = faulty + pairs
    return bounds


def _descend(turns: str, bound: int, bounds: list[int], failed: list[int]) -> str | None:
    """The first accepted path of edits that costs ``bound`` at most."""
    path, edits = [[0, 0, bound, 0]], [""]
    while path:
        at, state, left, tried = path[-1]
        if at == len(turns) and state in SOUND:
            return "".join(edits)
        moves = MOVES[turns[at : at + 1]][state]
        if tried == len(moves):
            failed[4 * at + state] = left
            path.pop(), edits.pop()
            continue
        path[-1][3] += 1
        edit, used, after, cost = moves[tried]
        if left - cost >= bounds[at + used] and left - cost > failed[4 * (at + used) + after]:
            path.append([at + used, after, left - cost, 0])
            edits.append(edit)
    return None


@lru_cache(maxsize=100_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the least in ASCII order of equally cheap ones."""
    bounds, failed = lower_bounds(turns), [-1] * (4 * len(turns) + 4)
    bound = bounds[0]
    while (edits := _descend(turns, bound, bounds, failed)) is None:
        bound += 1
    return bound, edits


def _faults(rows: DataFrame) -> DataFrame:
    """For each turn: its place and letter, and what it adds to the counts of its conversation."""
    own = Window.partitionBy("conv_id")
    order = own.orderBy("turn", "role", "text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(" "))
    placed = rows.select("conv_id", "turn", F.row_number().over(order).alias("place"), initial.alias("initial"), F.lag(initial).over(order).alias("before"), F.lag("turn").over(order).alias("last"), again.alias("again"), F.coalesce(F.col("text").rlike(BLANK), F.lit(True)).alias("empty"), (~F.col("text").rlike(ENDED)).alias("cut"))
    fault = F.when(F.col("empty"), "blank").when(F.col("again"), "duplicate").when(F.col("cut"), "truncated")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return placed.withColumn("fault", fault).select(
        "conv_id", "turn", "place",
        F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), "-").otherwise(known).alias("letter"),
        *((F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")),
        (~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last"))).alias("fresh"),
    )


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = [cheapest_repair(x.as_py()) for x in batch.column("letters")]
        columns = [batch.column(x) for x in ("conv_id", *COUNTS)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([x for x, _ in plans], pa.int64()), pa.array([x for _, x in plans], pa.string())], names=["conv_id", *COUNTS, "cost", "audit"])


class _Repaired:
    """Hash of one repaired conversation, fed with its turns in order."""

    def __init__(self, audit: str):
        self.edits, self.last, self.hash, self.lines = iter(audit), "", hashlib.sha256(), 0

    def _say(self, role: str, text: str) -> None:
        self.hash.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.last, self.lines = role[:1], self.lines + 1

    def _next_role(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def turn(self, role: str | None, text: str | None) -> None:
        """Apply the edits up to the one that uses up a turn; without a role and text, all that are left."""
        for edit in self.edits:
            if edit == "I":
                self._say(self._next_role(), "")
                continue
            if edit != "D":
                self._say(role if edit == "K" else self._next_role(), text)
            return

    def end(self) -> str:
        self.turn(None, None)
        return self.hash.hexdigest()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted rows: each conversation's report comes first, then its turns."""
    report = current = None
    for batch in batches:
        done = []
        for reports, role, text in zip(*(batch.column(x) for x in ("report", "role", "text")), strict=True):
            if reports.is_valid:
                if report:
                    done.append(report | {"repaired_sha256": current.end()})
                report = reports.as_py()
                current = _Repaired(report["audit"])
            else:
                current.turn(role.as_py(), text.as_py())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if report:
        yield pa.RecordBatch.from_pylist([report | {"repaired_sha256": current.end()}])


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find faults in conversations and the cheapest repair of each.

    ``rows`` has conv_id, turn, role and text; turns are ordered by number (null first), then role
    and text. ``conversations`` may list further conv_id, of which no row is left. Returns one row
    per conversation: ``conv_id``; ``gaps``, numbers missing between the first and last turn;
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no ``.``, ``!`` or ``?``
    at the end), where only a turn's first fault counts; ``illegal``, neighbours whose roles can't
    follow each other; ``cost`` and ``audit``, the cheapest edits' initials; ``repaired_sha256``, the
    hash of the repaired turns as lines ``role:text``. Null texts are blank and null roles are
    unknown ones. Without any rows, or if all go, the hash is that of no text. Rows without a
    conv_id are one conversation. Other columns are not read. ``rows`` is read twice and must be
    the same each time.
    """
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    ids = rows if conversations is None else conversations
    ids = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    faults = _faults(rows).unionByName(ids, allowMissingColumns=True)
    count = lambda x: F.count(F.when(F.col(x), 1)).alias(x)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count(F.when(F.col("fresh"), 1)), F.lit(0)).alias("gaps")
    letters = F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "letter"))))
    found = faults.groupBy("conv_id").agg(gaps, *map(count, COUNTS[1:]), F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("letters"))
    fields = ", ".join(f"{x} long" for x in ("conv_id", *COUNTS, "cost")) + ", audit string"
    reports = stash(found.mapInArrow(_plans, fields), "repairs")

    first = reports.select("conv_id", F.lit(0).alias("part"), F.struct(*reports.columns).alias("report"))
    both = first.unionByName(rows.withColumn("part", F.lit(1)), allowMissingColumns=True)
    lined = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    return lined.mapInArrow(_hashed, fields + ", repaired_sha256 string")
