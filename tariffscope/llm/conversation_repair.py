"""Repair of chat transcripts whose turns are missing, repeated, cut off or given to the wrong side.

A sound conversation is an optional system turn, then user and assistant in turn, ending with the
assistant. The cheapest edits that make one sound are found by dynamic programming over its rows
and four states: nothing written yet, and after a system, user or assistant turn. Of equally cheap
repairs, the one whose letters come first in the alphabet is taken. For that, the nodes that lie on
cheapest ways are ranked by the next 1, 2, 4, ... letters; the rank for twice the length follows
from the ranks of both halves, and pointers double along with them.

A conversation can be longer than a task should hold. Rows are dealt to ranges in order, so a long
conversation is cut into stretches. What a stretch costs from each state to each state, and where
the chosen repair leaves it, are tables of four states, and those are all that is joined up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored

SPACE = "\x20\x09\x0A\x0B\x0C\x0D"
SYSTEM, USER, ASSISTANT, OTHER = range(4)
BLANK, REPEATED, CUT_OFF = 1, 2, 3
#: Costs of an edit: change the role, delete the turn, insert an empty one; and of keeping a turn that is cut off.
REROLE, DELETE, INSERT, KEEP_CUT_OFF = 1, 2, 5, 5
#: Letters of the edits, in the order of the alphabet.
LETTERS = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(4)

#: State after the next turn that may follow each state, and what it costs to end there.
_NEXT = np.array([USER + 1, USER + 1, ASSISTANT + 1, USER + 1])
_FINISH = np.array([0, 2 * INSERT, INSERT, 0])
_NEVER = 1 << 40
#: Whether a role can't come directly after another (first index: the earlier one).
_NOT_AFTER = np.ones((4, 4), bool)
_NOT_AFTER[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = False
#: Rows of a range at most, on average: a task holds the nodes of one range's longest stretch.
ROWS_PER_RANGE = 200_000


class Repair(NamedTuple):
    """``summary``: one row per conversation with its faults, ``cost`` and ``audit`` (the edits'
    letters). ``turns``: the repaired rows in the order of (``part``, ``place``)."""

    summary: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair the conversations of ``turns(conv_id, turn, role, text)``; other columns are ignored.

    Rows are taken by ``turn``, nulls first; rows of one turn keep the order of the table. Null
    roles and texts count as one space. A row is blank without a character other than ASCII white
    space, else repeated if its role and text came earlier, else cut off if its last such character
    isn't a full stop, exclamation or question mark. Blank and repeated rows are deleted. Keeping
    a row costs 0, changing its role 1, deleting it 2, inserting an empty turn 5, and a row that is
    cut off costs 5 unless deleted. ``gaps`` are turn numbers missing between the first and last;
    ``illegal`` counts neighbours whose roles can't follow each other.

    A conversation of which nothing is left has a summary and no turns; an empty table gives two
    empty ones.
    """
    rows = stored(turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                               F.monotonically_increasing_id().alias("row")), "turns")
    ordered = _in_order(rows)
    facts = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", CUT_OFF))])
    stretches = stored(ordered.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("place", "row", "role", "fault"))).alias("rows")).select(
        "conv_id", "part", *[F.col(f"rows.{c}").alias(c) for c in ("row", "role", "fault")]), "stretches")
    edits = stored(_with_ends(stretches).mapInArrow(_edit, EDITS), "edits")

    before = F.lag("last").over(Window.partitionBy("conv_id").orderBy("part"))
    audits = edits.withColumn("joint", F.coalesce(_illegal(before, F.col("first")), F.lit(0))).groupBy("conv_id").agg(
        F.sum(F.col("illegal") + F.col("joint")).alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda a: a["audit"]), "").alias("audit"))
    written = edits.select("conv_id", "part", F.posexplode(F.arrays_zip("kept", "roles"))).select(
        "conv_id", "part", F.col("pos").alias("place"), F.col("col.kept").alias("row"), F.col("col.roles").alias("new_role"))
    source = rows.select("row", "role", "text")
    repaired = written.join(source, "row").select("conv_id", "part", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        written.where("row is null").select("conv_id", "part", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))
    return Repair(facts.join(audits, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired)


def _illegal(a, b):
    return F.when((a == SYSTEM) & (b == USER) | (a == USER) & (b == ASSISTANT) | (a == ASSISTANT) & (b == USER), 0).when(a.isNotNull() & b.isNotNull(), 1)


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows without their texts, dealt in order to ranges (``part``), with ``place``, role code and fault.

    Whether a row came earlier is told by the first place of each role and text, so a turn that is
    repeated very often doesn't gather in one task.
    """
    said = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("row")]
    ranges = max(rows.count() // ROWS_PER_RANGE + 1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = stored(rows.select(
        "conv_id", "turn", "row", role.alias("role"), F.xxhash64("role", "text").alias("h"), F.xxhash64("text", F.lit(1), "role").alias("i"),
        F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(0).alias("fault"))
        .repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "placed")
    new = placed.groupBy("conv_id", "h", "i").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") != BLANK) & F.col("new").isNull(), REPEATED).otherwise(F.col("fault"))
    return placed.join(new, "place", "left").select("conv_id", "turn", "row", "role", "part", "place", fault.alias("fault"))


# --- stretches of long conversations -------------------------------------------------------

def _with_ends(stretches: DataFrame) -> DataFrame:
    """Add ``ahead``, the cost of finishing from each state after the stretch, and ``entry``, the
    state in which the chosen repair reaches it. Conversations of one stretch need no joining up."""
    several = stretches.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
    long = stored(stretches.join(several, "conv_id", "left_semi"), "long-conversations")
    crossed = long.mapInArrow(_cross, "conv_id long, part int, costs array<long>")
    ahead = stored(crossed.groupBy("conv_id").applyInPandas(_costs_ahead, "conv_id long, part int, ahead array<long>, final boolean"), "costs-ahead")
    left = long.join(ahead, ["conv_id", "part"]).mapInArrow(_leave, "conv_id long, part int, exits array<int>")
    entry = left.groupBy("conv_id").applyInPandas(_entries, "conv_id long, part int, entry int")
    return stretches.join(ahead.join(entry, ["conv_id", "part"]), ["conv_id", "part"], "left").select(
        "conv_id", "part", "row", "role", "fault", "ahead", F.coalesce("final", F.lit(True)).alias("final"), F.coalesce("entry", F.lit(0)).alias("entry"))


def _costs_ahead(stretches: pd.DataFrame) -> pd.DataFrame:
    """One row per range of rows that the conversation reaches into, with 16 numbers each."""
    stretches = stretches.sort_values("part", ascending=False)
    found, ahead = [], _FINISH
    for costs in stretches["costs"]:
        found.append(ahead.tolist())
        ahead = (np.reshape(costs, (4, 4)) + ahead).min(axis=1)
    return pd.DataFrame({"conv_id": stretches["conv_id"], "part": stretches["part"], "ahead": found, "final": [i == 0 for i in range(len(found))]})


def _entries(stretches: pd.DataFrame) -> pd.DataFrame:
    stretches = stretches.sort_values("part")
    found, state = [], 0
    for exits in stretches["exits"]:
        found.append(state)
        state = int(exits[state])
    return pd.DataFrame({"conv_id": stretches["conv_id"], "part": stretches["part"], "entry": found})


class _Rows(NamedTuple):
    """Rows of a batch of stretches: stretch i has rows cuts[i] to cuts[i + 1]."""

    role: np.ndarray
    fault: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Rows:
        role, fault = batch.column("role"), batch.column("fault")
        size = np.array([len(x) for x in role], np.int64)
        return cls(role.flatten().to_numpy(), fault.flatten().to_numpy(), np.concatenate([[0], np.cumsum(size)]))


def _cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest cost from each state before a stretch to each state after it."""
    for batch in batches:
        rows = _Rows.of(batch)
        ends = np.where(np.eye(4, dtype=bool), 0, _NEVER)
        costs = np.stack([cheapest(rows, np.tile(end, (len(batch), 1)))[0] for end in ends], axis=2)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), pa.array(costs.reshape(-1, 16).tolist(), pa.list_(pa.int64()))],
                                         ["conv_id", "part", "costs"])


def _leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which the least repair leaves a stretch, for each state before it."""
    for batch in batches:
        rows = _Rows.of(batch)
        paths = least_paths(rows, *cheapest(rows, np.array(batch.column("ahead").to_pylist(), np.int64))[1:])
        exits = [paths.end(i, np.arange(4)).tolist() for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), pa.array(exits, pa.list_(pa.int32()))], ["conv_id", "part", "exits"])


# --- the cheapest repair ---------------------------------------------------------------------

def cheapest(rows: _Rows, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs from each state before each stretch, and the arcs of cheapest repairs.

    Row r of stretch i makes the nodes 4 * (r + i) + state, and the end of the stretch four more.
    Of each node, ``arcs`` holds the node that each edit leads to, or -1 if no cheapest repair uses
    it. All stretches take a step at the same time, from their last rows to their first. The third
    result is the first node of each stretch.
    """
    size, state = np.diff(rows.cuts), np.arange(4)
    first = 4 * (rows.cuts[:-1] + np.arange(len(size)))
    arcs = np.full((4 * (len(rows.role) + len(size)), 4), -1, np.int64)
    cost = ahead.astype(np.int64)
    # The state after keeping a row of each role, -1 where it can't follow.
    follow = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1] * 4])
    for step in range(int(size.max(initial=0))):
        active = np.flatnonzero(size > step)
        row = rows.cuts[active + 1] - 1 - step
        here = (first[active] + 4 * (size[active] - 1 - step))[:, None]
        after, fault = cost[active], rows.fault[row][:, None]
        extra = np.where(fault == CUT_OFF, KEEP_CUT_OFF, np.where(fault > 0, _NEVER, 0))
        kept = follow[rows.role[row]]
        ways = np.empty((len(active), 4, 4), np.int64)
        ways[:, :, _DELETE] = after + DELETE
        ways[:, :, _KEEP] = np.where(kept >= 0, np.take_along_axis(after, np.maximum(kept, 0), 1) + extra, _NEVER)
        ways[:, :, _REROLE] = after[:, _NEXT] + extra + REROLE
        ways[:, :, _INSERT] = _NEVER
        best = ways.min(axis=2)
        for _ in range(2):  # one inserted turn, then two
            ways[:, :, _INSERT] = best[:, _NEXT] + INSERT
            best = ways.min(axis=2)
        targets = np.stack([here + 4 + state, here + _NEXT, here + 4 + kept, here + 4 + _NEXT], axis=2)
        arcs[here + state] = np.where((ways == best[:, :, None]) & (best[:, :, None] < _NEVER), targets, -1)
        cost[active] = np.minimum(best, _NEVER)
    return cost, arcs, first


class Paths(NamedTuple):
    """For each node, the edit of the least repair; ``jumps[k]`` leads 2**k edits on."""

    letter: np.ndarray
    jumps: list[np.ndarray]
    first: np.ndarray
    last: np.ndarray

    def end(self, stretch: int, state: np.ndarray) -> np.ndarray:
        node = self.first[stretch] + state
        for jump in self.jumps:
            node = jump[node]
        return node - self.last[stretch]

    def nodes(self, stretch: int, state: int) -> np.ndarray:
        """The nodes on the way from ``state``, in order, by doubling the part that is known."""
        way = np.array([self.first[stretch] + state])
        for jump in self.jumps:
            way = np.concatenate([way, jump[way]])
            if way[-1] >= self.last[stretch]:
                break
        return way[way < self.last[stretch]]


def least_paths(rows: _Rows, arcs: np.ndarray, first: np.ndarray) -> Paths:
    """Choose, at each node, the edit that begins the alphabetically least cheapest repair.

    The edits of one node have different letters, so the first letter fixes the next node. Nodes
    are ranked by their next letter, then by 2, 4, 8, ... letters: the rank of the first half,
    then the rank of the half that begins where it ends. A repair that has ended comes first.
    """
    present = arcs >= 0
    ended = ~present.any(axis=1)
    nodes = np.arange(len(arcs))
    rank = np.where(ended, 0, present.argmax(axis=1) + 1)
    jumps = [np.where(ended, nodes, arcs[nodes, present.argmax(axis=1)])]
    longest = int(np.diff(rows.cuts).max(initial=0)) * 3 + 1  # a row, and two turns inserted before it
    while 1 << len(jumps) - 1 < longest:
        rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    # An edit's place among those of its node: its letter, then the rank of what follows it.
    key = np.where(present, np.arange(4) * (len(arcs) + 1) + rank[arcs], 4 * (len(arcs) + 1))
    return Paths(np.where(ended, -1, key.argmin(axis=1)), jumps, first, first + 4 * np.diff(rows.cuts))


EDITS = "conv_id long, part int, audit string, cost long, illegal long, first int, last int, kept array<long>, roles array<string>"


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen edits of each stretch: its audit and cost, and the rows that it writes (``kept``,
    null for an inserted turn) with their new roles (null: as it was)."""
    by_state = [None, "system", "user", "assistant"]
    for batch in batches:
        rows = _Rows.of(batch)
        final, entry = batch.column("final").to_pylist(), batch.column("entry").to_pylist()
        ahead = np.array([a or _FINISH.tolist() for a in batch.column("ahead").to_pylist()], np.int64)
        costs, arcs, first = cheapest(rows, ahead)
        paths = least_paths(rows, arcs, first)
        source = batch.column("row").flatten().to_numpy()
        illegal = _NOT_AFTER[rows.role[:-1], rows.role[1:]]
        found = []
        for i, (begin, end) in enumerate(zip(rows.cuts[:-1].tolist(), rows.cuts[1:].tolist())):
            way = paths.nodes(i, entry[i])
            letters, states = paths.letter[way].tolist(), (paths.jumps[0][way] % 4).tolist()
            reached = int(paths.end(i, np.array(entry[i])))
            written = [(None if k == _INSERT else r, None if k == _KEEP else by_state[t])
                       for k, r, t in zip(letters, source[way // 4 - i].tolist(), states) if k != _DELETE]
            while final[i] and reached in (SYSTEM + 1, USER + 1):
                reached = int(_NEXT[reached])
                letters.append(_INSERT)
                written.append((None, by_state[reached]))
            spent = costs[i, entry[i]] - (0 if final[i] else ahead[i, reached])
            found.append(("".join(LETTERS[k] for k in letters), int(spent), int(illegal[begin:end - 1].sum()), int(rows.role[begin]),
                          int(rows.role[end - 1]), [r for r, _ in written], [role for _, role in written]))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), *map(pa.array, zip(*found), kinds)],
                                         ["conv_id", "part", "audit", "cost", "illegal", "first", "last", "kept", "roles"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written ``role:text`` with line feeds between turns.

    A digest needs the text in order, so one task reads a conversation's turns, one after another,
    and holds only a batch of them.
    """
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").select(
        "conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(_digest, "conv_id long, sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield _digested(done)
    yield _digested([(current, digest.hexdigest())] if digest else [])


def _digested(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.string())], ["conv_id", "sha256"])
