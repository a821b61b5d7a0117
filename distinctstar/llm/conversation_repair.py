"""Cheapest repair of damaged conversations.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn, or nothing at all.  Rows are kept, given another role, deleted
or joined by empty turns, so that the whole costs least.  Four costs describe
what the rest of a conversation takes: if nothing, a system, a user or an
assistant turn came before it.

The costs are worked out from the last row to the first, and long conversations
are cut into segments that do this at the same time.  Each segment first assumes
that the conversation ends with it.  Where the costs that its right neighbour
then finds differ from this assumption by more than a constant, the segment runs
again from them, but only until its costs differ from its earlier ones by a
constant: from there on the earlier choices hold.  This goes on until all
segments agree.  The edits are then read off from the first row to the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distinctstar.llm.frames import stored

SEGMENT_ROWS = 5_000
#: Stands for a missing conv_id inside the repair.
NO_ID = -(2**63)
WHITE_SPACE = "\t\n\x0b\x0c\r "

NEW_ROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What came last: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that a changed role or an inserted turn brings, by what came before.
EXPECTED = (USER, USER, ASSISTANT, USER)
#: Which turns may follow each other.
FOLLOWS = {(NOTHING, SYSTEM), (NOTHING, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Costs behind the last row: a lone system turn needs two more turns, a user turn one.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: A row as one byte: its role's initial, whether its text is cut off, and whether it must go.
CUT_OFF, MUST_GO = 4, 8

Costs = tuple[int, int, int, int]

SEGMENT_SCHEMA = ("conv_id long, part int, segment int, bytes binary, rows array<long>, illegal long, first int, last int, "
                  "after array<int>, before array<int>")
TRACED_SCHEMA = "conv_id long, part int, segment int, cost long, audit string, roles string, rows array<long>"


def _options(after: Costs, row: int, came: int) -> list[tuple[str, int, int]]:
    """(edit, cost to the end, what then came last) for each way to deal with a row."""
    found = [("D", DELETE + after[came], came)]
    if not row & MUST_GO:
        extra = TRUNCATED if row & CUT_OFF else 0
        if (came, row & 3) in FOLLOWS:
            found.append(("K", extra + after[row & 3], row & 3))
        found.append(("R", NEW_ROLE + extra + after[EXPECTED[came]], EXPECTED[came]))
    return found


@cache
def _before(after: Costs, row: int) -> Costs:
    """The costs before a row, given those behind it; turns may be inserted before the row."""
    direct = [min(cost for _, cost, _ in _options(after, row, came)) for came in range(4)]
    user, assistant = min(direct[USER], INSERT + direct[ASSISTANT]), min(direct[ASSISTANT], INSERT + direct[USER])
    return min(direct[NOTHING], INSERT + user), min(direct[SYSTEM], INSERT + user), user, assistant


@cache
def _earlier(after: Costs, row: int) -> Costs:
    """The costs before a row without the constant that they share."""
    costs = _before(after, row)
    least = min(costs)
    return tuple(c - least for c in costs)


@cache
def _edits(after: Costs, row: int, came: int) -> tuple[str, str, int, int]:
    """The edits at a row: their initials, the roles that they bring, their cost and what then came last.

    Of equally cheap edits the first by the alphabet is taken.
    """
    audit, roles, cost = "", "", 0
    left = _before(after, row)
    while True:
        ways = [(e, c, then) for e, c, then in _options(after, row, came) if c == left[came]]
        if INSERT + left[EXPECTED[came]] == left[came]:
            ways.append(("I", 0, EXPECTED[came]))
        edit, _, then = min(ways)
        audit += edit
        roles += "--ua"[then] if edit in "IR" else "-"
        if edit != "I":
            spent = {"D": DELETE, "K": 0, "R": NEW_ROLE}[edit]
            return audit, roles, cost + spent + (TRUNCATED if edit != "D" and row & CUT_OFF else 0), then
        cost, came = cost + INSERT, then


def costs_before(rows: bytes, after: Costs) -> Costs:
    for row in reversed(rows):
        after = _earlier(after, row)
    return after


def refitted(rows: bytes, after: Costs, assumed: Costs, before: Costs) -> Costs:
    """The costs before a segment for other costs behind it, run until they meet the earlier run."""
    for row in reversed(rows):
        if after == assumed:
            return before
        after, assumed = _earlier(after, row), _earlier(assumed, row)
    return after


def trace(rows: bytes, after: Costs, came: int, ends: bool) -> tuple[str, str, int, int]:
    """The cheapest edits of a segment, as ``_edits`` gives them for a row; ``ends`` if the conversation ends with it."""
    behind = [after]
    for row in reversed(rows[1:]):
        behind.append(_earlier(behind[-1], row))
    audit, roles, total = [], [], 0
    for row, costs in zip(rows, reversed(behind)):
        letters, brought, cost, came = _edits(costs, row, came)
        audit.append(letters)
        roles.append(brought)
        total += cost
    while ends and came in (SYSTEM, USER):
        came = EXPECTED[came]
        audit.append("I")
        roles.append("--ua"[came])
        total += INSERT
    return "".join(audit), "".join(roles), total, came


def with_faults(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``turns`` numbered by ``row``, and the first fault of each row: blank, duplicate, truncated or null.

    A text is blank without anything but ASCII white space, a duplicate if its
    role and text came earlier in the conversation, and truncated unless it ends
    in a full stop, an exclamation or a question mark.
    """
    numbered = stored(turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.monotonically_increasing_id().alias("row")))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    said = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    narrow = numbered.select("conv_id", "turn", "row", "role", F.left("text", F.lit(100)).alias("opening"), said.alias("said"), end.alias("end"))
    first = narrow.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "row")).alias("first")).select(
        F.col("first.row").alias("row"), F.lit(True).alias("is_first"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(
        ~F.col("end").isin(".", "!", "?"), "truncated")
    return numbered, narrow.join(first, "row", "left").withColumn("fault", fault)


def _cut(faults: DataFrame, segment_rows: int) -> DataFrame:
    """Conversations in order of their turns, as segments with one byte a row."""
    initial = F.left("role", F.lit(1))
    byte = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
            + F.when(F.col("fault") == "truncated", CUT_OFF).when(F.col("fault").isNotNull(), MUST_GO).otherwise(0))
    order = ["conv_id", "turn", "role", "opening", "said", "row"]
    rows = faults.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "row", byte.alias("byte"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, numbers, marks = batch["conv_id"].to_numpy(), batch["row"].to_numpy(), batch["byte"].to_numpy(np.uint8)
            turn = marks & 3
            legal = ((turn[:-1] != USER) & (turn[1:] == USER) & (turn[:-1] > 0)) | ((turn[:-1] == USER) & (turn[1:] == ASSISTANT))
            illegal = np.concatenate([[0, 0], np.cumsum(~legal)])
            starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            found = []
            for start, end in zip(starts, starts[1:]):
                for a in range(start, end, segment_rows):
                    b = min(end, a + segment_rows)
                    data = marks[a:b].tobytes()
                    found.append((ids[a], part, segment, data, numbers[a:b], illegal[b] - illegal[a + 1],
                                  turn[a], turn[b - 1], AT_END, costs_before(data, AT_END)))
                    segment += 1
            yield pd.DataFrame(found, columns=["conv_id", "part", "segment", "bytes", "rows", "illegal", "first", "last", "after", "before"])

    return stored(rows.mapInPandas(cut, SEGMENT_SCHEMA))


def _stitched(segments: DataFrame) -> DataFrame:
    """The costs behind each segment, once all neighbours agree, and whether it is the first or last of its conversation."""
    key = ["part", "segment"]
    order = Window.partitionBy("conv_id").orderBy(*key)

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["before"] = [refitted(r.bytes, tuple(r.found), tuple(r.after), tuple(r.before)) for r in batch.itertuples()]
            yield batch[["conv_id", *key, "found", "before"]].rename(columns={"found": "after"})

    fits = segments.select("conv_id", *key, "after", "before")
    at_end = F.array(*map(F.lit, AT_END))
    while True:
        seen = fits.withColumn("found", F.coalesce(F.lead("before").over(order), at_end))
        wrong = seen.where(F.col("found") != F.col("after"))
        if wrong.isEmpty():
            break
        again = wrong.join(segments.select(*key, "bytes"), key).mapInPandas(refit, fits.schema)
        fits = stored(seen.where(F.col("found") == F.col("after")).select(fits.columns).unionByName(again))
    return fits.select(*key, "after", F.lag("part").over(order).isNull().alias("is_first"),
                       F.lead("part").over(order).isNull().alias("is_last"))


def _entered(segments: DataFrame) -> DataFrame:
    """What came before each segment of the conversations that have several."""
    def leave(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["left"] = [[trace(r.bytes, tuple(r.after), came, False)[3] for came in range(4)] for r in batch.itertuples()]
            yield batch[["conv_id", "part", "segment", "left"]]

    def follow(conversation: pd.DataFrame) -> pd.DataFrame:
        conversation, came, entered = conversation.sort_values(["part", "segment"]), NOTHING, []
        for left in conversation["left"]:
            entered.append(came)
            came = left[came]
        return conversation[["part", "segment"]].assign(came=entered)

    several = segments.where("NOT (is_first AND is_last)").select("conv_id", "part", "segment", "bytes", "after")
    return several.mapInPandas(leave, "conv_id long, part int, segment int, left array<int>").groupBy("conv_id").applyInPandas(
        follow, "part int, segment int, came int")


def _traced(segments: DataFrame) -> DataFrame:
    def read_off(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples():
                audit, roles, cost, _ = trace(r.bytes, tuple(r.after), r.came, r.is_last)
                numbers = np.full(len(audit), -1, np.int64)
                numbers[np.frombuffer(audit.encode(), np.uint8) != ord("I")] = r.rows
                found.append((r.conv_id, r.part, r.segment, cost, audit, roles, numbers))
            yield pd.DataFrame(found, columns=["conv_id", "part", "segment", "cost", "audit", "roles", "rows"])

    return stored(segments.select("conv_id", "part", "segment", "bytes", "rows", "after", "came", "is_last").mapInPandas(read_off, TRACED_SCHEMA))


class Repair:
    """The cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Rows are taken by turn, missing turns first; equal turns by role and text.
    Null roles and texts count as empty, and a missing conv_id is a conversation
    of its own.  A role counts by its initial: s, u or a; any other row needs a
    new role or goes.  Blank and duplicate rows always go.
    """

    def __init__(self, turns: DataFrame, segment_rows: int = SEGMENT_ROWS):
        self.turns, faults = with_faults(turns)
        self.faults = stored(faults)
        segments = _cut(self.faults, segment_rows)
        self.segments = stored(segments.drop("after", "before").join(_stitched(segments), ["part", "segment"]))
        entered = _entered(self.segments)
        self.edits = _traced(self.segments.join(entered, ["part", "segment"], "left").fillna(NOTHING, ["came"]))

    def repaired(self) -> DataFrame:
        """(conv_id, part, segment, place, edit, role, text): the turns of the repaired conversations.

        part, segment and place order the turns of a conversation.
        """
        edits = self.edits.select("conv_id", "part", "segment", F.posexplode(F.arrays_zip(
            F.col("rows").alias("row"), F.split("audit", "").alias("edit"), F.split("roles", "").alias("role"))).alias("place", "e"))
        edits = edits.select("conv_id", "part", "segment", "place", "e.edit", "e.row",
                             F.when(F.col("e.role") == "u", "user").when(F.col("e.role") == "a", "assistant").alias("new_role"))
        stay = edits.where(F.col("edit").isin("K", "R")).join(self.turns.select("row", "role", "text"), "row")
        added = edits.where("edit = 'I'").select("*", F.lit("").alias("role"), F.lit("").alias("text"))
        return stay.unionByName(added).select(
            _own_id(), "part", "segment", "place", "edit", F.coalesce("new_role", "role").alias("role"), "text")

    def report(self) -> DataFrame:
        """One row per conversation with its faults, the cost and edits of its repair, and a digest of the result.

        gaps counts the turns missing between the first and the last; illegal
        the neighbours that may not follow each other.
        """
        def faulty(kind: str) -> Column:
            return F.count(F.when(F.col("fault") == kind, 1)).alias(kind)

        faults = self.faults.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            faulty("blank"), faulty("duplicate"), faulty("truncated"))
        order = Window.partitionBy("conv_id").orderBy("part", "segment")
        pair = F.struct(F.lag("last").over(order), F.col("first"))
        legal = [F.struct(F.lit(a), F.lit(b)) for a, b in FOLLOWS if a]
        seams = self.segments.select("conv_id", "illegal", F.when(
            F.lag("last").over(order).isNotNull() & ~pair.isin(*legal), 1).otherwise(0).alias("seam"))
        illegal = seams.groupBy("conv_id").agg(F.sum(F.col("illegal") + F.col("seam")).alias("illegal"))
        audit = self.edits.groupBy("conv_id").agg(
            F.sum("cost").alias("cost"),
            F.array_join(F.sort_array(F.collect_list(F.struct("part", "segment", "audit")))["audit"], "").alias("audit"))
        whole = faults.join(illegal, "conv_id").join(audit, "conv_id").select(
            _own_id(), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
        digests = digest_turns(self.repaired())
        return whole.join(digests, whole["conv_id"].eqNullSafe(digests["conv_id"]), "left").drop(digests["conv_id"]).withColumn(
            "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))


def _own_id() -> Column:
    return F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines.

    The lines of a conversation pass through one task in order, as the digest
    needs them, but are never held together.
    """
    order = ["conv_id", "part", "segment", "place"]
    lines = repaired.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), *order[1:], F.concat("role", F.lit(":"), "text").alias("line"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].tolist(), batch["line"]):
                if conv_id != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256(line.encode("utf-8", "surrogatepass"))
                else:
                    running.update(b"\n" + line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    found = lines.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "line").mapInPandas(
        digest, "conv_id long, repaired_sha256 string")
    return found.select(_own_id(), "repaired_sha256")
