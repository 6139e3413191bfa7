"""Repairing the structure of conversations by iterative-deepening A*.

A sound conversation is empty, or a user's and an assistant's turns in
alternation, from a user's first to an assistant's last, with a system turn in
front of them at most. Turns that repeat an earlier one or say nothing must go,
and turns that break off cost something to keep. The cheapest edits that make a
conversation sound are searched depth first under a growing bound on their cost.
Edits are tried in the order of their letters, so the first path that is accepted
is the cheapest, and the least in ASCII order among equals. States that failed
are remembered with what they need at least.

A conversation of any length is searched in sections, from each state of the
grammar to each other. Its cheapest way through them is then built up from left
to right, so the work grows with its turns, and equal sections are searched once.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.llm.worker import shared

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
#: What an edit costs; turns that break off cost as much again unless they are deleted.
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
CUT_OFF = 3
#: Marks of a turn: fine, breaking off, or not to be kept.
FINE, TRUNCATED, UNWANTED = ".", "t", "x"

#: States of the grammar: what the conversation so far ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user's or assistant's turn; only one of them may follow.
AFTER = (USER, USER, ASSISTANT, USER)
#: Inserts that complete a conversation which ends in each state.
MISSING = (0, 2, 1, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Turns that are searched together.
SECTION = 16
#: Turns whose marks are gathered in one step.
GATHERED = 1024


def cheapest(turns: str, start: int, goal: int) -> tuple[int, str] | None:
    """The cost and the letters of the cheapest edits of a section that lead from one state to another.

    ``turns`` has two characters for each turn: its role's initial and its mark. The
    last edit is one of a turn. None if no edits lead there.
    """
    n = len(turns) // 2
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + {FINE: 0, TRUNCATED: CUT_OFF, UNWANTED: COSTS[DELETE]}[turns[2 * i + 1]]
    needs: dict[tuple[int, int], float] = {(n, state): 0 if state == goal else math.inf for state in range(4)}

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        role, mark = turns[2 * i], turns[2 * i + 1]
        yield DELETE, COSTS[DELETE], i + 1, state
        yield INSERT, COSTS[INSERT], i, AFTER[state]
        if mark != UNWANTED:
            extra = CUT_OFF if mark == TRUNCATED else 0
            if role == "ua"[AFTER[state] == ASSISTANT]:
                yield KEEP, COSTS[KEEP] + extra, i + 1, AFTER[state]
            elif role == "s" and state == NOTHING:
                yield KEEP, COSTS[KEEP] + extra, i + 1, SYSTEM
            yield REROLE, COSTS[REROLE] + extra, i + 1, AFTER[state]

    def search(i: int, state: int, budget: float) -> str | None:
        if needs.get((i, state), least[i]) > budget:
            return None
        if i == n:
            return ""
        lowest = math.inf
        for edit, cost, at, to in moves(i, state):
            rest = search(at, to, budget - cost)
            if rest is not None:
                return edit + rest
            lowest = min(lowest, cost + needs.get((at, to), least[at]))
        needs[i, state] = lowest
        return None

    budget: float = least[0]
    most = n * COSTS[DELETE] + 2 * COSTS[INSERT]
    while budget <= most:
        found = search(0, start, budget)
        if found is not None:
            return int(budget), found
        budget = needs.get((0, start), least[0])
    return None


def plan_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits that make a conversation sound, the least in ASCII order among equals."""
    known = shared("conversation sections", dict)
    # For each state reached: its cost, its place among the paths so far in ASCII order, and the path's sections, last first.
    reached: dict[int, tuple[int, int, tuple | None]] = {NOTHING: (0, 0, None)}
    for at in range(0, len(turns), 2 * SECTION):
        section = turns[at : at + 2 * SECTION]
        ways: dict[int, tuple[int, int, str, tuple]] = {}
        for state, (cost, place, path) in reached.items():
            for goal in range(4):
                key = (section, state, goal)
                if key not in known:
                    if len(known) >= 200_000:
                        known.clear()
                    known[key] = cheapest(*key)
                if known[key] is not None:
                    more, edits = known[key]
                    way = (cost + more, place, edits, (edits, path))
                    if goal not in ways or way[:3] < ways[goal][:3]:
                        ways[goal] = way
        order = sorted(way[1:3] for way in ways.values())
        reached = {goal: (way[0], order.index(way[1:3]), way[3]) for goal, way in ways.items()}
    cost, _, state = min((cost + COSTS[INSERT] * MISSING[state], place, state) for state, (cost, place, _) in reached.items())
    sections, path = [INSERT * MISSING[state]], reached[state][2]
    while path:
        sections.append(path[0])
        path = path[1]
    return cost, "".join(reversed(sections))


def mark_turns(turns: DataFrame) -> DataFrame:
    """Adds ``place`` and ``fault`` to turns of (conv_id, turn, role, text); other columns go.

    Places ascend by conversation and turn, null ones first, equal ones by role and
    text. A turn's fault is the first that applies: ``blank``, ``duplicate`` (role and
    text stood earlier in the conversation), ``truncated`` (no sentence end), or null.
    """
    columns = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*columns).repartitionByRange(*columns).sortWithinPartitions(*columns)
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    said = F.sha2(F.to_json(F.struct("role", "text")), 256)
    repeated = rows.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    solid = r"[^\x20\x09-\x0D]"
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(solid), F.lit(False)), "blank")
        .when(F.col("_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.join(repeated, "place", "left").withColumn("fault", fault).drop("_first")


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row for each conversation of ``mark_turns``: what is wrong with it, and its cheapest edits.

    Columns: conv_id; ``gaps``, numbers missing between its turns; ``blank``,
    ``duplicate`` and ``truncated``, turns with that fault; ``illegal``, neighbours whose
    roles may not follow each other; ``cost``; ``audit``, the edits' letters in order.
    """
    mark = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(UNWANTED)
    initial = F.coalesce(F.regexp_extract("role", "^[sua]", 0), F.lit(""))
    each = F.concat(F.when(initial == "", "?").otherwise(initial), mark)
    joined = lambda part: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", part))), lambda x: x[part]), "")
    count = lambda fault: F.count_if(F.col("fault") == fault)
    faults = ("blank", "duplicate", "truncated")
    # Turn numbers are told apart first, then counted, so that each step shrinks what the next one moves.
    parts = marked.withColumn("each", each).groupBy("conv_id", F.shiftright("place", GATHERED.bit_length() - 1).alias("part")).agg(
        joined("each").alias("turns"), F.min("place").alias("place"), *(count(f).alias(f) for f in faults)
    )
    whole = parts.groupBy("conv_id").agg(joined("turns").alias("turns"), *(F.sum(f).alias(f) for f in faults))
    numbers = marked.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )

    @F.pandas_udf("illegal long, cost long, audit string")
    def plan(turns: pd.Series) -> pd.DataFrame:
        found = []
        for t in turns:
            roles = t[::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            found.append((illegal, *plan_edits(t)))
        return pd.DataFrame(found, columns=["illegal", "cost", "audit"])

    planned = whole.join(numbers, F.col("conv_id").eqNullSafe(F.col("_id"))).withColumn("plan", plan("turns"))
    return planned.select("conv_id", "gaps", *faults, "plan.illegal", "plan.cost", "plan.audit")


def apply_edits(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, number, role, text), in order within their partition; inserted ones have an empty text.

    A conversation's edits are read before its turns, which then pass one by one.
    """
    nothing = F.lit(None).cast("string")
    edits = plans.select("conv_id", F.lit(-1).cast("long").alias("place"), nothing.alias("role"), F.col("audit").alias("text"))
    stream = marked.select("conv_id", "place", "role", "text").unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        held: list[tuple] = []
        size = 0
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            state = NOTHING
            number = 0
            for edit in next(own)[2]:
                role, text = (None, "") if edit == INSERT else next(own)[1:]
                if edit == DELETE:
                    continue
                if edit == KEEP and state == NOTHING and role.startswith("s"):
                    state = SYSTEM
                else:
                    state = AFTER[state]
                    role = role if edit == KEEP else ROLES[state]
                held.append((conv_id, number, role, text))
                number, size = number + 1, size + len(text)
                if size > 1 << 22 or len(held) >= 10_000:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    types = {"conv_id": pa.int64(), "number": pa.int64(), "role": pa.string(), "text": pa.string()}

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({k: pa.array(v, t) for (k, t), v in zip(types.items(), zip(*held), strict=True)})

    return stream.mapInArrow(repair, "conv_id long, number long, role string, text string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of ``role:text`` of all turns, joined by newlines, from rows as ``apply_edits`` leaves them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            found = hashlib.sha256()
            for k, (_, role, text) in enumerate(own):
                found.update(("\n" * (k > 0) + f"{role}:{text}").encode("utf-8", "replace"))
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "repaired_sha256": [found.hexdigest()]})

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and the plan by which each was repaired.

    Rows without a conv_id are one conversation. A null or unknown role is never
    kept, and a null text is blank. An empty table gives two empty ones.
    """
    marked = mark_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).checkpoint()
    plans = plan_repairs(marked).checkpoint()
    return apply_edits(marked, plans), plans


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation, with a digest of its repaired turns (``repaired_sha256``)."""
    repaired, plans = repair_conversations(turns)
    digests = digest_turns(repaired).withColumnRenamed("conv_id", "_id")
    found = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
