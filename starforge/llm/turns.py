"""Repair the order of speakers in conversations at least cost.

A sound conversation is empty or has an optional system turn, then a user and an assistant by turns.
Turns are kept, given another role or deleted, and empty ones are inserted; the cheapest edits win, and of
equally cheap ones those whose initials sort first. Between two turns only the place in that pattern
matters, one of four states. Hirschberg's method finds the edits in linear space: costs carried forward
from the start and backward from the end meet in the middle, the best state there splits the
conversation, and each half is solved alike.

Texts are never gathered. A conversation is judged by one letter per turn, as long as its list of edits
is anyway, and the edits are joined back to the turns by their unique places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import surrogate_keys

# States: what the last turn was. A turn's initial has the number of the state it leads to, 0 for any other.
BEGIN, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWED_BY = (USER, USER, ASSISTANT, USER)
TO_END = (0, 4, 2, 0)  # cost of the inserts that a conversation ending in each state lacks
NEVER = 1 << 60
KEPT, DELETED, TRUNCATED, INSERTED, REROLED = 0, 3, 1, 2, 2

# A step is one letter: K keeps a turn, D deletes it, U or A makes it the user's or assistant's, and
# u or a inserts one. The edits' initials are read from them.
STEPS, INITIALS = "uaUA", "IIRR"
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("none", "truncated", "duplicate", "blank")
LETTERS = "abcdefghijklmnop"  # one for each initial and fault
_WHITE = r"[\x20\x09-\x0D]"


def _initials(steps: str) -> str:
    return steps.translate(str.maketrans(STEPS, INITIALS))


def _turn_steps(initial: int, fault: str) -> list[list[tuple[int, str, str]]]:
    """Cheapest (cost, initials, steps) that lead over a turn, from each state to each."""
    table = [[(NEVER, "", "")] * 4 for _ in STATES]
    for start in STATES:
        state, before = start, ""
        while len(before) < 3:  # more inserts only come back to the same states
            follower = FOLLOWED_BY[state]
            ways = [(state, DELETED, "D")]
            if fault in ("none", "truncated"):
                left = TRUNCATED if fault == "truncated" else 0
                ways.append((follower, left + REROLED, "U" if follower == USER else "A"))
                if initial == follower or (initial == SYSTEM and state == BEGIN):
                    ways.append((initial, left + KEPT, "K"))
            for end, cost, step in ways:
                steps = before + step
                table[start][end] = min(table[start][end], (cost + INSERTED * len(before), _initials(steps), steps))
            state, before = follower, before + ("u" if follower == USER else "a")
    return table


TURN_STEPS = dict(zip(LETTERS, (_turn_steps(initial, fault) for initial in STATES for fault in FAULTS)))


def _forward(turns: str, start: int) -> list[tuple[int, int]]:
    """Least cost to reach each state from ``start``, with the rank of its edits among the four.

    Edits of the same turns are never the beginning of others, so ranks stay right when edits are added.
    """
    reached = [(0 if state == start else NEVER, 0) for state in STATES]
    for turn in turns:
        steps = TURN_STEPS[turn]
        best = [min((reached[s][0] + steps[s][t][0], reached[s][1], steps[s][t][1]) for s in STATES) for t in STATES]
        order = sorted({b[1:] for b in best})
        reached = [(min(b[0], NEVER), order.index(b[1:])) for b in best]
    return reached


def _backward(turns: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state over ``turns`` and what comes ``after``."""
    for turn in reversed(turns):
        after = tuple(min(step[0] + cost for step, cost in zip(row, after)) for row in TURN_STEPS[turn])
    return after


def _solve(turns: str, start: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The best steps over ``turns`` from ``start``, and the state they end in."""
    if len(turns) == 1:
        row = TURN_STEPS[turns][start]
        end = min(STATES, key=lambda t: (row[t][0] + after[t], row[t][1]))
        return row[end][2], end
    half = len(turns) // 2
    ahead, behind = _forward(turns[:half], start), _backward(turns[half:], after)
    crossing = min(STATES, key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    first, _ = _solve(turns[:half], start, tuple(0 if s == crossing else NEVER for s in STATES))
    second, end = _solve(turns[half:], crossing, after)
    return first + second, end


@lru_cache(maxsize=1 << 16)
def _short(turns: str) -> tuple[str, int]:
    return _repair(turns)


def _repair(turns: str) -> tuple[str, int]:
    steps, end = _solve(turns, BEGIN, TO_END)
    return steps + {SYSTEM: "ua", USER: "a"}.get(end, ""), _backward(turns, TO_END)[BEGIN]


def cheapest_steps(turns: str) -> tuple[str, int]:
    """The steps that repair a conversation, given one of ``LETTERS`` per turn, and their cost."""
    return _short(turns) if len(turns) <= 32 else _repair(turns)


def _judge(turns: pd.Series) -> pd.DataFrame:
    """Steps and cost per conversation, and how many neighbours can't follow each other."""
    rows = []
    for letters in turns:
        initials = [LETTERS.index(letter) // len(FAULTS) for letter in letters]
        legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        rows.append((*cheapest_steps(letters), sum(pair not in legal for pair in zip(initials, initials[1:]))))
    return pd.DataFrame(rows, columns=["steps", "cost", "illegal"])


def place_turns(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place): all turns numbered in order, saved where a lost executor can't reach.

    Conversations are ordered by turn, null first, then by role and text. A null role or text is one space.
    """
    space = F.lit(" ")
    turns = messages.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return surrogate_keys(turns, "place", order=["conv_id", "turn", "role", "text"])


def _letter() -> Column:
    """A turn's letter, from its role, text and whether it is the ``first`` of its kind."""
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), FAULTS.index("blank"))
        .when(F.col("first").isNull(), FAULTS.index("duplicate"))
        .when(~F.col("text").rlike(rf"[.!?]{_WHITE}*\z"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("none"))
    )
    initial = F.left("role", F.lit(1))
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return F.substr(F.lit(LETTERS), state * len(FAULTS) + fault + 1, F.lit(1))


def judge_conversations(placed: DataFrame) -> DataFrame:
    """One row per conversation of ``place_turns``: its faults, the cheapest ``steps`` and their ``cost``.

    ``first_place`` is the place of its first turn, ``gaps`` how many turn numbers are missing between the
    least and the greatest, and ``audit`` the edits' initials.
    """
    kinds = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    marked = placed.join(kinds.select("place", F.lit(True).alias("first")), "place", "left")
    letters = marked.select("conv_id", "turn", "place", _letter().alias("letter"))
    found = letters.groupBy("conv_id").agg(
        F.min("place").alias("first_place"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "").alias("letters"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
    )

    def having(fault: str) -> Column:
        others = "".join(letter for i, letter in enumerate(LETTERS) if FAULTS[i % len(FAULTS)] != fault)
        return F.length(F.translate("letters", others, "")).cast("long").alias(fault)

    judge = F.pandas_udf(_judge, "steps string, cost long, illegal long")
    judged = found.withColumn("judged", judge("letters"))
    return judged.select(
        "conv_id", "first_place", "gaps", having("blank"), having("duplicate"), having("truncated"),
        "judged.illegal", "judged.cost", "judged.steps", F.translate("judged.steps", STEPS, INITIALS).alias("audit"),
    )


def repaired_turns(placed: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (conv_id, first_place, place, part, edit, role, text).

    ``place`` and ``part`` give their order. An inserted turn has the place of the turn it was put beside.
    """
    each_turn = F.regexp_extract_all("steps", F.lit("([ua]*[UAKD](?:[ua]+$)?)"), 1)
    steps = judged.select("conv_id", "first_place", F.posexplode(each_turn).alias("at", "part_steps")).select(
        (F.col("first_place") + F.col("at")).alias("place"), "first_place",
        F.posexplode(F.split("part_steps", "")).alias("part", "step"),
    )
    kept = steps.where("step NOT IN ('D', '')").join(placed, "place")
    step, inserted = F.lower("step"), F.col("step").isin(*ROLES)
    role = F.when(step == "u", ROLES["u"]).when(step == "a", ROLES["a"]).otherwise(F.col("role"))
    return kept.select(
        "conv_id", "first_place", "place", "part", F.translate("step", STEPS, INITIALS).alias("edit"),
        role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the newline-joined lines of each conversation, whose rows come one after another."""
    current, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"first_place": [current], "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        for place, line in zip(batch.column("first_place").to_pylist(), batch.column("line").to_pylist()):
            if place == current:
                digest.update(b"\n")
            else:
                if digest:
                    yield finished()
                current, digest = place, hashlib.sha256()
            digest.update(line.encode())
    if digest:
        yield finished()


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and the digest of the repaired ``role:text`` lines per conversation.

    ``conversations`` names ids (``conv_id``) that get a row even if they have no turn left: zeros, no edits and
    the digest of nothing. Repeated turns are faults, null ids are one conversation, and columns other
    than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored. A digest reads its texts in order, one batch
    at a time.
    """
    placed = place_turns(messages)
    judged = judge_conversations(placed)
    lines = repaired_turns(placed, judged).select("first_place", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = lines.repartition("first_place").sortWithinPartitions("first_place", "place", "part")
    digests = in_order.select("first_place", "line").mapInArrow(_digest_in_order, "first_place long, repaired_sha256 string")
    report = judged.join(digests, "first_place", "left").drop("first_place", "steps")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
        report = ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").withColumn("conv_id", F.col("_id"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return report.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
