"""Turn repair against trying every sequence of edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from starforge.llm import turns

SOUND = re.compile(r"(s?(ua)+)?")
INITIALS = "xsua"
LEGAL = {"su", "ua", "au"}


def faults_of(rows):
    """The first fault of each (role, text)."""
    found = []
    for i, (role, text) in enumerate(rows):
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not ink else "duplicate" if (role, text) in rows[:i] else "truncated" if ink[-1] not in ".!?" else "none")
    return found


def every_repair(rows, faults, most_inserts):
    """Every (cost, audit, lines) that leaves a sound conversation, with up to so many inserts in each gap."""
    inserts = [p for n in range(most_inserts + 1) for p in itertools.product(("user", "assistant"), repeat=n)]
    ways = []
    for (role, text), fault in zip(rows, faults):
        options = [(3, "D", [])]
        if fault in ("none", "truncated"):
            more = fault == "truncated"
            options += [(more, "K", [(role, text)])] + [(2 + more, "R", [(r, text)]) for r in ("user", "assistant")]
        ways.append(options)
    gap = [(2 * len(p), "I" * len(p), [(r, "") for r in p]) for p in inserts]
    for parts in itertools.product(gap, *itertools.chain.from_iterable((w, gap) for w in ways)):
        said = [line for part in parts for line in part[2]]
        if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in said)):
            yield sum(p[0] for p in parts), "".join(p[1] for p in parts), "\n".join(f"{r}:{t}" for r, t in said)


def test_steps_equal_the_best_of_all_repairs():
    rng = random.Random(3)
    for n in (1, 2, 2, 3, 3, 3):
        for _ in range(12):
            letters = "".join(rng.choices(turns.LETTERS, k=n))
            places = [divmod(turns.LETTERS.index(x), 4) for x in letters]
            rows = [(INITIALS[i], "t") for i, _ in places]
            cost, audit, _ = min(every_repair(rows, [turns.FAULTS[f] for _, f in places], 2))
            steps, found = turns.cheapest_steps(letters)
            assert (turns._initials(steps), found) == (audit, cost), letters


def slow_steps(letters):
    """Best (cost, edits) per state, carried forward with the edits written out."""
    best = {0: (0, "", "")}
    for letter in letters:
        table = turns.TURN_STEPS[letter]
        best = {
            t: min((cost + table[s][t][0], audit + table[s][t][1], steps + table[s][t][2]) for s, (cost, audit, steps) in best.items())
            for t in turns.STATES
        }
    ends = {0: "", 1: "ua", 2: "a", 3: ""}
    cost, _, steps = min((cost + 2 * len(ends[s]), audit + "I" * len(ends[s]), steps + ends[s]) for s, (cost, audit, steps) in best.items())
    return steps, cost


@pytest.mark.parametrize("n", [5, 17, 64, 700])
def test_long_conversations_equal_a_plain_forward_pass(n):
    rng = random.Random(n)
    for _ in range(60 if n < 100 else 3):
        letters = "".join(rng.choices(turns.LETTERS, weights=[4, 1, 1, 1] * 4, k=n))
        assert turns.cheapest_steps(letters) == slow_steps(letters)


def test_report_on_odd_conversations(spark):
    # Made-up turns: sound, empty, repeated, cut off, of an unknown or missing role, unnumbered.
    said = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Yes.")],
        2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (3, "assistant", "")],
        3: [(None, None, None), (None, "tool", "x.")],
        4: [(5, "assistant", "cut off"), (9, "assistant", "done! \n")],
        5: [(1, "user", "\x0b\x1c"), (2, "", "a.")],
        None: [(1, "user", "no id."), (2, "assistant", "right.")],
    }
    rows = [(c, *r, "extra") for c, turn_rows in said.items() for r in turn_rows]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(c,) for c in [*said, 77]], "conv_id long")
    report = turns.repair_report(messages, ids).collect()
    assert len(report) == len(said) + 1
    for r in report:
        turn_rows = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in said.get(r.conv_id, [])]
        lines = [x[1:] for x in sorted(turn_rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))]
        faults = faults_of(lines)
        cost, audit, text = min(every_repair(lines, faults, 2))
        numbers = {x[0] for x in turn_rows if x[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(lines, lines[1:]))
        assert tuple(r)[1:] == (
            gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest(),
        ), r


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.repair_report(none).collect() == []
