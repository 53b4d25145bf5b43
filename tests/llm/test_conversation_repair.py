"""Repair of conversations against a plain search for the cheapest edits. All turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from clinimerge.llm.conversation_repair import repair_conversations

SPACE = " \t\n\v\f\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, place long, start string"


def plain(rows):
    """The same report for one conversation, by comparing whole edit strings at every turn."""
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    def insert(best):
        for _ in range(4):
            for last, allowed in FOLLOWS.items():
                for new in set(allowed) & best.keys() & ROLES.keys():
                    cost, audit, lines = best[new]
                    found = (cost + 2, "I" + audit, (f"{ROLES[new]}:", lines))
                    best[last] = min(best.get(last, found), found, key=lambda x: x[:2])
        return best

    after = insert({"": (0, "", None), "a": (0, "", None)})
    for (_, role, text), fault in zip(rows[::-1], faults[::-1], strict=True):
        best = {}
        for last, allowed in FOLLOWS.items():
            ways = [(after[last][0] + 3, "D" + after[last][1], after[last][2])] if last in after else []
            if fault not in ("blank", "duplicate"):
                extra, own = fault == "truncated", role[:1]
                kept = [(own, "K", role, extra)] if own else []
                for new, letter, name, cost in [*kept, *((r, "R", n, extra + 2) for r, n in ROLES.items())]:
                    if new in allowed and new in after:
                        ways.append((after[new][0] + cost, letter + after[new][1], (f"{name}:{text}", after[new][2])))
            if ways:
                best[last] = min(ways, key=lambda x: x[:2])
        after = insert(best)
    cost, audit, rest = after[""]
    lines = []
    while rest:
        line, rest = rest
        lines.append(line)
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def turns():
    """Short and long conversations of good and bad turns, NULLs in every column, repeated rows and numbers."""
    draw = random.Random(5)
    rows = []
    for conversation in [*range(60), None]:
        for turn in range(draw.randint(1, 9) if conversation and conversation % 10 else 150):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "and", "", " \n", None, "No!  ", f"{turn}.", f"{turn}?", f"{turn}", f"é{turn}."])
            number = draw.choice([turn, turn, turn, turn + 3, None])
            rows += [(conversation, number, role, text)] * draw.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("chunk_bits", [2, 12])
def test_repairs_are_the_cheapest(spark, turns, chunk_bits):
    by_conversation = defaultdict(list)
    for conversation, *turn in turns:
        by_conversation[conversation].append(tuple(turn))
    table = spark.createDataFrame([(*row, 7, "x") for row in turns], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(table, chunk_bits=chunk_bits).collect()}
    assert got == {conversation: plain(rows) for conversation, rows in by_conversation.items()}


def test_no_turns_give_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ties_take_the_first_letters(spark):
    rows = [(1, 0, "assistant", "Hello."), (2, 0, "user", "Hello."), (3, 0, "system", "Be brief."), (3, 1, "user", "Hi."), (3, 2, "assistant", "Hi.")]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conversation: (r.cost, r.audit) for r in got} == {1: (2, "IK"), 2: (2, "KI"), 3: (0, "KKK")}
