"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty or has an optional system turn and then pairs of user and
assistant turns. Turns can be kept, given another role, deleted, or inserted empty; the
cheapest edits win. How much the rest of a conversation will cost from each state of that grammar
is a short vector. Up to a common constant only a few such vectors occur, so tables tell for
every vector and every block of ``BLOCK`` turns which vector stands before it. A conversation is
crossed backward by one look-up a block; then each block is opened to name its edits.

Long conversations are cut into chunks. Each chunk is summed up for all vectors that may follow
it and all states that may precede it, so that chunks can be worked on side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clinimerge.llm.common import checkpoint

BLOCK = 3
#: States: nothing yet, after a system, a user and an assistant turn. NEXT: after one more user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
OTHER_ROLE = 0
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States in which a turn of each role may be kept as it is. Other roles never may.
ALLOWED = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
FAULTS = ("none", "truncated", "blank", "duplicate")
MUST_GO, SYMBOLS = 8, 9
NO_MATCH = 99


def _kept(symbol: int, state: int, after: tuple[int, ...]) -> int:
    """Cost to the end if this turn stays as it is; NO_MATCH where its role can't follow."""
    role, cut = divmod(symbol, 2)
    return cut + after[role] if state in ALLOWED.get(role, ()) else NO_MATCH


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before a turn, from those after it."""
    own = [3 + after[s] for s in range(4)]
    if symbol != MUST_GO:
        own = [min(own[s], _kept(symbol, s, after), 2 + symbol % 2 + after[NEXT[s]]) for s in range(4)]
    for _ in range(2):
        own = [min(own[s], 2 + own[NEXT[s]]) for s in range(4)]
    return tuple(own)


def _edits(symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, str, int]:
    """Cheapest edits up to and with this turn, the least letters first: initials of inserted roles, letter, state."""
    costs, inserted = _before(symbol, after), ""
    while True:
        if 3 + after[state] == costs[state]:
            return inserted, "D", state
        if 2 + costs[NEXT[state]] == costs[state]:
            state = NEXT[state]
            inserted += ROLES[state][0]
        elif _kept(symbol, state, after) == costs[state]:
            return inserted, "K", symbol // 2
        else:
            return inserted, "R", NEXT[state]


class Tables:
    """All cost vectors that occur, and what a turn or a block of turns makes of them.

    ``back`` gives the vector before a turn from the one after it; ``leave`` the state after a
    turn from the vector after it and the state before. ``back_block`` and ``leave_block`` do the
    same for every block of turns.
    """

    def __init__(self) -> None:
        end = (0, 4, 2, 0)
        self.vectors, number, back = [end], {end: 0}, []
        for after in self.vectors:
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, after)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append(number[costs])
            back.append(row)
        self.back = np.array(back)
        self.edits = [[[_edits(y, s, v) for s in range(4)] for y in range(SYMBOLS)] for v in self.vectors]
        self.leave = np.array([[[e[2] for e in states] for states in row] for row in self.edits])
        blocks = np.stack(np.unravel_index(np.arange(SYMBOLS**BLOCK), (SYMBOLS,) * BLOCK), 1)
        at = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), 1)
        inner = []
        for place in reversed(range(BLOCK)):
            inner.append(at)
            at = self.back[at, blocks[:, place]]
        self.back_block = at
        state = np.broadcast_to(np.arange(4), (*at.shape, 4))
        for place, after in enumerate(reversed(inner)):
            state = self.leave[after[:, :, None], blocks[:, place][None, :, None], state]
        self.leave_block = state

    def cross(self, symbols: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors before each block of turns and behind the last; and the blocks. ``after``: one or more vectors' numbers."""
        whole = symbols[: len(symbols) // BLOCK * BLOCK].reshape(-1, BLOCK)
        for symbol in symbols[whole.size :][::-1]:
            after = self.back[after, symbol]
        blocks, found = whole @ SYMBOLS ** np.arange(BLOCK)[::-1], [after]
        for block in blocks[::-1]:
            found.append(self.back_block[found[-1], block])
        return np.array(found[::-1]), blocks

    def sum_up(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every vector that may follow: the vector before the turns, and the state after them from each state before."""
        every = np.arange(len(self.vectors))
        found, blocks = self.cross(symbols, every)
        state = np.broadcast_to(np.arange(4), (len(every), 4))
        for after, block in zip(found[1:], blocks, strict=True):
            state = self.leave_block[after[:, None], block, state]
        rest, after = symbols[len(blocks) * BLOCK :], [every]
        for symbol in rest[::-1]:
            after.append(self.back[after[-1], symbol])
        for symbol, then in zip(rest, after[-2::-1], strict=True):
            state = self.leave[then[:, None], symbol, state]
        return found[0], state

    def trace(self, symbols: np.ndarray, after: int, state: int) -> tuple[list[tuple[str, str, int]], int]:
        """Edits of each turn, and the state in the end; ``after`` is the number of the vector that follows."""
        found, blocks = self.cross(symbols, np.array(after))
        bounds, edits = [*found[1:].tolist(), after], []
        for number, first in enumerate(range(0, len(symbols), BLOCK)):
            turns = symbols[first : first + BLOCK].tolist()
            then = [bounds[number] if number < len(blocks) else after]
            for symbol in turns[:0:-1]:
                then.append(int(self.back[then[-1], symbol]))
            for symbol, vector in zip(turns, reversed(then), strict=True):
                edits.append(self.edits[vector][symbol][state])
                state = edits[-1][2]
        return edits, state


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def _symbols(codes: np.ndarray) -> np.ndarray:
    """Role and fault of each turn (``4 * role + fault``) as symbols: what must go is all one."""
    role, fault = np.divmod(codes, 4)
    return np.where(fault > 1, MUST_GO, 2 * role + fault)


def _broken(before: Column, after: Column) -> Column:
    """Whether turns with these roles can't stand side by side."""
    return ~((before == SYSTEM) & (after == USER) | (before == USER) & (after == ASSISTANT) | (before == ASSISTANT) & (after == USER))


def _sum_up_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sums = [tables().sum_up(_symbols(np.asarray(codes))) for codes in frame["codes"]]
        yield frame[["conversation", "start"]].assign(back=[b for b, _ in sums], leave=[s.ravel() for _, s in sums])


def _join_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """The vector behind each chunk of one conversation, and the state before it."""
    chunks = chunks.sort_values("start")
    after, state, behind, ahead = 0, START, [], []
    for back in chunks["back"][::-1]:
        behind.append(after)
        after = int(back[after])
    for leave, vector in zip(chunks["leave"], reversed(behind), strict=True):
        ahead.append(state)
        state = int(leave[vector * 4 + state])
    return chunks[["start"]].assign(behind=behind[::-1], ahead=ahead, ends=[False] * (len(chunks) - 1) + [True])


def _empty(roles: str) -> str:
    """Lines of empty turns, given the initials of their roles."""
    return "\n".join({"u": "user:", "a": "assistant:"}[r] for r in roles)


def _trace_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each chunk as letters, what they cost, and for each turn the lines put before it, its letter or new role, and the lines put after it."""
    for frame in frames:
        rows = []
        for codes, behind, ahead, ends in zip(frame["codes"], frame["behind"], frame["ahead"], frame["ends"], strict=True):
            edits, state = tables().trace(_symbols(np.asarray(codes)), int(behind), int(ahead))
            tail = {SYSTEM: "ua", USER: "a"}.get(state, "") if ends else ""
            audit = "".join("I" * len(put) + letter for put, letter, _ in edits) + "I" * len(tail)
            kept_cut = sum(code % 4 == 1 and edit[1] != "D" for code, edit in zip(codes, edits, strict=True))
            cost = 2 * (audit.count("I") + audit.count("R")) + 3 * audit.count("D") + kept_cut
            turns = [[_empty(put), ROLES[own] if letter == "R" else letter, ""] for put, letter, own in edits]
            turns[-1][2] = _empty(tail)
            rows.append((audit, cost, turns))
        yield frame.drop(columns=["codes", "behind", "ahead", "ends"]).assign(**dict(zip(("audit", "cost", "turns"), zip(*rows, strict=True), strict=True)))


def _digest(kind: pa.DataType):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """SHA-256 of each conversation's lines, which come in order; no conversation is held whole."""
        own, hashed = None, None
        for batch in batches:
            done = []
            for conversation, lines in zip(batch.column("conversation").to_pylist(), batch.column("lines").to_pylist(), strict=True):
                if hashed is not None and conversation == own:
                    hashed.update(b"\n")
                else:
                    if hashed is not None:
                        done.append((own, hashed.hexdigest()))
                    own, hashed = conversation, hashlib.sha256()
                hashed.update(lines.encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())], ["repaired", "sha256"])
        if hashed is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own], kind), pa.array([hashed.hexdigest()])], ["repaired", "sha256"])

    return digest


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", chunk_bits: int = 12
) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits that repair it, and a digest of the result.

    ``conversation, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``. Turns
    count in the order of their numbers, NULL first, equal numbers by role and text. ``gaps``:
    missing numbers between the smallest and the largest. Each turn counts for its first fault:
    blank (white space only), duplicate (role and text seen before), truncated (its last character
    that isn't white space is none of ``.!?``). ``illegal``: neighbours other than system-user,
    user-assistant and assistant-user, by their roles' initials.

    Edits are Keep (0), Rerole to user or assistant (2), Delete (3; blank and duplicate turns must
    go) and Insert an empty user or assistant turn (2); a truncated turn that stays costs 1 more.
    ``audit`` has the initials of the cheapest edits in order; of equal ones the first in ASCII
    order. The digest is over the repaired turns as ``role:text`` lines. A NULL role or text counts
    as one space; turns with a NULL id make one conversation. An empty table gives an empty result.

    A chunk has up to ``2 ** chunk_bits`` turns. Only the digest and the audit, which are one value
    for a whole conversation, are put together in one place.
    """
    spark = turns.sparkSession
    text, role = (F.coalesce(F.col(c), F.lit(" ")) for c in (text_col, role_col))
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "conversation", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conversation", "turn", "role", "text")
    # Places are without gaps within a partition, so the turns of a chunk follow from its first place.
    ordered = checkpoint(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    seen = ordered.groupBy("conversation", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("place").alias("place"))
    initial = F.substring("role", 1, 1)
    own_role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER_ROLE)
    found = ordered.select(
        "conversation",
        "turn",
        "place",
        own_role.alias("own_role"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("is_blank"),
        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("is_whole"),
    ).join(seen.select("place", F.lit(True).alias("is_first")), "place", "left")
    fault = F.when(F.col("is_blank"), 2).when(F.col("is_first").isNull(), 3).when(~F.col("is_whole"), 1).otherwise(0)
    coded = found.withColumn("code", 4 * F.col("own_role") + fault)

    count = lambda fault: F.count(F.when(F.col("code") % 4 == FAULTS.index(fault), 1))
    chunks = coded.groupBy("conversation", F.shiftright("place", chunk_bits).alias("chunk")).agg(
        F.min("place").alias("start"),
        F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"),
        F.min("turn").alias("lo"),
        F.max("turn").alias("hi"),
        F.size(F.collect_set("turn")).alias("numbers"),
        *(count(x).alias(x) for x in FAULTS[1:]),
    )
    of_conversation = F.count(F.lit(1)).over(Window.partitionBy("conversation")).alias("chunks")
    chunks = checkpoint(chunks.drop("chunk").withColumn("codes", F.col("codes.code")).select("*", of_conversation), "conversation-chunks")

    kind = chunks.schema["conversation"].dataType.simpleString()
    sums = chunks.where("chunks > 1").mapInPandas(_sum_up_chunks, f"conversation {kind}, start long, back array<int>, leave array<int>")
    joined = sums.groupBy("conversation").applyInPandas(_join_chunks, "start long, behind int, ahead int, ends boolean")
    placed = chunks.join(joined, "start", "left").fillna({"behind": 0, "ahead": START}).withColumn("ends", F.coalesce("ends", F.lit(True)))
    carried = ("conversation", "start", "lo", "hi", "numbers", *FAULTS[1:])
    roles = F.transform("codes", lambda c: F.floor(c / 4).cast("int"))
    inside = F.size(F.filter(F.zip_with(F.slice(roles, 1, F.size(roles) - 1), F.slice(roles, 2, F.size(roles) - 1), _broken), lambda x: x))
    placed = placed.select(*carried, inside.alias("illegal"), F.element_at(roles, 1).alias("first"), F.element_at(roles, -1).alias("last"), "codes", "behind", "ahead", "ends")
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.drop("codes", "behind", "ahead", "ends").schema)
    traced = checkpoint(placed.mapInPandas(_trace_chunks, f"{shape}, audit string, cost long, turns array<array<string>>"), "conversation-edits")

    # The lines of the repaired conversations.
    edits = traced.select("start", F.posexplode("turns").alias("at", "edit")).select((F.col("start") + F.col("at")).alias("place"), "edit")
    letter, line = F.col("edit")[1], lambda role: F.concat(role, F.lit(":"), "text")
    own = F.when(letter == "K", line(F.col("role"))).when(letter != "D", line(letter))
    put = [F.nullif(F.col("edit")[i], F.lit("")) for i in (0, 2)]
    lines = ordered.join(edits, "place").select("conversation", "place", F.concat_ws("\n", put[0], own, put[1]).alias("lines")).where("lines != ''")
    lines = lines.repartition(n, "conversation").sortWithinPartitions("conversation", "place").select("conversation", "lines")
    digests = lines.mapInArrow(_digest(to_arrow_type(lines.schema["conversation"].dataType)), f"repaired {kind}, sha256 string")

    part = F.struct("start", "audit", "first", "last", "lo", "hi")
    whole = traced.groupBy("conversation").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), *(F.sum(c).alias(c) for c in ("numbers", *FAULTS[1:], "illegal", "cost")), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    borders = lambda test: F.size(
        F.filter(F.zip_with(F.slice("parts", 1, F.size("parts") - 1), F.slice("parts", 2, F.size("parts") - 1), test), lambda x: F.coalesce(x, F.lit(False)))
    )
    repeated = borders(lambda a, b: a["hi"] == b["lo"])
    return whole.join(digests, F.col("conversation").eqNullSafe(F.col("repaired")), "left").select(
        "conversation",
        F.coalesce(F.col("hi") - F.col("lo") + 1 - F.col("numbers") + repeated, F.lit(0)).alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + borders(lambda a, b: _broken(a["last"], b["first"]))).alias("illegal"),
        "cost",
        F.array_join("parts.audit", "").alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
