"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant. Turns are kept (free),
given the other role (2), deleted (3) or added with an empty text (2); a kept turn
whose text breaks off costs 1 more. Blank turns and repeats must go.

The least cost of the rest of a conversation, for each state it can be in, is
worked out backward, but kept only at every n-th turn, n being the square root of
the length. Going forward, the stretch up to the next checkpoint is worked out
again and the edits are read off, so memory hardly grows with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField, StructType

from portolan.llm.rows import stored

# Turns of a long conversation that one row holds.
PIECE = 4096

WHITE_SPACE = " \t\n\v\f\r"

# What a conversation has come to: nothing yet, the system's turn, the user's, the assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
EXPECTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Cost of what is left at the end: turns may have to be added until the assistant has spoken.
AT_END = (0, 4, 2, 0)

MUST_GO = 8
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}


def _mark(role: str, fault: str | None) -> int:
    """All that the choice of edits needs to know of a turn, as a number below 9."""
    if fault in ("blank", "duplicate"):
        return MUST_GO
    return "sua".find(role[:1] or " ") % 4 + 4 * (fault == "truncated")


def _edits(mark: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in the order of their letters: letter, cost and the state that follows."""
    found = [("D", COSTS["D"], state), ("I", COSTS["I"], EXPECTED[state])]
    if mark != MUST_GO:
        broken, initial = divmod(mark, 4)
        if (initial := "sua "[initial]) in NEXT[state]:
            found.append(("K", broken, NEXT[state][initial]))
        found.append(("R", COSTS["R"] + broken, EXPECTED[state]))
    return found


EDITS = [[_edits(mark, state) for state in STATES] for mark in range(MUST_GO + 1)]


def _before(mark: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from a turn on, per state, given that from the next turn on."""
    least = [min(cost + after[to] for letter, cost, to in EDITS[mark][state] if letter != "I") for state in STATES]
    # Adding turns leads from every state to the user's or the assistant's, and between these two.
    user, assistant = min(least[USER], least[ASSISTANT] + 2), min(least[ASSISTANT], least[USER] + 2)
    return min(least[START], user + 2), min(least[SYSTEM], user + 2), user, assistant


def cheapest_edits(marks: bytes) -> list[tuple[str, int]]:
    """The cheapest edits of a conversation, with the state each leads to; of equal ones, the first by letters."""
    step = isqrt(len(marks)) + 1
    checkpoints, after = {len(marks): AT_END}, AT_END
    for place in reversed(range(len(marks))):
        after = _before(marks[place], after)
        if place % step == 0:
            checkpoints[place] = after
    chosen, state = [], START
    for start in range(0, len(marks), step):
        end = min(start + step, len(marks))
        left = [checkpoints[end]]
        for mark in reversed(marks[start:end]):
            left.append(_before(mark, left[-1]))
        left.reverse()
        for place, mark in enumerate(marks[start:end]):
            letter = "I"
            while letter == "I":
                letter, state = next(
                    (letter, to) for letter, cost, to in EDITS[mark][state]
                    if cost + left[place + (letter != "I")][to] == left[place][state])
                chosen.append((letter, state))
    while AT_END[state]:
        state = EXPECTED[state]
        chosen.append(("I", state))
    return chosen


def _edited(turns: list[dict], edits: list[tuple[str, int]]) -> list[dict]:
    """``turns`` with their edits and the added turns among them."""
    rows, out = iter(turns), []
    for letter, state in edits:
        turn = {"role": None, "text": "", "given_role": None, "turn": None, "fault": None} if letter == "I" else next(rows)
        role = ROLES[state] if letter in "IR" else turn["given_role"]
        out.append({**turn, "edit": letter, "role": role})
    return out


def _faults(turns: list[dict]) -> None:
    """Name the first fault of each turn: blank, duplicate (of an earlier one here) or truncated."""
    seen = set()
    for turn in turns:
        words, key = turn["text"].rstrip(WHITE_SPACE), (turn["given_role"], turn["text"])
        turn["fault"] = "blank" if not words else "duplicate" if key in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add(key)


def _pieces(schema: pa.Schema, piece: int):
    """Gather sorted turns by conversation and repair those that lie wholly inside the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33
        # Most conversations are short and alike.
        edits_of = lru_cache(1 << 14)(cheapest_edits)
        out: list[dict] = []

        def close(conversation, turns: list[dict], whole: bool) -> None:
            nonlocal place
            _faults(turns)
            marks = bytes(_mark(x["given_role"], x["fault"]) for x in turns)
            if whole:
                turns = _edited(turns, edits_of(marks))
            out.append({"conversation": conversation, "piece": place, "whole": whole, "marks": None if whole else marks, "turns": turns})
            place += 1

        current, turns, inside = None, [], False
        for batch in batches:
            for conversation, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and (conversation != current or len(turns) == piece):
                    close(current, turns, inside and conversation != current)
                    inside, turns = conversation != current, []
                current = conversation
                turns.append({"turn": turn, "given_role": role, "text": text})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        if turns:
            close(current, turns, False)
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _plan(table: pa.Table) -> pa.Table:
    """Edits of each piece of one conversation, chosen over its whole length."""
    pieces = sorted(table.to_pylist(), key=lambda x: x["piece"])
    marks = bytearray()
    for x in pieces:
        start = len(marks)
        marks += x["marks"]
        for place in x["repeats"] or ():
            marks[start + place] = MUST_GO
    edits, plans = iter(cheapest_edits(bytes(marks))), []
    for x in pieces:
        letters, left = bytearray(), len(x["marks"])
        while left:
            letter, state = next(edits)
            letters += letter.encode() + b"%d" % state
            left -= letter != "I"
        plans.append(letters)
    for letter, state in edits:
        plans[-1] += letter.encode() + b"%d" % state
    return pa.table({"piece": pa.array([x["piece"] for x in pieces], pa.int64()), "plan": pa.array([x.decode() for x in plans], pa.string())})


def _apply(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for place in row["repeats"] or ():
                    row["turns"][place]["fault"] = "duplicate"
                edits = [(letter, int(state)) for letter, state in zip(row["plan"][::2], row["plan"][1::2])]
                row["turns"] = _edited(row["turns"], edits)
                yield pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names}], schema)

    return run


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """Repair every conversation, its turns taken by ``turn_col`` (null first), then role and the text's start.

    Returns ``conversation``, ``piece``, ``whole`` and ``turns``: each turn with its
    ``edit`` (K kept, R given the other role, D deleted, I added), its ``role`` after
    and ``given_role`` before, ``turn``, ``text`` and first ``fault`` (blank,
    duplicate, truncated). Deleted turns stay listed. A conversation is one row, or
    several, ordered by ``piece``, if it is longer than ``piece`` turns or was cut
    between partitions (``whole`` is false for these).

    Null roles and texts count as one space; a null id is a conversation like any
    other; repeated rows are duplicates; other columns are ignored; an empty table
    gives none. Long conversations are sorted and edited by many tasks; only
    one byte per turn of each comes together to choose its edits.
    """
    spaced = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    slim = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), spaced(role_col).alias("role"), spaced(text_col).alias("text"))
    kinds = {x.name: x.dataType for x in slim.schema}
    # Copies of one row are told apart by a random number, so that they need not share a partition.
    order = ["conversation", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64), F.xxhash64("text"), F.rand(7)]
    turn = StructType([StructField(name, kinds["turn"] if name == "turn" else StringType()) for name in ("edit", "turn", "given_role", "role", "text", "fault")])
    edited = StructType([StructField("conversation", kinds["conversation"]), StructField("piece", LongType()), StructField("whole", BooleanType()), StructField("turns", ArrayType(turn))])
    raw = StructType([*edited.fields, StructField("marks", BinaryType())])
    pieces = stored(slim.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pieces(to_arrow_schema(raw), piece), raw), "conversations")

    cut = pieces.where("NOT whole")
    # A turn that an earlier piece of its conversation has too: its first place in every piece but the first.
    key = F.md5(F.to_json(F.struct("x.given_role", "x.text")))
    repeats = (cut.select("conversation", "piece", F.posexplode("turns").alias("place", "x")).groupBy("conversation", key.alias("key"), "piece").agg(F.min("place").alias("place"))
               .groupBy("conversation", "key").agg(F.array_sort(F.collect_list(F.struct("piece", "place"))).alias("seen")).where("size(seen) > 1")
               .select(F.inline(F.slice("seen", 2, F.size("seen")))).groupBy("piece").agg(F.collect_list("place").alias("repeats")))
    known = cut.join(repeats.withColumnRenamed("piece", "at"), F.expr("piece = at"), "left").drop("at")
    # Blank turns stay blank, even if repeated.
    known = known.withColumn("repeats", F.expr("filter(repeats, i -> NOT turns[i].fault <=> 'blank')"))
    plans = known.select("conversation", "piece", "marks", "repeats").groupBy("conversation").applyInArrow(_plan, "piece long, plan string")
    joined = known.drop("marks").join(plans.withColumnRenamed("piece", "at"), F.expr("piece = at")).drop("at")
    return pieces.where("whole").drop("marks").unionByName(joined.mapInArrow(_apply(to_arrow_schema(edited)), edited))


def _reports(schema: pa.Schema):
    """One row per conversation from its pieces, which follow each other in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, digest, letters, numbers, last = None, None, [], [], None

        def finished() -> pa.RecordBatch:
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return pa.RecordBatch.from_pylist([{**report, "gaps": int(gaps), "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}], schema)

        for batch in batches:
            for row in batch.to_pylist():
                if report is None or row["conversation"] != report["conversation"]:
                    if report is not None:
                        yield finished()
                    report = {"conversation": row["conversation"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
                    digest, letters, numbers, last, line_end = hashlib.sha256(), [], [], None, b""
                for x in row["turns"]:
                    letters.append(x["edit"])
                    report["cost"] += COSTS[x["edit"]] + (x["fault"] == "truncated" and x["edit"] != "D")
                    if x["fault"]:
                        report[x["fault"]] += 1
                    if x["edit"] != "D":
                        digest.update(line_end + f"{x['role']}:{x['text']}".encode())
                        line_end = b"\n"
                    if x["edit"] != "I":
                        initial = x["given_role"][:1]
                        report["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
                        last = initial
                        if x["turn"] is not None:
                            # Turns come in order: first, latest and how many different ones.
                            numbers = numbers or [x["turn"], None, 0]
                            numbers[1:] = x["turn"], numbers[2] + (x["turn"] != numbers[1])
        if report is not None:
            yield finished()

    return run


def repair_reports(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, one row per conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other; ``audit`` has the letters of all edits, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([repaired.schema["conversation"], *(StructField(name, LongType()) for name in counts), StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    run = _reports(to_arrow_schema(schema))
    cut = repaired.where("NOT whole").repartition("conversation").sortWithinPartitions("conversation", "piece")
    return repaired.where("whole").mapInArrow(run, schema).unionByName(cut.mapInArrow(run, schema))
