"""Repair of the role order of conversations at the least cost.

A conversation is empty, or an optional system message and then pairs of a user's and an
assistant's message. Its rows are kept, given another role or deleted, and empty messages
are inserted, so that it becomes one. Of equally cheap ways, the one whose letters come
first in the alphabet is taken (``D`` delete, ``I`` insert, ``K`` keep, ``R`` role changed).

Each way to finish a conversation is weighed by one integer: its high digits are the cost,
and below them stand the letters, the next one highest. The least integer is then the
answer, found from the last row back to the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LETTERS = "DIKR"
# What came last in the repaired conversation, and which initials may follow it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Letters that a weight has room for. The edits that leave one point of a conversation all
# have different letters, so two ways always differ in the first letter after they part, and
# letters that fall off the end never decide.
DIGITS = 16
DIGIT_BITS = 3
LETTER_BITS = DIGITS * DIGIT_BITS


@dataclass(frozen=True)
class Costs:
    """What each edit costs. Keeping or changing a truncated message costs ``truncated`` more."""

    role: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def turn(state: int) -> int:
    """The message that must be inserted, or be given its role, after ``state``."""
    return ASSISTANT if state == USER else USER


def _then(letter: str, cost: int, rest: int) -> int:
    """The weight of an edit followed by the way that weighs ``rest``."""
    spent, letters = divmod(rest, 1 << LETTER_BITS)
    digit = (LETTERS.index(letter) + 1) << (LETTER_BITS - DIGIT_BITS)
    return (spent + cost << LETTER_BITS) + digit + (letters >> DIGIT_BITS)


def _with_inserts(ways: list[tuple[int, str]], insert: int) -> list[tuple[int, str]]:
    """For each state its best way, where messages may be inserted before going on as in ``ways``.

    Three in a row would lead back to a state that was passed before.
    """
    best = ways
    for _ in range(2):
        best = [min(w, (_then("I", insert, best[turn(s)][0]), "I" + best[turn(s)][1])) for s, w in enumerate(ways)]
    return best


def ending(costs: Costs) -> list[tuple[int, str]]:
    """For each state the weight and letters of the best way to end there."""
    never = 1 << 40 + LETTER_BITS
    return _with_inserts([(0 if s in COMPLETE else never, "") for s in range(4)], costs.insert)


def before(rest: list[tuple[int, str]], initial: str, fault: str | None, costs: Costs) -> list[tuple[int, str]]:
    """For each state the weight of the best way from a row on, and the letters up to the next row.

    ``rest`` has the ways from the next row on.
    """
    ways = []
    more = costs.truncated if fault == TRUNCATED else 0
    for s in range(4):
        found = [(_then("D", costs.delete, rest[s][0]), "D")]
        if fault not in (BLANK, DUPLICATE):
            found.append((_then("R", costs.role + more, rest[turn(s)][0]), "R"))
            if initial in FOLLOWS[s]:
                found.append((_then("K", more, rest[FOLLOWS[s][initial]][0]), "K"))
        ways.append(min(found))
    return _with_inserts(ways, costs.insert)


def fault(place: Column) -> Column:
    """A message's first fault: no visible character, said before in the same role, or cut short.

    ``place`` counts equal messages of one role in a conversation from 1.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", BLANK).when(place > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for r in rows:
        held.append(r)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)


EDITS = "conv_id bigint, turn bigint, fault string, old_role string, edit string, role string, text string"
_EDITS = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64())] + [(c, pa.string()) for c in ("fault", "old_role", "edit", "role", "text")]
)
SUMMARY = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)
_SUMMARY = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def repair(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The edits that repair each conversation, in order, with the ``role`` and ``text`` of each result.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    Rows go by turn (nulls first), then role and text. Deleted rows keep their text and have no
    role; inserted ones have no turn, fault or old role. A null text is blank, a null role has to
    change, and rows with a null ``conv_id`` are one conversation.

    A conversation is read row by row, first backwards to weigh the ways and then forwards to
    take the best, so a task never holds more than a few rows, however long it is.
    """
    order = ["turn", "role", "text"]
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.repartition("conv_id").withColumn("fault", fault(F.row_number().over(said)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, end = object(), ending(costs)
        best = end
        for b in batches:
            ways = []
            for conv, role, fault in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
                best = before(best if conv == last else end, (role or "")[:1], fault, costs)
                last = conv
                ways.append(" ".join(letters for _, letters in best))
            yield b.append_column("ways", pa.array(ways, pa.string()))

    backwards = rows.sortWithinPartitions("conv_id", *[F.desc(c) for c in order])
    weighed = backwards.mapInArrow(weigh, f"{_ddl(rows)}, ways string")
    forwards = weighed.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    ends = [letters for _, letters in ending(costs)]

    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, messages in groupby(rows, itemgetter(0)):
            state = NOTHING
            for _, turn_no, role, text, fault, ways in messages:
                for letter in ways.split(" ")[state]:
                    if letter == "D":
                        yield conv, turn_no, fault, role, letter, None, text
                        continue
                    state = FOLLOWS[state][role[0]] if letter == "K" else turn(state)
                    if letter == "I":
                        yield conv, None, None, None, letter, ROLES[state], ""
                    else:
                        yield conv, turn_no, fault, role, letter, role if letter == "K" else ROLES[state], text
            for letter in ends[state]:
                state = turn(state)
                yield conv, None, None, None, letter, ROLES[state], ""

    return forwards.mapInArrow(lambda batches: _batches(edit(_rows(batches)), _EDITS), EDITS)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def summaries(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row for each conversation: its faults, its edits and their cost, and the digest of the result.

    ``gaps`` are turns missing between the first and the last, ``illegal`` the neighbours whose
    roles may not follow each other. ``audit`` has the letters of the edits. The digest is that
    of ``role:text`` of all repaired messages, joined by line feeds.
    """
    legal = {("s", "u"), ("u", "a"), ("a", "u")}
    price = {"D": costs.delete, "I": costs.insert, "K": 0, "R": costs.role}

    def sum_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, edits in groupby(rows, itemgetter(0)):
            counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
            first = last_turn = last_role = None
            turns = illegal = cost = 0
            audit, digest, joint = [], hashlib.sha256(), ""
            for _, turn_no, fault, old_role, letter, role, text in edits:
                if letter != "I":
                    initial = (old_role or "")[:1]
                    illegal += last_role is not None and (last_role, initial) not in legal
                    last_role = initial
                    if turn_no is not None:
                        first = turn_no if first is None else first
                        turns += turn_no != last_turn
                        last_turn = turn_no
                    if fault:
                        counts[fault] += 1
                if role is not None:
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
                cost += price[letter] + (costs.truncated if fault == TRUNCATED and letter != "D" else 0)
                audit.append(letter)
            gaps = 0 if first is None else last_turn - first + 1 - turns
            yield conv, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()

    return repair(conversations, costs).mapInArrow(lambda batches: _batches(sum_up(_rows(batches)), _SUMMARY), SUMMARY)
