"""Repair of conversation structure at the least cost.

A conversation should be an optional system message and then user and
assistant in turn, each user message answered: ``(s?(ua)+)?`` by the roles'
initials. Rows that break this are mended by edits. Each row is kept, given
another role, or deleted, and empty messages may be inserted anywhere. Blank
and repeated messages have to go; keeping a truncated one costs extra. Among
the cheapest repairs the one whose letters (Delete, Insert, Keep, Rerole) come
first in the alphabet is taken.

Both wishes are one number: the high digits of a path's weight are its cost,
the low digits its letters, first letter highest, with zeros after the last.
The lightest path through the states of the pattern is then the repair. Long
conversations are worked off in blocks: at the end of a block the letters of
the few open paths are replaced by their rank, and what all open paths share
is handed on, so memory does not grow with the conversation.

Spark deals out the rows by conversation and sorts them by turn (nulls first),
role and text, which also settles ties. The pattern is a chain of decisions in
that order, so one task reads a conversation from end to end, as a stream.
Null roles and texts count as empty. Rows without a conversation id form a
conversation of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Where the roles' initials lead: 0 nothing yet, 1 after the system message, 2 a question, 3 an answer.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ROLES = {"u": "user", "a": "assistant"}
#: States in which a conversation may end.
ENDS = (0, 3)
#: Letters in the order that breaks ties, as digits of three bits; zero stands for no letter.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
#: Letters of a block, and rows after which a block ends: a row adds its own letter and at most three inserted ones.
LETTERS, BLOCK = 512, 120
#: Rows handed back to Spark at once.
ROWS_AT_ONCE = 1000

#: Where the cost begins in a weight: above the letters and the three bits of a rank.
COST = 3 * LETTERS + 3

Message = tuple[str, str, str]  # fault, role, text
Edit = tuple[str, int, str, str]  # letter, cost, role, text


def fault(text: str, seen: bool) -> str:
    """``blank``, ``duplicate``, ``truncated`` (does not end a sentence) or nothing."""
    bare = text.rstrip(" \t\n\v\f\r")
    return "blank" if not bare else "duplicate" if seen else "" if bare[-1] in ".!?" else "truncated"


def _longer(path: tuple, letter: str, cost: int, role: str, text: str) -> tuple:
    """A path is its weight, its letters in this block, and its edits, last first."""
    weight, letters, trail = path
    weight += (cost << COST) + (DIGITS[letter] << 3 * (LETTERS - 1 - letters))
    return weight, letters + 1, (trail, (letter, cost, role, text))


def _lighter(paths: dict[int, tuple], state: int, path: tuple) -> None:
    if state not in paths or path[0] < paths[state][0]:
        paths[state] = path


def _insert(paths: dict[int, tuple]) -> None:
    """Empty messages wherever they lead to a state more cheaply."""
    for initial in "uau":
        for state in list(paths):
            if initial in NEXT[state]:
                _lighter(paths, NEXT[state][initial], _longer(paths[state], "I", INSERT, ROLES[initial], ""))


def _row(paths: dict[int, tuple], message: Message) -> dict[int, tuple]:
    wrong, role, text = message
    after: dict[int, tuple] = {}
    for state, path in paths.items():
        _lighter(after, state, _longer(path, "D", DELETE, role, text))
        if wrong not in ("blank", "duplicate"):
            extra = TRUNCATED if wrong else 0
            if role[:1] in NEXT[state]:
                _lighter(after, NEXT[state][role[:1]], _longer(path, "K", extra, role, text))
            for initial in ROLES.keys() & NEXT[state].keys():
                _lighter(after, NEXT[state][initial], _longer(path, "R", extra + REROLE, ROLES[initial], text))
    return after


def _edits(trail: tuple | None) -> list[Edit]:
    out = []
    while trail:
        trail, edit = trail
        out.append(edit)
    return out[::-1]


def _end_block(paths: dict[int, tuple]) -> tuple[list[Edit], dict[int, tuple]]:
    """The edits that all open paths share, and the paths with ranks in place of letters.

    A path that costs more than the cheapest valid one and one deletion can
    never win, because that one can go on in the same way. Two paths of equal
    cost never differ by letters at the end alone, so ranks keep their order.
    """
    limit = (min(paths[s][0] for s in ENDS if s in paths) >> COST) + DELETE
    paths = {s: p for s, p in paths.items() if p[0] >> COST <= limit}
    low = (1 << COST) - 1
    ranks = {x: i for i, x in enumerate(sorted({p[0] & low for p in paths.values()}))}
    trails = [_edits(p[2]) for p in paths.values()]
    shared = next((i for i, same in enumerate(zip(*trails)) if any(e is not same[0] for e in same)), min(map(len, trails)))
    open_paths = {}
    for (state, (weight, _, _)), edits in zip(paths.items(), trails):
        trail = None
        for edit in edits[shared:]:
            trail = (trail, edit)
        open_paths[state] = (weight - (weight & low) + (ranks[weight & low] << 3 * LETTERS), 0, trail)
    return trails[0][:shared], open_paths


def cheapest_edits(messages: Iterable[Message]) -> Iterator[Edit]:
    """The edits of the cheapest repair, in order; deleted messages come with their old role and text."""
    paths: dict[int, tuple] = {0: (0, 0, None)}
    for n, message in enumerate(messages, 1):
        _insert(paths)
        paths = _row(paths, message)
        if n % BLOCK == 0:
            done, paths = _end_block(paths)
            yield from done
    _insert(paths)
    yield from _edits(min(paths[s] for s in ENDS if s in paths)[2])


def _in_order(rows: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """``id, turn, role, text, seen``: whole conversations in order, ``seen`` marking repeated messages."""
    conversation, turn, role, text = map(F.col, names)
    words = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    dealt = rows.select(conversation.alias("id"), turn.cast("long").alias("turn"), words(role).alias("role"), words(text).alias("text")).repartition("id")
    nth = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    return dealt.withColumn("seen", nth > 1).sortWithinPartitions("id", "turn", "role", "text", "seen")


def _map_conversations(ordered: DataFrame, work, schema: StructType) -> DataFrame:
    """Rows that ``work(id, rows)`` yields for each conversation, a stream from end to end."""
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (out for key, rows in groupby(read(batches), itemgetter(0)) for out in work(key, rows))
        while part := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def _messages(rows: Iterable[tuple]) -> Iterator[Message]:
    return ((fault(text, seen), role, text) for _, _, role, text, seen in rows)


def repair_conversations(rows: DataFrame, names: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")) -> DataFrame:
    """``id, place, edit, cost, role, text``: all messages after repair, and the deleted ones (``edit`` is ``D``).

    ``names`` are the columns with the conversation, the turn, the role and the text. ``place`` counts edits from 0.
    """
    ordered = _in_order(rows, names)
    schema = StructType([ordered.schema["id"], *StructType.fromDDL("place long, edit string, cost int, role string, text string")])
    work = lambda key, found: ((key, i, *edit) for i, edit in enumerate(cheapest_edits(_messages(found))))
    return _map_conversations(ordered, work, schema).withColumnRenamed("id", names[0])


def _review(key: object, rows: Iterable[tuple]) -> Iterator[tuple]:
    tally = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    turns, first, last, before = 0, None, None, None

    def watched() -> Iterator[Message]:
        nonlocal turns, first, last, before
        for _, turn, role, text, seen in rows:
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            tally["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            wrong = fault(text, seen)
            if wrong:
                tally[wrong] += 1
            yield wrong, role, text

    cost, letters, digest, between = 0, [], hashlib.sha256(), ""
    for letter, price, role, text in cheapest_edits(watched()):
        cost += price
        letters.append(letter)
        if letter != "D":
            digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
            between = "\n"
    gaps = last - first + 1 - turns if turns else 0
    yield key, gaps, *tally.values(), cost, "".join(letters), digest.hexdigest()


def review_conversations(rows: DataFrame, names: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``. ``gaps`` counts missing turns,
    ``illegal`` neighbouring roles that should not follow each other; ``audit`` has a letter for each edit; the
    digest is that of the repaired conversation, a line ``role:text`` for each message.
    """
    ordered = _in_order(rows, names)
    schema = StructType([ordered.schema["id"], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")])
    return _map_conversations(ordered, _review, schema).withColumnRenamed("id", names[0])
