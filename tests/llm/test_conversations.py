"""Conversation repair against trying every repair. All chat turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from circlegraph.llm.conversations import BLOCK, cheapest_edits, repair_conversations, review_conversations

VALID = re.compile(r"(s?(ua)+)?")


def every_repair(messages):
    """Cost, letters and repaired messages of all repairs with at most one inserted message."""
    for at in range(-1, len(messages) + 1):
        for new in ("user", "assistant") if at >= 0 else ("",):
            rows = [*messages]
            if at >= 0:
                rows.insert(at, ("new", new, ""))
            options = []
            for wrong, role, text in rows:
                if wrong == "new":
                    options.append([("I", 5, role, text)])
                    continue
                extra = 5 if wrong == "truncated" else 0
                stay = [("K", extra, role, text), *(("R", extra + 1, r, text) for r in ("user", "assistant"))]
                options.append([("D", 2, role, text), *(stay if wrong not in ("blank", "duplicate") else [])])
            for edits in product(*options):
                if VALID.fullmatch("".join(e[2][:1] or "?" for e in edits if e[0] != "D")):
                    yield sum(e[1] for e in edits), "".join(e[0] for e in edits), edits


def test_cheapest_repair_matches_trying_all():
    r = random.Random(1)
    for _ in range(300):
        messages = [(r.choice(("", "", "", "blank", "duplicate", "truncated")), r.choice(("user", "assistant", "system", "tool", "")), f"t{i}")
                    for i in range(r.randint(0, 5))]
        assert tuple(cheapest_edits(messages)) == min(every_repair(messages))[2]


def test_blocks_do_not_change_the_repair(monkeypatch):
    r = random.Random(2)
    for _ in range(60):
        messages = [(r.choice(("", "", "", "blank", "truncated")), r.choice(("user", "assistant", "assistant", "system")), str(i))
                    for i in range(r.randint(1, BLOCK - 1))]
        whole = list(cheapest_edits(messages))
        with monkeypatch.context() as m:
            m.setattr("circlegraph.llm.conversations.BLOCK", r.randint(1, 9))
            assert list(cheapest_edits(messages)) == whole


def test_long_conversations_stream():
    read = 0

    def turns():
        nonlocal read
        for read in range(50_000):
            yield "", ("user", "assistant")[read % 2], "x" * 1000

    edits = cheapest_edits(turns())
    assert next(edits)[0] == "K" and read < 3 * BLOCK  # handed on long before the end
    assert sum(1 for _ in edits) == 49_999


def test_reviews_and_repairs(spark):
    rows = [(1, None, "system", "Be brief.", "n"), (1, 3, "user", "Hi?", "n"), (1, 4, "user", "Hi?", "n"), (1, 6, "assistant", "Yes.", "n"),
            (1, 6, "assistant", " \t", "n"), (2, 1, None, None, "n"), (None, 1, "user", "One", None), (None, 2, "assistant", "Two.\n", None),
            (3, 1, "user", "Ünï 漢😀!", "n"), (3, 1, "user", "Ünï 漢😀!", "n"), (3, 2, "assistant", "y" * 100_000 + ".", "n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string").repartition(3)
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    got = {row[0]: tuple(row)[1:] for row in review_conversations(table).collect()}
    assert got == {
        1: (1, 1, 1, 0, 2, 4, "KKDDK", digest("system:Be brief.", "user:Hi?", "assistant:Yes.")),
        2: (0, 1, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 1, 0, 4, "DD", digest("")),
        3: (0, 0, 1, 0, 1, 2, "KDK", digest("user:Ünï 漢😀!", f"assistant:{'y' * 100_000}.")),
    }
    edits = sorted((r["place"], r["edit"], r["cost"], r["role"], r["text"]) for r in repair_conversations(table).where("conv_id = 1").collect())
    assert edits[1] == (1, "K", 0, "user", "Hi?") and [e[1] for e in edits] == list("KKDDK")
    assert review_conversations(table.limit(0)).count() == repair_conversations(table.limit(0)).count() == 0
