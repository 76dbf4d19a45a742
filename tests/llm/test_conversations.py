"""Repairs of short made-up conversations, against a search through every repair."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from liftmart.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost double, audit string"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def faults(rows):
    """Each row's first fault: 1 blank, 2 duplicate, 3 truncated, 0 none."""
    found = []
    for k, (role, text) in enumerate(rows):
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append(1 if not visible else 2 if (role, text) in rows[:k] else 3 if visible[-1] not in ".!?" else 0)
    return found


def cheapest(rows):
    """Cost, edits and digest of the best of all repairs."""
    wrong = faults(rows)

    @lru_cache(None)
    def rest(k, last, inserted):
        found = [(0, "", ())] if k == len(rows) and last in ("", "a") else []
        if inserted < 3:
            for role in FOLLOWERS[last].replace("s", ""):
                cost, edits, lines = rest(k, role, inserted + 1)
                found.append((cost + 2, "I" + edits, (ROLES[role] + ":", *lines)))
        if k < len(rows):
            cost, edits, lines = rest(k + 1, last, 0)
            found.append((cost + 3, "D" + edits, lines))
            for role in FOLLOWERS[last] if wrong[k] not in (1, 2) else "":
                cost, edits, lines = rest(k + 1, role, 0)
                if rows[k][0][:1] == role:
                    found.append((cost + (wrong[k] == 3), "K" + edits, (":".join(rows[k]), *lines)))
                if role in ROLES:
                    found.append((cost + 2 + (wrong[k] == 3), "R" + edits, (f"{ROLES[role]}:{rows[k][1]}", *lines)))
        return min(found, default=(10**6, "", ()))

    cost, edits, lines = rest(0, "", 0)
    return cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(count, seed=4):
    draw = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["x.", "y.", "half", "", " \n", "why?", "no!"]
    return {k: [(draw.choice(roles), draw.choice([*texts, f"{draw.random()}."])) for _ in range(draw.randint(1, 9))] for k in range(count)}


def table(spark, chats):
    rows = [(name, turn, role, text, 0.5, "x") for name, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repairs_are_the_cheapest(spark):
    chats = made_up(400)
    found = conversations.summaries(table(spark, chats)).collect()
    assert len(found) == len(chats)
    for row in found:
        chat = chats[row.conv_id]
        assert (row.cost, row.audit, row.repaired_sha256) == cheapest(chat), chat
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults(chat).count(k) for k in (1, 2, 3))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:])) and row.gaps == 0


def test_repaired_messages_alternate_and_give_the_digest(spark):
    chats = made_up(100, seed=8)
    source = table(spark, chats)
    digests = {row.conv_id: row.repaired_sha256 for row in conversations.summaries(source).collect()}
    repaired = {name: [] for name in chats}
    for row in sorted(conversations.repaired_turns(source).collect(), key=lambda row: row.position):
        repaired[row.conv_id].append(row)
        assert (row.turn is None) == (row.edit == "I") and row.position == len(repaired[row.conv_id])
    for name, rows in repaired.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in rows))
        assert hashlib.sha256("\n".join(f"{row.role}:{row.text}" for row in rows).encode()).hexdigest() == digests[name]


def test_a_long_conversation_waits_on_disk(spark, monkeypatch):
    monkeypatch.setattr(conversations, "IN_MEMORY", 1000)
    chat = [(("user", "assistant")[k % 2], f"{k}.") for k in range(70_001)]
    steps = conversations.Steps()
    one = conversations.Conversation(steps, "1")
    for turn, (role, text) in enumerate(chat):
        one.add(turn, role, text, 0, conversations.USER if role == "user" else conversations.ASSISTANT)
    ((_, *_, cost, audit, _),) = one.summary()
    assert cost == 2 and audit == "K" * 70_001 + "I"


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 3, "user", "Late?"), (1, 9, "assistant", "Yes."), (1, 9, "assistant", "Yes."),
        (None, 1, "user", "x" * 100_000 + "."), (2, None, "user", " "), (2, None, None, "text."),
    ]
    source = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    found = {row.conv_id: row for row in conversations.summaries(source).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].illegal, found[1].audit) == (5, 1, 1, 2, "DKKD")
    assert (found[None].cost, found[None].audit) == (2, "KI")
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "DD", 6)
    empty = source.limit(0)
    assert conversations.summaries(empty).count() == conversations.repaired_turns(empty).count() == 0


@pytest.mark.parametrize("missing", ["role", "text"])
def test_rows_without_any_value_in_a_column(spark, missing):
    source = table(spark, made_up(5)).drop(missing).selectExpr("*", f"cast(null as string) {missing}")
    assert {row.repaired_sha256 for row in conversations.summaries(source).collect()} and conversations.summaries(source).count() == 5
