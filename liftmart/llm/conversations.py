"""Repairing conversations so that users and assistants take turns.

A conversation should be empty, or be a system message at most and then
questions and answers in turn. Rows can be kept (free), given the other role
(``REROLE``), deleted (``DELETE``; blank and repeated rows must be), and empty
messages can be inserted (``INSERT``). Keeping a text that breaks off costs
``CUT_OFF``. Of the cheapest repairs, that whose edits (D, I, K, R) spell the
smallest string is taken.

The rows of a conversation stream through one task in order. What matters of
the rows so far is only what each possible last role has cost and which of the
repairs up to there spells the smaller string. There are few such *standings*,
so each is worked out once and a row costs one look-up. The rows and the number
of the step taken at each wait until the conversation ends, on disk if they are
many, and are then read back with the edits.
"""

from __future__ import annotations

import marshal
from array import array
from collections.abc import Callable, Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bytes of a conversation that a task keeps in memory, and rows or characters that it hands on at once.
IN_MEMORY = 1 << 24
ROWS, CHARACTERS = 10_000, 1 << 22

#: What a repaired conversation ends with so far: nothing, or a message of the system, a user or an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The roles that may follow each of them.
NEXT = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: No ending that costs so much more than another can be part of a cheapest repair: its rest can follow any other ending for less.
HOPELESS = 8

FAULTS = ("", "blank", "duplicate", "truncated")
SUMMARY = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
REPAIRED = "conv_id string, position long, turn long, role string, text string, edit string"


def marked(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault`` (a number in ``FAULTS``) and ``ending``, the kind of its role (``NOTHING`` for unknown ones).

    The first fault counts. A row is a duplicate if an earlier one of its
    conversation has the same role and text.
    """
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(last == "", 1).when(earlier, 2).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    ending = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    return turns.select("*", fault.alias("fault"), ending.alias("ending"))


class Steps:
    """How standings change from row to row.

    A standing is a tuple of (cost above the cheapest, ending), in the order of
    the strings that the endings' best repairs spell. No such string begins
    with another, as each covers the same rows and ends with one of them.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.taken: list[tuple] = []

    def number(self, standing: tuple, ending: int, fault: int) -> int:
        """The number of the step from ``standing`` over a row of this kind; ``taken`` has its standing, cost and ways back."""
        key = standing, ending, fault
        if key not in self.numbers:
            self.numbers[key] = len(self.taken)
            self.taken.append(self.step(*key))
        return self.numbers[key]

    @staticmethod
    def step(standing: tuple, row: int, fault: int) -> tuple[tuple, int, dict[int, tuple[int, str]]]:
        """The next standing, what its cheapest ending adds, and for each ending the one before and the edits between."""
        best: dict[int, tuple[int, int, str, int]] = {}

        def offer(ending: int, *way) -> None:
            best[ending] = min(best.get(ending, way), way)

        keeping = CUT_OFF if FAULTS[fault] == "truncated" else 0
        for place, (cost, before) in enumerate(standing):
            offer(before, cost + DELETE, place, "D", before)
            if FAULTS[fault] in ("blank", "duplicate"):
                continue
            inserted = next(role for role in NEXT[before] if role in ROLES)
            for start, edits, price in ((before, "", cost), (inserted, "I", cost + INSERT)):
                for ending in NEXT[start]:
                    if ending == row:
                        offer(ending, price + keeping, place, edits + "K", before)
                    if ending in ROLES:
                        offer(ending, price + REROLE + keeping, place, edits + "R", before)
        least = min(way[0] for way in best.values())
        order = sorted((way[1:3], way[0] - least, ending) for ending, way in best.items() if way[0] - least < HOPELESS)
        return tuple((cost, ending) for _, cost, ending in order), least, {ending: (way[3], way[2]) for ending, way in best.items()}

    @staticmethod
    def close(standing: tuple) -> tuple[int, str, int]:
        """The cheapest end: what it adds, its insertions and the ending before them."""
        missing = {NOTHING: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
        cost, _, edits, ending = min((cost + INSERT * len(missing[end]), place, missing[end], end) for place, (cost, end) in enumerate(standing))
        return cost, edits, ending


class Conversation:
    """The rows of one conversation as they arrive, and its repair when it is complete."""

    def __init__(self, steps: Steps, name: str | None):
        self.steps, self.name = steps, name
        self.rows, self.path = SpooledTemporaryFile(IN_MEMORY), SpooledTemporaryFile(IN_MEMORY)
        self.standing, self.cost, self.count = ((0, NOTHING),), 0, 0
        self.faults, self.illegal, self.ending = [0] * len(FAULTS), 0, None
        self.first, self.last, self.turns = None, None, 0

    def add(self, turn: int | None, role: str, text: str, fault: int, ending: int) -> None:
        self.illegal += self.ending is not None and (ending == NOTHING or ending not in NEXT[self.ending] or self.ending == NOTHING)
        self.ending = ending
        self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        number = self.steps.number(self.standing, ending, fault)
        self.standing, cost, _ = self.steps.taken[number]
        self.cost += cost
        self.count += 1
        array("I", [number]).tofile(self.path)
        marshal.dump((turn, role, text), self.rows)

    def edits(self) -> bytes:
        """The edits of the whole conversation, found from its end backwards."""
        cost, closing, ending = self.steps.close(self.standing)
        self.cost += cost
        found = bytearray(closing.encode())
        block = 1 << 16
        for start in range((self.count - 1) // block * block, -1, -block):
            self.path.seek(4 * start)
            numbers = array("I", self.path.read(4 * min(block, self.count - start)))
            for number in reversed(numbers):
                ending, edits = self.steps.taken[number][2][ending]
                found += edits[::-1].encode()
        found.reverse()
        return bytes(found)

    def repaired(self, edits: bytes) -> Iterator[tuple[int | None, str, str, str]]:
        """``turn``, ``role``, ``text`` and edit of the rows that are there after the repair."""
        self.rows.seek(0)
        ending = NOTHING
        for edit in map(chr, edits):
            turn, role, text = (None, None, "") if edit == "I" else marshal.load(self.rows)
            if edit == "D":
                continue
            if edit == "K":
                ending = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            else:
                ending = next(follower for follower in NEXT[ending] if follower in ROLES)
                role = ROLES[ending]
            yield turn, role, text, edit

    def summary(self) -> list[tuple]:
        """The row of ``summaries``."""
        import hashlib

        edits = self.edits()
        digest, gap = hashlib.sha256(), ""
        for _, role, text, _ in self.repaired(edits):
            digest.update(f"{gap}{role}:{text}".encode())
            gap = "\n"
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [(self.name, gaps, *self.faults[1:], self.illegal, self.cost, edits.decode(), digest.hexdigest())]

    def messages(self) -> Iterator[tuple]:
        """The rows of ``repaired_turns``."""
        for position, message in enumerate(self.repaired(self.edits()), 1):
            yield self.name, position, *message


def streamed(turns: DataFrame, rows_of: Callable[[Conversation], Iterator[tuple]], schema: str) -> DataFrame:
    """``rows_of`` each conversation, whose rows reach one task one after the other."""
    kind = turns.schema["conv_id"].dataType
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, conversation, ready, size = Steps(), None, [], 0

        def finished() -> Iterator[tuple]:
            nonlocal conversation
            for batch in batches:
                for name, *row in zip(*(batch[c].tolist() for c in batch.columns)):
                    if conversation is None or conversation.name != name:
                        if conversation is not None:
                            yield from rows_of(conversation)
                        conversation = Conversation(steps, name)
                    conversation.add(None if row[0] is None else int(row[0]), *row[1:])
            if conversation is not None:
                yield from rows_of(conversation)

        for row in finished():
            ready.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if len(ready) == ROWS or size > CHARACTERS:
                yield pd.DataFrame(ready, columns=columns, dtype=object)
                ready, size = [], 0
        yield pd.DataFrame(ready, columns=columns, dtype=object)

    # whole numbers travel as text, since pandas would turn them into floats beside nulls
    read = turns.select(
        F.col("conv_id").cast("string"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = marked(read).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    found = ordered.select("conv_id", F.col("turn").cast("string"), "role", "text", "fault", "ending").mapInPandas(run, schema)
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))


def summaries(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``conv_id``, ``turn``, ``role`` and ``text``: its faults and its repair.

    ``gaps`` is the number of turns missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault;
    ``illegal`` counts neighbours whose roles do not follow each other.
    ``cost`` and ``audit`` are the price and the edits of the repair, and
    ``repaired_sha256`` is the digest of its ``role:text`` lines.

    Rows without a turn come first; of equal turns, rows are ordered by role and
    text. A null text is blank, a null or unknown role has to be changed, and rows
    without a conversation are one conversation. Other columns are left out.
    """
    return streamed(turns, Conversation.summary, SUMMARY)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 1, the original ``turn``, ``role``, ``text`` and ``edit``.

    Inserted messages have no turn. ``edit`` is K, R or I. Odd input is treated
    as in ``summaries``.
    """
    return streamed(turns, Conversation.messages, REPAIRED)
