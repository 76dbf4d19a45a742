"""Which keys of one block of documents occur in other blocks too.

Documents are dealt into blocks by a hash of their id and text, so those without
an id spread like the others. A block asks about its
keys (hashes of text pieces) once each, however often it holds them, so a key
that a third of all documents hold costs one entry a block. Keys meet by their
leading digit; the answer to a block names those that another block holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUESTIONS = "block int, digit int, keys binary, owners binary"
ANSWERS = "block int, keys binary, owners binary"
QUESTION_TYPE = pa.schema([("block", pa.int32()), ("digit", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])
ANSWER_TYPE = pa.schema([("block", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])


#: Bytes of text for each leading digit, at most about; a block has a quarter of it.
DIGIT_TEXT = 1 << 25


def digits(docs: DataFrame) -> int:
    """Number of leading digits by which the keys of ``docs`` meet: one for every two shuffle partitions, and more for much text.

    Each block sends a row for each digit, so more of them would mean many small rows.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max((int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1) // 2, size // DIGIT_TEXT)


def text_blocks(docs: DataFrame, carried: list[str | Column] | None = None, digits: int = 8) -> DataFrame:
    """``block``, ``doc_id``, ``text`` and ``rest`` (the ``carried`` columns) of all documents, in four blocks for each digit."""
    count = 4 * digits
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("block")
    rest = [F.struct(*carried).alias("rest")] if carried else []
    return docs.select(block, F.col("doc_id").cast("long"), F.col("text").cast("string"), *rest)


def questions(block: int, digits: int, keys: np.ndarray, owners: np.ndarray | None = None) -> pa.Table:
    """Rows that ask about sorted distinct ``keys``; ``owners`` has a 64-bit value for each."""
    digit = ((keys >> np.uint64(32)) * np.uint64(digits)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(digit, prepend=np.uint64(digits))) if len(keys) else np.zeros(0, int)
    ends = np.append(cuts[1:], len(keys))
    return pa.table([
        np.full(len(cuts), block, np.int32),
        digit[cuts].astype(np.int32),
        pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([None if owners is None else owners[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    ], schema=QUESTION_TYPE)


def unpack(column: pa.ChunkedArray, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and the row of each."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist() if x is not None]
    return np.concatenate(parts or [np.zeros(0, kind)]), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def answers(blocks: np.ndarray, rows: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> pa.Table:
    """One row for each asking row, of ``keys`` and ``owners`` that belong to it; ``rows`` ascends."""
    cuts = np.flatnonzero(np.diff(rows, prepend=-1))
    ends = np.append(cuts[1:], len(rows))
    return pa.table([
        blocks[rows[cuts]].astype(np.int32),
        pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([owners[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    ], schema=ANSWER_TYPE)


def elsewhere(asked: DataFrame) -> DataFrame:
    """Answers with the keys that more than one block asks about."""

    def find(table: pa.Table) -> pa.Table:
        keys, rows = unpack(table["keys"])
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        return answers(table["block"].to_numpy(), rows[again], keys[again], np.zeros(0, np.uint64))

    return asked.groupBy("digit").applyInArrow(find, ANSWERS)


def first_owners(asked: DataFrame) -> DataFrame:
    """Answers with each key's smallest owner, to the blocks whose own smallest owner is larger."""

    def find(table: pa.Table) -> pa.Table:
        keys, rows = unpack(table["keys"])
        owners, _ = unpack(table["owners"], np.int64)
        order = np.lexsort((owners, keys))
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        least = np.empty(len(keys), np.int64)
        least[order] = np.repeat(owners[order[first]], np.diff(np.append(first, len(keys))))
        later = owners > least
        return answers(table["block"].to_numpy(), rows[later], keys[later], least[later])

    return asked.groupBy("digit").applyInArrow(find, ANSWERS)
