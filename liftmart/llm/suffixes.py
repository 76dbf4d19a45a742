"""Removing byte strings that occur more than once, by a depth-limited radix sort of suffixes.

Suffixes need to be told apart only through their first ``length`` bytes: those
still equal then are exactly the repeated strings. The sort goes by most
significant digits, and each pass keeps only suffixes that still have company:

1. The first digit is a ``length // 4`` byte string. A suffix is filed under
   the one of least hash among those within its reach, which is the same one
   wherever the suffix recurs. Suffixes filed under one place of a text stand
   side by side, so one entry stands for all of them (about one for every
   ``3 * length // 8`` bytes of text).
2. The second digit is the whole stretch that such a run of suffixes reaches.
   Where that recurs, the run is settled as repeated in one step.
3. The last digit is the full ``length`` bytes of each suffix, for the runs
   whose first digit recurs in different surroundings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftmart.llm import blocks
from liftmart.llm.passages import repeated
from liftmart.llm.text import RangeHash, covered, slices, strings, utf8

LENGTH = 400
#: Bytes of text worked on at once, which temporarily takes some fifty times as much memory.
SLICE = 1 << 18

KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
KEPT_TYPE = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

#: What a block is told about a run: its stretch recurs elsewhere; its suffixes are to be compared one by one.
SETTLED, OPEN = 1, 2


def least_in_reach(keys: np.ndarray, reach: int) -> np.ndarray:
    """For each position the place of the least key among ``reach`` from there on, the leftmost of equals."""
    if len(keys) < reach:
        return np.zeros(0, np.int64)
    low = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (reach - width)], low[reach - width :])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Runs:
    """The suffixes of a slice of texts that have ``length`` bytes, in runs filed under one place."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.length, self.total, self.data = length, len(data), data
        hashes = RangeHash(data)  # 16 times the size of the data, so it is made anew when suffixes are asked for
        digit = length // 4
        filed = least_in_reach(hashes.windows(digit), length - digit + 1)
        sizes = np.maximum(np.diff(bounds) - length + 1, 0)
        whole = np.zeros(len(filed), bool)
        inside = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        whole[inside] = True
        filed = np.where(whole, filed, -1)
        edges = np.flatnonzero(np.diff(filed, prepend=-2))
        ends = np.append(edges[1:], len(filed))
        real = filed[edges] >= 0
        self.starts, self.ends = edges[real], ends[real]
        at = filed[self.starts]
        self.first = hashes(at, at + digit)
        # where the digit stands in the stretch counts too
        self.second = hashes(self.starts, self.ends - 1 + length)

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and full-length hashes of the suffixes in the chosen runs."""
        sizes = (self.ends - self.starts)[chosen]
        at = np.repeat(self.starts[chosen] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return at, RangeHash(self.data)(at, at + self.length)


def distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the distinct pairs in order, each pair's number of rows, and the pair of each row."""
    order = np.lexsort((second, first))
    new = np.ones(len(order), bool)
    new[1:] = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
    at = np.flatnonzero(new)
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    return order[at], np.diff(np.append(at, len(order))), pair


def in_company(first: np.ndarray) -> np.ndarray:
    """Which of the sorted values have an equal neighbour."""
    same = first[1:] == first[:-1]
    return np.append(same, False) | np.insert(same, 0, False)


def sort_runs(asked: DataFrame, keep_first: bool) -> DataFrame:
    """Answers with the second digits of runs whose first digit recurs, and SETTLED or OPEN for each.

    With ``keep_first`` the lowest block that has a stretch is not told that it is settled.
    """

    def find(table: pa.Table) -> pa.Table:
        first, rows = blocks.unpack(table["keys"])
        second, _ = blocks.unpack(table["owners"])
        asking = table["block"].to_numpy()[rows]
        order = np.lexsort((asking, second, first))
        lead, count, pair = distinct(first, second)
        fate = np.where(count > 1, SETTLED, 0)[pair]
        mixed = in_company(first[lead])[pair]
        chosen = np.zeros(len(first), bool)  # one block shows the suffixes of a stretch to the others
        new = np.diff(pair[order], prepend=-1) > 0
        chosen[order[new]] = True
        if keep_first:
            fate[chosen] = 0
        fate = (fate | np.where(mixed & chosen, OPEN, 0)).astype(np.uint64)
        told = (fate > 0) | mixed
        return blocks.answers(table["block"].to_numpy(), rows[told], second[told], fate[told])

    return asked.groupBy("digit").applyInArrow(find, blocks.ANSWERS)


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Which bytes belong to characters all of whose bytes are ``gone``."""
    character = np.cumsum((data & 0xC0) != 0x80)
    return np.bincount(character, ~gone)[character] == 0 if len(data) else gone


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, cut_characters: bool = True, carried: list[str | Column] | None = None, keep_first: bool = False) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that start more than once in all texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    stretches) and ``kept`` (the other bytes) for every row of ``docs``, and with
    ``carried`` these columns of it as a struct ``rest``. Bytes of a character go
    singly, or only together if ``cut_characters`` is false. Every occurrence goes, the first one included, unless
    ``keep_first``: then one occurrence of each string stays, of a longer passage the same text's. Occurrences may overlap. Strings are judged on the input and lie in one
    text. A null text is empty; texts below ``length`` bytes stay whole; two
    equal rows are two texts.
    """
    digits = blocks.digits(docs)
    texts = blocks.text_blocks(docs, carried, digits)
    returned = KEPT + (f", rest {texts.schema['rest'].dataType.simpleString()}" if carried else "")

    def runs_of(table: pa.Table) -> list[Runs]:
        return [Runs(data, bounds, length) for _, _, data, bounds in slices(*utf8(table["text"]), size=SLICE)]

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *parts])

    def ask_runs(table: pa.Table) -> pa.Table:
        found = runs_of(table)
        first, second = joined([r.first for r in found]), joined([r.second for r in found])
        lead, _, _ = distinct(first, second)
        return blocks.questions(table["block"][0].as_py(), digits, first[lead], second[lead])

    def fates(found: list[Runs], told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Of each run: whether it is settled, and whether its suffixes are compared one by one."""
        first, second = joined([r.first for r in found]), joined([r.second for r in found])
        lead, count, pair = distinct(first, second)
        keys, _ = blocks.unpack(told["keys"])
        fate, _ = blocks.unpack(told["owners"])
        order = np.argsort(keys)
        keys, fate = keys[order], fate[order]
        at = np.minimum(np.searchsorted(keys, second[lead]), max(len(keys) - 1, 0))
        heard = keys[at] == second[lead] if len(keys) else np.zeros(len(lead), bool)
        fate = np.where(heard, fate[at], 0) if len(keys) else np.zeros(len(lead), np.uint64)
        settled = ((count > 1) | (fate & SETTLED > 0))[pair]
        if keep_first:
            settled[lead[fate & SETTLED == 0]] = False
        compared = (fate & OPEN > 0) | (~heard & in_company(first[lead]))
        shown = np.zeros(len(first), bool)
        shown[lead] = compared
        return settled, shown

    def ask_suffixes(table: pa.Table, told: pa.Table) -> pa.Table:
        found = runs_of(table)
        shown = np.split(fates(found, told)[1], np.cumsum([len(r.starts) for r in found]))
        keys = joined([r.suffixes(chosen)[1] for r, chosen in zip(found, shown)])
        keys, block = np.unique(keys), table["block"][0].as_py()
        return blocks.questions(block, digits, keys, np.full(len(keys), block, np.int64) if keep_first else None)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        found = runs_of(table)
        about_runs = told["owners"].to_pandas().map(len).to_numpy(int) > 0
        settled, shown = fates(found, told.filter(pa.array(about_runs)))
        cuts = np.cumsum([len(r.starts) for r in found])
        suffixes = [r.suffixes(chosen) for r, chosen in zip(found, np.split(shown, cuts))]
        shared, own = blocks.unpack(told.filter(pa.array(~about_runs))["keys"])[0], joined([keys for _, keys in suffixes])
        if keep_first:
            again = np.ones(len(own), bool)
            again[np.unique(own, return_index=True)[1]] = False
            again |= np.isin(own, shared)
        else:
            again = np.isin(own, np.union1d(shared, repeated(own)))
        again = np.split(again, np.cumsum([len(keys) for _, keys in suffixes]))
        out = []
        for (first, last, data, bounds), run, done, (at, _), out_of in zip(slices(*utf8(table["text"]), size=SLICE), found, np.split(settled, cuts), suffixes, again):
            sizes = np.bincount(run.starts[done], minlength=run.total + 1) - np.bincount(run.ends[done] - 1 + length, minlength=run.total + 1)
            gone = (np.cumsum(sizes[:-1]) > 0) | covered(at[out_of], length, run.total)
            if not cut_characters:
                gone = whole_characters(data, gone)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            full = bounds[:-1][np.diff(bounds) > 0]
            begins[full] = gone[full]
            removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
            out.append(pa.table([
                table["doc_id"].combine_chunks()[first:last],
                np.diff(bounds),
                np.diff(removed).astype(np.int64),
                np.diff(np.concatenate([[0], np.cumsum(begins)])[bounds]).astype(np.int64),
                strings(data[~gone], bounds - removed, pa.binary()),
            ], schema=KEPT_TYPE))
        kept = pa.concat_tables(out)
        return kept.append_column("rest", table["rest"]) if "rest" in table.column_names else kept

    by_block = texts.groupBy("block")
    sorted_runs = sort_runs(by_block.applyInArrow(ask_runs, blocks.QUESTIONS), keep_first)
    asked = by_block.cogroup(sorted_runs.groupBy("block")).applyInArrow(ask_suffixes, blocks.QUESTIONS)
    # answers about suffixes come without owners
    others = blocks.first_owners(asked).withColumn("owners", F.lit(b"")) if keep_first else blocks.elsewhere(asked)
    told = sorted_runs.unionByName(others)
    return by_block.cogroup(told.groupBy("block")).applyInArrow(remove, returned)
