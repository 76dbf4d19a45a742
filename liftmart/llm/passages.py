"""Removing word passages that an earlier document already has.

Windows of ``WINDOW`` words are compared across all documents, but only some
words are looked at first. Positions ``COVER`` modulo ``PERIOD`` form a
difference cover: for any two positions some shift below ``PERIOD`` moves both
onto the cover. So two equal windows always share an *anchor*, a run of
``WINDOW - PERIOD + 1`` words that starts on the cover in both documents. Where
an anchor recurs, the windows around it are compared whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftmart.llm import blocks
from liftmart.llm.text import RangeHash, covered, runs, slices, strings, utf8, whole_runs, words

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)

KEPT = "doc_id long, n_words long, n_removed long, kept string"
KEPT_TYPE = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def anchors(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions on the cover, counted from each text's start, and the hashes of the anchors there."""
    keys = runs(hashes, WINDOW - PERIOD + 1)
    inside = np.arange(len(keys)) - np.repeat(before[:-1], np.diff(before))[: len(keys)]
    at = np.flatnonzero(np.isin(inside % PERIOD, COVER) & whole_runs(before, WINDOW - PERIOD + 1))
    return at, keys[at]


def repeated(keys: np.ndarray) -> np.ndarray:
    """The keys that occur more than once."""
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def hashed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, before = words(data, bounds)
    return RangeHash(data)(starts, ends), before


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that a document with a smaller ``doc_id`` has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by single spaces) for every row of ``docs``. A word goes if a window
    of 13 words over it also starts in a document with a smaller id. Windows are
    judged on the input. A null text has no words; a null ``doc_id`` counts as
    larger than all others. Rows with the same id are one document's.
    """
    digits = blocks.digits(docs)
    texts = blocks.text_blocks(docs, digits=digits)

    def ask_anchors(table: pa.Table) -> pa.Table:
        found = [anchors(*hashed(data, bounds))[1] for _, _, data, bounds in slices(*utf8(table["text"]))]
        return blocks.questions(table["block"][0].as_py(), digits, np.unique(np.concatenate(found)))

    def candidates(table: pa.Table, shared: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """By slice: positions of windows around recurring anchors, their hashes, and their documents."""
        parts = [(first, *hashed(data, bounds)) for first, _, data, bounds in slices(*utf8(table["text"]))]
        places = [anchors(hashes, before) for _, hashes, before in parts]
        shared = np.union1d(shared, repeated(np.concatenate([keys for _, keys in places] or [shared[:0]])))
        ids = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        at, window_keys, owners = [], [], []
        for (first, hashes, before), (places_at, keys) in zip(parts, places):
            near = covered(np.maximum(places_at[np.isin(keys, shared)] - PERIOD + 1, 0), PERIOD, len(hashes))
            whole = whole_runs(before, WINDOW)
            at.append(np.flatnonzero(near[: len(whole)] & whole))
            window_keys.append(runs(hashes, WINDOW)[at[-1]])
            owners.append(np.repeat(ids[first : first + len(before) - 1], np.diff(before))[at[-1]])
        return at, window_keys, owners

    def smallest(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        return keys[first], owners[first]

    def ask_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table):
            return blocks.QUESTION_TYPE.empty_table()
        _, keys, owners = candidates(table, blocks.unpack(shared["keys"])[0])
        return blocks.questions(table["block"][0].as_py(), digits, *smallest(np.concatenate(keys), np.concatenate(owners)))

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return KEPT_TYPE.empty_table()
        # answers about anchors come without owners
        about_anchors = told["owners"].to_pandas().map(len).to_numpy(int) == 0
        shared = blocks.unpack(told.filter(pa.array(about_anchors))["keys"])[0]
        about_windows = told.filter(pa.array(~about_anchors))
        at, keys, owners = candidates(table, shared)
        known, least = smallest(
            np.concatenate([*keys, blocks.unpack(about_windows["keys"])[0]]),
            np.concatenate([*owners, blocks.unpack(about_windows["owners"], np.int64)[0]]),
        )
        out = []
        for (first, last, data, bounds), places, own, docs_of in zip(slices(*utf8(table["text"])), at, keys, owners):
            starts, ends, before = words(data, bounds)
            gone = covered(places[docs_of > least[np.searchsorted(known, own)]] if len(own) else places, WINDOW, len(starts))
            out.append(pa.table([
                table["doc_id"].combine_chunks()[first:last],
                np.diff(before).astype(np.int64),
                np.diff(np.concatenate([[0], np.cumsum(gone)])[before]).astype(np.int64),
                kept_words(data, bounds, starts, ends, before, ~gone),
            ], schema=KEPT_TYPE))
        return pa.concat_tables(out)

    by_block = texts.groupBy("block")
    shared = blocks.elsewhere(by_block.applyInArrow(ask_anchors, blocks.QUESTIONS))
    asked = by_block.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, blocks.QUESTIONS)
    told = shared.unionByName(blocks.first_owners(asked))
    return by_block.cogroup(told.groupBy("block")).applyInArrow(remove, KEPT)


def kept_words(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts of the words marked in ``keep``, joined by single spaces."""
    starts, ends, count = starts[keep], ends[keep], np.concatenate([[0], np.cumsum(keep)])[before]
    lengths = ends - starts + 1  # with a space after each
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    out = np.full(cuts[-1], 0x20, np.uint8)
    within = np.arange(cuts[-1]) - np.repeat(cuts[:-1], lengths)
    letters = within < np.repeat(lengths - 1, lengths)
    out[letters] = data[(np.repeat(starts, lengths) + within)[letters]]
    last = np.zeros(len(out), bool)
    last[cuts[count[1:][np.diff(count) > 0]] - 1] = True
    sizes = np.diff(cuts[count]) - (np.diff(count) > 0)
    return strings(out[~last], np.concatenate([[0], np.cumsum(sizes)]), pa.string())
