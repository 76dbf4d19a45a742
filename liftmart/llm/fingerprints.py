"""MinHash fingerprints of documents and the near copies that they find.

A fingerprint keeps, for each of ``PERMUTATIONS`` universal hash permutations,
the least value over the text's five-word shingles. Two fingerprints agree in
about the share of shingles that their texts have in common (Jaccard).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.llm.text import RangeHash, shingles, slices, utf8, words

SHINGLE = 5
PERMUTATIONS = 128
BANDS = 32
LIKENESS = 0.8

_draw = np.random.default_rng(7)
FACTORS = _draw.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
SHIFTS = _draw.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def text_shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice of texts and the text of each, in order of text."""
    starts, ends, before = words(data, bounds)
    return shingles(RangeHash(data)(starts, ends), before, SHINGLE)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit values for each text; a text without words has the largest everywhere."""
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    for first, last, data, bounds in slices(*utf8(texts)):
        keys, text = text_shingles(data, bounds)
        if len(keys):
            keys = (keys >> np.uint64(32)).astype(np.uint32)
            new = np.flatnonzero(np.diff(text, prepend=-1))
            for k in range(PERMUTATIONS):
                # the least values lie close to 0, so only their low bits tell texts apart
                out[first + text[new], k] = np.minimum.reduceat(keys * FACTORS[k] + SHIFTS[k], new) & 0xFFFF
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of equal values in each row: an estimate of the Jaccard similarity."""
    return (one == other).mean(1)


def spelled(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows]


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints take an edit: each text against itself with its second half replaced.

    The last half of the characters (rounded down) gives way to as many from the
    start of the next document, in descending order of ``doc_id``; after the last
    comes the first. Returns for every row ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints in hexadecimal, ``near_edited`` (their
    likeness) and ``near_next`` (the likeness to the next document). Null texts
    are empty; rows with a null id come last; of rows with one id the order is
    that of their texts. Other columns are left out.

    Documents are cut into ranges at existing ids, so that a range needs only one
    more document from outside: the one at its lower cut.
    """
    lowest = np.iinfo(np.int64).min
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = [k / ranges for k in range(1, ranges)]
    top, cuts = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", parts, 100 * ranges)).first()
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("array<int>")
    def deal(ids: pd.Series) -> pd.Series:
        """The range of each id, and as a negative number one that it is only looked at from."""
        ids = ids.to_numpy()
        own = np.searchsorted(cuts, ids)
        at_cut = (own < len(cuts)) & (cuts[np.minimum(own, len(cuts) - 1)] == ids) if len(cuts) else np.zeros(len(ids), bool)
        return pd.Series([[k] + [-k - 2] * cut + [-1] * first for k, cut, first in zip(own.tolist(), at_cut.tolist(), (ids == top).tolist())])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "descending"), ("text", "ascending")])
        member = table["member"].to_numpy()
        texts, ids = table["text"].to_pylist(), table["doc_id"].to_numpy()
        inner = np.flatnonzero(member)
        # after the last of the range comes the document at its lower cut, or for the lowest range the first of all
        lower = np.flatnonzero(~member & (ids < ids[inner[-1]])) if len(inner) else inner
        beyond = lower if len(lower) else np.flatnonzero(~member)
        order = [*inner, *beyond[:1]] if len(inner) else []
        chain = [texts[k] for k in order]
        if len(chain) == len(inner):
            chain += chain[:1]
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(chain, chain[1:])]
        own, changed = signatures(pa.array(chain, pa.string())), signatures(pa.array(edited, pa.string()))
        return pa.table({
            "doc_id": pa.array(ids[inner], mask=ids[inner] == lowest),
            "n_chars": pa.array([len(text) for text in chain[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
            "fingerprint": pa.array(spelled(own[:-1]), pa.string()),
            "edited_fingerprint": pa.array(spelled(changed), pa.string()),
            "near_edited": likeness(own[:-1], changed),
            "near_next": likeness(own[:-1], own[1:]),
        })

    dealt = docs.withColumn("range", F.explode(deal("doc_id")))
    dealt = dealt.select("doc_id", "text", (F.col("range") >= 0).alias("member"), F.when(F.col("range") >= 0, F.col("range")).otherwise(-1 - F.col("range")).alias("range"))
    return dealt.groupBy("range").applyInArrow(compare, COMPARED)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``bands`` (one key for each of ``BANDS`` bands of the signature) and ``shingles`` (distinct hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(*utf8(batch["text"])):
                texts = batch["text"][first:last]
                bands = np.ascontiguousarray(signatures(texts)).view(np.uint64 if PERMUTATIONS // BANDS == 4 else np.uint16).astype(np.int64)
                keys, text = text_shingles(data, bounds)
                sets = [np.unique(part).view(np.int64) for part in np.split(keys, np.searchsorted(text, np.arange(1, last - first)))]
                yield pa.record_batch([batch["doc_id"][first:last], pa.array(list(bands)), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "bands", "shingles"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, bands array<long>, shingles array<long>")


def near_copies(docs: DataFrame, least: float = LIKENESS) -> DataFrame:
    """``doc_id``, ``copy_of`` and ``jaccard``: documents that are near copies of one with a smaller id.

    Documents with an equal signature band are compared with the first of them
    only, so a band that many share costs one comparison each; the Jaccard
    similarity of their shingle sets then decides. Texts without words are
    copies of nothing. Where a document is near several, each has its row.
    """
    printed = fingerprints(docs.where("doc_id is not null")).where(F.size("shingles") > 0)
    bands = printed.select("doc_id", F.posexplode("bands").alias("band", "key"))
    first = bands.groupBy("band", "key").agg(F.min("doc_id").alias("copy_of"), F.max("doc_id").alias("last")).where("last > copy_of").drop("last")
    pairs = bands.join(first, ["band", "key"]).where("doc_id > copy_of").select("doc_id", "copy_of").distinct()
    sets = printed.select("doc_id", "shingles")
    both = pairs.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("copy_of"), F.col("shingles").alias("others")), "copy_of")
    common = F.size(F.array_intersect("shingles", "others"))
    return both.select("doc_id", "copy_of", (common / (F.size("shingles") + F.size("others") - common)).alias("jaccard")).where(F.col("jaccard") >= least)
