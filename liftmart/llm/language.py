"""Language identification: the nearest of several centroids per language.

A text is a vector of byte trigrams, weighted by TF-IDF and normalised. The
texts of each language are clustered, and a text takes the language of the
centroid with the largest cosine. One too far from all centroids for its
length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.hashing import unit_draw
from liftmart.llm.text import slices, utf8

FEATURES = 4096
CENTROIDS = 3
#: The classifier is fitted on about so many texts of each language, and on fewer of each if they are more than ``TEXTS`` in all.
SAMPLE, LEAST_SAMPLE = 500, 20
TEXTS = 20_000
#: A text is rejected below this share of the cosine that texts with as many different trigrams usually have.
REJECTED_BELOW = 0.1
UNKNOWN = "und"

#: ASCII letters in lower case, other ASCII as space; the rest are parts of non-ASCII characters.
PLAIN = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint32)

PREDICTED = "doc_id long, lang_pred string, score double, rejected boolean"
PREDICTED_TYPE = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def trigram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each hashed trigram occurs in each text; runs of spaces and other signs do not count."""
    plain, texts = PLAIN[data], len(bounds) - 1
    code = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:] if len(plain) > 2 else plain[:0]
    text = np.repeat(np.arange(texts), np.diff(bounds))
    whole = (text[: len(code)] == text[2:]) & ((plain[: len(code)] != 32) | (plain[1 : len(code) + 1] != 32)) & (plain[1 : len(code) + 1] != 32) if len(code) else np.zeros(0, bool)
    slot = (code * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(text[: len(code)][whole] * FEATURES + slot[whole], minlength=texts * FEATURES).reshape(texts, FEATURES)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class Centroids:
    """A fitted classifier: feature weights, centroids with their languages, and the usual cosine by length."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    usual: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        out = np.log1p(counts).astype(np.float32) * self.weights
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its nearest centroid, their cosine, and whether that is too small."""
        cosines = self.vectors(counts) @ self.centres.T
        best, cosine = cosines.argmax(1), np.clip(cosines.max(1), 0, 1)
        return best, cosine, cosine < REJECTED_BELOW * self.usual[length_class(counts)]


def length_class(counts: np.ndarray) -> np.ndarray:
    """The logarithm of each text's number of different trigrams."""
    return np.minimum(np.log2(1 + (counts > 0).sum(1)).astype(int), 15)


def cluster(vectors: np.ndarray, count: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, begun from texts that lie far apart."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[near == k].sum(0) if (near == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def learn(labelled: DataFrame) -> Centroids | None:
    """Fit centroids on a sample of the rows of ``text`` and ``lang``; null languages and texts are passed over.

    The sample has at most about ``SAMPLE`` whole texts of each language, chosen by
    a hash of ``doc_id`` (of the text where there is none), and at least one;
    equal texts count once. None if there is nothing to learn from.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", unit_draw("language", key).alias("draw"))
    # one row for each language
    found = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least")).toArrow().to_pylist()
    if not found:
        return None
    each = max(LEAST_SAMPLE, min(SAMPLE, TEXTS // len(found)))
    below = [(row["lang"], max(row["least"], min(1.0, each / row["n"]))) for row in found]
    shares = labelled.sparkSession.createDataFrame(below, "lang string, below double")
    sample = labelled.join(F.broadcast(shares), "lang").where("draw <= below").dropDuplicates(["lang", "text"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(*utf8(batch["text"]), 256):
                rows = trigram_counts(data, bounds)
                slots = [np.flatnonzero(row) for row in rows]
                packed = [np.stack([at, row[at]]).astype(np.int32).tobytes() for at, row in zip(slots, rows)]
                yield pa.record_batch([batch["lang"][first:last], pa.array(packed, pa.binary())], names=["lang", "counts"])

    rows = sample.select("lang", "text").mapInArrow(features, "lang string, counts binary").toArrow().sort_by([("lang", "ascending"), ("counts", "ascending")])
    packed = [np.frombuffer(row, np.int32).reshape(2, -1) for row in rows["counts"].to_pylist()]
    languages = np.array(rows["lang"].to_pylist(), object)
    texts_with = np.bincount(np.concatenate([slots for slots, _ in packed]), minlength=FEATURES)
    model = Centroids(np.log((1 + len(packed)) / (1 + texts_with)).astype(np.float32) + 1, np.zeros((0, FEATURES)), [], np.zeros(16))

    def counts_of(lang: str) -> np.ndarray:
        own = np.flatnonzero(languages == lang)
        matrix = np.zeros((len(own), FEATURES), np.float32)
        for row, k in zip(matrix, own):
            row[packed[k][0]] = packed[k][1]
        return matrix

    # one language at a time, as its texts are wide rows
    centres = {lang: cluster(model.vectors(counts_of(lang))) for lang in sorted(set(languages))}
    model.centres = np.vstack(list(centres.values())).astype(np.float32)
    model.languages = [lang for lang, own in centres.items() for _ in own]
    near = [((model.vectors(matrix) @ model.centres.T).max(1), length_class(matrix)) for matrix in map(counts_of, centres)]
    cosines, lengths = map(np.concatenate, zip(*near))
    # the usual cosine of a length class, never above that of longer texts
    usual = [np.median(cosines[lengths == k]) if (lengths == k).sum() >= 5 else np.inf for k in range(16)]
    usual = np.minimum.accumulate(np.array(usual)[::-1])[::-1]
    model.usual = np.where(np.isinf(usual), np.median(cosines), usual)
    return model


def judge(model: Centroids | None, texts: pa.Array) -> Iterator[tuple[int, int, list[str], np.ndarray, np.ndarray]]:
    """By slice: first and last text, and of each text its language, its cosine and whether it is rejected."""
    for first, last, data, bounds in slices(*utf8(texts), 256):
        counts = trigram_counts(data, bounds)
        letters = np.array([has_letter(text.as_py()) for text in texts[first:last]], bool)
        best, cosine, far = model.nearest(counts) if model else (np.zeros(last - first, int), np.zeros(last - first), ~letters)
        named = letters if model else np.zeros(last - first, bool)
        yield first, last, [model.languages[k] if known else UNKNOWN for k, known in zip(best, named)], np.where(named, cosine, 0.0), far | ~named


def predict(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected`` for every whole text.

    Texts that are null or have no letter are ``und``, with score 0, and rejected;
    so is everything without a model. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, *found in judge(model, batch["text"]):
                yield pa.record_batch([batch["doc_id"][first:last], *map(pa.array, found)], schema=PREDICTED_TYPE)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, PREDICTED)


def keep_recognised(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is not rejected; without a model all of them."""
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _, rejected in judge(model, batch["text"]):
                yield batch.slice(first, last - first).filter(pa.array(~rejected))

    return docs.mapInArrow(run, docs.schema)
