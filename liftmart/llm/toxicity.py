"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their beginnings, hashed into a fixed number of slots. Beside a weight for each term the model
learns a short vector, and the product of two terms' vectors adds to the score
where both occur: an insult next to the mention of a group weighs more than
the two apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.hashing import unit_draw
from liftmart.llm.text import RangeHash, slices, utf8

#: The model is fitted on about so many texts of each label.
SAMPLE = 3000
#: Terms are hashed into so many slots, whatever their number; a slot has to occur in so many texts of the sample.
SLOTS = 1 << 18
LEAST_TEXTS = 3
FACTORS = 4
#: Training takes so many steps over so many texts each.
STEPS, BATCH = 200, 500
#: Beginnings of words that count as terms, in bytes.
BEGINNINGS = (4, 6)

#: Letters in lower case; 0 between words.
LETTERS = np.array([b | 32 if b < 128 and chr(b).isalpha() else b if b >= 128 else 0 for b in range(256)], np.uint8)

SCORED = "doc_id long, score double, predicted int"
SCORED_TYPE = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32())])


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice of texts, and the text of each."""
    letters = LETTERS[data]
    inside = letters > 0
    begins, lasts = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    begins[bounds[full]] = inside[bounds[full]]
    lasts[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(lasts) + 1
    text = np.searchsorted(bounds, starts, "right") - 1
    hashed = RangeHash(letters)
    keys, texts = [hashed(starts, ends)], [text]
    for size in BEGINNINGS:
        longer = ends - starts > size
        keys.append(~hashed(starts[longer], starts[longer] + size))  # a beginning is another term than a word of its letters
        texts.append(text[longer])
    return np.concatenate(keys), np.concatenate(texts)


def text_slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the terms of each text, once each, and their texts, in order of text."""
    keys, texts = terms(data, bounds)
    pairs = np.unique(texts * SLOTS + (keys >> np.uint64(46)).astype(np.int64))
    return pairs % SLOTS, pairs // SLOTS


def weight_of_pairs(texts: np.ndarray, count: int) -> np.ndarray:
    """What a pair of terms counts in each text: less in long ones, which have many by chance."""
    return 1 / np.maximum(np.bincount(texts, minlength=count), 1)


class Machine:
    """A weight and a vector for each slot, and the base score. Slots that training has not seen add nothing."""

    def __init__(self, base: float):
        self.weights, self.vectors, self.base = np.zeros(SLOTS, np.float32), np.zeros((SLOTS, FACTORS), np.float32), base

    def score(self, slots: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
        vectors = self.vectors[slots]
        linear = np.bincount(texts, self.weights[slots], count)
        sums = np.stack([np.bincount(texts, column, count) for column in vectors.T], 1)
        squares = np.bincount(texts, (vectors**2).sum(1), count)
        return 1 / (1 + np.exp(-np.clip(self.base + linear + weight_of_pairs(texts, count) * ((sums**2).sum(1) - squares), -30, 30)))

    def train(self, rows: list[np.ndarray], labels: np.ndarray, rate: float = 0.1, decay: float = 3e-3, least: float = 5e-4) -> None:
        """Adam on the logistic loss over the slots of each text; ``decay`` draws vectors towards 0, and slopes below ``least`` give no weight."""
        draw = np.random.default_rng(0)
        used = np.flatnonzero(np.bincount(np.concatenate(rows), minlength=SLOTS) >= LEAST_TEXTS)
        place = np.full(SLOTS, -1)
        place[used] = np.arange(len(used))
        rows = [place[row][place[row] >= 0] for row in rows]
        # the first column is the weight, the others the vector
        values = np.concatenate([np.zeros((len(used), 1)), draw.normal(0, 0.05, (len(used), FACTORS))], 1).astype(np.float32)
        first, second = np.zeros_like(values), np.zeros_like(values)
        size = min(BATCH, len(rows))
        order = np.concatenate([draw.permutation(len(rows)) for _ in range(STEPS * size // len(rows) + 1)])
        for step in range(1, STEPS + 1):
            batch = order[(step - 1) * size : step * size]
            slots, texts = np.concatenate([rows[k] for k in batch]), np.repeat(np.arange(len(batch)), [len(rows[k]) for k in batch])
            own = values[slots]
            sums = np.stack([np.bincount(texts, column, len(batch)) for column in own.T], 1)
            squares = np.bincount(texts, (own[:, 1:] ** 2).sum(1), len(batch))
            pairs = weight_of_pairs(texts, len(batch))
            score = self.base + sums[:, 0] + pairs * ((sums[:, 1:] ** 2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[batch]) / len(batch)
            # a term's vector moves by the sum of the others beside it
            pull = np.concatenate([np.ones((len(own), 1)), 2 * pairs[texts, None] * (sums[texts, 1:] - own[:, 1:])], 1) * error[texts, None]
            slope = np.stack([np.bincount(slots, column, len(used)) for column in pull.T], 1).astype(np.float32)
            slope[:, 1:] += decay * values[:, 1:]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            pace = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-3)
            values -= pace * first / (1 - 0.9**step)
            # single terms have to earn a weight
            values[:, 0] = np.sign(values[:, 0]) * np.maximum(np.abs(values[:, 0]) - least * pace[:, 0], 0)
            self.base -= rate * float(error.sum())
        self.weights[used], self.vectors[used] = values[:, 0], values[:, 1:]


def learn(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit a machine on ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    The sample has about ``SAMPLE`` whole texts of each label, chosen by a hash
    of ``doc_id``; scores are set right for the labels' true shares. Documents
    labelled twice count as toxic if one label says so. Without both labels the
    machine gives every text the share of toxic ones.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    clean, toxic = labels.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    machine = Machine(prior)
    if not clean or not toxic:
        return machine
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE / toxic)).otherwise(min(1.0, SAMPLE / clean))
    chosen = labels.where(unit_draw("toxicity", "doc_id") < share)  # about 2 * SAMPLE rows at most

    def list_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(*utf8(batch["text"])):
                slots, texts = text_slots(data, bounds)
                own = np.split(slots.astype(np.int32), np.searchsorted(texts, np.arange(1, last - first)))
                yield pa.record_batch([batch["toxic"][first:last], pa.array([row.tobytes() for row in own], pa.binary())], names=["toxic", "slots"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", F.col("text").cast("string")).mapInArrow(list_slots, "toxic int, slots binary")
    rows = sorted(sample.toArrow().to_pandas().itertuples(index=False, name=None))
    answers = np.array([toxic for toxic, _ in rows])
    if len(set(answers.tolist())) == 2:
        odds = float(np.log(answers.mean() / (1 - answers.mean())))
        machine.base = odds
        machine.train([np.frombuffer(slots, np.int32) for _, slots in rows], answers)
        machine.base += prior - odds
    return machine


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for every whole text.

    Null and empty texts get the score of a text without known terms. Other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(*utf8(batch["text"])):
                scores = machine.score(*text_slots(data, bounds), last - first)
                yield pa.record_batch([batch["doc_id"][first:last], scores, (scores >= 0.5).astype(np.int32)], schema=SCORED_TYPE)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, SCORED)
