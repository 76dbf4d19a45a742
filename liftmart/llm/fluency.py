"""Language-model scores: how well each token of a text is predicted from both of its sides.

Tokens are the most frequent words and characters of the corpus; other words are
spelled out in characters, so garbled words cost several unlikely tokens, and
scripts without spaces are read character by character. A bidirectional window
network predicts a masked token from the two before and the two after it: first
its class of tokens about as frequent, then the token within the class.

The network starts from a bounded sample. Then every task trains a copy on all
of its texts, and the copies are averaged by the number of their tokens.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.hashing import unit_draw
from liftmart.llm.text import BASE, RangeHash, mixed, powers, slices, utf8
from liftmart.session import run_dir

#: Tokens fall into so many classes of so many members.
CLASSES, MEMBERS = 64, 64
#: Characters outside the vocabulary share the last numbers.
RARE = 256
WORDS = CLASSES * MEMBERS - RARE
EDGE = WORDS
HIDDEN = 24
#: Tokens that are worked on at once, and that one training step looks at in the beginning.
BATCH, FIRST_STEP = 16_384, 2048
#: Of the tokens of every text, training masks one in so many.
MASKED = 4
#: The network starts from so many passes over about so many texts.
PASSES, SAMPLE = 2, 1_000
#: Distinct tokens that a task counts before it hands them on.
COUNTED = 1 << 21
#: Weights travel in pieces; so many averages are taken before the last one.
PIECE, GROUPS = 1 << 16, 1000

SCORES_TYPE = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("log_likelihood", pa.float64()), ("mean_log_likelihood", pa.float64())])


@cache
def characters() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point the lower case, and the kind: 0 white space, 1 letter or mark, 2 digit, 3 other sign."""
    kinds = {"L": 1, "M": 1, "N": 2, "Z": 0}
    lower = np.array([ord(low) if len(low := chr(k).lower()) == 1 else k for k in range(0x110000)], np.uint32)
    kind = np.array([0 if chr(k).isspace() else kinds.get(unicodedata.category(chr(k))[0], 3) for k in range(0x110000)], np.uint8)
    return lower, kind


class CodeHash(RangeHash):
    """Hashes of ranges of code points."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(codes)))])
        self.shifts = powers(pow(BASE, -1, 1 << 64), len(codes) + 1)


@dataclass
class Words:
    """Words of a slice of texts: where they start and end in ``codes``, their text and their hash."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    keys: np.ndarray

    @classmethod
    def read(cls, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Runs of letters, runs of digits and single signs, in lower case."""
        lower, kind = characters()
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        kinds, codes = kind[codes], lower[codes]
        new = np.ones(len(codes) + 1, bool)
        new[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 3)
        new[bounds] = True
        edges = np.flatnonzero(new)
        seen = kinds[edges[:-1]] > 0
        starts, ends = edges[:-1][seen], edges[1:][seen]
        return cls(codes, starts, ends, np.searchsorted(bounds, starts, "right") - 1, CodeHash(codes)(starts, ends))


def letter_keys(codes: np.ndarray) -> np.ndarray:
    """The hash of each code point as a word of its own."""
    return mixed(mixed(codes.astype(np.uint64) + np.uint64(1)))


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (a hash) and ``n``: how often each word and each character occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def merged(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
            return found, np.bincount(at, np.concatenate([part[1] for part in parts]), len(found)).astype(np.int64)

        for batch in batches:
            for _, _, data, bounds in slices(*utf8(batch["text"])):
                words = Words.read(data, bounds)
                longer = words.ends - words.starts > 1  # the others count as characters
                letters, often = np.unique(words.codes, return_counts=True)
                keys, times = merged((keys, times), np.unique(words.keys[longer], return_counts=True), (letter_keys(letters), often))
                if len(keys) > COUNTED:
                    yield pa.record_batch([keys.view(np.int64), times], names=["token", "n"])
                    keys, times = keys[:0], times[:0]
        yield pa.record_batch([keys.view(np.int64), times], names=["token", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Numbers of the most frequent tokens, the most frequent first."""

    def __init__(self, keys: np.ndarray):
        self.numbers = np.argsort(keys)
        self.keys = keys[self.numbers]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each token; -1 if it has none."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], -1)

    def windows(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two tokens before, the two after and the token itself, for every token of a slice of texts, and its text."""
        words = Words.read(data, bounds)
        known = self.find(words.keys)
        sizes = np.where(known >= 0, 1, words.ends - words.starts)
        word = np.repeat(np.arange(len(sizes)), sizes)
        place = words.starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters, at = np.unique(words.codes, return_inverse=True)
        spelled = self.find(letter_keys(letters))
        spelled = np.where(spelled >= 0, spelled, EDGE + 1 + letters % (RARE - 1))
        tokens, text = np.where(known[word] >= 0, known[word], spelled[at[place]]), words.text[word]
        padded = np.full(len(tokens) + 2 * len(bounds) + 2, EDGE, np.int32)
        own = np.arange(len(tokens)) + 2 * text + 2  # two edges between texts
        padded[own] = tokens
        return np.stack([padded[own + step] for step in (-2, -1, 1, 2, 0)], 1), text


class WindowNetwork:
    """Embeds the neighbours by place, adds them up, and predicts the class and the token between them."""

    def __init__(self, vocabulary: Vocabulary):
        draw = np.random.default_rng(0)
        self.vocabulary = vocabulary
        self.weights = [
            draw.normal(0, 0.1, (4 * CLASSES * MEMBERS, HIDDEN)).astype(np.float32),
            np.zeros((HIDDEN + 1, CLASSES), np.float32),
            np.zeros((CLASSES, HIDDEN + 1, MEMBERS), np.float32),
        ]
        #: Sums of squared slopes, by which steps become smaller.
        self.travelled = [np.full_like(part, 1e-6) for part in self.weights]

    def read(self, windows: np.ndarray, learn: float = 0.0) -> np.ndarray:
        """The log-probability of each window's token; with a rate to ``learn`` at, weights move to raise them."""
        embed, by_class, by_member = self.weights
        order = np.argsort(windows[:, 4], kind="stable")
        windows = windows[order]
        count, token = len(windows), windows[:, 4]
        places = windows[:, :4] + np.arange(4) * CLASSES * MEMBERS
        hidden = np.ones((count, HIDDEN + 1), np.float32)  # the last is constant
        hidden[:, :-1] = np.tanh(embed[places[:, 0]] + embed[places[:, 1]] + embed[places[:, 2]] + embed[places[:, 3]])
        kind, member = token // MEMBERS, token % MEMBERS

        def answer(scores: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Log-probabilities of the right answers, and the error of each score."""
            scores -= scores.max(1, keepdims=True)
            rows, chosen = np.arange(len(right)), scores[np.arange(len(right)), right]
            np.exp(scores, out=scores)
            total = scores.sum(1, keepdims=True)
            if learn:
                scores /= total * count
                scores[rows, right] -= 1 / count
            return chosen - np.log(total[:, 0]), scores

        logs, error = answer(hidden @ by_class, kind)
        back = error @ by_class.T if learn else None
        slopes = [np.zeros_like(embed), hidden.T @ error, np.zeros_like(by_member)] if learn else []
        cuts = np.searchsorted(kind, np.arange(CLASSES + 1))
        for k in np.unique(kind):
            part = slice(cuts[k], cuts[k + 1])
            own, error = answer(hidden[part] @ by_member[k], member[part])
            logs[part] += own
            if learn:
                slopes[2][k] = hidden[part].T @ error
                back[part] += error @ by_member[k].T
        if learn:
            back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
            for place in places.T:
                slopes[0] += np.stack([np.bincount(place, column, len(embed)) for column in back.T], 1)
            for weights, travelled, slope in zip(self.weights, self.travelled, slopes):
                travelled += slope**2
                weights -= learn * slope / np.sqrt(travelled)
        out = np.empty(count)
        out[order] = logs
        return out

    def train(self, texts: Iterator[pa.Array], size: int = BATCH, rate: float = 0.05) -> int:
        """One pass over ``texts``, masking a part of each one's tokens; their number."""
        done = 0
        for column in texts:
            for _, _, data, bounds in slices(*utf8(column)):
                windows, _ = self.vocabulary.windows(data, bounds)
                windows = windows[np.random.default_rng([done, len(windows)]).permutation(len(windows))[: -(-len(windows) // MASKED)]]
                for at in range(0, len(windows), size):
                    self.read(windows[at : at + size], rate)
                done += len(windows)
        return done


def averaged(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """``piece`` and ``weights``: copies of ``network``, each trained on one task's texts, averaged by their tokens."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = network.train(batch["text"] for batch in batches)
        if tokens:
            flat = np.concatenate([part.ravel() for part in network.weights])
            pieces = [flat[at : at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
            group = np.full(len(pieces), TaskContext.get().partitionId() % GROUPS)
            yield pa.record_batch([np.arange(len(pieces)), group, np.full(len(pieces), tokens), pa.array(pieces, pa.binary())], names=["piece", "group", "tokens", "weights"])

    def average(table: pa.Table) -> pa.Table:
        total, tokens = 0.0, table["tokens"].to_numpy()
        for weights, n in zip(table["weights"], tokens):
            total = total + np.frombuffer(weights.as_py(), np.float32) * (n / tokens.sum())
        return pa.table({"piece": table["piece"][:1], "group": table["group"][:1], "tokens": [tokens.sum()], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    kind = "piece long, group long, tokens long, weights binary"
    copies = docs.select(F.col("text").cast("string")).mapInArrow(train, kind)
    return copies.groupBy("piece", "group").applyInArrow(average, kind).groupBy("piece").applyInArrow(average, kind)


def train_network(docs: DataFrame) -> WindowNetwork:
    """A network trained on all texts.

    The driver holds the vocabulary, the sample's about ``SAMPLE`` texts, and one set of weights.
    """
    spark = docs.sparkSession
    often = token_counts(docs).orderBy(F.desc("n"), "token").limit(WORDS).select("token").toArrow()
    network = WindowNetwork(Vocabulary(often["token"].to_numpy().view(np.uint64)))
    total = docs.count()
    if not total:
        return network
    drawn = unit_draw("fluency", F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit("")))
    sample = docs.where(drawn < SAMPLE / total).select(F.col("text").cast("string")).limit(2 * SAMPLE).toArrow().sort_by("text")
    network.train([sample["text"]] * PASSES, FIRST_STEP)
    path = run_dir(spark, "fluency")
    averaged(docs, network).write.parquet(path)
    pieces = spark.read.parquet(path).toArrow().sort_by("piece")
    if len(pieces):
        flat = np.frombuffer(b"".join(pieces["weights"].to_pylist()), np.float32)
        cuts = np.cumsum([part.size for part in network.weights])[:-1]
        network.weights = [part.reshape(old.shape) for part, old in zip(np.split(flat, cuts), network.weights)]
    return network


def score(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """``n_tokens``, their summed ``log_likelihood`` and its mean, for every ``doc_id``.

    The mean compares texts of different lengths: the lower, the less a text
    reads like the corpus. Texts without tokens (null, empty or white space)
    have the sum 0 and no mean. Other columns are left out.
    """
    vocabulary, weights = network.vocabulary, network.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WindowNetwork(vocabulary)
        reader.weights = weights
        for batch in batches:
            for first, last, data, bounds in slices(*utf8(batch["text"])):
                windows, text = vocabulary.windows(data, bounds)
                logs = [reader.read(windows[at : at + BATCH]) for at in range(0, len(windows), BATCH)]
                n = np.bincount(text, minlength=last - first)
                sums = np.bincount(text, np.concatenate(logs) if logs else None, last - first).astype(float)
                yield pa.record_batch([batch["doc_id"][first:last], n, sums, pa.array(sums / np.maximum(n, 1), mask=n == 0)], schema=SCORES_TYPE)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, n_tokens long, log_likelihood double, mean_log_likelihood double")
