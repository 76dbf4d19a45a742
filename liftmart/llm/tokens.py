"""Byte-level BPE encoding and decoding of texts, with the merges done by sentencepiece.

A rank file lists byte strings; merging always takes the adjacent pair whose
joint string has the lowest rank. That is sentencepiece's BPE when each string
is a piece with its negated rank as score, so such a model is written from the
vocabulary itself. Pieces have to be text: byte b stands as character 256 + b.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How byte-level BPE vocabularies split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens whose ids a task remembers; it then starts afresh.
REMEMBERED = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 string and rank in each line), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes with their length, a small whole number, or a 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    kind, rest, out = (0, b"", value) if isinstance(value, int) else (2, value, len(value))
    size = bytearray()
    while out > 127:
        size.append(out & 127 | 128)
        out >>= 7
    return bytes([number << 3 | kind]) + bytes(size) + bytes([out]) + rest


def sentencepiece_model(ranks: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ``rank + 1`` is the string of that rank; piece 0 stands for unknown."""
    pieces = field(1, field(1, b"<unk>") + field(2, 0.0) + field(3, 2))
    for rank, token in enumerate(ranks):
        pieces += field(1, field(1, as_characters(token).encode()) + field(2, float(-rank)) + field(3, 1))
    trainer = field(3, 2)  # BPE
    normalizer = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)  # no added, removed or replaced spaces
    return pieces + field(2, trainer) + field(3, normalizer)


def as_characters(token: bytes) -> str:
    return "".join(chr(256 + byte) for byte in token)


class Encoder:
    """Encodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: list[bytes], model: bytes, pattern: str):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.split = regex.compile(pattern).findall
        self.merge = SentencePieceProcessor(model_proto=model).encode
        self.whole = {as_characters(token): struct.pack("<I", rank) for rank, token in enumerate(ranks)}
        self.known: dict[str, bytes] = {}

    def learn(self, parts: list[str]) -> None:
        """Remember the ids of new pre-tokens: of one that is in the vocabulary as it is, its own."""
        spelled = [as_characters(part.encode()) for part in parts]
        for part, letters, ids in zip(parts, spelled, self.merge(spelled, num_threads=1)):
            self.known[part] = self.whole.get(letters) or (np.array(ids, "<u4") - 1).astype("<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        parts = self.split(text)
        new = set(parts).difference(self.known)
        if len(self.known) > REMEMBERED:
            self.known, new = {}, set(parts)
        if new:
            self.learn(list(new))
        return b"".join(map(self.known.__getitem__, parts))


def encode(docs: DataFrame, ranks: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every text.

    Special tokens are ordinary text. A null or empty text has no ids. Other
    columns are left out.
    """
    model = sentencepiece_model(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, model, pattern)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder(text.as_py() or "") for text in part["text"]]
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: list[bytes]) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that ``ids`` stand for; null ids are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(ranks.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch["ids"]]
            yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
