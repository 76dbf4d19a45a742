"""How many tokens a piece vocabulary gives for each text, without making the tokens.

Merging starts with one symbol for each character and always joins the adjacent
pair whose joint piece has the lowest rank, the leftmost of equals. A heap holds
the pairs and a linked list the symbols, so a text without any space takes
n log n steps. Each merge leaves one symbol less: the count is the number of
first symbols minus that of merges. A character without a piece of its own
is one token for each of its bytes.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: What stands for a space in pieces.
GAP = "▁"
#: Pieces may begin with gaps but have none further on, so no merge crosses the ends of these stretches.
STRETCH = re.compile(f"{GAP}*[^{GAP}]+|{GAP}+")
#: Stretches whose counts a task remembers; it then starts afresh.
REMEMBERED = 1 << 20


def read_model(path: str) -> bytes:
    """A sentencepiece model, for sending it to executors that have no such file."""
    with open(path, "rb") as file:
        return file.read()


class Counter:
    """Counts the tokens of texts as a sentencepiece BPE model with byte fallback makes them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        special = (pieces.is_unknown, pieces.is_control, pieces.is_byte, pieces.is_unused)
        plain = [k for k in range(pieces.get_piece_size()) if not any(test(k) for test in special)]
        self.ranks = {pieces.id_to_piece(k): -pieces.get_score(k) for k in plain}
        if any(GAP in piece.lstrip(GAP) for piece in self.ranks):
            raise ValueError("a piece of this vocabulary goes on after a space")
        self.normalize = pieces.normalize
        self.known: dict[str, int] = {}

    def merges(self, stretch: str) -> int:
        """How many merges are possible in ``stretch``, lowest rank first."""
        ranks, end = self.ranks, len(stretch)
        pairs = [(rank, k, 2) for k in range(end - 1) if (rank := ranks.get(stretch[k : k + 2])) is not None]
        heapq.heapify(pairs)
        # symbols by their first character: their length (0 once merged into another) and the symbol before
        size, before, done = [1] * end, list(range(-1, end)), 0
        while pairs:
            _, left, length = heapq.heappop(pairs)
            right = left + size[left]
            if not size[left] or right >= end or size[left] + size[right] != length:
                continue  # one of the two has been merged since
            size[left], size[right] = length, 0
            after, done = left + length, done + 1
            before[after] = left
            for first, last in ((before[left], after), (left, after + size[after] if after < end else 0)):
                joint = stretch[first:last] if 0 <= first else ""
                if joint in ranks:
                    heapq.heappush(pairs, (ranks[joint], first, last - first))
        return done

    def count(self, stretch: str) -> int:
        symbols = sum(1 if letter in self.ranks else len(letter.encode()) for letter in stretch)
        return symbols - self.merges(stretch)

    def __call__(self, text: str) -> int:
        if len(self.known) > REMEMBERED:
            self.known = {}
        total, known = 0, self.known
        for stretch in STRETCH.findall(self.normalize(text)):
            tokens = known.get(stretch)
            if tokens is None:
                tokens = known[stretch] = self.count(stretch)
            total += tokens
        return total


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of UTF-8) and ``n_tokens`` of every text, one row for each row of ``docs``.

    Strings that look like special tokens are ordinary text, and none are
    added. A null or empty text has no tokens. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(model)
        for batch in batches:
            counts = [counter(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    read = docs.selectExpr("cast(doc_id as long) doc_id", "cast(coalesce(octet_length(text), 0) as long) n_bytes", "cast(text as string) text")
    return read.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
