"""Token counts against those of the library whose model is used."""

import os
import random

import pytest

from liftmart.llm import token_counts
from tests.llm.rows import documents, nothing, texts, with_repeats


@pytest.fixture(scope="module")
def model():
    return token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_are_those_of_the_library(spark, model):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    found = token_counts.count_tokens(documents(spark), model).collect()
    assert len(found) == len(texts())
    for row in found:
        text = texts()[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
    assert token_counts.count_tokens(with_repeats(documents(spark)), model).count() == 41
    assert token_counts.count_tokens(nothing(spark), model).count() == 0


def test_odd_texts(model):
    from sentencepiece import SentencePieceProcessor

    library, counter, draw = SentencePieceProcessor(model_proto=model), token_counts.Counter(model), random.Random(6)
    parts = ["▁", " ", "   ", "a", "th", "ing", "1", "0", "é", "日", "😀", "\n", "\x00", "<s>", "</s>", "<0x0A>", "​", "é"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 40)))
        assert counter(text) == len(library.encode(text)), repr(text)
    for text in ("ab" * 50_000, " " * 50_001, "😀" * 1000):
        assert counter(text) == len(library.encode(text))


def test_forgotten_stretches_are_counted_anew(model, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    counter = token_counts.Counter(model)
    assert [counter("one two three four") for _ in range(3)] == [4, 4, 4] and len(counter.known) == 4
