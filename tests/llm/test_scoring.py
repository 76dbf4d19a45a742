"""Classifiers, encoders, the mix and the vector search on small made-up rows."""

import os
import random

import numpy as np
import pytest

from liftmart.llm import fingerprints, fluency, language, mixing, neighbours, tokens, toxicity
from tests.llm.rows import documents, nothing, sentence, texts, with_repeats

LETTERS = {"aa": "abcdefgh", "bb": "mnopqrst"}


def two_languages(spark, first, count):
    """Texts of two invented languages that share no letters."""
    turned = str.maketrans(LETTERS["aa"], LETTERS["bb"])
    rows = [(k, sentence(k, 30) if k % 2 else sentence(k, 30).translate(turned), "aa" if k % 2 else "bb") for k in range(first, first + count)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_unseen_texts(spark):
    model = language.learn(two_languages(spark, 0, 60))
    unseen = two_languages(spark, 1000, 40)
    found = language.predict(unseen, model).join(unseen, "doc_id").collect()
    assert all(row.lang_pred == row.lang and 0 <= row.score <= 1 and not row.rejected for row in found)
    odd = {row.doc_id: row for row in language.predict(documents(spark), model).collect()}
    assert {k for k in odd if odd[k].lang_pred == "und"} == {1, 2, 3}
    assert odd[19].rejected and not odd[7].rejected
    kept = language.keep_recognised(documents(spark), model)
    assert kept.columns == documents(spark).columns and 19 not in {row.doc_id for row in kept.collect()}
    assert language.learn(nothing(spark)) is None and language.predict(documents(spark), None).where("lang_pred = 'und'").count() == 20


def test_many_languages_without_ids(spark):
    # made-up languages, each with a few syllables of its own
    def text(lang, seed):
        draw, own = random.Random(seed), random.Random(lang)
        syllables = ["".join(own.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        return " ".join("".join(draw.choices(syllables, k=2)) for _ in range(40))

    learned = spark.createDataFrame([(None, text(k, 1000 * k + n), f"l{k}") for k in range(150) for n in range(6)], "doc_id long, text string, lang string")
    model = language.learn(learned)
    found = language.predict(spark.createDataFrame([(k, text(k, -k - 1)) for k in range(150)], "doc_id long, text string"), model).collect()
    assert len(set(model.languages)) == 150
    assert np.mean([row.lang_pred == f"l{row.doc_id}" for row in found]) >= 0.98
    same = spark.createDataFrame([(None, "one text", "aa")] * 3000, "doc_id long, text string, lang string")
    assert set(language.learn(same).languages) == {"aa"}


def test_toxicity_of_unseen_texts(spark):
    rows = [(k, sentence(k, 30) + (" nastyword" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 150").select("doc_id", "toxic"))
    found = {row.doc_id: row.predicted for row in toxicity.score(docs, machine).collect()}
    assert np.mean([found[k] == toxic for k, _, toxic in rows if k >= 150]) >= 0.95
    assert toxicity.score(documents(spark), machine).where("score between 0 and 1").count() == 20
    assert not toxicity.learn(nothing(spark), docs.select("doc_id", "toxic").limit(0)).weights.any()


def test_texts_toxic_through_a_pair_of_words(spark):
    # made-up words: either of two is harmless alone, and 6,000 others are in use
    def text(seed, kind):
        draw = random.Random(seed)
        words = [f"w{draw.randrange(6000):x}q" for _ in range(30)]
        words[:2] = [("insultword", "groupword"), ("insultword", words[1]), (words[0], "groupword"), words[:2]][kind]
        draw.shuffle(words)
        return " ".join(words)

    rows = [(k, text(k, 0 if k % 2 else 1 + k // 2 % 3), k % 2) for k in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn(docs, docs.where("doc_id < 4000"))
    found = toxicity.score(docs.where("doc_id >= 4000"), machine).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in found]) >= 0.95


def test_fluent_texts_score_higher(spark):
    # made-up phrases, one of them Russian and one without spaces, against the same in another order
    phrases = ["the old man walked slowly to the harbour", "старый человек медленно шёл домой", "今天天气很好我们去公园"]
    draw = random.Random(5)
    docs = spark.createDataFrame([(k, ". ".join(draw.choices(phrases, k=12))) for k in range(2000)], "doc_id long, text string")
    network = fluency.train_network(docs)
    backwards = [" ".join(phrase.split()[::-1]) if " " in phrase else phrase[::-1] for phrase in phrases]
    garbled = [" ".join(word[::-1] for word in phrase.split()) for phrase in phrases]
    texts = spark.createDataFrame(list(enumerate([*phrases, *backwards, *garbled])), "doc_id long, text string")
    means = {row.doc_id: row.mean_log_likelihood for row in fluency.score(texts, network).collect()}
    assert all(means[k] > means[k + 3] + 0.5 and means[k] > means[k + 6] + 0.5 for k in range(3))

    odd = {row.doc_id: row for row in fluency.score(documents(spark), network).collect()}
    assert (odd[1].n_tokens, odd[1].log_likelihood, odd[1].mean_log_likelihood) == (0, 0.0, None) and len(odd) == 20
    assert fluency.score(with_repeats(documents(spark)), network).count() == 41
    assert fluency.score(nothing(spark), fluency.train_network(nothing(spark))).count() == 0


def test_score_is_the_sum_over_masked_tokens(spark):
    vocabulary = fluency.Vocabulary(fluency.letter_keys(np.array([ord("a"), ord("b")])))
    network = fluency.WindowNetwork(vocabulary)
    draw = np.random.default_rng(2)
    network.weights = [draw.normal(size=part.shape).astype(np.float32) for part in network.weights]
    embed, by_class, by_member = network.weights
    edge, tokens, total = fluency.EDGE, [0, 1, 1], 0.0
    padded = [edge, edge, *tokens, edge, edge]
    for at, token in enumerate(tokens):
        around = padded[at], padded[at + 1], padded[at + 3], padded[at + 4]
        hidden = np.append(np.tanh(sum(embed[place * fluency.CLASSES * fluency.MEMBERS + word] for place, word in enumerate(around))), 1)
        for scores, right in ((hidden @ by_class, token // fluency.MEMBERS), (hidden @ by_member[token // fluency.MEMBERS], token % fluency.MEMBERS)):
            total += scores[right] - np.log(np.exp(scores).sum())
    row = fluency.score(spark.createDataFrame([(1, "A bb")], "doc_id long, text string"), network).first()
    assert row.n_tokens == 3 and row.log_likelihood == pytest.approx(total, abs=1e-3)


def test_tokens_are_those_of_another_encoder_and_decode_to_the_text(spark):
    import tiktoken

    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("test", pat_str=tokens.PATTERN, mergeable_ranks={token: k for k, token in enumerate(ranks)}, special_tokens={})
    for row in tokens.decode(tokens.encode(documents(spark), ranks), ranks).collect():
        text = texts()[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_mix_follows_targets(spark):
    rows = [(k, "w " * 10, "a" if k < 3000 else "b" if k < 4000 else None) for k in range(4100)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {row.source: row for row in mixed.groupBy("source").agg({"target": "max", "source_size": "max", "copies": "sum"}).collect()}
    # weights 1, 2, 3 of 41,000 words; the third source stops at 3 times its 1,000, and the others share the rest
    assert [found[s]["max(target)"] for s in ("a", "b", None)] == pytest.approx([38000 / 3, 76000 / 3, 3000])
    for row in found.values():
        assert 10 * row["sum(copies)"] == pytest.approx(row["max(target)"], rel=0.1)
    assert mixing.repeat(mixed).count() == sum(row["sum(copies)"] for row in found.values())
    assert mixing.mix(with_repeats(documents(spark))).count() == 41 and mixing.mix(nothing(spark)).count() == 0


def test_edits_lower_the_likeness(spark):
    found = {row.doc_id: row for row in fingerprints.compare_with_edits(documents(spark)).collect()}
    assert found[7].fingerprint == found[8].fingerprint and found[8].near_next == 1.0
    assert found[18].near_edited == pytest.approx(1 / 3, abs=0.15) and found[18].n_chars == len(texts()[18])


def test_nearest_vectors_are_found(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16))
    vectors[7] = vectors[9] = vectors[50]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [None] + [1.0] * 15), (5150, [float("nan")] * 16)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for row in found:
        near = unit @ unit[row.query_id]
        near[row.query_id] = -2
        hits += row.vec_id in np.argsort(-near, kind="stable")[:5]
        assert row.score == pytest.approx(near[row.vec_id])
    assert len(found) == 300 and hits >= 270
    assert [row.vec_id for row in sorted(found, key=lambda row: row.rank) if row.query_id == 50][:2] == [7, 9]
    assert neighbours.nearest_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<double>"), "true").count() == 0
