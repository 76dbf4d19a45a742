"""Removed strings, passages and near duplicates against plain comparisons of everything with everything."""

import re
from collections import Counter

import pytest

from liftmart.llm import blocks, fingerprints, passages, suffixes, token_groups
from tests.llm.rows import documents, edited_copies, nothing, sentence, texts, with_repeats

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def test_strings_that_recur_are_removed(spark):
    length, data = 60, {k: (text or "").encode() for k, text in texts().items()}
    starts = Counter(text[i : i + length] for text in data.values() for i in range(len(text) - length + 1))
    for row in suffixes.remove_repeated_strings(documents(spark), length).collect():
        text = data[row.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        assert bytes(row.kept) == bytes(byte for byte, out in zip(text, gone) if not out)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(gone))
        assert row.n_spans == sum(out and not (i and gone[i - 1]) for i, out in enumerate(gone))


def test_whole_characters_and_other_columns_can_be_kept(spark):
    rows = suffixes.remove_repeated_strings(documents(spark), 60, cut_characters=False, carried=["doc_id", "lang"]).collect()
    assert all(row.rest.doc_id == row.doc_id and bytes(row.kept).decode() is not None for row in rows)


def test_passages_of_earlier_documents_are_removed(spark):
    words = {k: WORD.findall((text or "").encode()) for k, text in texts().items()}
    first = {}
    for k in sorted(words, reverse=True):
        first |= {tuple(words[k][i : i + 13]): k for i in range(len(words[k]) - 12)}
    for row in passages.remove_repeated_passages(documents(spark)).collect():
        own = words[row.doc_id]
        gone = [False] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i : i + 13])] < row.doc_id:
                gone[i : i + 13] = [True] * 13
        assert row.kept.encode() == b" ".join(word for word, out in zip(own, gone) if not out)
        assert (row.n_words, row.n_removed) == (len(own), sum(gone))


def shingle_sets(rows=None):
    sets = {}
    for k, text in (rows or texts()).items():
        words = [word.lower() for word in WORD.findall((text or "").encode())]
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    return sets


def linked_components(sets):
    """The number of shingles and the least id that links lead to, from comparing all pairs."""
    least = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while before != least:
        before = dict(least)
        for a, b in links:
            least[a] = min(least[a], least[b])
    return {k: (len(sets[k]), least[k]) for k in sets}


def test_components_are_those_of_all_links(spark):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in token_groups.near_duplicates(documents(spark)).collect()}
    assert found == linked_components(shingle_sets())


def test_components_of_copies_of_many_sizes(spark):
    rows = dict(enumerate(text for seed in range(10, 30) for text in edited_copies(seed, 12)))
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in token_groups.near_duplicates(docs).collect()}
    assert found == linked_components(shingle_sets(rows))


def test_documents_without_an_id_spread_over_blocks(spark):
    docs = spark.range(1000).selectExpr("cast(null as long) doc_id", "concat('text ', id) text")
    sizes = [row["count"] for row in blocks.text_blocks(docs).groupBy("block").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_near_copies_are_verified(spark):
    sets = shingle_sets()
    pairs = {(row.doc_id, row.copy_of): row.jaccard for row in fingerprints.near_copies(documents(spark)).collect()}
    assert {(8, 7), (9, 7), (17, 16)} <= set(pairs)
    for (a, b), jaccard in pairs.items():
        assert jaccard == pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b])) and jaccard >= 0.8


@pytest.mark.parametrize("operator", [suffixes.remove_repeated_strings, passages.remove_repeated_passages, token_groups.near_duplicates, fingerprints.compare_with_edits])
def test_empty_tables_repeated_rows_and_missing_ids(spark, operator):
    assert operator(nothing(spark)).count() == 0
    docs = with_repeats(documents(spark))
    assert operator(docs).count() == docs.count()


def test_one_occurrence_of_a_passage_can_stay(spark):
    """Passages shared by two, three or thirty texts, alone or in other surroundings, and one that recurs in a text."""
    passages_ = [sentence(seed, 40) for seed in range(50, 56)]
    own = {k: sentence(100 + k, 30) for k in range(60)}
    rows = {k: own[k] for k in own}
    for passage, holders in zip(passages_, ([1, 2], [3, 4, 5], range(10, 40), [41, 42], [43], [50, 51])):
        for k in holders:
            rows[k] = f"{rows[k]} {passage}"
    rows[43] = f"{rows[43]} {own[44]} {passages_[4]}"
    rows[51] = f"{rows[51]} {passages_[0]}"
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    kept = {row.doc_id: bytes(row.kept).decode() for row in suffixes.remove_repeated_strings(docs, 100, keep_first=True).collect()}
    for passage in passages_:
        # the ends may go with what is next to them
        assert sum(passage[10:-10] in text for text in kept.values()) == 1
    assert all(own[k][5:-5] in kept[k] for k in own if k != 44) and len(kept) == len(rows)
    assert sum(own[44][5:-5] in text for text in kept.values()) == 1


def test_components_of_a_large_family(spark):
    """5,000 made-up copies of one text, each with a word of its own, and texts that only some of them are near."""
    words = [f"w{k}" for k in range(80)]
    rows = {k: " ".join([*words[: k % 70], f"c{k}", *words[k % 70 + 1 :]]) for k in range(5000)}
    rows |= {5000 + k: " ".join([*words[: 66 + k], *(f"x{j}" for j in range(14 - k))]) for k in range(8)}
    rows |= {6000 + k: " ".join([*words[:40], *(f"y{k}z{j}" for j in range(40))]) for k in range(300)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in token_groups.near_duplicates(docs).collect()}
    sets = shingle_sets(rows)
    # each set against those of twenty representatives, through which all copies hang together
    heads = list(range(0, 70, 3))
    for k, own in sets.items():
        near = any(100 * len(own & sets[head]) >= 80 * len(own | sets[head]) for head in heads)
        assert (found[k] == 0) == near or k >= 5000 and not near and any(100 * len(own & other) >= 80 * len(own | other) for other in sets.values() if other is not own)
