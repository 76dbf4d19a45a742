"""Small corpora made up for the tests, with the odd rows that real ones have."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_bytes long, score double, block string"


def sentence(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count))


def edited_copies(seed: int, count: int) -> list[str]:
    """Stretches of one text of 60 words, 24 to 40 words long, some with a changed word."""
    draw, copies = random.Random(seed), []
    for copy in range(count):
        first = draw.randint(0, 20)
        words = [f"w{seed}x{k}" for k in range(60)][first : first + draw.randint(24, 40)]
        if draw.randint(0, 1):
            words[draw.randrange(len(words))] = f"c{seed}x{copy}"
        copies.append(" ".join(words))
    return copies


def texts() -> dict[int, str | None]:
    passage, long = sentence(1, 80), sentence(2, 300)
    words = long.split()
    return {
        1: None, 2: "", 3: "  \n ", 4: "one", 5: "One  two\tthree", 6: "one two three",
        7: long, 8: long, 9: " ".join([*words[:150], "changed", *words[151:]]),
        10: sentence(3, 40) + " " + passage, 11: passage + "\n" + sentence(4, 40), 12: sentence(5, 10) + " " + passage + " " + passage,
        13: "é🙂 " * 300, 14: "x" * 1500, 15: sentence(6, 12), 16: sentence(7, 13), 17: sentence(7, 13),
        18: sentence(8, 9000), 19: "日本語 ЖК", 20: "1234 ??? <|endoftext|>",
    }


def documents(spark):
    """Documents with extra columns, named as results are, and nulls in all of them."""
    rows = [(k, text, "aa" if k % 2 else None, f"s{k % 3}" if k % 3 else None, None, None, "b") for k, text in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def with_repeats(docs):
    """Every row twice, and one row without an id."""
    return docs.union(docs).union(docs.where("doc_id = 15").withColumn("doc_id", F.lit(None).cast("long")))
