"""From raw documents to token ids: clean, deduplicate, mix and encode a training corpus.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the columns of ``documents``; the last returns token ids. Between
stages the documents are written to the shared folder, so that losing an
executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftmart.llm import language, mixing, suffixes, token_groups, tokens
from liftmart.llm.queries import RANKS, table
from liftmart.session import run_dir

#: Of strings from this length on (a little less than 50 words) one occurrence stays.
REPEATED_BYTES = 250


def recognise_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text resembles one of the languages that the corpus is labelled with."""
    return language.keep_recognised(docs, language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each component of near duplicates one row: that with the smallest id, or one without an id if none has any.

    Rows are told apart by a number of their own, as ids can be repeated or
    missing. It is written down with them, so that it stays the same.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    numbered = token_groups.stored(numbered, "numbered")
    found = token_groups.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = numbered.select("row", "doc.doc_id")
    members = found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the strings that another place of the corpus keeps; those left without any word go."""
    # texts come back as what is kept of them, so only whether there is one is carried
    carried = [F.substring(c, 1, 0).alias(c) if c == "text" else F.col(c) for c in docs.columns]
    kept = suffixes.remove_repeated_strings(docs, REPEATED_BYTES, cut_characters=False, carried=carried, keep_first=True)
    whole, text = F.col("n_removed") == 0, F.col("kept").cast("string")
    changed = {
        "text": F.when(F.col("rest.text").isNotNull(), text),
        "n_chars": F.when(whole, F.col("rest.n_chars")).otherwise(F.char_length(text)),
    }
    rows = kept.where(whole | text.rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(*(changed.get(c, F.col(f"rest.{c}")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    packed = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("doc"))
    return mixing.repeat(mixing.mix(packed)).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's token ids, their number, and a digest of the text that they decode to."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    decoded = tokens.decode(tokens.encode(docs, ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("recognise language", recognise_language),
    ("drop near duplicates", drop_near_duplicates),
    ("drop repeated strings", drop_repeated_strings),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` in the folder ``tables``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
