"""The corpus jobs over a folder of tables, each returning one small row per document or query."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftmart.llm import clusters, fingerprints, fluency, language, mixing, neighbours, passages, suffixes, token_counts, token_groups, tokens, toxicity

#: The rank file that token queries use, in the folder of tokenizer files.
RANKS = "byte_bpe_50k.tiktoken"
#: The piece model that token counts use, in the same folder, and the most tokens that a training example holds.
PIECES = "piece_bpe_32k.model"
LIMIT = 4096


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, by which rows to learn from are told from held-out ones."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def fluency_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well a network trained on the whole corpus predicts each document's tokens."""
    docs = table(spark, tables, "documents")
    return fluency.score(docs, fluency.train_network(docs))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = table(spark, tables, "documents")
    model = language.learn(docs.where(fold(4) != 2))
    return language.predict(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike they are."""
    return fingerprints.compare_with_edits(table(spark, tables, "documents"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without byte strings that occur twice, as sizes and a digest."""
    kept = suffixes.remove_repeated_strings(table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of each document, and digests of their ids and of the text decoded from them."""
    ranks = tokens.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    decoded = tokens.decode(tokens.encode(table(spark, tables, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near duplicates of each other."""
    return token_groups.near_duplicates(table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors to every fiftieth."""
    return neighbours.nearest_vectors(table(spark, tables, "embeddings"), "vec_id % 50 = 0", 5)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels."""
    docs = table(spark, tables, "documents")
    machine = toxicity.learn(docs, table(spark, tables, "labels").where(fold(5) != 0))
    return toxicity.score(docs, machine).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of earlier documents, as sizes and a digest."""
    kept = passages.remove_repeated_passages(table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    mixed = mixing.mix(table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_counts_by_document(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's length in bytes and in tokens, and whether it is too long for one training example."""
    model = token_counts.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES))
    counted = token_counts.count_tokens(table(spark, tables, "documents"), model)
    return counted.select("*", (F.col("n_tokens") > LIMIT).alias("over_limit"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's cluster and squared distance from its centroid, beside the sums of these distances and the centroid's digest."""
    found = clusters.cluster_vectors(table(spark, tables, "embeddings"))
    sums = {row.cluster: row.total for row in found.members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids.tolist()]
    rows = [(k, sums.get(k, 0), sum(sums.values()), digest) for k, digest in enumerate(digests)]
    by_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row for each cluster
    return found.members.join(F.broadcast(by_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
