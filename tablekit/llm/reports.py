"""The operators of this package applied to stored tables, as digests that are easy to compare.

Each function takes the session and a folder of tables and returns one row per document,
vector, conversation or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import (byte_pairs, near_texts, near_vectors, packing, quality_rules, sanitise, shards, source_mixing,
                          subwords, text_model, vector_cells)
from tablekit.sources.tables import read_table


# The share of all tokens that each language should have.
LANGUAGE_SHARES = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return near_texts.near_text_groups(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links to near ones of its label, and its group."""
    return near_vectors.near_vector_groups(read_table(spark, folder, "embeddings"))


def tokenizer_file() -> str:
    """word_bpe_49k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with a checksum of its token ids and its place in a sequence.

    ``tokenizer`` is a file of the tokenizers library; :func:`tokenizer_file` if not given.
    """
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer or tokenizer_file())
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and places of personal data."""
    spans = sanitise.personal_spans(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < sanitise.KINDS.index("term"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == sanitise.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *[count(k) for k in sanitise.KINDS if k != "term"],
                        F.sha2(sanitise.listed(base), 256).alias("base_sha256"), sanitise.listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard of 24 and its slot there."""
    return shards.balanced_shards(read_table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text statistics and whether rules and trees keep it."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its tokens, its rate and how often it is repeated to meet ``LANGUAGE_SHARES``."""
    documents = read_table(spark, folder, "documents")
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    return source_mixing.domain_rates(documents, labels, LANGUAGE_SHARES, columns=["doc_id"])


def quality_classifier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a score for quality label 1, learned from four fifths of the labels.

    The documents whose CRC-32 of the id is divisible by 5 are held out from learning.
    """
    documents, held_out = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = subwords.quality_scores(documents, read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log10 probability, learned from six sevenths of the documents.

    The documents whose CRC-32 of the id leaves 2 when divided by 7 are held out from learning.
    """
    return text_model.text_scores(read_table(spark, folder, "documents"),
                                  "crc32(cast(cast(doc_id AS string) AS binary)) % 7 = 2", "lang")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster of eight, the distance to its centroid and a digest of that."""
    members, clusters = vector_cells.clustered(read_table(spark, folder, "embeddings"))
    about = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"),
                            F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def byte_pair_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document with its number of tokens, and digests of their ids and of the text they are decoded to.

    ``vocabulary`` is a rank file; byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names if not given.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.decoded(byte_pairs.encoded(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("data", 256).alias("decoded_sha256"))
