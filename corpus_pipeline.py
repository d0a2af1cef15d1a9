"""From raw documents to packed training sequences, one written table per stage.

The stages reject documents of low quality, keep one of each group of near copies, generalise
personal data, repeat documents until languages have their shares, and pack the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import near_texts, packing, quality_rules, sanitise, source_mixing
from tablekit.llm.graph import saved
from tablekit.llm.reports import LANGUAGE_SHARES, tokenizer_file
from tablekit.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.passing(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_texts.one_per_group(docs)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sanitise.sanitised(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mixing.mixed(docs, docs.select("doc_id", F.col("lang").alias("label")), LANGUAGE_SHARES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Python workers live on between stages: they hold few words, and none once a task is over.
    return packing.packed(packing.token_pieces(docs, tokenizer_file(), cache_bytes=16 << 20, keep_words=False))


STAGES = [
    ("reject low quality", reject_low_quality),
    ("drop near copies", drop_near_copies),
    ("generalise personal data", generalise_personal_data),
    ("mix languages", mix_languages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return docs
