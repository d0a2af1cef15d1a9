"""Skew diagnostics: key distributions and physical partition profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.aggregates import key_share


def key_distribution(df: DataFrame, keys: str | list[str], count_name: str = "rows",
                     share_name: str = "share") -> DataFrame:
    """Rows per key value and their share of the table, largest first, to pick hot keys."""
    return key_share(df, keys, count_name, share_name).orderBy(F.col(count_name).desc())


def partition_profile(df: DataFrame, value: str | None = None) -> DataFrame:
    """Rows (and the sum of ``value``) per physical partition of ``df``, to show layout skew.

    The partition id is that of the input plan's final stage, so this describes
    how ``df`` itself is laid out; the profile is a tiny aggregation.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    if value:
        measures.append(F.sum(value).alias(f"sum_{value}"))
    return df.withColumn("partition_id", F.spark_partition_id()).groupBy("partition_id").agg(*measures)
