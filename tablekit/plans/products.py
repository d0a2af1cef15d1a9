"""Product dimension reports: name tokens, category pairs and incremental extraction."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators.aggregates import token_counts
from tablekit.operators.cdc import incremental_extract, next_mark
from tablekit.session import fresh_dir
from tablekit.sources.tables import read_table

# High-water mark of the previous product extract.
LAST_PRODUCT_MARK = datetime(2024, 3, 15, 0, 0, 0, tzinfo=timezone.utc)


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


PRODUCT_NAME_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(lower(product_name), '\\s+')) AS token FROM products)
WHERE token <> '' GROUP BY token
"""


def product_name_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of lower-cased, white-space-separated words across product names."""
    return token_counts(_products(spark, base), "product_name")


DISTINCT_CATEGORY_PAIRS_SQL = "SELECT DISTINCT category, sub_category FROM products"


def distinct_category_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (category, sub-category) pairs; a NULL sub-category is its own pair."""
    return _products(spark, base).select("category", "sub_category").distinct()


PRODUCT_INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM products WHERE modified_time > TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""


def product_incremental_extract(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Products modified after the last mark, appended to a target whose next mark is persisted.

    A later call with the same ``work`` folder resumes from the mark left there without
    repeating rows. A new folder is used if none is given.
    """
    work = work or fresh_dir(spark, "product-extract")
    return incremental_extract(spark, _products(spark, base), "modified_time", f"{work}/target",
                               f"{work}/mark", LAST_PRODUCT_MARK)


PRODUCT_NEXT_MARK_SQL = """
SELECT coalesce(max(modified_time), TIMESTAMPTZ '2024-03-15 00:00:00+00') AS next_mark FROM products
WHERE modified_time > TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""


def product_next_mark(spark: SparkSession, base: str) -> DataFrame:
    """The next high-water mark: the latest modification after the last mark, or the mark itself."""
    return next_mark(_products(spark, base), "modified_time", LAST_PRODUCT_MARK)
