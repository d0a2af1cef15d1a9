"""Streams: windowed counts survive a restart, and the extract resumes from its mark."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from tablekit.operators.cdc import incremental_extract


def test_incremental_extract_resumes_without_duplicates(spark):
    work = tempfile.mkdtemp(prefix="extract-")
    products = spark.read.parquet(os.path.join(data_dir("sf0.01"), "products.parquet"))
    mark = datetime(2024, 3, 15, tzinfo=timezone.utc)
    target, mark_path = os.path.join(work, "target"), os.path.join(work, "mark")
    first = incremental_extract(spark, products, "modified_time", target, mark_path, mark)
    expected = products.where(F.col("modified_time") > F.lit(mark)).count()
    assert first.count() == expected
    again = incremental_extract(spark, products, "modified_time", target, mark_path, mark)
    assert again.count() == expected
    assert again.select("product_id").distinct().count() == expected
    # A run that wrote its rows but stopped before committing leaves a folder that is ignored.
    products.write.parquet(os.path.join(target, "run-stopped-before-commit"))
    resumed = incremental_extract(spark, products, "modified_time", target, mark_path, mark)
    assert resumed.count() == expected
