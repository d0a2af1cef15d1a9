"""Loads of several tables that become visible together, and stay on record with their row counts.

Every load writes to new folders below its target and then adds one line to the target's log. Readers
follow the log, so they never see half a load; a load that was stopped leaves folders that nobody
reads. Nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG = "number long, run string, folder string, rows map<string, long>"


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small table that is appended to; empty before its first row is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def loads(spark: SparkSession, target: str) -> DataFrame:
    """All finished loads of ``target``: their number, run, folder and the rows of each table."""
    return read_log(spark, f"{target}/log", LOG)


def publish(spark: SparkSession, target: str, tables: dict[str, DataFrame], run: str | None = None) -> dict[str, int]:
    """Write ``tables`` by name as the next load of ``target``; returns the rows of each.

    With a ``run`` that has been loaded already nothing is written, so repeating a run after a
    stop is safe. One load runs at a time.
    """
    before = loads(spark, target).collect()  # one row per load
    for load in before:
        if run is not None and load.run == run:
            return load.rows
    folder, rows = f"{target}/{uuid.uuid4().hex}", {}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
        rows[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}").count()
    number = max((load.number for load in before), default=0) + 1
    spark.createDataFrame([(number, run, folder, rows)], LOG).coalesce(1).write.mode("append").parquet(f"{target}/log")
    return rows


def latest(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the last load, which takes the place of earlier ones."""
    last = loads(spark, target).orderBy("number", ascending=False).first()
    return spark.read.parquet(f"{last.folder}/{name}")


def appended(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rows of table ``name`` of all loads."""
    folders = [load.folder for load in loads(spark, target).collect()]
    return spark.read.parquet(*[f"{folder}/{name}" for folder in folders])
