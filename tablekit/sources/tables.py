"""Loading and saving whole tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablekit.session import fresh_dir


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored below ``base`` (``{base}/{name}.parquet``).

    The scan is lazy: columns a query never uses are not read and its filters are
    pushed into the Parquet reader.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Full load of ``df`` into a new folder ``path``.

    By default an existing folder is an error rather than replaced: a snapshot is
    written to a new folder and readers switch to it afterwards, so no plan ever
    overwrites what it reads. Pass another ``mode`` to choose otherwise.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_saved(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table written by :func:`write_table`."""
    return spark.read.format(fmt).load(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    Unlike a checkpoint this also gives the optimizer its real size, which otherwise is guessed from all steps before.
    """
    path = fresh_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run the query ``text`` over DataFrames by the names in ``tables``.

    Spark itself resolves the names, wherever the query uses them. The session's own views of the same names stay as
    they were and are hidden by these.
    """
    views = {name: f"view_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        named = ", ".join(f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items())
        return spark.sql(f"WITH {named} SELECT * FROM (\n{text}\n)" if named else text)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
