"""Change data capture: incremental extraction by high-water mark and derived audit logs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.loads import read_log


def changed_since(df: DataFrame, time_col: str, mark) -> DataFrame:
    """Rows modified strictly after ``mark`` (a filter the Parquet scan can use).

    Rows changed at or before the mark but landing late are missed by design.
    """
    return df.where(F.col(time_col) > F.lit(mark).cast("timestamp"))


def next_mark(df: DataFrame, time_col: str, mark) -> DataFrame:
    """One row: the latest ``time_col`` after ``mark``, or ``mark`` when nothing is newer."""
    increment = changed_since(df, time_col, mark)
    return increment.agg(F.coalesce(F.max(time_col), F.lit(mark).cast("timestamp")).alias("next_mark"))


def _committed(spark: SparkSession, mark_path: str) -> list:
    """Committed runs of an extract, as (mark, folder) rows; empty before the first run."""
    return read_log(spark, mark_path, "mark timestamp, folder string").collect()


def incremental_extract(spark: SparkSession, df: DataFrame, time_col: str, target_path: str,
                        mark_path: str, initial_mark) -> DataFrame:
    """Append rows newer than the last committed mark to ``target_path``; return every committed row.

    Each run writes its rows into a new folder below ``target_path`` and then
    commits by appending (next mark, folder) to the small table at ``mark_path``.
    Only committed folders are read back, so a run stopped after writing but before
    committing leaves an ignored folder, and the next run extracts from the same
    mark again: no row is ever counted twice and nothing is overwritten. The list
    of committed runs (one row per run) is the only thing read on the driver.
    """
    runs = _committed(spark, mark_path)
    mark = max((r["mark"] for r in runs), default=None) or initial_mark
    folder = f"{target_path}/run-{uuid.uuid4().hex}"
    increment = changed_since(df, time_col, mark)
    increment.write.mode("errorifexists").parquet(folder)
    written = spark.read.parquet(folder)
    commit = written.agg(F.coalesce(F.max(time_col), F.lit(mark).cast("timestamp")).alias("mark")) \
        .withColumn("folder", F.lit(folder))
    commit.write.mode("append").parquet(mark_path)
    folders = [r["folder"] for r in runs] + [folder]
    return spark.read.schema(df.schema).parquet(*folders)


def audit_log(current: DataFrame, latest: DataFrame, keys: Sequence[str], fields: Sequence[str],
              op_col: str, time_col: str, table_name: str, delete_op: str = "D") -> DataFrame:
    """Audit entries of a batch of changes (one winning change per key) against the current table.

    DELETE for a delete of a present key; INSERT for an upsert of an absent key;
    one UPDATE per field whose value changes (NULL versus a value counts as a
    change) for an upsert of a present key. Entries are identified by key, time
    and field; no global counter is needed.
    """
    keys = list(keys)
    old = current.select(*keys, F.struct(*[F.col(f) for f in fields]).alias("_old"),
                         F.lit(True).alias("_present"))
    joined = latest.join(old, keys, "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    is_delete = F.col(op_col) == delete_op
    changes = F.filter(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_old.{f}").cast("string").alias("old"),
                           F.col(f).cast("string").alias("new")) for f in fields]),
        lambda x: ~x["old"].eqNullSafe(x["new"]),
    )
    none = F.lit(None).cast("string")
    single = F.struct(none.alias("field"), none.alias("old"), none.alias("new"))
    entries = (F.when(is_delete & present, F.array(single))
               .when(~is_delete & ~present, F.array(single))
               .when(~is_delete & present, changes)
               .otherwise(F.array().cast("array<struct<field:string,old:string,new:string>>")))
    operation = (F.when(is_delete, F.lit("DELETE")).when(present, F.lit("UPDATE"))
                 .otherwise(F.lit("INSERT")))
    exploded = joined.select(*keys, operation.alias("operation"), F.col(time_col).alias("change_timestamp"),
                             F.explode(entries).alias("_e"))
    description = (F.when(F.col("operation") == "DELETE", F.lit("record deleted"))
                   .when(F.col("operation") == "INSERT", F.lit("record inserted"))
                   .otherwise(F.concat(F.col("_e.field"), F.lit(" changed"))))
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        *[F.col(k).alias("record_id") if len(keys) == 1 else F.col(k) for k in keys],
        "operation",
        F.col("_e.field").alias("field_name"),
        F.col("_e.old").alias("old_value"),
        F.col("_e.new").alias("new_value"),
        description.alias("change_description"),
        "change_timestamp",
    )


def audit_summary(log: DataFrame) -> DataFrame:
    """Audit entries per operation."""
    return log.groupBy("operation").agg(F.count(F.lit(1)).alias("entries"))


def audit_trail(log: DataFrame, record_id=None) -> DataFrame:
    """Entries of one record; by default the smallest record with an UPDATE entry."""
    if record_id is None:
        target = log.where(F.col("operation") == "UPDATE").select(F.min("record_id")).scalar()
    else:
        target = F.lit(record_id)
    return log.where(F.col("record_id") == target)
