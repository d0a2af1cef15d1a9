"""Connected components of a link table by contraction, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import fresh_dir


def saved(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """``df`` written to the folder shared by all executors and read back.

    Cuts the lineage: a lost executor costs no more than the tasks since this point. Rows go to
    one folder per value of column ``by``, if given.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): nodes share a root if links connect them.

    Each step lets every node follow its smallest neighbour if that is smaller than
    itself, and replaces the links' ends by the nodes followed. Links shrink to loops,
    which are dropped, until none is left. Ids are best random (hashes): the links
    then at least halve per step. Smallest neighbours are combined before the shuffle,
    so a node with very many links costs no task more than others.
    """
    left = saved(links.where("a != b").select("a", "b").distinct(), "links")
    found = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    found = saved(found.withColumn("root", F.col("node")), "roots")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        follow = saved(both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("to")).where("to < at"), "follow")
        found = saved(_followed(found, follow, "root"), "roots")
        left = saved(_followed(_followed(left, follow, "a"), follow, "b").where("a != b").distinct(), "links")
    return found


def _followed(df: DataFrame, follow: DataFrame, name: str) -> DataFrame:
    moved = df.join(follow, df[name] == follow["at"], "left")
    return moved.select(*[F.coalesce("to", name).alias(name) if c == name else df[c] for c in df.columns])
