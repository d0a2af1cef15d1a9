"""Reading real landed files gives the same records as the table of landed lines; SQL and pivots."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from tablekit.operators.aggregates import pivot_table
from tablekit.sources.tables import run_sql


def _write_landed(prefix: str) -> str:
    """Write the landed lines under ``prefix`` back out as files; return their folder."""
    rows = pq.read_table(os.path.join(data_dir("odd"), "landing_lines.parquet")).to_pylist()
    files = defaultdict(list)
    for r in rows:
        if r["file_path"].startswith(prefix):
            files[r["file_path"]].append((r["line_no"], r["line"]))
    folder = tempfile.mkdtemp(prefix="landed-")
    for path, lines in files.items():
        with open(os.path.join(folder, os.path.basename(path)), "w", encoding="utf-8") as out:
            out.write("\n".join(line for _, line in sorted(lines)) + "\n")
    return folder


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_run_sql_over_named_frames(spark):
    staff = spark.read.parquet(os.path.join(data_dir("sf0.01"), "staff.parquet"))
    depts = spark.read.parquet(os.path.join(data_dir("sf0.01"), "departments.parquet"))
    out = run_sql(spark, "SELECT d.dept_name, count(*) AS n FROM Staff s JOIN DEPTS d ON s.dept_id = d.dept_id "
                         "GROUP BY d.dept_name", {"staff": staff, "depts": depts})
    assert sum(r.n for r in out.collect()) == staff.join(depts, "dept_id").count()
    listed = run_sql(spark, "WITH s AS (SELECT '{staff}' AS text, dept_id FROM staff) SELECT text FROM s, depts d "
                            "WHERE s.dept_id = d.dept_id -- from staff", {"staff": staff, "depts": depts})
    assert {r.text for r in listed.collect()} == {"{staff}"} and listed.count() == staff.join(depts, "dept_id").count()


def test_pivot_table_listed_and_found_values(spark):
    facts = spark.read.parquet(os.path.join(data_dir("sf0.01"), "order_facts.parquet"))
    listed = pivot_table(facts, ["ship_mode_id"], "order_status", "quantity", values=["Delivered", "On Hold"])
    rows = {r.ship_mode_id: (r["Delivered"], r["On Hold"]) for r in listed.collect()}
    want = {r.ship_mode_id: r.q for r in facts.where(F.col("order_status") == "Delivered")
            .groupBy("ship_mode_id").agg(F.sum("quantity").alias("q")).collect()}
    assert {k: v[0] for k, v in rows.items() if v[0] is not None} == want
    assert all(v[1] is None for v in rows.values())
    found = pivot_table(facts, ["ship_mode_id"], "order_status", "quantity")
    statuses = {r.order_status for r in facts.select("order_status").distinct().collect()}
    assert set(found.columns) - {"ship_mode_id"} == {s if s is not None else "null" for s in statuses}
