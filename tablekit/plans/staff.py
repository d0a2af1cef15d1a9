"""Staff and department reports: hierarchy, subqueries, salary rankings and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import strict_iso_date, trimmed
from tablekit.operators.hierarchy import rollup
from tablekit.operators.joins import join_keyed, lookup_join, pairs_summing_to, with_parent
from tablekit.operators.quality import apply_rules, flag_nulls, split_rules
from tablekit.operators.ranking import nth_per_group, rank_within, running_total_within
from tablekit.operators.subqueries import (
    best_groups,
    compare_to_aggregate,
    where_in,
    where_not_exists,
    where_not_in,
)
from tablekit.session import fresh_dir
from tablekit.sources.tables import read_saved, read_table, run_sql, write_table

# Departments form a short fixed list; broadcast it only below this many rows.
DEPARTMENT_ROWS = 10_000


def _staff(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staff")


def _departments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "departments")


STAFF_DEPARTMENT_ROSTER_SQL = """
SELECT s.emp_id, s.emp_name, s.dept_id, d.dept_name, d.head_name
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
"""


def staff_department_roster(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with their department's name and head (NULL when the department is unknown)."""
    s = _staff(spark, base).select("emp_id", "emp_name", "dept_id")
    d = _departments(spark, base).select("dept_id", "dept_name", "head_name")
    return lookup_join(s, d, "dept_id", "left", DEPARTMENT_ROWS).select(
        "emp_id", "emp_name", "dept_id", "dept_name", "head_name")


STAFF_WITH_MANAGER_SQL = """
SELECT e.emp_id, e.emp_name, e.mgr_id, m.emp_name AS mgr_name, m.salary AS mgr_salary
FROM staff e LEFT JOIN staff m ON e.mgr_id = m.emp_id
"""


def staff_with_manager(spark: SparkSession, base: str) -> DataFrame:
    """Each employee with their direct manager's name and salary; top managers get NULL."""
    s = _staff(spark, base).select("emp_id", "emp_name", "mgr_id", "salary")
    out = with_parent(s, "emp_id", "mgr_id", {"emp_name": "mgr_name", "salary": "mgr_salary"})
    return out.select("emp_id", "emp_name", "mgr_id", "mgr_name", "mgr_salary")


STAFF_ABOVE_COMPANY_AVG_SQL = """
SELECT emp_id, emp_name, salary FROM staff WHERE salary > (SELECT avg(salary) FROM staff)
"""


def staff_above_company_avg(spark: SparkSession, base: str) -> DataFrame:
    """Employees paid more than the company-wide average (a scalar subquery)."""
    s = _staff(spark, base).select("emp_id", "emp_name", "salary")
    return compare_to_aggregate(s, "salary", ">").select("emp_id", "emp_name", "salary")


STAFF_ABOVE_DEPARTMENT_AVG_SQL = """
SELECT s.emp_id, s.dept_id, s.salary, a.dept_avg FROM staff s
JOIN (SELECT dept_id, avg(salary) AS dept_avg FROM staff WHERE dept_id IS NOT NULL GROUP BY dept_id) a
  ON s.dept_id = a.dept_id
WHERE s.salary > a.dept_avg
"""


def staff_above_department_avg(spark: SparkSession, base: str) -> DataFrame:
    """Employees paid more than their own department's average (decorrelated: aggregate, join back)."""
    s = _staff(spark, base).select("emp_id", "dept_id", "salary")
    out = compare_to_aggregate(s, "salary", ">", by=["dept_id"], name="dept_avg")
    return out.select("emp_id", "dept_id", "salary", F.col("dept_avg").cast("double").alias("dept_avg"))


DEPARTMENT_HIGH_EARNERS_NAMED_SQL = """
WITH a AS (SELECT dept_id, avg(salary) AS dept_avg FROM staff WHERE dept_id IS NOT NULL GROUP BY dept_id),
h AS (SELECT s.dept_id, count(*) AS above_avg_staff FROM staff s JOIN a ON s.dept_id = a.dept_id
      WHERE s.salary > a.dept_avg GROUP BY s.dept_id)
SELECT h.dept_id, d.dept_name, h.above_avg_staff FROM h LEFT JOIN departments d ON h.dept_id = d.dept_id
"""


def department_high_earners_named(spark: SparkSession, base: str) -> DataFrame:
    """Per department, how many employees earn above its average, with the department name."""
    s = _staff(spark, base).select("emp_id", "dept_id", "salary")
    above = compare_to_aggregate(s, "salary", ">", by=["dept_id"], name="dept_avg")
    counts = above.groupBy("dept_id").agg(F.count(F.lit(1)).alias("above_avg_staff"))
    d = _departments(spark, base).select("dept_id", "dept_name")
    return lookup_join(counts, d, "dept_id", "left", DEPARTMENT_ROWS).select(
        "dept_id", "dept_name", "above_avg_staff")


STAFF_WHO_MANAGE_SQL = """
SELECT emp_id, emp_name FROM staff WHERE emp_id IN (SELECT mgr_id FROM staff)
"""


def staff_who_manage(spark: SparkSession, base: str) -> DataFrame:
    """Employees who are somebody's manager, each once (IN as a semi join)."""
    s = _staff(spark, base)
    return where_in(s.select("emp_id", "emp_name"), "emp_id", s, "mgr_id")


STAFF_NOT_IN_MANAGER_LIST_SQL = """
SELECT emp_id, emp_name FROM staff WHERE emp_id NOT IN (SELECT mgr_id FROM staff)
"""


def staff_not_in_manager_list(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose id is NOT IN the manager ids, with SQL's NULL semantics (empty if any is NULL)."""
    s = _staff(spark, base)
    return where_not_in(s.select("emp_id", "emp_name"), "emp_id", s, "mgr_id")


STAFF_WITHOUT_REPORTS_SQL = """
SELECT emp_id, emp_name, dept_id FROM staff e
WHERE NOT EXISTS (SELECT 1 FROM staff r WHERE r.mgr_id = e.emp_id)
"""


def staff_without_reports(spark: SparkSession, base: str) -> DataFrame:
    """Employees who manage nobody (NULL manager ids are ignored)."""
    s = _staff(spark, base)
    return where_not_exists(s.select("emp_id", "emp_name", "dept_id"), "emp_id", s, "mgr_id")


DEPARTMENTS_WITH_STAFF_SQL = """
SELECT dept_id, dept_name FROM departments d WHERE EXISTS (SELECT 1 FROM staff s WHERE s.dept_id = d.dept_id)
"""


def departments_with_staff(spark: SparkSession, base: str) -> DataFrame:
    """Departments with at least one employee."""
    d = _departments(spark, base).select("dept_id", "dept_name")
    return where_in(d, "dept_id", _staff(spark, base), "dept_id")


DEPARTMENTS_WITHOUT_STAFF_SQL = """
SELECT dept_id, dept_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.dept_id = d.dept_id)
"""


def departments_without_staff(spark: SparkSession, base: str) -> DataFrame:
    """Departments with no employees."""
    d = _departments(spark, base).select("dept_id", "dept_name")
    return where_not_exists(d, "dept_id", _staff(spark, base), "dept_id")


TOP_PAID_DEPARTMENTS_SQL = """
WITH a AS (SELECT dept_id, avg(salary) AS dept_avg FROM staff
           WHERE dept_id IS NOT NULL AND salary IS NOT NULL GROUP BY dept_id)
SELECT dept_id, dept_avg FROM a WHERE dept_avg = (SELECT max(dept_avg) FROM a)
"""


def top_paid_departments(spark: SparkSession, base: str) -> DataFrame:
    """The department(s) whose average salary equals the highest departmental average."""
    s = _staff(spark, base).where(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
    best = best_groups(s, ["dept_id"], F.avg(F.col("salary").cast("double")), "dept_avg")
    return best.select("dept_id", "dept_avg")


DEPARTMENT_SALARY_STATS_SQL = """
SELECT dept_id, count(*) AS headcount, count(salary) AS salaried, sum(CAST(salary AS DOUBLE)) AS salary_sum,
       avg(CAST(salary AS DOUBLE)) AS avg_salary, CAST(min(salary) AS DOUBLE) AS min_salary,
       CAST(max(salary) AS DOUBLE) AS max_salary
FROM staff GROUP BY dept_id
"""


def department_salary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Headcount and salary count, sum, average, minimum and maximum per department (NULL one group)."""
    sal = F.col("salary").cast("double")
    return _staff(spark, base).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"), F.count("salary").alias("salaried"),
        F.sum(sal).alias("salary_sum"), F.avg(sal).alias("avg_salary"),
        F.min(sal).alias("min_salary"), F.max(sal).alias("max_salary"))


SALARY_RANK_IN_DEPARTMENT_SQL = """
SELECT emp_id, dept_id, salary,
  CAST(row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS INTEGER) AS dense_rnk
FROM staff WHERE dept_id IS NOT NULL AND salary IS NOT NULL
"""


def salary_rank_in_department(spark: SparkSession, base: str) -> DataFrame:
    """Salary position within the department under row_number, rank and dense_rank."""
    s = _staff(spark, base).select("emp_id", "dept_id", "salary")
    return rank_within(s, ["dept_id"], "salary", "emp_id").select(
        "emp_id", "dept_id", "salary", "row_num", "rnk", "dense_rnk")


TOP_PAID_TIES_PER_DEPARTMENT_SQL = """
SELECT s.emp_id, s.dept_id, s.salary FROM staff s
JOIN (SELECT dept_id, max(salary) AS m FROM staff GROUP BY dept_id) x ON s.dept_id = x.dept_id
WHERE s.salary = x.m
"""


def top_paid_ties_per_department(spark: SparkSession, base: str) -> DataFrame:
    """All employees tied for the highest salary in their department."""
    s = _staff(spark, base).select("emp_id", "dept_id", "salary").where(F.col("salary").isNotNull())
    out = compare_to_aggregate(s, "salary", "=", by=["dept_id"], agg=F.max, name="_top")
    return out.select("emp_id", "dept_id", "salary")


SECOND_HIGHEST_SALARY_PER_DEPARTMENT_SQL = """
SELECT emp_id, dept_id, salary FROM (
  SELECT emp_id, dept_id, salary, dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS r
  FROM staff WHERE dept_id IS NOT NULL AND salary IS NOT NULL) WHERE r = 2
"""


def second_highest_salary_per_department(spark: SparkSession, base: str) -> DataFrame:
    """Employees holding their department's second-highest distinct salary (ties all kept).

    The second value is picked from the distinct (department, salary) pairs, a
    small table, and joined back to the employees.
    """
    s = _staff(spark, base).select("emp_id", "dept_id", "salary") \
        .where(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
    values = s.select("dept_id", "salary").distinct()
    second = nth_per_group(values, ["dept_id"], [F.col("salary").desc()], 2, "row_number")
    return join_keyed(s, second, ["dept_id", "salary"]).select("emp_id", "dept_id", "salary")


STAFF_RUNNING_SALARY_TOTAL_SQL = """
SELECT emp_id, dept_id, salary,
  sum(CAST(salary AS DOUBLE)) OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM staff WHERE dept_id IS NOT NULL AND salary IS NOT NULL
"""


def staff_running_salary_total(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative salary within each department, highest earners first, row by row."""
    s = _staff(spark, base).select("emp_id", "dept_id", "salary")
    return running_total_within(s, ["dept_id"], "salary", "emp_id").select(
        "emp_id", "dept_id", "salary", "running_total")


SIBLING_PAIR_COUNTS_SQL = """
WITH g AS (SELECT mgr_id, count(*) AS reports FROM staff WHERE mgr_id IS NOT NULL GROUP BY mgr_id),
d AS (SELECT mgr_id, count(*) AS n FROM staff WHERE mgr_id IS NOT NULL AND dept_id IS NOT NULL
      GROUP BY mgr_id, dept_id),
c AS (SELECT mgr_id, sum(n) AS with_dept, sum(n * (n - 1) / 2) AS same_dept FROM d GROUP BY mgr_id)
SELECT g.mgr_id, g.reports, CAST(g.reports * (g.reports - 1) / 2 AS BIGINT) AS pairs,
       CAST(coalesce(c.with_dept * (c.with_dept - 1) / 2 - c.same_dept, 0) AS BIGINT) AS cross_department_pairs
FROM g LEFT JOIN c ON g.mgr_id = c.mgr_id
"""


def sibling_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per manager: direct reports, pairs of reports, and pairs working in different departments.

    Counted from group sizes (n choose 2, minus same-department pairs) instead of
    listing the pairs, whose number grows with the square of a team's size.
    """
    s = _staff(spark, base).where(F.col("mgr_id").isNotNull())
    teams = s.groupBy("mgr_id").agg(F.count(F.lit(1)).alias("reports"))
    per_dept = s.where(F.col("dept_id").isNotNull()).groupBy("mgr_id", "dept_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    mixed = per_dept.groupBy("mgr_id").agg(F.sum("n").alias("with_dept"),
                                           F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("same_dept"))
    out = teams.join(mixed, "mgr_id", "left")
    return out.select(
        "mgr_id", "reports", (F.col("reports") * (F.col("reports") - 1) / 2).cast("bigint").alias("pairs"),
        F.coalesce(F.col("with_dept") * (F.col("with_dept") - 1) / 2 - F.col("same_dept"), F.lit(0))
        .cast("bigint").alias("cross_department_pairs"))


SALARY_PAIRS_TO_TARGET_SQL = """
SELECT a.dept_id, a.emp_id AS emp_a, a.salary AS salary_a, b.emp_id AS emp_b, b.salary AS salary_b
FROM staff a JOIN staff b ON a.dept_id = b.dept_id AND a.emp_id < b.emp_id
 AND CAST(a.salary AS DOUBLE) + CAST(b.salary AS DOUBLE) = 100000
"""


def salary_pairs_to_target(spark: SparkSession, base: str) -> DataFrame:
    """Pairs in the same department whose salaries add up to exactly 100,000 (each pair once)."""
    s = _staff(spark, base).where(F.col("dept_id").isNotNull()).select("emp_id", "dept_id", "salary")
    pairs = pairs_summing_to(s, "emp_id", "salary", 100000.0, by=["dept_id"])
    return pairs.select("dept_id", F.col("_a_id").alias("emp_a"), F.col("_a_v").alias("salary_a"),
                        F.col("_b_id").alias("emp_b"), F.col("_b_v").alias("salary_b"))


UNMANAGED_STAFF_SQL = "SELECT emp_id, emp_name, dept_id FROM staff WHERE mgr_id IS NULL"


def unmanaged_staff(spark: SparkSession, base: str) -> DataFrame:
    """Employees without a manager: the roots of the reporting hierarchy."""
    return _staff(spark, base).where(F.col("mgr_id").isNull()).select("emp_id", "emp_name", "dept_id")


STAFF_JOIN_DATE_CAST_SQL = """
SELECT emp_id, join_date AS join_date_raw,
  CASE WHEN regexp_matches(trim(join_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(trim(join_date) AS DATE) END AS join_date
FROM staff
"""


def staff_join_date_cast(spark: SparkSession, base: str) -> DataFrame:
    """The text join date parsed as a strict ISO date, NULL where it is anything else."""
    return _staff(spark, base).select("emp_id", F.col("join_date").alias("join_date_raw"),
                                      strict_iso_date("join_date").alias("join_date"))


STAFF_NULL_FLAGS_SQL = """
SELECT emp_id, (emp_name IS NULL OR dept_id IS NULL OR salary IS NULL OR join_date IS NULL) AS has_null
FROM staff
"""


def staff_null_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each employee flagged when a required column is NULL (blank strings are not NULL)."""
    return flag_nulls(_staff(spark, base), ["emp_name", "dept_id", "salary", "join_date"]) \
        .select("emp_id", "has_null")


STAFF_FILL_DEFAULTS_SQL = """
SELECT emp_id, coalesce(emp_name, 'UNKNOWN') AS emp_name, coalesce(dept_id, 0) AS dept_id,
       coalesce(salary, 0) AS salary FROM staff
"""


def staff_fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Missing name, department and salary replaced by 'UNKNOWN', 0 and 0."""
    return _staff(spark, base).select(
        "emp_id", F.coalesce("emp_name", F.lit("UNKNOWN")).alias("emp_name"),
        F.coalesce("dept_id", F.lit(0)).cast("int").alias("dept_id"),
        F.coalesce("salary", F.lit(0.0)).cast("float").alias("salary"))


STAFF_DROP_INCOMPLETE_SQL = """
SELECT * FROM staff WHERE emp_name IS NOT NULL AND dept_id IS NOT NULL AND salary IS NOT NULL
"""


def staff_drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    """Rows complete in name, department and salary."""
    s = _staff(spark, base)
    return s.where(F.col("emp_name").isNotNull() & F.col("dept_id").isNotNull() & F.col("salary").isNotNull())


def staff_rules() -> dict:
    """Business rules on employee rows: a sane salary, a name, a department."""
    salary = F.col("salary")
    return {
        "salary_valid": (salary > 0) & (salary < 10_000_000),
        "name_valid": F.col("emp_name").isNotNull() & (F.col("emp_name") != ""),
        "dept_valid": F.col("dept_id").isNotNull(),
    }


STAFF_RULE_FLAGS_SQL = """
SELECT emp_id, coalesce(salary > 0 AND salary < 10000000, false) AS salary_valid,
       coalesce(emp_name IS NOT NULL AND emp_name <> '', false) AS name_valid,
       dept_id IS NOT NULL AS dept_valid,
       coalesce(salary > 0 AND salary < 10000000, false) AND coalesce(emp_name <> '', false)
         AND dept_id IS NOT NULL AS is_clean
FROM staff
"""


def staff_rule_flags(spark: SparkSession, base: str) -> DataFrame:
    """One flag per business rule plus the overall clean flag; an undecidable rule is false."""
    return apply_rules(_staff(spark, base), staff_rules()).select(
        "emp_id", "salary_valid", "name_valid", "dept_valid", "is_clean")


STAFF_RULE_SPLIT_SQL = """
SELECT * FROM staff WHERE NOT (coalesce(salary > 0 AND salary < 10000000, false)
  AND coalesce(emp_name <> '', false) AND dept_id IS NOT NULL)
"""


def staff_rule_split(spark: SparkSession, base: str) -> DataFrame:
    """Write clean and dirty employee rows to two new tables; return the dirty table."""
    clean, dirty = split_rules(_staff(spark, base), staff_rules())
    clean_path, dirty_path = fresh_dir(spark, "staff-clean"), fresh_dir(spark, "staff-dirty")
    write_table(clean, clean_path)
    write_table(dirty, dirty_path)
    return read_saved(spark, dirty_path)


# Day on which tenure is measured, and the tenure bands in whole years (upper bound exclusive).
TENURE_AS_OF = "2024-12-31"
TENURE_BANDS = [("under 1", 0, 1), ("1-2", 1, 3), ("3-5", 3, 6), ("6-10", 6, 11), ("over 10", 11, None)]

STAFF_TENURE_BANDS_SQL = """
WITH p AS (SELECT salary, coalesce(
             CASE WHEN regexp_full_match(trim(join_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(trim(join_date), '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_full_match(trim(join_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(join_date), '%d/%m/%Y') AS DATE) END) AS jd FROM staff),
y AS (SELECT salary, CASE WHEN jd IS NULL THEN NULL ELSE 2024 - year(jd)
        - CASE WHEN (12, 31) < (month(jd), day(jd)) THEN 1 ELSE 0 END END AS years FROM p)
SELECT CASE WHEN years IS NULL THEN 'unknown' WHEN years < 1 THEN 'under 1' WHEN years < 3 THEN '1-2'
            WHEN years < 6 THEN '3-5' WHEN years < 11 THEN '6-10' ELSE 'over 10' END AS band,
       count(*) AS employees, avg(CAST(salary AS DOUBLE)) AS avg_salary
FROM y GROUP BY 1
"""


def parsed_join_date(col: str = "join_date") -> F.Column:
    """Join date text read as ``yyyy-MM-dd`` or ``dd/MM/yyyy`` (surrounding white space ignored), else NULL."""
    raw = trimmed(col)
    return F.coalesce(
        F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw, "yyyy-MM-dd")),
        F.when(raw.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(raw, "dd/MM/yyyy")))


def staff_tenure_bands(spark: SparkSession, base: str) -> DataFrame:
    """Employees and average salary per band of whole years served by 2024-12-31.

    The join date is read as ``yyyy-MM-dd`` or ``dd/MM/yyyy`` (surrounding spaces
    ignored); employees whose date is missing or unreadable form the band 'unknown'.
    """
    joined = parsed_join_date()
    as_of = F.lit(TENURE_AS_OF).cast("date")
    before_anniversary = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(joined) * 100 + F.dayofmonth(joined))
    years = F.year(as_of) - F.year(joined) - before_anniversary.cast("int")
    band = F.lit("unknown")
    for label, low, high in reversed(TENURE_BANDS):
        inside = years >= low if high is None else (years >= low) & (years < high)
        band = F.when(inside, F.lit(label)).otherwise(band)
    return _staff(spark, base).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("employees"), F.avg(F.col("salary").cast("double")).alias("avg_salary"))


DEPARTMENT_HIRING_BY_YEAR_SQL = """
WITH p AS (SELECT dept_id, coalesce(
             CASE WHEN regexp_full_match(trim(join_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(trim(join_date), '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_full_match(trim(join_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(join_date), '%d/%m/%Y') AS DATE) END) AS jd FROM staff)
SELECT p.dept_id, d.dept_name, CAST(year(jd) AS INTEGER) AS join_year, count(*) AS hires
FROM p LEFT JOIN departments d ON p.dept_id = d.dept_id
WHERE jd IS NOT NULL AND p.dept_id IS NOT NULL GROUP BY 1, 2, 3
"""


def department_hiring_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Employees joining each department per calendar year, from the readable join dates.

    Counted per (department, year) first; the department names are attached to
    that small result from the department list.
    """
    staff = _staff(spark, base).select("dept_id", F.year(parsed_join_date()).alias("join_year"))
    hires = staff.where(F.col("dept_id").isNotNull() & F.col("join_year").isNotNull()) \
        .groupBy("dept_id", "join_year").agg(F.count(F.lit(1)).alias("hires"))
    d = _departments(spark, base).select("dept_id", "dept_name")
    return lookup_join(hires, d, "dept_id", "left", DEPARTMENT_ROWS).select(
        "dept_id", "dept_name", "join_year", "hires")


STAFF_PAY_SQL_REPORT_SQL = """
SELECT s.emp_id, s.emp_name, m.emp_name AS mgr_name, d.dept_name, d.head_name, s.salary
FROM staff AS s LEFT JOIN staff AS m ON s.mgr_id = m.emp_id LEFT JOIN departments AS d ON s.dept_id = d.dept_id
WHERE s.salary > 12000
"""


def staff_pay_sql_report(spark: SparkSession, base: str) -> DataFrame:
    """Employees earning more than 12,000 with their manager and department head, as one SQL text."""
    return run_sql(spark, STAFF_PAY_SQL_REPORT_SQL, {n: read_table(spark, base, n) for n in ("staff", "departments")})


STAFF_ORG_ROLLUP_SQL = """
WITH RECURSIVE t AS (
  SELECT emp_id, 0 AS level, emp_id AS top_id FROM staff WHERE mgr_id IS NULL OR mgr_id NOT IN (SELECT emp_id FROM staff WHERE emp_id IS NOT NULL)
  UNION ALL SELECT s.emp_id, t.level + 1, t.top_id FROM staff s JOIN t ON s.mgr_id = t.emp_id),
b AS (
  SELECT s.mgr_id AS above, s.emp_id, s.salary FROM staff s WHERE s.mgr_id IN (SELECT emp_id FROM t)
  UNION ALL SELECT m.mgr_id, b.emp_id, b.salary FROM b JOIN staff m ON b.above = m.emp_id WHERE m.mgr_id IN (SELECT emp_id FROM t)),
n AS (SELECT above, count(*) AS n, sum(CAST(salary AS DOUBLE)) AS pay FROM b GROUP BY above)
SELECT s.emp_id, t.level, t.top_id, CASE WHEN t.level IS NOT NULL THEN coalesce(n.n, 0) END AS reports_below,
       CASE WHEN t.level IS NOT NULL THEN coalesce(n.pay, 0) END AS salary_below
FROM staff s LEFT JOIN t ON s.emp_id = t.emp_id LEFT JOIN n ON s.emp_id = n.above
"""


def staff_org_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with their level, top manager, and the head count and salaries of all below them."""
    below = rollup(read_table(spark, base, "staff"), "emp_id", "mgr_id", "salary")
    return below.withColumnsRenamed({"below": "reports_below", "value_below": "salary_below"})
