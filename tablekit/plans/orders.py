"""Order star-schema reports: sales by dimension, integrity checks, rankings, period analysis."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.columns import round_half_up, safe_divide, weekday_name
from tablekit.operators.aggregates import (
    conditional_sums,
    find_duplicates,
    key_share,
    nth_largest,
    write_observed,
)
from tablekit.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    hot_key_counts,
    join_keyed,
    lookup_join,
    salt_buckets,
    salted_join,
)
from tablekit.operators.ranking import best_per_group, nth_per_group, top_k
from tablekit.operators.scd import with_version_at
from tablekit.operators.star import date_dimension, star_report
from tablekit.operators.subqueries import where_in, where_not_exists
from tablekit.operators.windows import period_change, trend_labels, with_neighbours
from tablekit.session import fresh_dir
from tablekit.sources.loads import latest, publish
from tablekit.sources.tables import read_saved, read_table, write_table

# Fixed-size dimensions (a handful of ship modes, a few dozen territories) are
# broadcast only up to this many rows; beyond it they are joined by shuffle.
SMALL_DIMENSION_ROWS = 10_000


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_facts")


def _money(col: str) -> F.Column:
    return F.sum(F.col(col).cast("double"))


# ------------------------------------------------------------------ sales by dimension

SALES_BY_CATEGORY_SQL = """
SELECT p.category, count(*) AS order_lines, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       sum(CAST(f.sales AS DOUBLE)) AS sales, sum(CAST(f.profit AS DOUBLE)) AS profit
FROM order_facts f JOIN products p ON f.product_id = p.product_id
GROUP BY p.category ORDER BY sales DESC
"""


def sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Order lines, quantity, sales and profit per product category, largest sales first.

    Lines are reduced to one row per product before the join, so the hot product
    is combined map-side and the join only sees distinct products.
    """
    facts = _facts(spark, base).select(
        "product_id", "quantity", F.col("sales").cast("double").alias("sales"),
        F.col("profit").cast("double").alias("profit"))
    report = star_report(
        facts, read_table(spark, base, "products"), "product_id", ["category"],
        {"order_lines": ("count", None), "quantity": ("sum", "quantity"),
         "sales": ("sum", "sales"), "profit": ("sum", "profit")})
    return report.select("category", F.col("order_lines").cast("bigint").alias("order_lines"),
                         F.col("quantity").cast("bigint").alias("quantity"), "sales", "profit") \
        .orderBy(F.col("sales").desc())


SALES_BY_COUNTRY_SQL = """
SELECT s.country, count(*) AS order_lines, sum(CAST(f.sales AS DOUBLE)) AS sales,
       sum(CAST(f.profit AS DOUBLE)) AS profit
FROM order_facts f JOIN shoppers s ON f.customer_id = s.customer_id
GROUP BY s.country
"""


def sales_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Order lines, sales and profit per shopper country (pre-aggregated per shopper)."""
    facts = _facts(spark, base).select(
        "customer_id", F.col("sales").cast("double").alias("sales"),
        F.col("profit").cast("double").alias("profit"))
    report = star_report(
        facts, read_table(spark, base, "shoppers"), "customer_id", ["country"],
        {"order_lines": ("count", None), "sales": ("sum", "sales"), "profit": ("sum", "profit")})
    return report.select("country", F.col("order_lines").cast("bigint").alias("order_lines"),
                         "sales", "profit")


SALES_BY_QUARTER_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       count(*) AS order_lines, sum(CAST(sales AS DOUBLE)) AS sales, sum(CAST(profit AS DOUBLE)) AS profit
FROM order_facts GROUP BY 1, 2
"""


def sales_by_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Order lines, sales and profit per calendar year and quarter of the order date."""
    f = _facts(spark, base)
    return f.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("order_lines"), _money("sales").alias("sales"), _money("profit").alias("profit"))


SALES_BY_STATUS_SQL = """
SELECT order_status, count(*) AS order_lines, sum(CAST(sales AS DOUBLE)) AS sales
FROM order_facts GROUP BY order_status
"""


def sales_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Order lines and sales per order status exactly as stored (NULL is its own row)."""
    return _facts(spark, base).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_lines"), _money("sales").alias("sales"))


ORDER_DATE_DIMENSION_SQL = """
SELECT DISTINCT CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_id, order_date AS full_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%B') AS month_name,
       CAST(weekofyear(order_date) AS INTEGER) AS week, strftime(order_date, '%A') AS day_of_week
FROM order_facts
"""


def order_date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dimension with one row per distinct order date (ISO weeks, English names)."""
    return date_dimension(_facts(spark, base), "order_date")


ORDER_ENRICH_DIMENSIONS_SQL = """
SELECT f.order_id, f.customer_id, f.product_id, f.ship_mode_id, f.geo_id, p.product_name, p.category,
       s.customer_name, m.ship_mode, t.region, t.zone
FROM order_facts f
LEFT JOIN products p ON f.product_id = p.product_id
LEFT JOIN shoppers s ON f.customer_id = s.customer_id
LEFT JOIN ship_modes m ON f.ship_mode_id = m.ship_mode_id
LEFT JOIN territories t ON f.geo_id = t.geo_id
"""


def order_enrich_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Every order line with product, shopper, ship-mode and territory attributes (left joins).

    The two small fixed dimensions are broadcast behind a row-count check; the
    product and shopper joins salt their hot keys so no task takes a whole product.
    """
    f = _facts(spark, base).select("order_id", "customer_id", "product_id", "ship_mode_id", "geo_id")
    products = read_table(spark, base, "products").select("product_id", "product_name", "category")
    shoppers = read_table(spark, base, "shoppers").select("customer_id", "customer_name")
    modes = read_table(spark, base, "ship_modes").select("ship_mode_id", "ship_mode")
    territories = read_table(spark, base, "territories").select("geo_id", "region", "zone")
    out = lookup_join(f, modes, "ship_mode_id", "left", SMALL_DIMENSION_ROWS)
    out = lookup_join(out, territories, "geo_id", "left", SMALL_DIMENSION_ROWS)
    out = join_keyed(out, products, "product_id", "left", materialize=False)
    out = join_keyed(out, shoppers, "customer_id", "left", materialize=False)
    return out.select("order_id", "customer_id", "product_id", "ship_mode_id", "geo_id", "product_name",
                      "category", "customer_name", "ship_mode", "region", "zone")


STATUS_PIVOT_ZERO_FILL_SQL = """
SELECT ship_mode_id,
       CAST(coalesce(sum(CASE WHEN order_status = 'Delivered' THEN quantity END), 0) AS BIGINT) AS delivered_qty,
       CAST(coalesce(sum(CASE WHEN order_status = 'Shipped' THEN quantity END), 0) AS BIGINT) AS shipped_qty,
       CAST(coalesce(sum(CASE WHEN order_status = 'Pending' THEN quantity END), 0) AS BIGINT) AS pending_qty,
       CAST(coalesce(sum(CASE WHEN order_status = 'Returned' THEN quantity END), 0) AS BIGINT) AS returned_qty,
       CAST(coalesce(sum(CASE WHEN order_status = 'On Hold' THEN quantity END), 0) AS BIGINT) AS on_hold_qty
FROM order_facts GROUP BY ship_mode_id
"""

# Statuses reported by the ship-mode quantity grid, with their output columns.
PIVOT_STATUSES = {
    "delivered_qty": "Delivered",
    "shipped_qty": "Shipped",
    "pending_qty": "Pending",
    "returned_qty": "Returned",
    "on_hold_qty": "On Hold",
}


def status_pivot_zero_fill(spark: SparkSession, base: str) -> DataFrame:
    """Quantity per ship mode for listed statuses as conditional sums, 0 where nothing matches."""
    grid = conditional_sums(_facts(spark, base), ["ship_mode_id"], "order_status", PIVOT_STATUSES,
                            "quantity", fill=0)
    return grid.select("ship_mode_id", *[F.col(c).cast("bigint").alias(c) for c in PIVOT_STATUSES])


ORDER_TOTALS_OVERALL_SQL = """
SELECT count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       sum(CAST(sales AS DOUBLE)) AS sales, sum(CAST(sales AS DOUBLE)) / count(*) AS avg_sales,
       CAST(max(sales) AS DOUBLE) AS max_sales
FROM order_facts
"""


def order_totals_overall(spark: SparkSession, base: str) -> DataFrame:
    """One row of whole-table totals: lines, quantity, sales, average and largest sales."""
    return _facts(spark, base).agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        _money("sales").alias("sales"), F.max("sales").cast("double").alias("max_sales"),
    ).select("order_lines", "quantity", "sales",
             (F.col("sales") / F.col("order_lines")).alias("avg_sales"), "max_sales")


def _lines_per(f: DataFrame, key: str) -> DataFrame:
    return f.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("order_lines"), _money("sales").alias("sales"))


SHOPPER_ORDER_TOTALS_SQL = """
SELECT s.customer_id, s.customer_name, coalesce(t.order_lines, 0) AS order_lines, t.sales
FROM shoppers s LEFT JOIN (
  SELECT customer_id, count(*) AS order_lines, sum(CAST(sales AS DOUBLE)) AS sales
  FROM order_facts WHERE customer_id IS NOT NULL GROUP BY customer_id) t
ON s.customer_id = t.customer_id
"""


def shopper_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Every shopper with their order-line count (0 when none) and sales (NULL when none)."""
    totals = _lines_per(_facts(spark, base), "customer_id")
    shoppers = read_table(spark, base, "shoppers").select("customer_id", "customer_name")
    return shoppers.join(totals, "customer_id", "left").select(
        "customer_id", "customer_name", F.coalesce("order_lines", F.lit(0)).alias("order_lines"), "sales")


ORDERS_MISSING_PRODUCT_SQL = """
SELECT order_id, customer_id, product_id, order_date, sales FROM order_facts f
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
"""


def orders_missing_product(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose product is NULL or missing from the product dimension."""
    f = _facts(spark, base).select("order_id", "customer_id", "product_id", "order_date", "sales")
    return where_not_exists(f, "product_id", read_table(spark, base, "products"), "product_id",
                            max_broadcast_rows=DEFAULT_BROADCAST_ROWS)


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, product_name, category FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_facts f WHERE f.product_id = p.product_id)
"""


def products_never_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Products that appear on no order line (NULL product ids on lines match nothing)."""
    p = read_table(spark, base, "products").select("product_id", "product_name", "category")
    return where_not_exists(p, "product_id", _facts(spark, base), "product_id")


SHOPPERS_WITH_ORDERS_SQL = """
SELECT customer_id, customer_name, country FROM shoppers s
WHERE EXISTS (SELECT 1 FROM order_facts f WHERE f.customer_id = s.customer_id)
"""


def shoppers_with_orders(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers with at least one order line, each once (a semi join)."""
    s = read_table(spark, base, "shoppers").select("customer_id", "customer_name", "country")
    return where_in(s, "customer_id", _facts(spark, base), "customer_id")


ORDER_SHOPPER_RECONCILE_SQL = """
WITH k AS (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM order_facts
           WHERE customer_id IS NOT NULL)
SELECT k.customer_id, s.customer_id IS NOT NULL AS in_shoppers, coalesce(c.n, 0) AS order_lines
FROM k LEFT JOIN shoppers s ON s.customer_id = k.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS n FROM order_facts GROUP BY customer_id) c
  ON c.customer_id = k.customer_id
"""


def order_shopper_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Every non-NULL shopper key on either side: held by the master? how many order lines?"""
    counts = _facts(spark, base).where(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    master = read_table(spark, base, "shoppers").select("customer_id", F.lit(True).alias("_in"))
    both = master.join(counts, "customer_id", "full")
    return both.select("customer_id", F.coalesce("_in", F.lit(False)).alias("in_shoppers"),
                       F.coalesce("_n", F.lit(0)).alias("order_lines"))


TERRITORY_COVERAGE_SQL = """
SELECT t.geo_id, t.region, t.country, count(f.geo_id) AS order_lines
FROM territories t LEFT JOIN order_facts f ON f.geo_id = t.geo_id
GROUP BY t.geo_id, t.region, t.country
"""


def territory_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Order lines per territory, territories without lines included (counted before joining)."""
    counts = _facts(spark, base).where(F.col("geo_id").isNotNull()).groupBy("geo_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    t = read_table(spark, base, "territories").select("geo_id", "region", "country")
    return t.join(counts, "geo_id", "left").select(
        "geo_id", "region", "country", F.coalesce("_n", F.lit(0)).alias("order_lines"))


LATE_SHIPMENTS_SQL = """
SELECT f.order_id, f.order_date, f.ship_date, m.ship_mode, m.delivery_days,
       CAST(f.ship_date - f.order_date AS INTEGER) AS days_taken
FROM order_facts f JOIN ship_modes m ON f.ship_mode_id = m.ship_mode_id
WHERE f.ship_date IS NOT NULL AND (f.ship_date - f.order_date) > m.delivery_days
"""


def late_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Order lines that took longer to ship than their ship mode promises."""
    f = _facts(spark, base).where(F.col("ship_date").isNotNull()).select(
        "order_id", "order_date", "ship_date", "ship_mode_id")
    modes = read_table(spark, base, "ship_modes").select("ship_mode_id", "ship_mode", "delivery_days")
    joined = lookup_join(f, modes, "ship_mode_id", "inner", SMALL_DIMENSION_ROWS)
    days = F.datediff("ship_date", "order_date")
    return joined.where(days > F.col("delivery_days")).select(
        "order_id", "order_date", "ship_date", "ship_mode", "delivery_days", days.alias("days_taken"))


SALTED_PRODUCT_JOIN_SQL = """
SELECT f.order_id, f.product_id, f.quantity, f.sales, p.category, p.cost_price
FROM order_facts f JOIN products p ON f.product_id = p.product_id
"""


def salted_product_join(spark: SparkSession, base: str) -> DataFrame:
    """Order lines joined to products with the hot products' lines spread over many tasks.

    Hot products (2% of lines or more) are found first; each one's lines are
    salted over enough buckets to make every slice about one average shuffle
    partition, and only their product rows are replicated, so the result equals
    the plain inner join.
    """
    f = _facts(spark, base).select("order_id", "product_id", "quantity", "sales")
    p = read_table(spark, base, "products").select("product_id", "category", "cost_price")
    hot, counts, total = hot_key_counts(f, "product_id", min_share=0.02)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = [salt_buckets(n, total, partitions) for n in counts]
    return salted_join(f, p, "product_id", hot, buckets=buckets, how="inner").select(
        "order_id", "product_id", "quantity", "sales", "category", "cost_price")


HOT_PRODUCT_SHARE_SQL = """
SELECT product_id, count(*) AS order_lines, count(*) / (SELECT count(*) FROM order_facts) AS share
FROM order_facts GROUP BY product_id ORDER BY order_lines DESC
"""


def hot_product_share(spark: SparkSession, base: str) -> DataFrame:
    """Order lines per product (NULL one group) and their share of all lines, largest first."""
    return key_share(_facts(spark, base), "product_id", "order_lines").orderBy(F.col("order_lines").desc())


TOP_SELLING_PRODUCTS_SQL = """
SELECT product_id, sum(CAST(sales AS DOUBLE)) AS sales, count(*) AS order_lines
FROM order_facts WHERE product_id IS NOT NULL GROUP BY product_id
ORDER BY sales DESC, product_id ASC LIMIT 10
"""


def top_selling_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten products with the highest total sales (ties by product id)."""
    per_product = _facts(spark, base).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        _money("sales").alias("sales"), F.count(F.lit(1)).alias("order_lines"))
    return top_k(per_product, [F.col("sales").desc(), F.col("product_id").asc()], 10)


TOP_ORDER_PER_SHOPPER_SQL = """
SELECT customer_id, order_id, order_date, sales FROM (
  SELECT customer_id, order_id, order_date, sales, row_number() OVER (
    PARTITION BY customer_id ORDER BY sales DESC, order_date DESC, order_id ASC) AS rn
  FROM order_facts WHERE customer_id IS NOT NULL) WHERE rn = 1
"""


def top_order_per_shopper(spark: SparkSession, base: str) -> DataFrame:
    """Each shopper's largest order line by sales (later date, then smaller order id on ties).

    An aggregation of the smallest (-sales, -date, order_id) per shopper: partial
    aggregation leaves one row per shopper per task before the shuffle.
    """
    f = _facts(spark, base).where(F.col("customer_id").isNotNull())
    order = [-F.col("sales"), -F.unix_date("order_date"), F.col("order_id")]
    return best_per_group(f, ["customer_id"], order, ["order_id", "order_date", "sales"])


SECOND_ORDER_PER_SHOPPER_SQL = """
SELECT customer_id, order_id, order_date FROM (
  SELECT customer_id, order_id, order_date, row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
  FROM order_facts WHERE customer_id IS NOT NULL) WHERE rn = 2
"""


def second_order_per_shopper(spark: SparkSession, base: str) -> DataFrame:
    """Each shopper's second order line by (date, order id); repeated rows take separate places."""
    f = _facts(spark, base).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_date")
    return nth_per_group(f, ["customer_id"], [F.col("order_date"), F.col("order_id")], 2, "row_number")


NTH_LARGEST_LINE_VALUE_SQL = """
SELECT sales FROM (SELECT DISTINCT CAST(sales AS DOUBLE) AS sales FROM order_facts)
ORDER BY sales DESC LIMIT 1 OFFSET 2
"""


def nth_largest_line_value(spark: SparkSession, base: str) -> DataFrame:
    """The third-largest distinct sales value among order lines."""
    return nth_largest(_facts(spark, base).select(F.col("sales").cast("double").alias("sales")), "sales", 3)


ORDER_PRICE_BANDS_SQL = """
SELECT CASE WHEN sales < 0 THEN 'RETURN' WHEN sales < 50 THEN 'LOW' WHEN sales < 500 THEN 'MEDIUM'
            ELSE 'HIGH' END AS band, count(*) AS order_lines, sum(CAST(sales AS DOUBLE)) AS sales
FROM order_facts GROUP BY 1
"""


def order_price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Order lines and sales per price band of the line's sales value."""
    s = F.col("sales")
    band = (F.when(s < 0, "RETURN").when(s < 50, "LOW").when(s < 500, "MEDIUM").otherwise("HIGH"))
    return _facts(spark, base).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("order_lines"), _money("sales").alias("sales"))


ORDER_WEEKDAY_NAMES_SQL = """
SELECT strftime(order_date, '%A') AS weekday, count(*) AS order_lines FROM order_facts GROUP BY 1
"""


def order_weekday_names(spark: SparkSession, base: str) -> DataFrame:
    """Order lines per English weekday name of the order date."""
    return _facts(spark, base).groupBy(weekday_name("order_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("order_lines"))


LINE_MARGIN_RATIO_SQL = """
SELECT order_id, sales, profit,
       CASE WHEN sales = 0 OR sales IS NULL THEN NULL ELSE CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) END
         AS margin
FROM order_facts
"""


def line_margin_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Profit divided by sales for every line; NULL where the division is impossible."""
    return _facts(spark, base).select("order_id", "sales", "profit",
                                      safe_divide("profit", "sales").alias("margin"))


ORDER_EXPORT_WITH_TOTALS_SQL = """
SELECT count(*) AS rows, sum(CAST(sales AS DOUBLE)) AS sales FROM order_facts
"""


def order_export_with_totals(spark: SparkSession, base: str) -> DataFrame:
    """Write every order line to a new folder; report rows and sales gathered in that same pass."""
    target = fresh_dir(spark, "order-export")
    totals = write_observed(_facts(spark, base), target,
                            {"rows": F.count(F.lit(1)), "sales": _money("sales")})
    schema = T.StructType([T.StructField("rows", T.LongType()), T.StructField("sales", T.DoubleType())])
    return spark.createDataFrame([(totals["rows"], totals["sales"])], schema)


SALES_RECOMPUTE_CHECK_SQL = """
SELECT order_id, quantity, unit_price, discount, sales, expected_sales FROM (
  SELECT *, round(CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE)
                  * (1 - CAST(discount AS DOUBLE)), 2) AS expected_sales FROM order_facts)
WHERE abs(CAST(sales AS DOUBLE) - expected_sales) > 0.05
"""


def sales_recompute_check(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose stored sales differs by more than 0.05 from quantity x price x (1 - discount)."""
    q, p, d = (F.col(c).cast("double") for c in ("quantity", "unit_price", "discount"))
    expected = F.round(q * p * (F.lit(1.0) - d), 2)
    f = _facts(spark, base).select("order_id", "quantity", "unit_price", "discount", "sales",
                                   expected.alias("expected_sales"))
    return f.where(F.abs(F.col("sales").cast("double") - F.col("expected_sales")) > 0.05)


HIGH_VALUE_RECENT_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, sales FROM order_facts
WHERE sales > 1000 AND order_date >= DATE '2024-07-01' AND order_status = 'Delivered'
"""


def high_value_recent_orders(spark: SparkSession, base: str) -> DataFrame:
    """Delivered lines above 1,000 in sales from July 2024 on (all three filters reach the scan)."""
    f = _facts(spark, base)
    return f.where((F.col("sales") > 1000) & (F.col("order_date") >= F.lit("2024-07-01").cast("date"))
                   & (F.col("order_status") == "Delivered")) \
        .select("order_id", "customer_id", "order_date", "sales")


# ------------------------------------------------------------------ monthly spend per shopper

_MONTHLY_CTE = """
WITH m AS (
  SELECT customer_id, strftime(order_date, '%Y-%m') AS month,
         CAST(sum(round(CAST(CAST(sales AS DOUBLE) AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2)) AS total
  FROM order_facts WHERE customer_id IS NOT NULL GROUP BY 1, 2)
"""


def monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact spend per shopper and month (``yyyy-MM``) of cent-rounded line sales."""
    f = _facts(spark, base).where(F.col("customer_id").isNotNull())
    return f.groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.sum(round_half_up("sales", 2)).cast("decimal(18,2)").alias("total"))


MONTHLY_SHOPPER_SPEND_SQL = _MONTHLY_CTE + """
SELECT customer_id, month, total,
       lag(total, 1) OVER w AS prev_total,
       coalesce(lag(total, 2) OVER w, 0) AS prev2_total,
       lead(total, 1) OVER w AS next_total
FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY month)
"""


def monthly_shopper_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each shopper's monthly spend beside the previous, second-previous and next buying month."""
    out = with_neighbours(monthly_totals(spark, base), ["customer_id"], ["month"], "total",
                          lags={"prev_total": (1, None), "prev2_total": (2, 0)},
                          leads={"next_total": (1, None)})
    return out.select("customer_id", "month", "total",
                      *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("prev_total", "prev2_total",
                                                                           "next_total")])


MONTHLY_SPEND_CHANGE_SQL = _MONTHLY_CTE + """
SELECT customer_id, month, total,
       CAST(total - lag(total) OVER w AS DECIMAL(18,2)) AS change,
       CAST(round(100 * (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0), 2) AS DECIMAL(20,2))
         AS pct_change
FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY month)
"""


def monthly_spend_change(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change in spend, absolute and in percent (2 places, half up)."""
    out = period_change(monthly_totals(spark, base), ["customer_id"], ["month"], "total")
    return out.select("customer_id", "month", "total", F.col("change").cast("decimal(18,2)").alias("change"),
                      F.col("pct_change").cast("decimal(20,2)").alias("pct_change"))


MONTHLY_SPEND_TREND_SQL = _MONTHLY_CTE + """
SELECT customer_id, month, total,
  CASE WHEN row_number() OVER w = 1 THEN 'FIRST MONTH' WHEN total > lag(total) OVER w THEN 'UP'
       WHEN total < lag(total) OVER w THEN 'DOWN' ELSE 'SAME' END AS trend,
  CASE WHEN lead(total) OVER w IS NULL THEN 'LAST MONTH' WHEN lead(total) OVER w > total THEN 'WILL INCREASE'
       WHEN lead(total) OVER w < total THEN 'WILL DECREASE' ELSE 'NO CHANGE' END AS next_trend
FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY month)
"""


def monthly_spend_trend(spark: SparkSession, base: str) -> DataFrame:
    """UP / DOWN / SAME against the previous buying month, and the outlook against the next."""
    return trend_labels(monthly_totals(spark, base), ["customer_id"], ["month"], "total")


# ------------------------------------------------------------------ duplicates

ORDER_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM order_facts"


def order_exact_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The order fact with exact repeated rows removed (NULLs compare equal)."""
    return _facts(spark, base).dropDuplicates()


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS occurrences FROM order_facts GROUP BY order_id HAVING count(*) > 1
"""


def duplicate_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Order ids on more than one row, with how often."""
    return find_duplicates(_facts(spark, base), ["order_id"])


PRODUCT_MARGIN_BY_SUBCATEGORY_SQL = """
SELECT p.category, p.sub_category, count(*) AS order_lines, sum(CAST(f.sales AS DOUBLE)) AS sales,
       count(*) FILTER (WHERE p.cost_price IS NULL) AS lines_without_cost,
       sum(CAST(f.quantity AS DOUBLE) * CAST(p.cost_price AS DOUBLE)) AS cost,
       CASE WHEN sum(CAST(f.sales AS DOUBLE)) FILTER (WHERE p.cost_price IS NOT NULL) <> 0
            THEN 1 - sum(CAST(f.quantity AS DOUBLE) * CAST(p.cost_price AS DOUBLE))
                     / sum(CAST(f.sales AS DOUBLE)) FILTER (WHERE p.cost_price IS NOT NULL) END AS margin
FROM order_facts f JOIN products p ON f.product_id = p.product_id
GROUP BY 1, 2
"""


def product_margin_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    """Sales, cost and margin per category and sub-category; lines of products without a cost
    price are counted apart and left out of the margin.

    Lines are reduced to one row per product (quantity and sales) before the join,
    so the cost of a product is its cost price times its total quantity.
    """
    per_product = _facts(spark, base).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_lines"), _money("sales").alias("sales"),
        F.sum(F.col("quantity").cast("double")).alias("quantity"))
    products = read_table(spark, base, "products").select("product_id", "category", "sub_category", "cost_price")
    joined = per_product.join(products, "product_id")
    cost = F.col("quantity") * F.col("cost_price").cast("double")
    known = F.col("cost_price").isNotNull()
    out = joined.groupBy("category", "sub_category").agg(
        F.sum("order_lines").alias("order_lines"), F.sum("sales").alias("sales"),
        F.sum(F.when(~known, F.col("order_lines")).otherwise(0)).alias("lines_without_cost"),
        F.sum(cost).alias("cost"), F.sum(F.when(known, F.col("sales"))).alias("_costed_sales"))
    margin = F.when(F.col("_costed_sales") != 0, F.lit(1.0) - F.col("cost") / F.col("_costed_sales"))
    return out.select("category", "sub_category", "order_lines", "sales", "lines_without_cost", "cost",
                      margin.alias("margin"))


ORDER_STATUS_CLEANUP_SQL = """
SELECT lower(trim(order_status)) AS status, count(*) AS order_lines,
       count(DISTINCT order_status) AS raw_spellings, sum(CAST(sales AS DOUBLE)) AS sales
FROM order_facts GROUP BY 1
"""


def order_status_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Order lines and sales per status after trimming and lower-casing, with how many raw
    spellings fold into each (NULL stays its own status)."""
    status = F.lower(F.trim(F.col("order_status")))
    return _facts(spark, base).groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_distinct("order_status").alias("raw_spellings"),
        _money("sales").alias("sales"))


PRODUCT_PRICE_DRIFT_SQL = """
SELECT f.product_id, p.unit_price AS list_price, count(*) AS order_lines,
       count(*) FILTER (WHERE f.unit_price <> p.unit_price) AS drift_lines,
       count(*) FILTER (WHERE f.unit_price <> p.unit_price) / count(*) AS drift_share
FROM order_facts f JOIN products p ON f.product_id = p.product_id
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE f.unit_price <> p.unit_price) > 0
"""


def product_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Products whose order lines carry a unit price other than the product's list price.

    Each line is compared with its product's price (a keyed join: broadcast while the
    product list is small, hot products salted beyond that), then counted per product.
    """
    f = _facts(spark, base).select("product_id", "unit_price")
    prices = read_table(spark, base, "products").select("product_id", F.col("unit_price").alias("list_price"))
    lines = join_keyed(f, prices, "product_id", materialize=False)
    drift = F.col("unit_price") != F.col("list_price")
    per_product = lines.groupBy("product_id", "list_price").agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_if(drift).alias("drift_lines"))
    return per_product.where(F.col("drift_lines") > 0) \
        .withColumn("drift_share", F.col("drift_lines") / F.col("order_lines"))


TERRITORY_ZONE_SALES_SQL = """
SELECT t.region, t.zone, t.geo_id IS NOT NULL AS known_territory, count(*) AS order_lines,
       sum(CAST(f.sales AS DOUBLE)) AS sales
FROM order_facts f LEFT JOIN territories t ON f.geo_id = t.geo_id
GROUP BY 1, 2, 3
"""


def territory_zone_sales(spark: SparkSession, base: str) -> DataFrame:
    """Order lines and sales per region and zone; lines whose territory is NULL or unknown
    form their own row (known_territory false).

    Lines are counted per territory key first, so only one row per key meets the
    territory list.
    """
    per_geo = _facts(spark, base).groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("order_lines"), _money("sales").alias("sales"))
    t = read_table(spark, base, "territories").select("geo_id", "region", "zone", F.lit(True).alias("_known"))
    joined = lookup_join(per_geo, t, "geo_id", "left", SMALL_DIMENSION_ROWS)
    return joined.groupBy("region", "zone", F.coalesce("_known", F.lit(False)).alias("known_territory")).agg(
        F.sum("order_lines").alias("order_lines"), F.sum("sales").alias("sales"))


# ------------------------------------------------------------------ pivots, status steps, reactivation

MONTHLY_CATEGORY_PIVOT_TABLE_SQL = """
WITH c AS (SELECT strftime(f.order_date, '%Y-%m') AS month, p.category, CAST(f.sales AS DOUBLE) AS sales
           FROM order_facts f JOIN products p USING (product_id))
SELECT m.month, k.category, (SELECT sum(sales) FROM c WHERE c.month IS NOT DISTINCT FROM m.month
                             AND c.category IS NOT DISTINCT FROM k.category) AS sales
FROM (SELECT DISTINCT month FROM c) m CROSS JOIN (SELECT DISTINCT category FROM c) k
"""


def monthly_category_pivot_table(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Sales per month with a column for every product category found, written as a wide table.

    Each refresh of ``work``, a new folder if not given, takes the place of the last. The columns are numbered, as
    names may differ in case only; the table ``categories`` beside it tells the category of each.
    The cells of the table written are returned, one row per month and category.
    """
    monthly = _facts(spark, base).groupBy("product_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        _money("sales").alias("sales"))
    lines = monthly.join(read_table(spark, base, "products").select("product_id", "category"), "product_id")
    categories = sorted((r[0] for r in lines.select("category").distinct().collect()), key=lambda c: (c is None, c))
    names = [f"sales_{i}" for i in range(len(categories))]
    wide = lines.groupBy("month").agg(*[
        F.sum(F.when(F.col("category").eqNullSafe(F.lit(c)), F.col("sales"))).alias(n) for c, n in zip(categories, names)]
    ) if names else lines.select("month")
    work = work or fresh_dir(spark, "monthly-categories")
    publish(spark, work, {"months": wide, "categories": spark.createDataFrame(list(zip(names, categories)), "column string, category string")})
    table = latest(spark, work, "months")
    cells = [F.struct(F.lit(r.category).cast("string").alias("category"), F.col(r.column).alias("sales"))
             for r in latest(spark, work, "categories").collect()]
    cells = F.array(*cells) if cells else F.array().cast("array<struct<category:string,sales:double>>")
    return table.select("month", F.explode(cells).alias("cell")).select("month", "cell.category", "cell.sales")


PIVOT_COUNTRIES = {"usa": "United States", "china": "China", "canada": "Canada", "mexico": "Mexico", "india": "India"}

PRODUCT_COUNTRY_PIVOT_SQL = "SELECT f.product_id" + "".join(
    f", sum(CAST(f.sales AS DOUBLE)) FILTER (s.country = '{country}') AS {column}" for column, country in PIVOT_COUNTRIES.items()
) + " FROM order_facts f JOIN shoppers s USING (customer_id) GROUP BY 1"


def product_country_pivot(spark: SparkSession, base: str, countries: dict[str, str] | None = None) -> DataFrame:
    """Sales of every product in the listed countries (output column -> country), one column each."""
    countries = countries or PIVOT_COUNTRIES
    lines = _facts(spark, base).groupBy("customer_id", "product_id").agg(_money("sales").alias("sales")).join(
        read_table(spark, base, "shoppers").select("customer_id", "country"), "customer_id")
    wide = lines.groupBy("product_id").pivot("country", list(countries.values())).agg(F.sum("sales"))
    return wide.toDF("product_id", *countries)


ORDER_STEPS = [("Pending", 1), ("Shipped", 2), ("Delivered", 3), ("Returned", 4)]

ORDER_STATUS_STEPS_SQL = f"""
SELECT f.order_status, s.step, count(*) AS order_lines
FROM (VALUES {', '.join(map(str, ORDER_STEPS))}) AS s(order_status, step) RIGHT JOIN order_facts f USING (order_status)
GROUP BY 1, 2
"""


def order_status_steps(spark: SparkSession, base: str) -> DataFrame:
    """Order lines per stored status with its step in ``ORDER_STEPS``; statuses outside the list have none."""
    steps = spark.createDataFrame(ORDER_STEPS, "order_status string, step int")
    counts = _facts(spark, base).groupBy("order_status").agg(F.count(F.lit(1)).alias("order_lines"))
    return steps.join(counts, "order_status", "right").select("order_status", "step", "order_lines")


SHOPPER_REACTIVATION_SQL = """
SELECT customer_id, previous_order_date, last_order_date, CAST(last_order_date - previous_order_date AS INT) AS gap_days FROM (
  SELECT customer_id, order_date AS last_order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous_order_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC) AS place
  FROM (SELECT DISTINCT customer_id, order_date FROM order_facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL))
WHERE place = 1 AND last_order_date - previous_order_date > 90
"""


def shopper_reactivation(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers whose latest order day came more than 90 days after the one before."""
    # A set of days holds each once and is built before the shuffle, so it is no longer than the calendar.
    days = _facts(spark, base).where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.sort_array(F.collect_set("order_date"), asc=False).alias("days"))
    last, previous = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    return days.select("customer_id", previous.alias("previous_order_date"), last.alias("last_order_date"),
                       F.datediff(last, previous).alias("gap_days")).where("gap_days > 90")


# ------------------------------------------------------------------ fact load

ORDER_FACT_LOAD_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, d.version AS shopper_version, d.city, o.product_id, p.category, o.quantity, o.sales
FROM (SELECT * FROM order_facts QUALIFY row_number() OVER (PARTITION BY order_id) = 1) o
JOIN products p USING (product_id)
JOIN shopper_dim d ON d.customer_id = o.customer_id AND o.order_date >= d.start_date AND (d.end_date IS NULL OR o.order_date < d.end_date)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY d.version DESC) = 1
"""


def order_fact_load(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Load every order once, with the shopper's city on the order date and the product's category.

    Orders whose shopper or product is unknown go to the table ``quarantine`` of the same load in ``work``, a new
    folder if not given, which also records the rows of both (:func:`tablekit.sources.loads.loads`).
    """
    work = work or fresh_dir(spark, "order-load")
    columns = ["order_id", "order_date", "customer_id", "product_id", "quantity", "sales"]
    orders = _facts(spark, base).select(*columns).dropDuplicates(["order_id"])
    dated = with_version_at(orders, read_table(spark, base, "shopper_dim"), "customer_id", "order_date", ["city"])
    products = read_table(spark, base, "products").select("product_id", "category", F.lit(True).alias("known"))
    joined = join_keyed(dated, products, "product_id", "left", materialize=False).withColumnRenamed("version", "shopper_version")
    joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        complete = F.col("shopper_version").isNotNull() & F.coalesce("known", F.lit(False))
        publish(spark, work, {
            "orders": joined.where(complete).select("order_id", "order_date", "customer_id", "shopper_version", "city", "product_id",
                                                    "category", "quantity", "sales"),
            "quarantine": joined.where(~complete).select(*columns)})
    finally:
        joined.unpersist()
    return latest(spark, work, "orders")
