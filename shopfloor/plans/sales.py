"""Order listings and revenue reports: by month, store, brand and category, plus dashboards.

Revenue reports reduce order lines to per-order totals (one shuffle on order_id, see
``shopfloor.plans.lines``) or to per-product totals (partial aggregation, so a best-selling
product held by a large share of lines is summed map-side) before joining dimensions.
Pivots name their values up front, so Spark does not run an extra job to discover them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import (
    as_double,
    growth_percent,
    in_year,
    in_years,
    joined_name_lenient,
    money18,
    month_label,
    ratio,
)
from shopfloor.plans.lines import SALES_LINES_SQL, item_values, lines_of, order_sales, order_totals
from shopfloor.sources.tables import RetailData, at_folder


def orders_in_year(data: RetailData, year: int = 2019) -> DataFrame:
    """Every order placed in one calendar year (a date range, pushed into the scan)."""
    return data.customer_orders.where(in_year("order_date", year))


def latest_orders(data: RetailData, n: int = 10) -> DataFrame:
    """The ``n`` most recent orders; ties go to the lower order_id."""
    return data.customer_orders.orderBy(F.col("order_date").desc(), F.col("order_id")).limit(n)


def orders_by_status(data: RetailData, statuses: tuple[int, ...] = (2, 4)) -> DataFrame:
    """Orders whose status is one of ``statuses``."""
    return data.customer_orders.where(F.col("order_status").isin(list(statuses)))


def order_date_parts(data: RetailData, n: int = 10) -> DataFrame:
    """Year and month of the order dates of the ``n`` lowest order ids."""
    return (
        data.customer_orders.orderBy("order_id")
        .limit(n)
        .select(
            "order_date",
            F.year("order_date").cast("int").alias("year_date"),
            F.month("order_date").cast("int").alias("month_date"),
        )
    )


def _orders_per_store_id(data: RetailData) -> DataFrame:
    return data.customer_orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("_orders"))


def orders_per_store(data: RetailData) -> DataFrame:
    """Orders per store name; stores sharing a name merge, stores without orders drop out."""
    return (
        _orders_per_store_id(data)
        .join(data.stores, "store_id", "inner")
        .groupBy("store_name")
        .agg(F.sum("_orders").cast("bigint").alias("order_count"))
    )


def store_order_counts(data: RetailData) -> DataFrame:
    """Orders per store name and city, 0 for stores without orders."""
    return (
        data.stores.join(_orders_per_store_id(data), "store_id", "left")
        .groupBy("store_name", "city")
        .agg(F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("order_count"))
    )


# The day order priorities are judged at.
AS_OF = dt.date(2021, 8, 2)


def order_priority(data: RetailData, as_of: dt.date = AS_OF) -> DataFrame:
    """Each order's status description and a priority flag for old pending or processing orders."""
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    return data.customer_orders.select(
        "order_id",
        "order_status",
        "order_date",
        rules.status_description("order_status").alias("status_description"),
        rules.order_priority("order_status", age).alias("priority"),
    )


def monthly_sales_growth(data: RetailData) -> DataFrame:
    """Net sales per month with lines, the previous such month's sales and the growth in percent.

    Orders are first reduced to one row per month, so the ordered window over months handles a
    few hundred rows whatever the data size.
    """
    months = (
        order_sales(data)
        .groupBy(month_label("order_date").alias("sale_month"))
        .agg(F.sum("net_total").alias("_sales"))
    )
    prev = F.lag("_sales").over(Window.orderBy("sale_month"))
    return (
        months.withColumn("_prev", prev)
        .select(
            "sale_month",
            as_double("_sales").alias("total_sales"),
            as_double("_prev").alias("prev_month_sales"),
            growth_percent("_sales", "_prev").alias("growth_percentage"),
        )
        .orderBy("sale_month")
    )


def store_rankings(data: RetailData) -> DataFrame:
    """Revenue and orders per store, with ranks and revenue percentile (best store 0)."""
    per_store = (
        order_sales(data)
        .groupBy("store_id")
        .agg(F.sum("net_total").alias("_revenue"), F.count(F.lit(1)).alias("total_orders"))
        .join(data.stores.select("store_id", "store_name"), "store_id", "inner")
    )
    # One row per store: a global window over a small dimension-sized input.
    by_revenue = Window.orderBy(F.col("_revenue").desc_nulls_last())
    by_orders = Window.orderBy(F.col("total_orders").desc())
    return per_store.select(
        "store_id",
        "store_name",
        as_double("_revenue").alias("total_revenue"),
        "total_orders",
        F.rank().over(by_revenue).cast("int").alias("revenue_rank"),
        F.rank().over(by_orders).cast("int").alias("order_count_rank"),
        F.percent_rank().over(by_revenue).alias("revenue_percentile"),
    )


MONTH_COLUMNS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def store_monthly_revenue(data: RetailData) -> DataFrame:
    """Net revenue per store name and calendar month (all years merged), with a row total."""
    per_store_month = (
        order_sales(data)
        .groupBy("store_id", F.month("order_date").alias("_month"))
        .agg(F.sum("net_total").alias("_net"))
        .join(data.stores.select("store_id", "store_name"), "store_id", "inner")
    )
    pivoted = per_store_month.groupBy("store_name").pivot("_month", list(range(1, 13))).agg(
        F.sum("_net")
    )
    cells = [F.coalesce(F.col(str(m)), F.lit(0)) for m in range(1, 13)]
    total = cells[0]
    for cell in cells[1:]:
        total = total + cell
    return pivoted.select(
        "store_name",
        *[as_double(cell).alias(name) for cell, name in zip(cells, MONTH_COLUMNS)],
        as_double(total).alias("Total"),
    )


# Status codes of the store status matrix, in column order.
STATUS_COLUMNS = ((1, "Pending"), (2, "Processing"), (4, "Completed"), (3, "Rejected"))


def store_status_matrix(data: RetailData) -> DataFrame:
    """Order counts per store name for each status, one column per status.

    Orders are counted per (store_id, status) first; the pivot then keeps the four named
    statuses, and a store whose orders all carry other codes still gets a row of zeros.
    """
    per_store = (
        data.customer_orders.groupBy("store_id", "order_status")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(data.stores.select("store_id", "store_name"), "store_id", "inner")
    )
    pivoted = (
        per_store.groupBy("store_name")
        .pivot("order_status", [c for c, _ in STATUS_COLUMNS])
        .agg(F.sum("_n"))
    )
    return pivoted.select(
        "store_name",
        *[
            F.coalesce(F.col(str(code)), F.lit(0)).cast("bigint").alias(label)
            for code, label in STATUS_COLUMNS
        ],
    )


def product_year_sales(data: RetailData, years: tuple[int, ...]) -> DataFrame:
    """Net sales per product_id and order year, for orders dated in ``years``."""
    orders = data.customer_orders.where(in_years("order_date", years)).select(
        "order_id", F.year("order_date").alias("_year")
    )
    return (
        item_values(lines_of(data, orders))
        .join(orders, "order_id", "inner")
        .groupBy("product_id", "_year")
        .agg(F.sum("net").alias("_net"))
    )


def brand_yearly_growth(
    data: RetailData, years: tuple[int, int, int] = (2016, 2017, 2018)
) -> DataFrame:
    """Net revenue per brand name for three years, with growth between consecutive years."""
    per_brand = (
        product_year_sales(data, years)
        .join(data.products.select("product_id", "brand_id"), "product_id", "inner")
        .join(data.brands, "brand_id", "inner")
    )
    pivoted = per_brand.groupBy("brand_name").pivot("_year", list(years)).agg(F.sum("_net"))
    revenue = {y: F.coalesce(F.col(str(y)), F.lit(0)) for y in years}
    growth = []
    for a, b in zip(years, years[1:]):
        growth.append(growth_percent(revenue[b], revenue[a]).alias(f"Growth_{a}_{b}_Percent"))
    return pivoted.select(
        "brand_name",
        *[as_double(revenue[y]).alias(f"Revenue_{y}") for y in years],
        *growth,
    )


def product_line_totals(lines: DataFrame) -> DataFrame:
    """Per product_id of some valued lines: net sum, count of valued lines and quantity sum."""
    return lines.groupBy("product_id").agg(
        F.sum("net").alias("_net"),
        F.count("net").alias("_valued"),
        F.sum("quantity").alias("_units"),
    )


def category_performance(data: RetailData) -> DataFrame:
    """Net revenue and mean line value per category, with a performance rating."""
    per_category = (
        product_line_totals(item_values(data))
        .join(data.products.select("product_id", "category_id"), "product_id", "inner")
        .groupBy("category_id")
        .agg(F.sum("_net").alias("_net"), F.sum("_valued").alias("_valued"))
        .join(data.categories, "category_id", "inner")
    )
    return per_category.select(
        "category_name",
        as_double("_net").alias("total_revenue"),
        as_double(ratio("_net", "_valued")).alias("avg_order_value"),
        rules.performance_rating("_net").alias("performance_rating"),
        F.col("_net"),
    ).orderBy(F.col("_net").desc_nulls_last(), "category_name").drop("_net")


def sales_dashboard(data: RetailData, status: int = 4) -> DataFrame:
    """Completed-order figures in three sections: months, staff and categories.

    Section, Info1 (label), Info2 and Info3 (figures in cents). Months and staff add up totals per
    order, categories totals per product; both start from the same shuffle of the order lines.
    """
    done = data.customer_orders.where(F.col("order_status") == status)
    sold = order_sales(data.with_tables(customer_orders=done.select("order_id", "order_date", "staff_id")))
    monthly = (
        sold.groupBy(month_label("order_date").alias("Info1"))
        .agg(F.sum("net_total").alias("_net"))
        .select(
            F.lit("Monthly Trends").alias("Section"),
            "Info1",
            money18("_net").alias("Info2"),
            F.lit(None).cast("decimal(18,2)").alias("Info3"),
        )
    )
    staff = (
        sold.groupBy("staff_id", "order_id")
        .agg(F.sum("net_total").alias("_net"))
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("_net").alias("_net"))
        .join(data.staffs, "staff_id", "inner")
        .select(
            F.lit("Staff Performance").alias("Section"),
            joined_name_lenient().alias("Info1"),
            money18("_orders").alias("Info2"),
            money18("_net").alias("Info3"),
        )
    )
    category = (
        item_values(data)
        .join(done.select("order_id"), "order_id", "inner")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"), F.sum("net").alias("_net"))
        .join(data.products.select("product_id", "category_id"), "product_id", "inner")
        .join(data.categories, "category_id", "inner")
        .groupBy("category_name")
        .agg(F.sum("_units").alias("_units"), F.sum("_net").alias("_net"))
        .select(
            F.lit("Category Analysis").alias("Section"),
            F.col("category_name").alias("Info1"),
            money18("_units").alias("Info2"),
            money18("_net").alias("Info3"),
        )
    )
    return monthly.unionByName(staff).unionByName(category)


def shipping_cost(data: RetailData) -> DataFrame:
    """Net total per order_id of the order lines, with the shipping charge of that total."""
    totals = order_totals(data)
    return totals.select(
        "order_id",
        as_double("net_total").alias("total_price"),
        rules.shipping_cost("net_total").alias("shipping_cost"),
    )


def bulk_discount(data: RetailData) -> DataFrame:
    """The bulk discount fraction each unique order line's quantity earns."""
    return item_values(data).select(
        "order_id",
        "item_id",
        "quantity",
        rules.bulk_discount("quantity").alias("DiscountPercent"),
    )


def late_shipments(data: RetailData) -> DataFrame:
    """Orders shipped after their required date, with the number of days late, latest first."""
    o = data.customer_orders
    late = F.datediff(F.col("shipped_date"), F.col("required_date"))
    return (
        o.where(F.col("shipped_date") > F.col("required_date"))
        .select(
            "order_id",
            "customer_id",
            "store_id",
            "order_date",
            "required_date",
            "shipped_date",
            late.cast("int").alias("days_late"),
        )
        .orderBy(F.col("days_late").desc(), "order_id")
    )


run_orders_in_year = at_folder(orders_in_year)
run_late_shipments = at_folder(late_shipments)
run_latest_orders = at_folder(latest_orders)
run_orders_by_status = at_folder(orders_by_status)
run_order_date_parts = at_folder(order_date_parts)
run_orders_per_store = at_folder(orders_per_store)
run_store_order_counts = at_folder(store_order_counts)
run_order_priority = at_folder(order_priority)
run_monthly_sales_growth = at_folder(monthly_sales_growth)
run_store_rankings = at_folder(store_rankings)
run_store_monthly_revenue = at_folder(store_monthly_revenue)
run_store_status_matrix = at_folder(store_status_matrix)
run_brand_yearly_growth = at_folder(brand_yearly_growth)
run_category_performance = at_folder(category_performance)
run_sales_dashboard = at_folder(sales_dashboard)
run_shipping_cost = at_folder(shipping_cost)
run_bulk_discount = at_folder(bulk_discount)


# Reference SQL (DuckDB dialect) stating what each order and revenue report returns.
ORDERS_IN_YEAR_SQL = "SELECT * FROM customer_orders WHERE year(order_date) = 2019"
LATEST_ORDERS_SQL = """
SELECT * FROM customer_orders ORDER BY order_date DESC, order_id LIMIT 10
"""
ORDERS_BY_STATUS_SQL = "SELECT * FROM customer_orders WHERE order_status IN (2, 4)"
ORDER_DATE_PARTS_SQL = """
SELECT order_date, CAST(year(order_date) AS INTEGER) AS year_date,
       CAST(month(order_date) AS INTEGER) AS month_date
FROM customer_orders ORDER BY order_id LIMIT 10
"""
ORDERS_PER_STORE_SQL = """
SELECT s.store_name, COUNT(*) AS order_count
FROM customer_orders o JOIN stores s ON o.store_id = s.store_id GROUP BY s.store_name
"""
STORE_ORDER_COUNTS_SQL = """
SELECT s.store_name, s.city, COUNT(o.order_id) AS order_count
FROM stores s LEFT JOIN customer_orders o ON o.store_id = s.store_id
GROUP BY s.store_name, s.city
"""
ORDER_PRIORITY_SQL = """
SELECT order_id, order_status, order_date,
       CASE order_status WHEN 1 THEN 'Order Received' WHEN 2 THEN 'In Preparation'
            WHEN 3 THEN 'Order Cancelled' WHEN 4 THEN 'Order Delivered'
            ELSE 'Unknown Status' END AS status_description,
       CASE WHEN order_status = 1 AND DATE '2021-08-02' - order_date > 5 THEN 'URGENT'
            WHEN order_status = 2 AND DATE '2021-08-02' - order_date > 3 THEN 'HIGH'
            ELSE 'NORMAL' END AS priority
FROM customer_orders
"""
MONTHLY_SALES_GROWTH_SQL = SALES_LINES_SQL + """,
m AS (SELECT strftime(order_date, '%Y-%m') AS sale_month, SUM(net) AS s FROM lines GROUP BY 1),
g AS (SELECT sale_month, s, LAG(s) OVER (ORDER BY sale_month) AS p FROM m)
SELECT sale_month, CAST(s AS DOUBLE) AS total_sales, CAST(p AS DOUBLE) AS prev_month_sales,
       CAST(round(CAST(s - p AS DECIMAL(38,4)) * 100 / NULLIF(CAST(p AS DECIMAL(38,4)), 0), 2)
            AS DOUBLE) AS growth_percentage
FROM g
"""
STORE_RANKINGS_SQL = SALES_LINES_SQL + """,
s AS (
  SELECT l.store_id, st.store_name, SUM(l.net) AS r, COUNT(DISTINCT l.order_id) AS n
  FROM lines l JOIN stores st ON st.store_id = l.store_id GROUP BY l.store_id, st.store_name)
SELECT store_id, store_name, CAST(r AS DOUBLE) AS total_revenue, n AS total_orders,
       CAST(RANK() OVER (ORDER BY r DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY n DESC) AS INTEGER) AS order_count_rank,
       PERCENT_RANK() OVER (ORDER BY r DESC NULLS LAST) AS revenue_percentile
FROM s
"""
STORE_MONTHLY_REVENUE_SQL = SALES_LINES_SQL + """,
m AS (
  SELECT st.store_name, month(l.order_date) AS mo, SUM(l.net) AS v
  FROM lines l JOIN stores st ON st.store_id = l.store_id GROUP BY 1, 2),
p AS (
  SELECT store_name,
    coalesce(SUM(v) FILTER (WHERE mo = 1), 0) AS c1, coalesce(SUM(v) FILTER (WHERE mo = 2), 0) AS c2,
    coalesce(SUM(v) FILTER (WHERE mo = 3), 0) AS c3, coalesce(SUM(v) FILTER (WHERE mo = 4), 0) AS c4,
    coalesce(SUM(v) FILTER (WHERE mo = 5), 0) AS c5, coalesce(SUM(v) FILTER (WHERE mo = 6), 0) AS c6,
    coalesce(SUM(v) FILTER (WHERE mo = 7), 0) AS c7, coalesce(SUM(v) FILTER (WHERE mo = 8), 0) AS c8,
    coalesce(SUM(v) FILTER (WHERE mo = 9), 0) AS c9, coalesce(SUM(v) FILTER (WHERE mo = 10), 0) AS c10,
    coalesce(SUM(v) FILTER (WHERE mo = 11), 0) AS c11, coalesce(SUM(v) FILTER (WHERE mo = 12), 0) AS c12
  FROM m GROUP BY store_name)
SELECT store_name, CAST(c1 AS DOUBLE) AS Jan, CAST(c2 AS DOUBLE) AS Feb, CAST(c3 AS DOUBLE) AS Mar,
  CAST(c4 AS DOUBLE) AS Apr, CAST(c5 AS DOUBLE) AS May, CAST(c6 AS DOUBLE) AS Jun,
  CAST(c7 AS DOUBLE) AS Jul, CAST(c8 AS DOUBLE) AS Aug, CAST(c9 AS DOUBLE) AS Sep,
  CAST(c10 AS DOUBLE) AS Oct, CAST(c11 AS DOUBLE) AS Nov, CAST(c12 AS DOUBLE) AS Dec,
  CAST(c1 + c2 + c3 + c4 + c5 + c6 + c7 + c8 + c9 + c10 + c11 + c12 AS DOUBLE) AS Total
FROM p
"""
STORE_STATUS_MATRIX_SQL = """
SELECT s.store_name,
       COUNT(*) FILTER (WHERE o.order_status = 1) AS Pending,
       COUNT(*) FILTER (WHERE o.order_status = 2) AS Processing,
       COUNT(*) FILTER (WHERE o.order_status = 4) AS Completed,
       COUNT(*) FILTER (WHERE o.order_status = 3) AS Rejected
FROM customer_orders o JOIN stores s ON o.store_id = s.store_id GROUP BY s.store_name
"""
BRAND_YEARLY_GROWTH_SQL = SALES_LINES_SQL + """,
y AS (
  SELECT b.brand_name,
         coalesce(SUM(l.net) FILTER (WHERE year(l.order_date) = 2016), 0) AS r6,
         coalesce(SUM(l.net) FILTER (WHERE year(l.order_date) = 2017), 0) AS r7,
         coalesce(SUM(l.net) FILTER (WHERE year(l.order_date) = 2018), 0) AS r8
  FROM lines l JOIN products p ON p.product_id = l.product_id
  JOIN brands b ON b.brand_id = p.brand_id
  WHERE year(l.order_date) IN (2016, 2017, 2018)
  GROUP BY b.brand_name)
SELECT brand_name, CAST(r6 AS DOUBLE) AS Revenue_2016, CAST(r7 AS DOUBLE) AS Revenue_2017,
       CAST(r8 AS DOUBLE) AS Revenue_2018,
       CAST(round(CAST(r7 - r6 AS DECIMAL(38,4)) * 100 / NULLIF(CAST(r6 AS DECIMAL(38,4)), 0), 2)
            AS DOUBLE) AS Growth_2016_2017_Percent,
       CAST(round(CAST(r8 - r7 AS DECIMAL(38,4)) * 100 / NULLIF(CAST(r7 AS DECIMAL(38,4)), 0), 2)
            AS DOUBLE) AS Growth_2017_2018_Percent
FROM y
"""
CATEGORY_PERFORMANCE_SQL = """
WITH items AS (SELECT DISTINCT * FROM order_items),
v AS (SELECT c.category_name, i.quantity * i.list_price * (1 - i.discount) AS net
      FROM items i JOIN products p ON p.product_id = i.product_id
      JOIN categories c ON c.category_id = p.category_id)
SELECT category_name, CAST(SUM(net) AS DOUBLE) AS total_revenue,
       CAST(SUM(net) AS DOUBLE) / COUNT(net) AS avg_order_value,
       CASE WHEN SUM(net) > 50000 THEN 'Excellent' WHEN SUM(net) > 20000 THEN 'Good'
            ELSE 'Needs Improvement' END AS performance_rating
FROM v GROUP BY category_name
"""
SALES_DASHBOARD_SQL = SALES_LINES_SQL + """,
done AS (SELECT * FROM lines WHERE order_status = 4)
SELECT 'Monthly Trends' AS Section, strftime(order_date, '%Y-%m') AS Info1,
       CAST(round(SUM(net), 2) AS DECIMAL(18,2)) AS Info2, CAST(NULL AS DECIMAL(18,2)) AS Info3
FROM done GROUP BY 2
UNION ALL
SELECT 'Staff Performance', coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, ''),
       CAST(COUNT(DISTINCT d.order_id) AS DECIMAL(18,2)), CAST(round(SUM(d.net), 2) AS DECIMAL(18,2))
FROM done d JOIN staffs s ON s.staff_id = d.staff_id GROUP BY s.staff_id, s.first_name, s.last_name
UNION ALL
SELECT 'Category Analysis', c.category_name, CAST(SUM(d.quantity) AS DECIMAL(18,2)),
       CAST(round(SUM(d.net), 2) AS DECIMAL(18,2))
FROM done d JOIN products p ON p.product_id = d.product_id
JOIN categories c ON c.category_id = p.category_id GROUP BY c.category_name
"""
SHIPPING_COST_SQL = """
WITH items AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, SUM(quantity * list_price * (1 - discount)) AS total FROM items
      GROUP BY order_id)
SELECT order_id, CAST(total AS DOUBLE) AS total_price,
       CAST(CASE WHEN round(total, 2) > 100 THEN 0.00
                 WHEN round(total, 2) BETWEEN 50 AND 99.99 THEN 5.99
                 ELSE 12.99 END AS DECIMAL(10,2)) AS shipping_cost
FROM t
"""
LATE_SHIPMENTS_SQL = """
SELECT order_id, customer_id, store_id, order_date, required_date, shipped_date,
       CAST(shipped_date - required_date AS INTEGER) AS days_late
FROM customer_orders WHERE shipped_date > required_date
"""
BULK_DISCOUNT_SQL = """
SELECT order_id, item_id, quantity,
       CAST(CASE WHEN quantity BETWEEN 3 AND 5 THEN 0.05 WHEN quantity BETWEEN 6 AND 9 THEN 0.10
                 WHEN quantity >= 10 THEN 0.15 ELSE 0.00 END AS DECIMAL(4,2)) AS DiscountPercent
FROM (SELECT DISTINCT * FROM order_items) i
"""
