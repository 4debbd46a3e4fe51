"""Customer lookups, contact reports, spend reports and retention.

Reports that combine customers with sales first reduce the sales to one row per customer
(map-side partial aggregation absorbs customers that hold very many orders, such as a shared
walk-in account) and only then join the customer table, which has one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import (
    as_double,
    ends_with_ci,
    fold_key,
    in_year,
    is_blank,
    joined_name,
    joined_name_lenient,
    money18,
    narrow_sum,
)
from shopfloor.operators.ranking import global_rank
from shopfloor.operators.tiles import with_tiles
from shopfloor.plans.lines import SALES_LINES_SQL, lines_of, order_sales
from shopfloor.sources.store import stored
from shopfloor.sources.tables import RetailData, at_folder


def _fold_text(value: str) -> str:
    return value.rstrip(" ").lower()


def customers_in_states(data: RetailData, states: tuple[str, ...] = ("CA", "NY")) -> DataFrame:
    """Customers whose state is one of ``states``, ignoring case and trailing spaces."""
    wanted = [_fold_text(s) for s in states]
    return data.customers.where(fold_key("state").isin(wanted)).select(
        "first_name", "last_name", "state"
    )


def customers_by_email_domain(data: RetailData, suffix: str = "@example.com") -> DataFrame:
    """Customers whose email ends with ``suffix``, ignoring case."""
    cond = F.lower(F.col("email")).endswith(F.lower(F.lit(suffix)))
    return data.customers.where(cond).select("first_name", "last_name", "email")


def first_customers_by_name(data: RetailData, n: int = 3) -> DataFrame:
    """The first ``n`` customers by last name (case and trailing spaces ignored), then id."""
    c = data.customers
    return c.orderBy(fold_key("last_name").asc_nulls_first(), F.col("customer_id").asc()).limit(
        n
    ).select("first_name", "last_name")


def customers_without_phone(data: RetailData) -> DataFrame:
    """Customers whose phone is NULL, empty or only spaces."""
    return data.customers.where(is_blank("phone"))


def customers_per_state(data: RetailData) -> DataFrame:
    """Customers per stored state value, largest first; NULL is one group."""
    return (
        data.customers.groupBy("state")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("state").asc_nulls_first())
    )


def customers_by_city_prefix(data: RetailData, prefix: str = "S") -> DataFrame:
    """Customers whose city starts with ``prefix``, ignoring case."""
    return data.customers.where(F.lower(F.col("city")).startswith(F.lower(F.lit(prefix))))


def repeat_customers(data: RetailData, more_than: int = 2) -> DataFrame:
    """customer_id groups of orders (NULL included) with more than ``more_than`` orders."""
    return (
        data.customer_orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") > more_than)
    )


def customer_name_casing(data: RetailData, n: int = 10) -> DataFrame:
    """First names upper-cased and last names lower-cased for the ``n`` lowest customer ids."""
    return (
        data.customers.orderBy("customer_id")
        .limit(n)
        .select(
            F.upper("first_name").alias("name_upper"), F.lower("last_name").alias("last_name_lower")
        )
    )


def phone_area_codes(data: RetailData, first_id: int = 1, last_id: int = 15) -> DataFrame:
    """First three characters of the phone, for customers in an id range."""
    return data.customers.where(F.col("customer_id").between(first_id, last_id)).select(
        "customer_id", F.substring("phone", 1, 3).alias("area_code")
    )


def customer_order_dates(data: RetailData, n: int = 10) -> DataFrame:
    """Customer names beside order dates, for the ``n`` lowest order ids with a known customer."""
    joined = data.customer_orders.join(data.customers, "customer_id", "inner")
    return (
        joined.orderBy("order_id")
        .limit(n)
        .select(joined_name().alias("Customer_Name"), "order_date")
    )


def customers_with_orders(data: RetailData) -> DataFrame:
    """Customers with at least one order.

    Orders are reduced to their customers first, so an account with very many costs one row.
    """
    buyers = data.customer_orders.select("customer_id").distinct()
    return data.customers.join(buyers, "customer_id", "left_semi").select(
        "customer_id", joined_name().alias("customer_name")
    )


def order_counts(data: RetailData) -> DataFrame:
    """Orders per customer_id."""
    return data.customer_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders")
    )


def customer_order_counts(data: RetailData) -> DataFrame:
    """Every customer with its order count, 0 for none."""
    return data.customers.join(order_counts(data), "customer_id", "left").select(
        "customer_id",
        joined_name().alias("customer_name"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
    )


def customer_info(data: RetailData) -> DataFrame:
    """Customer view: full name (never NULL), email and ``city , state`` location."""
    return data.customers.select(
        "customer_id",
        joined_name_lenient().alias("Full_Name"),
        "email",
        F.concat(F.col("city"), F.lit(" , "), F.col("state")).alias("location"),
    )


def customer_info_view(
    data: RetailData, state: str = "CA", view_name: str | None = None
) -> DataFrame:
    """Read the customer view for one state (location ends with ``' , <state>'``, any case).

    When ``view_name`` is given, the view is also registered for SQL callers.
    """
    view = customer_info(data)
    if view_name:
        view.createOrReplaceTempView(view_name)
    return view.where(ends_with_ci("location", f" , {state}"))


def customer_contacts(data: RetailData) -> DataFrame:
    """Contact details with placeholders and the preferred contact method."""
    c = data.customers
    return c.select(
        "customer_id",
        joined_name().alias("full_name"),
        F.coalesce("phone", F.lit("Phone Not Available")).alias("phone"),
        "email",
        "street",
        "city",
        "state",
        "zip_code",
        F.coalesce("phone", "email", F.lit("No Contact Method")).alias("preferred_contact"),
    )


def formatted_addresses(data: RetailData) -> DataFrame:
    """One address line per customer: street, then city and state if set, then zip or 'No ZIP'."""
    blank = F.lit("")
    return data.customers.select(
        "customer_id",
        "first_name",
        "last_name",
        F.coalesce("street", blank).alias("street"),
        F.coalesce("city", blank).alias("city"),
        F.coalesce("state", blank).alias("state"),
        F.coalesce("zip_code", blank).alias("zip_code"),
        F.concat_ws(
            ", ",
            F.coalesce("street", blank),
            F.col("city"),
            F.col("state"),
            F.coalesce("zip_code", F.lit("No ZIP")),
        ).alias("formatted_address"),
    )


def customer_spend(data: RetailData) -> DataFrame:
    """Per customer_id of the sales lines (NULL is a group): net spend, orders and lines."""
    return order_sales(data).groupBy("customer_id").agg(
        F.sum("net_total").alias("net_spent"),
        F.sum("gross_total").alias("gross_spent"),
        F.count(F.lit(1)).alias("orders_with_lines"),
    )


def high_value_customers(data: RetailData, over: int = 1500) -> DataFrame:
    """Customers whose total net spend exceeds ``over``, biggest spenders first."""
    spend = customer_spend(data).where(F.col("net_spent") > over)
    return (
        spend.join(data.customers, "customer_id", "inner")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            as_double("net_spent").alias("total_spent"),
            F.col("net_spent"),
        )
        .orderBy(F.col("net_spent").desc(), "customer_id")
        .drop("net_spent")
    )


def customer_spending_tiers(data: RetailData, tiles: int = 5) -> DataFrame:
    """Customers ranked by total spend and cut into ``tiles`` equal groups named by tier.

    The ranking runs over every customer_id of the sales (unknown ids and NULL included) before
    the join to customers, so dropped groups keep their places.
    """
    spend = customer_spend(data).select("customer_id", "net_spent")
    ranked = global_rank(
        spend,
        order_by=[F.col("net_spent").desc_nulls_last()],
        tie_breakers=[F.col("customer_id").asc_nulls_last()],
        value_cols=["net_spent"],
        tiles=tiles,
    )
    return ranked.join(data.customers, "customer_id", "inner").select(
        "customer_id",
        "first_name",
        "last_name",
        as_double("net_spent").alias("total_spent"),
        F.col("rank").cast("int").alias("spending_rank"),
        F.col("tile").cast("int").alias("spending_group"),
        rules.code_label("tile", rules.SPENDING_TIERS).alias("customer_tier"),
    )


def loyal_customers(data: RetailData, years: tuple[int, int] = (2017, 2018)) -> DataFrame:
    """Customers with orders in both years, with orders and spend over all years, top first."""
    first, second = years
    o = data.customer_orders
    loyal = (
        o.where(in_year("order_date", first) | in_year("order_date", second))
        .groupBy("customer_id")
        .agg(
            F.max(in_year("order_date", first)).alias("in_first"),
            F.max(in_year("order_date", second)).alias("in_second"),
        )
        .where(F.col("in_first") & F.col("in_second"))
        .select("customer_id")
    )
    spend = customer_spend(data).join(loyal, "customer_id", "left_semi")
    return (
        spend.join(data.customers, "customer_id", "inner")
        .select(
            "customer_id",
            joined_name().alias("full_name"),
            F.col("orders_with_lines").alias("total_orders"),
            as_double("net_spent").alias("total_spent"),
            "net_spent",
        )
        .orderBy(F.col("net_spent").desc_nulls_last(), "customer_id")
        .drop("net_spent")
    )


def customer_retention(data: RetailData, a: int = 2016, b: int = 2017) -> DataFrame:
    """Lost (a, not b), New (b, not a) and Retained (both) customers, with SQL NOT IN semantics.

    One pass over the orders of both years builds per-customer flags; a NULL customer_id in a
    year empties the branch that excludes by that year, as ``NOT IN`` does.
    """
    o = data.customer_orders.where(in_year("order_date", a) | in_year("order_date", b))
    flags = o.groupBy("customer_id").agg(
        F.max(in_year("order_date", a)).alias("in_a"),
        F.max(in_year("order_date", b)).alias("in_b"),
    )
    # Whether a guest (NULL customer) ordered in each year: one scalar subquery over the orders.
    guests = o.where(F.col("customer_id").isNull()).agg(
        F.struct(
            F.coalesce(F.max(in_year("order_date", a)), F.lit(False)).alias("a"),
            F.coalesce(F.max(in_year("order_date", b)), F.lit(False)).alias("b"),
        )
    ).scalar()
    null_in = {a: guests.getField("a"), b: guests.getField("b")}
    known = F.col("customer_id").isNotNull()
    status = (
        F.when(known & F.col("in_a") & F.col("in_b"), "Retained")
        .when(known & F.col("in_a") & ~F.col("in_b") & ~null_in[b], "Lost")
        .when(known & F.col("in_b") & ~F.col("in_a") & ~null_in[a], "New")
    )
    classified = flags.select("customer_id", status.alias("status")).where(
        F.col("status").isNotNull()
    )
    return classified.join(data.customers, "customer_id", "inner").select(
        "customer_id", joined_name().alias("full_name"), "status"
    )


def customer_vip_status(data: RetailData, over: int = 5000) -> DataFrame:
    """Every customer's gross spend (discounts ignored) and whether it makes them a VIP."""
    spend = customer_spend(data).select("customer_id", "gross_spent")
    total = F.col("gross_spent").cast("decimal(18,2)")
    return data.customers.join(spend, "customer_id", "left").select(
        "customer_id",
        total.alias("total_spent"),
        F.when(total > over, "VIP Customer").otherwise("Regular Customer").alias("customer_status"),
    )


def customer_order_check(data: RetailData) -> DataFrame:
    """For each customer id asked about in the order requests: exists, and how many orders."""
    ids = data.order_requests.select("customer_id").distinct()
    known = data.customers.select("customer_id", F.lit(True).alias("known"))
    checked = ids.join(known, "customer_id", "left").join(order_counts(data), "customer_id", "left")
    cid = F.col("customer_id").cast("string")
    message = F.when(
        F.col("known"),
        F.concat(
            F.lit("Customer ID "),
            cid,
            F.lit(" exists and has made "),
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("string"),
            F.lit(" orders."),
        ),
    ).otherwise(F.concat(F.lit("Customer ID "), cid, F.lit(" does not exist in the database.")))
    return checked.select("customer_id", message.alias("message"))


def loyalty_tiers(data: RetailData) -> DataFrame:
    """Every customer's net spend (0 for none) and loyalty tier, highest spend first."""
    spend = customer_spend(data).select("customer_id", "net_spent")
    joined = data.customers.join(spend, "customer_id", "left")
    return (
        joined.select(
            "customer_id",
            joined_name().alias("customer_name"),
            as_double(F.coalesce("net_spent", F.lit(0))).alias("total_spent"),
            rules.loyalty_tier("net_spent").alias("loyalty_tier"),
            F.coalesce("net_spent", F.lit(0)).alias("_sort"),
        )
        .orderBy(F.col("_sort").desc(), "customer_id")
        .drop("_sort")
    )


def customer_yearly_summary(data: RetailData, customer_ids: list[int] | None = None) -> DataFrame:
    """Per customer and order year: distinct orders, spend and mean line value, in cents.

    ``customer_ids`` limits the summary to some customers; by default every customer is listed.
    """
    orders = data.customer_orders.where(F.col("customer_id").isNotNull())
    if customer_ids is not None:
        orders = orders.where(F.col("customer_id").isin(customer_ids))
        data = lines_of(data, orders)
    per_year = order_sales(data.with_tables(customer_orders=orders)).groupBy("customer_id", F.year("order_date").alias("OrderYear")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_total").alias("spent"),
        F.sum("net_lines").alias("lines"),
    )
    return per_year.select(
        "customer_id",
        F.col("OrderYear").cast("int"),
        F.col("orders").cast("int").alias("TotalOrders"),
        money18("spent").alias("TotalSpent"),
        money18(F.try_divide(narrow_sum("spent"), F.col("lines"))).alias("AvgOrderValue"),
    )


def customer_order_history(
    data: RetailData,
    customer_ids: list[int] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Each customer's orders with status, store, staff and amount, newest first.

    ``start`` and ``end`` bound order_date inclusively when given; unset bounds do not filter.
    """
    orders = data.customer_orders.where(F.col("customer_id").isNotNull())
    if customer_ids is not None:
        orders = orders.where(F.col("customer_id").isin(customer_ids))
    if start is not None:
        orders = orders.where(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        orders = orders.where(F.col("order_date") <= F.lit(end).cast("date"))
    if customer_ids is not None or start is not None or end is not None:
        data = lines_of(data, orders)  # the lines of other orders need not be summed
    sales = order_sales(data.with_tables(customer_orders=orders))
    staff = data.staffs.select(
        "staff_id", joined_name().alias("staff_name")
    )
    stores = data.stores.select("store_id", "store_name")
    return (
        sales.join(stores, "store_id", "inner")
        .join(staff, "staff_id", "inner")
        .select(
            "customer_id",
            "order_id",
            "order_date",
            "order_status",
            rules.status_label("order_status").alias("status_label"),
            "required_date",
            "shipped_date",
            "store_name",
            "staff_name",
            as_double("net_total").alias("TotalAmount"),
        )
        .orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    )


# The day recency is measured at.
RFM_AS_OF = dt.date(2021, 8, 2)


def customer_rfm(data: RetailData, as_of: dt.date = RFM_AS_OF, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores (1 = best, in ``tiles`` equal groups) per customer.

    For every customer in customers with at least one order: recency_days from the last order
    date to ``as_of``, frequency = number of orders, monetary = net spend of their lines (NULL
    without lines). Scores are tiles over all such customers: most recent, most orders and
    highest spend first (NULL spend last), ties by lower customer_id. The limits between
    groups are found by counting, so customers are neither sorted nor sent to one task.
    """
    orders = data.customer_orders.where(F.col("customer_id").isNotNull())
    per_customer = (
        orders.groupBy("customer_id")
        .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"))
        .join(data.customers.select("customer_id"), "customer_id", "left_semi")
        .join(customer_spend(data).select("customer_id", "net_spent"), "customer_id", "left")
        .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("_last")).cast("int"))
    )
    figures = stored(
        per_customer.select(
            "customer_id",
            "recency_days",
            "frequency",
            "net_spent",
            (-F.col("frequency")).alias("_fewer"),
            (F.col("net_spent") * -10_000).cast("bigint").alias("_less"),
        ),
        "customer_figures",
    )
    scored = with_tiles(figures, {"r_score": "recency_days", "f_score": "_fewer", "m_score": "_less"}, "customer_id", tiles)
    # Names join last, so the counting passes read only ids and figures.
    names = data.customers.select("customer_id", "first_name", "last_name")
    return scored.join(names, "customer_id", "inner").select(
        "customer_id",
        "first_name",
        "last_name",
        "recency_days",
        F.col("frequency").cast("bigint"),
        as_double("net_spent").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_segment"),
    )


run_customers_in_states = at_folder(customers_in_states)
run_customers_by_email_domain = at_folder(customers_by_email_domain)
run_first_customers_by_name = at_folder(first_customers_by_name)
run_customers_without_phone = at_folder(customers_without_phone)
run_customers_per_state = at_folder(customers_per_state)
run_customers_by_city_prefix = at_folder(customers_by_city_prefix)
run_repeat_customers = at_folder(repeat_customers)
run_customer_name_casing = at_folder(customer_name_casing)
run_phone_area_codes = at_folder(phone_area_codes)
run_customer_order_dates = at_folder(customer_order_dates)
run_customers_with_orders = at_folder(customers_with_orders)
run_customer_order_counts = at_folder(customer_order_counts)
run_customer_info_view = at_folder(customer_info_view)
run_customer_contacts = at_folder(customer_contacts)
run_formatted_addresses = at_folder(formatted_addresses)
run_high_value_customers = at_folder(high_value_customers)
run_customer_spending_tiers = at_folder(customer_spending_tiers)
run_loyal_customers = at_folder(loyal_customers)
run_customer_retention = at_folder(customer_retention)
run_customer_vip_status = at_folder(customer_vip_status)
run_customer_order_check = at_folder(customer_order_check)
run_loyalty_tiers = at_folder(loyalty_tiers)
run_customer_yearly_summary = at_folder(customer_yearly_summary)
run_customer_order_history = at_folder(customer_order_history)
run_customer_rfm = at_folder(customer_rfm)


# Reference SQL (DuckDB dialect) stating what each customer report returns.
HIGH_VALUE_CUSTOMERS_SQL = SALES_LINES_SQL + """
SELECT c.customer_id, c.first_name, c.last_name, c.email, CAST(s.t AS DOUBLE) AS total_spent
FROM (SELECT customer_id, SUM(net) AS t FROM lines GROUP BY customer_id) s
JOIN customers c ON c.customer_id = s.customer_id
WHERE s.t > 1500
"""
CUSTOMERS_IN_STATES_SQL = """
SELECT first_name, last_name, state FROM customers
WHERE lower(rtrim(state, ' ')) IN ('ca', 'ny')
"""
CUSTOMERS_BY_EMAIL_DOMAIN_SQL = """
SELECT first_name, last_name, email FROM customers WHERE lower(email) LIKE '%@example.com'
"""
FIRST_CUSTOMERS_BY_NAME_SQL = """
SELECT first_name, last_name FROM customers
ORDER BY lower(rtrim(last_name, ' ')) NULLS FIRST, customer_id LIMIT 3
"""
CUSTOMERS_WITHOUT_PHONE_SQL = """
SELECT * FROM customers WHERE phone IS NULL OR rtrim(phone, ' ') = ''
"""
CUSTOMERS_PER_STATE_SQL = """
SELECT state, COUNT(*) AS customer_count FROM customers GROUP BY state
"""
CUSTOMERS_BY_CITY_PREFIX_SQL = """
SELECT * FROM customers WHERE lower(city) LIKE 's%'
"""
REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS order_count FROM customer_orders
GROUP BY customer_id HAVING COUNT(*) > 2
"""
CUSTOMER_NAME_CASING_SQL = """
SELECT upper(first_name) AS name_upper, lower(last_name) AS last_name_lower
FROM customers ORDER BY customer_id LIMIT 10
"""
PHONE_AREA_CODES_SQL = """
SELECT customer_id, substring(phone, 1, 3) AS area_code FROM customers
WHERE customer_id BETWEEN 1 AND 15
"""
CUSTOMER_ORDER_DATES_SQL = """
SELECT c.first_name || ' ' || c.last_name AS Customer_Name, o.order_date
FROM customers c JOIN customer_orders o ON c.customer_id = o.customer_id
ORDER BY o.order_id LIMIT 10
"""
CUSTOMERS_WITH_ORDERS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM customers
WHERE customer_id IN (SELECT customer_id FROM customer_orders)
"""
CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       (SELECT COUNT(*) FROM customer_orders o WHERE o.customer_id = c.customer_id) AS total_orders
FROM customers c
"""
CUSTOMER_INFO_VIEW_SQL = """
SELECT * FROM (
  SELECT customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS Full_Name,
         email, city || ' , ' || state AS location
  FROM customers) v
WHERE lower(location) LIKE '% , ca'
"""
CUSTOMER_CONTACTS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name,
       coalesce(phone, 'Phone Not Available') AS phone, email, street, city, state, zip_code,
       coalesce(phone, email, 'No Contact Method') AS preferred_contact
FROM customers
"""
FORMATTED_ADDRESSES_SQL = """
SELECT customer_id, first_name, last_name, coalesce(street, '') AS street,
       coalesce(city, '') AS city, coalesce(state, '') AS state,
       coalesce(zip_code, '') AS zip_code,
       coalesce(street, '')
         || CASE WHEN city IS NULL THEN '' ELSE ', ' || city END
         || CASE WHEN state IS NULL THEN '' ELSE ', ' || state END
         || ', ' || coalesce(zip_code, 'No ZIP') AS formatted_address
FROM customers
"""
CUSTOMER_SPENDING_TIERS_SQL = SALES_LINES_SQL + """,
spend AS (SELECT customer_id, SUM(net) AS t FROM lines GROUP BY customer_id),
ranked AS (
  SELECT customer_id, t,
         RANK() OVER (ORDER BY t DESC NULLS LAST) AS spending_rank,
         NTILE(5) OVER (ORDER BY t DESC NULLS LAST, customer_id NULLS LAST) AS spending_group
  FROM spend)
SELECT c.customer_id, c.first_name, c.last_name, CAST(r.t AS DOUBLE) AS total_spent,
       CAST(r.spending_rank AS INTEGER) AS spending_rank,
       CAST(r.spending_group AS INTEGER) AS spending_group,
       CASE r.spending_group WHEN 1 THEN 'VIP' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver'
            WHEN 4 THEN 'Bronze' WHEN 5 THEN 'Standard' END AS customer_tier
FROM ranked r JOIN customers c ON c.customer_id = r.customer_id
"""
LOYAL_CUSTOMERS_SQL = SALES_LINES_SQL + """,
loyal AS (
  SELECT customer_id FROM customer_orders WHERE year(order_date) = 2017
  INTERSECT
  SELECT customer_id FROM customer_orders WHERE year(order_date) = 2018)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       COUNT(DISTINCT l.order_id) AS total_orders, CAST(SUM(l.net) AS DOUBLE) AS total_spent
FROM lines l JOIN loyal y ON l.customer_id = y.customer_id
JOIN customers c ON c.customer_id = l.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""
CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id FROM customer_orders WHERE year(order_date) = 2016),
b AS (SELECT DISTINCT customer_id FROM customer_orders WHERE year(order_date) = 2017),
status AS (
  SELECT customer_id, 'Lost' AS status FROM a WHERE customer_id NOT IN (SELECT customer_id FROM b)
  UNION ALL
  SELECT customer_id, 'New' FROM b WHERE customer_id NOT IN (SELECT customer_id FROM a)
  UNION ALL
  SELECT customer_id, 'Retained' FROM (SELECT customer_id FROM a INTERSECT SELECT customer_id FROM b) x
  WHERE customer_id IS NOT NULL)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, s.status
FROM status s JOIN customers c ON c.customer_id = s.customer_id
"""
CUSTOMER_VIP_STATUS_SQL = SALES_LINES_SQL + """
SELECT c.customer_id, CAST(s.t AS DECIMAL(18,2)) AS total_spent,
       CASE WHEN s.t > 5000 THEN 'VIP Customer' ELSE 'Regular Customer' END AS customer_status
FROM customers c
LEFT JOIN (SELECT customer_id, SUM(gross) AS t FROM lines GROUP BY customer_id) s
  ON s.customer_id = c.customer_id
"""
CUSTOMER_ORDER_CHECK_SQL = """
SELECT r.customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN
         'Customer ID ' || r.customer_id || ' exists and has made '
         || (SELECT COUNT(*) FROM customer_orders o WHERE o.customer_id = r.customer_id)
         || ' orders.'
       ELSE 'Customer ID ' || r.customer_id || ' does not exist in the database.' END AS message
FROM (SELECT DISTINCT customer_id FROM order_requests) r
LEFT JOIN customers c ON c.customer_id = r.customer_id
"""
LOYALTY_TIERS_SQL = SALES_LINES_SQL + """,
spend AS (SELECT customer_id, SUM(net) AS s FROM lines GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(coalesce(s.s, 0) AS DOUBLE) AS total_spent,
       CASE WHEN s.s >= 10000 THEN 'Platinum'
            WHEN s.s BETWEEN 5000 AND 9999.99 THEN 'Gold'
            WHEN s.s BETWEEN 1000 AND 4999.99 THEN 'Silver'
            WHEN s.s < 1000 THEN 'Bronze' ELSE 'No Orders' END AS loyalty_tier
FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
"""
CUSTOMER_YEARLY_SUMMARY_SQL = SALES_LINES_SQL + """
SELECT customer_id, CAST(year(order_date) AS INTEGER) AS OrderYear,
       CAST(COUNT(DISTINCT order_id) AS INTEGER) AS TotalOrders,
       CAST(round(SUM(net), 2) AS DECIMAL(18,2)) AS TotalSpent,
       CAST(CAST(sign(SUM(net)) * ((2 * abs(CAST(SUM(net) * 10000 AS HUGEINT)) + 100 * COUNT(net))
                 // (200 * COUNT(net))) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS AvgOrderValue
FROM lines WHERE customer_id IS NOT NULL
GROUP BY customer_id, year(order_date)
"""
# The line average above is rounded half away from zero in whole 1/10000 units, since DuckDB
# divides decimals in floating point.
CUSTOMER_ORDER_HISTORY_SQL = SALES_LINES_SQL + """
SELECT l.customer_id, l.order_id, l.order_date, l.order_status,
       CASE l.order_status WHEN 1 THEN 'Pending' WHEN 2 THEN 'Processing'
            WHEN 3 THEN 'Rejected' WHEN 4 THEN 'Completed' END AS status_label,
       o.required_date, o.shipped_date, st.store_name,
       sf.first_name || ' ' || sf.last_name AS staff_name,
       CAST(SUM(l.net) AS DOUBLE) AS TotalAmount
FROM lines l JOIN customer_orders o ON o.order_id = l.order_id
JOIN stores st ON st.store_id = l.store_id JOIN staffs sf ON sf.staff_id = l.staff_id
WHERE l.customer_id IS NOT NULL
GROUP BY l.customer_id, l.order_id, l.order_date, l.order_status, o.required_date,
         o.shipped_date, st.store_name, sf.first_name, sf.last_name
"""
CUSTOMER_RFM_SQL = SALES_LINES_SQL + """,
spend AS (SELECT customer_id, SUM(net) AS m FROM lines GROUP BY customer_id),
base AS (
  SELECT o.customer_id, c.first_name, c.last_name,
         CAST(DATE '2021-08-02' - MAX(o.order_date) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency
  FROM customer_orders o JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY o.customer_id, c.first_name, c.last_name)
SELECT b.customer_id, b.first_name, b.last_name, b.recency_days, b.frequency,
       CAST(s.m AS DOUBLE) AS monetary,
       CAST(NTILE(5) OVER (ORDER BY b.recency_days, b.customer_id) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY b.frequency DESC, b.customer_id) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY s.m DESC NULLS LAST, b.customer_id) AS INTEGER) AS m_score,
       CAST(NTILE(5) OVER (ORDER BY b.recency_days, b.customer_id) AS VARCHAR)
         || CAST(NTILE(5) OVER (ORDER BY b.frequency DESC, b.customer_id) AS VARCHAR)
         || CAST(NTILE(5) OVER (ORDER BY s.m DESC NULLS LAST, b.customer_id) AS VARCHAR) AS rfm_segment
FROM base b LEFT JOIN spend s ON s.customer_id = b.customer_id
"""
