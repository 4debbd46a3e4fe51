"""Staff listings, workloads, sales totals and bonuses.

Orders are reduced to one row per staff_id before the staff table is joined, so a staff member
with very many orders is summed map-side instead of landing whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import in_year, is_blank, joined_name, money18
from shopfloor.plans.lines import SALES_LINES_SQL, lines_of, order_sales
from shopfloor.session import new_output_dir
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData, at_folder


def inactive_staff(data: RetailData) -> DataFrame:
    """Staff members marked inactive (active = 0)."""
    return data.staffs.where(F.col("active") == 0)


def staff_with_manager(data: RetailData) -> DataFrame:
    """Staff members with a manager assigned, whether or not that manager exists."""
    return data.staffs.where(F.col("manager_id").isNotNull())


def orders_per_staff(data: RetailData) -> DataFrame:
    """Orders per staff_id (NULL, for web orders, is a group)."""
    return data.customer_orders.groupBy("staff_id").agg(F.count(F.lit(1)).alias("order_count"))


def staff_in_store_or_no_phone(data: RetailData, store_id: int = 1) -> DataFrame:
    """Staff of one store, or with no usable phone number."""
    return data.staffs.where((F.col("store_id") == store_id) | is_blank("phone"))


def staff_levels(data: RetailData) -> DataFrame:
    """Each staff member's order count and experience grade."""
    counts = orders_per_staff(data).where(F.col("staff_id").isNotNull())
    joined = data.staffs.join(counts, "staff_id", "left")
    total = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "staff_id",
        joined_name().alias("staff_name"),
        total.alias("total_orders"),
        rules.staff_level(total).alias("staff_level"),
    )


def staff_yearly_sales(data: RetailData, year: int = 2017) -> DataFrame:
    """Each staff member's net sales in one year, in cents; NULL without sales."""
    orders = data.customer_orders.where(in_year("order_date", year) & F.col("staff_id").isNotNull())
    sales = (
        order_sales(lines_of(data, orders))
        .groupBy("staff_id")
        .agg(F.sum("net_total").alias("_net"))
    )
    return data.staffs.join(sales, "staff_id", "left").select(
        "staff_id",
        F.lit(year).cast("int").alias("order_year"),
        money18("_net").alias("total_sales"),
    )


# Default bonus quarter.
BONUS_START = dt.date(2021, 1, 1)
BONUS_END = dt.date(2021, 3, 31)


def staff_bonuses(
    data: RetailData, start: dt.date = BONUS_START, end: dt.date = BONUS_END
) -> DataFrame:
    """Net sales per staff member in a period, with bonus rate and amount, largest bonus first.

    Rate and amount use the unrounded total; amounts are then rounded to cents.
    """
    orders = data.customer_orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    sales = (
        order_sales(lines_of(data, orders))
        .groupBy("staff_id")
        .agg(F.sum("net_total").alias("_net"))
    )
    rate = rules.bonus_rate("_net")
    return (
        sales.join(data.staffs, "staff_id", "inner")
        .select(
            "staff_id",
            joined_name().alias("full_name"),
            money18("_net").alias("total_sales"),
            rate.alias("bonus_rate"),
            money18(F.col("_net") * rate).alias("bonus_amount"),
        )
        .orderBy(F.col("bonus_amount").desc(), "staff_id")
    )


def teams(data: RetailData) -> DataFrame:
    """Every staff member (``lead``) with each ``member`` of the team: themselves and all below them.

    Levels are covered in doubling steps, so a hierarchy of a thousand levels takes ten. Each step is
    written to the shared folder. Managers who form a circle share one team; a manager who is not on
    the staff leads nobody.
    """
    staff = data.staffs.where(F.col("staff_id").isNotNull()).select("staff_id", "manager_id").distinct()
    known = staff.select(F.col("staff_id").alias("manager_id")).distinct()
    steps = TableFolder(data.spark, new_output_dir(data.spark, "teams"))

    def written(name: str, pairs: DataFrame) -> DataFrame:
        steps.replace(name, pairs.distinct())
        return steps.read(name)

    # ``far`` holds the managers exactly 1, 2, 4, ... levels up, ``near`` all leads below that level.
    far = written("far_0", staff.join(known, "manager_id").select(F.col("manager_id").alias("lead"), F.col("staff_id").alias("member")))
    near = written("near_0", staff.select(F.col("staff_id").alias("lead"), F.col("staff_id").alias("member")))
    size, before, step = near.count(), 0, 0
    while size > before:
        step += 1
        up = far.select(F.col("lead").alias("via"), "member")
        near = written(f"near_{step}", near.union(up.join(near.withColumnRenamed("member", "via"), "via").select("lead", "member")))
        far = written(f"far_{step}", up.join(far.withColumnRenamed("member", "via"), "via").select("lead", "member"))
        size, before = near.count(), size
    return near


def manager_team_sales(data: RetailData) -> DataFrame:
    """Size and net sales of each staff member's team, through every level below them, in cents.

    Orders are summed per seller first, so a team adds up one row per member.
    """
    sales = order_sales(data).where(F.col("staff_id").isNotNull()).groupBy(F.col("staff_id").alias("member")).agg(F.sum("net_total").alias("_net"))
    per_team = (
        teams(data)
        .join(sales, "member", "left")
        .groupBy(F.col("lead").alias("staff_id"))
        .agg(F.count(F.lit(1)).alias("team_size"), F.sum("_net").alias("_net"))
    )
    total = F.coalesce(money18("_net"), F.lit(0).cast("decimal(18,2)"))
    return data.staffs.select("staff_id").join(per_team, "staff_id", "left").select(
        "staff_id", F.coalesce("team_size", F.lit(1)).alias("team_size"), total.alias("team_sales")
    )


run_manager_team_sales = at_folder(manager_team_sales)
run_inactive_staff = at_folder(inactive_staff)
run_staff_with_manager = at_folder(staff_with_manager)
run_orders_per_staff = at_folder(orders_per_staff)
run_staff_in_store_or_no_phone = at_folder(staff_in_store_or_no_phone)
run_staff_levels = at_folder(staff_levels)
run_staff_yearly_sales = at_folder(staff_yearly_sales)
run_staff_bonuses = at_folder(staff_bonuses)


# Reference SQL (DuckDB dialect) stating what each staff report returns.
INACTIVE_STAFF_SQL = "SELECT * FROM staffs WHERE active = 0"
STAFF_WITH_MANAGER_SQL = "SELECT * FROM staffs WHERE manager_id IS NOT NULL"
ORDERS_PER_STAFF_SQL = """
SELECT staff_id, COUNT(*) AS order_count FROM customer_orders GROUP BY staff_id
"""
STAFF_IN_STORE_OR_NO_PHONE_SQL = """
SELECT * FROM staffs WHERE store_id = 1 OR phone IS NULL OR rtrim(phone, ' ') = ''
"""
STAFF_LEVELS_SQL = """
WITH n AS (SELECT s.staff_id, s.first_name || ' ' || s.last_name AS staff_name,
                  (SELECT COUNT(*) FROM customer_orders o WHERE o.staff_id = s.staff_id) AS k
           FROM staffs s)
SELECT staff_id, staff_name, k AS total_orders,
       CASE WHEN k = 0 THEN 'New Staff' WHEN k BETWEEN 1 AND 10 THEN 'Junior Staff'
            WHEN k BETWEEN 11 AND 25 THEN 'Senior Staff' ELSE 'Expert Staff' END AS staff_level
FROM n
"""
STAFF_YEARLY_SALES_SQL = SALES_LINES_SQL + """
SELECT s.staff_id, 2017 AS order_year,
       CAST(round((SELECT SUM(l.net) FROM lines l
                   WHERE l.staff_id = s.staff_id AND year(l.order_date) = 2017), 2)
            AS DECIMAL(18,2)) AS total_sales
FROM staffs s
"""
STAFF_BONUSES_SQL = SALES_LINES_SQL + """,
t AS (SELECT staff_id, SUM(net) AS s FROM lines
      WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2021-03-31' GROUP BY staff_id),
r AS (SELECT t.staff_id, st.first_name || ' ' || st.last_name AS full_name, t.s,
             CAST(CASE WHEN t.s < 10000 THEN 0.00 WHEN t.s BETWEEN 10000 AND 20000 THEN 0.05
                       WHEN t.s BETWEEN 20001 AND 50000 THEN 0.10 ELSE 0.15 END
                  AS DECIMAL(4,2)) AS rate
      FROM t JOIN staffs st ON st.staff_id = t.staff_id)
SELECT staff_id, full_name, CAST(round(s, 2) AS DECIMAL(18,2)) AS total_sales, rate AS bonus_rate,
       CAST(round(s * rate, 2) AS DECIMAL(18,2)) AS bonus_amount
FROM r
"""

MANAGER_TEAM_SALES_SQL = SALES_LINES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
teams(lead, member) AS (
  SELECT staff_id, staff_id FROM staffs
  UNION
  SELECT t.lead, s.staff_id FROM teams t JOIN staffs s ON s.manager_id = t.member),
sold AS (SELECT staff_id, SUM(net) AS net FROM lines GROUP BY staff_id),
totals AS (SELECT lead, COUNT(*) AS team_size, SUM(net) AS net
           FROM teams LEFT JOIN sold ON sold.staff_id = member WHERE lead IS NOT NULL GROUP BY lead)
SELECT s.staff_id, COALESCE(team_size, 1) AS team_size,
       CAST(round(COALESCE(net, 0), 2) AS DECIMAL(18,2)) AS team_sales
FROM staffs s LEFT JOIN totals ON lead = s.staff_id
"""
