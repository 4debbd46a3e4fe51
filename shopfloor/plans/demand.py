"""Forecast of what each store will sell of each product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.plans.lines import unique_items
from shopfloor.sources.tables import RetailData, at_folder

PAIR = ["store_id", "product_id"]
#: Days that are forecast, and the days before them whose sales set the level.
PERIOD_DAYS = 28
#: Days that a product's share of all sales is taken from: two years in whole periods, so that every season counts.
HISTORY_DAYS = 26 * PERIOD_DAYS


def forecast_demand(data: RetailData, start: date = date(2020, 1, 1)) -> DataFrame:
    """Units that each store sold of each product in the four weeks before ``start``, and will sell in those after.

    Most pairs sell a unit now and then, so their last four weeks are mostly chance. The forecast
    instead spreads all units sold in those weeks over the pairs by their share of two years' sales.
    Pairs sold only earlier are forecast at 0. Orders dated ``start`` or later are not read.
    """
    orders = data.customer_orders.where(F.col("order_date") < F.lit(start)).select("order_id", "store_id", "order_date")
    lines = unique_items(data).where("product_id is not null").join(orders, "order_id")
    days_before = F.date_diff(F.lit(start), "order_date")

    def units(days: int):
        return F.coalesce(F.sum(F.when(days_before <= days, F.col("quantity"))), F.lit(0)).cast("bigint")

    pairs = lines.groupBy(*PAIR).agg(units(PERIOD_DAYS).alias("recent_units"), units(HISTORY_DAYS).alias("past_units"))
    level = pairs.agg(F.try_divide(F.sum("recent_units").cast("double"), F.sum("past_units"))).scalar()
    forecast = F.greatest(F.coalesce(F.col("past_units") * level, F.lit(0.0)), F.lit(0.0))
    return pairs.select(*PAIR, "recent_units", forecast.alias("forecast_units"))


run_forecast_demand = at_folder(forecast_demand)


# Reference SQL (DuckDB dialect).
FORECAST_DEMAND_SQL = """
WITH sold AS (
  SELECT o.store_id, i.product_id, i.quantity, DATE '2020-01-01' - o.order_date AS days
  FROM (SELECT DISTINCT * FROM order_items) i JOIN customer_orders o ON o.order_id = i.order_id
  WHERE i.product_id IS NOT NULL AND o.order_date < DATE '2020-01-01'
), pairs AS (
  SELECT store_id, product_id, COALESCE(SUM(quantity) FILTER (days <= 28), 0)::BIGINT AS recent_units,
         COALESCE(SUM(quantity) FILTER (days <= 728), 0)::BIGINT AS past_units
  FROM sold GROUP BY ALL
)
SELECT store_id, product_id, recent_units,
       past_units * (SUM(recent_units) OVER ()::DOUBLE / SUM(past_units) OVER ()) AS forecast_units FROM pairs
"""
