"""Every read-only report equals its reference SQL, run by DuckDB over the same parquet tables.

Runs on the smallest generated tables and on the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest
from compare import assert_same

from shopfloor.plans import customers, inventory, products, requests, sales, staff
from shopfloor.sources.tables import RetailData

CASES = [
    (customers.high_value_customers, customers.HIGH_VALUE_CUSTOMERS_SQL),
    (customers.customers_in_states, customers.CUSTOMERS_IN_STATES_SQL),
    (customers.customers_by_email_domain, customers.CUSTOMERS_BY_EMAIL_DOMAIN_SQL),
    (customers.first_customers_by_name, customers.FIRST_CUSTOMERS_BY_NAME_SQL),
    (customers.customers_without_phone, customers.CUSTOMERS_WITHOUT_PHONE_SQL),
    (customers.customers_per_state, customers.CUSTOMERS_PER_STATE_SQL),
    (customers.customers_by_city_prefix, customers.CUSTOMERS_BY_CITY_PREFIX_SQL),
    (customers.repeat_customers, customers.REPEAT_CUSTOMERS_SQL),
    (customers.customer_name_casing, customers.CUSTOMER_NAME_CASING_SQL),
    (customers.phone_area_codes, customers.PHONE_AREA_CODES_SQL),
    (customers.customer_order_dates, customers.CUSTOMER_ORDER_DATES_SQL),
    (customers.customers_with_orders, customers.CUSTOMERS_WITH_ORDERS_SQL),
    (customers.customer_order_counts, customers.CUSTOMER_ORDER_COUNTS_SQL),
    (customers.customer_info_view, customers.CUSTOMER_INFO_VIEW_SQL),
    (customers.customer_contacts, customers.CUSTOMER_CONTACTS_SQL),
    (customers.formatted_addresses, customers.FORMATTED_ADDRESSES_SQL),
    (customers.customer_spending_tiers, customers.CUSTOMER_SPENDING_TIERS_SQL),
    (customers.loyal_customers, customers.LOYAL_CUSTOMERS_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (customers.customer_vip_status, customers.CUSTOMER_VIP_STATUS_SQL),
    (customers.customer_order_check, customers.CUSTOMER_ORDER_CHECK_SQL),
    (customers.loyalty_tiers, customers.LOYALTY_TIERS_SQL),
    (customers.customer_yearly_summary, customers.CUSTOMER_YEARLY_SUMMARY_SQL),
    (customers.customer_order_history, customers.CUSTOMER_ORDER_HISTORY_SQL),
    (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (products.products_above_price, products.PRODUCTS_ABOVE_PRICE_SQL),
    (products.priciest_products, products.PRICIEST_PRODUCTS_SQL),
    (products.products_per_category, products.PRODUCTS_PER_CATEGORY_SQL),
    (products.avg_price_per_brand, products.AVG_PRICE_PER_BRAND_SQL),
    (products.products_in_price_band, products.PRODUCTS_IN_PRICE_BAND_SQL),
    (products.products_in_categories, products.PRODUCTS_IN_CATEGORIES_SQL),
    (products.product_count, products.PRODUCT_COUNT_SQL),
    (products.price_summary, products.PRICE_SUMMARY_SQL),
    (products.product_name_lengths, products.PRODUCT_NAME_LENGTHS_SQL),
    (products.product_category_page, products.PRODUCT_CATEGORY_PAGE_SQL),
    (products.products_with_brand, products.PRODUCTS_WITH_BRAND_SQL),
    (products.products_above_average, products.PRODUCTS_ABOVE_AVERAGE_SQL),
    (products.product_list_view, products.PRODUCT_LIST_VIEW_SQL),
    (products.affordable_products, products.AFFORDABLE_PRODUCTS_SQL),
    (products.priciest_per_category, products.PRICIEST_PER_CATEGORY_SQL),
    (products.price_tiers, products.PRICE_TIERS_SQL),
    (products.price_segments, products.PRICE_SEGMENTS_SQL),
    (products.price_threshold_message, products.PRICE_THRESHOLD_MESSAGE_SQL),
    (products.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (products.category_brand_matrix, products.CATEGORY_BRAND_MATRIX_SQL),
    (products.products_by_price_range, products.PRODUCTS_BY_PRICE_RANGE_SQL),
    (products.search_products, products.SEARCH_PRODUCTS_SQL),
    (sales.orders_in_year, sales.ORDERS_IN_YEAR_SQL),
    (sales.latest_orders, sales.LATEST_ORDERS_SQL),
    (sales.orders_by_status, sales.ORDERS_BY_STATUS_SQL),
    (sales.order_date_parts, sales.ORDER_DATE_PARTS_SQL),
    (sales.orders_per_store, sales.ORDERS_PER_STORE_SQL),
    (sales.store_order_counts, sales.STORE_ORDER_COUNTS_SQL),
    (sales.order_priority, sales.ORDER_PRIORITY_SQL),
    (sales.monthly_sales_growth, sales.MONTHLY_SALES_GROWTH_SQL),
    (sales.store_rankings, sales.STORE_RANKINGS_SQL),
    (sales.store_monthly_revenue, sales.STORE_MONTHLY_REVENUE_SQL),
    (sales.store_status_matrix, sales.STORE_STATUS_MATRIX_SQL),
    (sales.brand_yearly_growth, sales.BRAND_YEARLY_GROWTH_SQL),
    (sales.category_performance, sales.CATEGORY_PERFORMANCE_SQL),
    (sales.sales_dashboard, sales.SALES_DASHBOARD_SQL),
    (sales.shipping_cost, sales.SHIPPING_COST_SQL),
    (sales.bulk_discount, sales.BULK_DISCOUNT_SQL),
    (sales.late_shipments, sales.LATE_SHIPMENTS_SQL),
    (requests.restock_running_totals, requests.RESTOCK_RUNNING_TOTALS_SQL),
    (requests.allocate_stock, requests.ALLOCATE_STOCK_SQL),
    (requests.products_bought_together, requests.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (inventory.stock_value_per_store, inventory.STOCK_VALUE_PER_STORE_SQL),
    (staff.inactive_staff, staff.INACTIVE_STAFF_SQL),
    (staff.staff_with_manager, staff.STAFF_WITH_MANAGER_SQL),
    (staff.orders_per_staff, staff.ORDERS_PER_STAFF_SQL),
    (staff.staff_in_store_or_no_phone, staff.STAFF_IN_STORE_OR_NO_PHONE_SQL),
    (staff.staff_levels, staff.STAFF_LEVELS_SQL),
    (staff.staff_yearly_sales, staff.STAFF_YEARLY_SALES_SQL),
    (staff.manager_team_sales, staff.MANAGER_TEAM_SALES_SQL),
    (staff.staff_bonuses, staff.STAFF_BONUSES_SQL),
    (inventory.price_per_stock_unit, inventory.PRICE_PER_STOCK_UNIT_SQL),
    (inventory.product_availability, inventory.PRODUCT_AVAILABILITY_SQL),
    (inventory.store_assortment, inventory.STORE_ASSORTMENT_SQL),
    (inventory.stock_level_status, inventory.STOCK_LEVEL_STATUS_SQL),
    (inventory.reorder_plan, inventory.REORDER_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_report_matches_sql(spark, data_root, folder, report, sql):
    tables = data_root / folder
    assert_same(report(RetailData.from_folder(spark, str(tables))), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_month_pivot_totals_equal_plain_sums(spark, data_root, folder):
    from pyspark.sql import functions as F

    from shopfloor.plans.lines import order_sales

    data = RetailData.from_folder(spark, str(data_root / folder))
    pivot = {r["store_name"]: r["Total"] for r in sales.store_monthly_revenue(data).collect()}
    plain = (
        order_sales(data)
        .join(data.stores, "store_id")
        .groupBy("store_name")
        .agg(F.coalesce(F.sum("net_total"), F.lit(0)).cast("double").alias("t"))
    )
    assert pivot == {r["store_name"]: r["t"] for r in plain.collect()}
