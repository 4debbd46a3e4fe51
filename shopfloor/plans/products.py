"""Catalogue reports: product lookups, price statistics, tiers, rankings and searches.

Products grow with the data; categories and brands are small dimensions. Joins to them are left
to Spark's size-checked automatic broadcast (``spark.sql.autoBroadcastJoinThreshold``), which
falls back to a shuffled join when a side turns out larger.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import contains_ci, fold_key, text_len
from shopfloor.sources.tables import RetailData, at_folder


def products_above_price(data: RetailData, price: float = 1000) -> DataFrame:
    """Products priced strictly above ``price``."""
    return data.products.where(F.col("list_price") > price).select("product_name", "list_price")


def priciest_products(data: RetailData, n: int = 5) -> DataFrame:
    """The ``n`` most expensive products; ties go to the lower product_id, NULL prices last."""
    return (
        data.products.orderBy(F.col("list_price").desc_nulls_last(), F.col("product_id"))
        .limit(n)
        .select("product_name", "list_price")
    )


def products_per_category(data: RetailData) -> DataFrame:
    """Products per stored category_id (NULL and unknown ids included)."""
    return data.products.groupBy("category_id").agg(F.count(F.lit(1)).alias("product_count"))


def avg_price_per_brand(data: RetailData) -> DataFrame:
    """Mean list price per brand_id (NULL is a group); NULL when no price is set."""
    return data.products.groupBy("brand_id").agg(
        F.try_divide(F.sum("list_price").cast("double"), F.count("list_price")).alias("avg_price")
    )


def products_in_price_band(data: RetailData, lo: float = 500, hi: float = 1500) -> DataFrame:
    """Products with ``lo <= list_price <= hi``."""
    return data.products.where(F.col("list_price").between(lo, hi))


def products_in_categories(data: RetailData, ids: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Products in any of the given categories."""
    return data.products.where(F.col("category_id").isin(list(ids)))


def product_count(data: RetailData) -> DataFrame:
    """Number of products, as one row."""
    return data.products.agg(F.count(F.lit(1)).alias("product_count"))


def price_summary(data: RetailData) -> DataFrame:
    """Mean, lowest and highest list price over all products; NULL prices skipped."""
    return data.products.agg(
        F.try_divide(F.sum("list_price").cast("double"), F.count("list_price")).alias(
            "average_price"
        ),
        F.min("list_price").alias("min_price"),
        F.max("list_price").alias("max_price"),
    )


def product_name_lengths(data: RetailData, n: int = 10) -> DataFrame:
    """Name length without trailing spaces, for the ``n`` lowest product ids."""
    return (
        data.products.orderBy("product_id")
        .limit(n)
        .select("product_name", text_len("product_name").cast("int").alias("length_product"))
    )


def _with_category(data: RetailData) -> DataFrame:
    """Products joined to their category; unknown or NULL categories drop out."""
    return data.products.join(data.categories, "category_id", "inner")


def product_category_page(data: RetailData, offset: int = 0, n: int = 10) -> DataFrame:
    """One page of products with category names, ordered by name (case and trailing spaces
    ignored), then product_id."""
    return (
        _with_category(data)
        .orderBy(fold_key("product_name").asc_nulls_first(), F.col("product_id"))
        .offset(offset)
        .limit(n)
        .select("product_name", "category_name")
    )


def products_with_brand(data: RetailData) -> DataFrame:
    """Every product with its brand name, or 'No Brand'."""
    return data.products.join(data.brands, "brand_id", "left").select(
        "product_name", F.coalesce("brand_name", F.lit("No Brand")).alias("brand_name")
    )


def products_above_average(data: RetailData) -> DataFrame:
    """Products priced above the mean list price.

    The mean is compared exactly: ``price * count > sum`` in decimals, so no rounding of the mean
    can move a product across the line. Sum and count come from one scalar subquery.
    """
    stats = data.products.agg(
        F.struct(F.sum("list_price").alias("total"), F.count("list_price").alias("count"))
    ).scalar()
    total, count = stats.getField("total"), stats.getField("count")
    return data.products.where(
        (count > 0) & (F.col("list_price") * count > total)
    ).select("product_name", "list_price")


def product_list(data: RetailData) -> DataFrame:
    """Product view: name, category name and price."""
    return _with_category(data).select("product_name", "category_name", "list_price")


def product_list_view(
    data: RetailData, above: float = 100, view_name: str | None = None
) -> DataFrame:
    """Read the product view for prices above ``above``; optionally register it for SQL."""
    view = product_list(data)
    if view_name:
        view.createOrReplaceTempView(view_name)
    return view.where(F.col("list_price") > above)


def affordable_products(data: RetailData, lo: float = 50, hi: float = 200) -> DataFrame:
    """Products within a price range, cheapest first (ties by product_id)."""
    return (
        data.products.where(F.col("list_price").between(lo, hi))
        .orderBy("list_price", "product_id")
        .select("product_name", "list_price")
    )


def priciest_per_category(data: RetailData) -> DataFrame:
    """Every product at its category's highest price; ties kept.

    The per-category maximum is an aggregate (partial aggregation absorbs a category holding
    most products) joined back on category_id, rather than a window that would send a whole
    category to one task.
    """
    p = _with_category(data)
    top = p.groupBy("category_id").agg(F.max("list_price").alias("_top"))
    return (
        p.join(top, "category_id", "inner")
        .where(F.col("list_price") == F.col("_top"))
        .select("category_name", "product_name", "list_price")
    )


def price_tiers(data: RetailData) -> DataFrame:
    """Every product with its price tier, sorted by price (then product_id)."""
    return (
        data.products.orderBy(F.col("list_price").asc_nulls_first(), "product_id")
        .select("product_name", "list_price", rules.price_tier("list_price").alias("price_category"))
    )


def price_segments(data: RetailData) -> DataFrame:
    """Every product with its price segment."""
    return data.products.select(
        "product_id",
        "product_name",
        "list_price",
        rules.price_segment("list_price").alias("price_category"),
    )


def price_threshold_message(data: RetailData, threshold: float = 1500) -> DataFrame:
    """A sentence with the number of products priced above ``threshold``."""
    shown = f"{Decimal(str(threshold)):.2f}"
    count = F.count_if(F.col("list_price") > threshold)
    return data.products.agg(
        F.concat(
            F.lit(f"Number of products with price greater than ${shown} is: "),
            count.cast("string"),
        ).alias("result_message")
    )


def top_products_per_category(data: RetailData, k: int = 3) -> DataFrame:
    """The ``k`` most expensive products of each category, with row number, rank and dense rank.

    ``row_number`` is filtered first, which Spark plans as a per-partition group limit before
    the shuffle, so at most ``k`` rows per category and input partition are exchanged. The
    survivors are a prefix of each category's order, so ranking them gives the same ranks as
    ranking the whole category.
    """
    by_price = Window.partitionBy("category_id").orderBy(
        F.col("list_price").desc_nulls_last(), F.col("product_id")
    )
    ranked_window = Window.partitionBy("category_id").orderBy(F.col("list_price").desc_nulls_last())
    top = (
        _with_category(data)
        .withColumn("row_num", F.row_number().over(by_price))
        .where(F.col("row_num") <= k)
    )
    return top.select(
        "product_id",
        "product_name",
        "category_name",
        "list_price",
        F.col("row_num").cast("int"),
        F.rank().over(ranked_window).cast("int").alias("price_rank"),
        F.dense_rank().over(ranked_window).cast("int").alias("dense_price_rank"),
    )


# The brands of the category matrix: brands 1 to 4 of the chain.
MATRIX_BRANDS = ("Corvane", "Halberd", "Trevian", "Sorrelline")


def category_brand_matrix(data: RetailData, brands: tuple[str, ...] = MATRIX_BRANDS) -> DataFrame:
    """Products per category for a fixed list of brands, one count column per brand.

    A brand matches a listed name ignoring case and trailing spaces.
    """
    label = None
    for name in brands:
        cond = fold_key("brand_name") == name.rstrip(" ").lower()
        label = F.when(cond, name) if label is None else label.when(cond, name)
    matched = (
        data.products.join(data.categories, "category_id", "inner")
        .join(data.brands, "brand_id", "inner")
        .select("category_name", label.alias("_brand"))
        .where(F.col("_brand").isNotNull())
    )
    pivoted = matched.groupBy("category_name").pivot("_brand", list(brands)).count()
    return pivoted.select(
        "category_name",
        *[F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("bigint").alias(b) for b in brands],
    )


def products_by_price_range(data: RetailData, low: float = 500, high: float = 1500) -> DataFrame:
    """Products priced within ``[low, high]`` with brand and category names."""
    return (
        data.products.where(F.col("list_price").between(low, high))
        .join(data.brands, "brand_id", "inner")
        .join(data.categories, "category_id", "inner")
        .select("product_id", "product_name", "list_price", "brand_name", "category_name")
    )


# Columns a product search may be sorted by; any other value sorts by product_id.
SEARCH_SORT_COLUMNS = ("product_name", "list_price", "model_year")


def search_products(
    data: RetailData,
    name: str | None = "widget",
    category_id: int | None = None,
    min_price: float | None = 300,
    max_price: float | None = 1000,
    sort: str | None = "list_price",
) -> DataFrame:
    """Search products by name fragment, category and price bounds; unset arguments do not filter.

    The fragment is matched case-insensitively as a LIKE pattern passed as a value ('%' and
    '_' in it act as wildcards).
    """
    p = data.products
    if name is not None:
        p = p.where(contains_ci("product_name", name))
    if category_id is not None:
        p = p.where(F.col("category_id") == category_id)
    if min_price is not None:
        p = p.where(F.col("list_price") >= min_price)
    if max_price is not None:
        p = p.where(F.col("list_price") <= max_price)
    joined = p.join(data.brands, "brand_id", "inner").join(data.categories, "category_id", "inner")
    order = [sort, "product_id"] if sort in SEARCH_SORT_COLUMNS else ["product_id"]
    return joined.orderBy(*order).select(
        "product_id", "product_name", "brand_name", "category_name", "model_year", "list_price"
    )


run_products_above_price = at_folder(products_above_price)
run_priciest_products = at_folder(priciest_products)
run_products_per_category = at_folder(products_per_category)
run_avg_price_per_brand = at_folder(avg_price_per_brand)
run_products_in_price_band = at_folder(products_in_price_band)
run_products_in_categories = at_folder(products_in_categories)
run_product_count = at_folder(product_count)
run_price_summary = at_folder(price_summary)
run_product_name_lengths = at_folder(product_name_lengths)
run_product_category_page = at_folder(product_category_page)
run_products_with_brand = at_folder(products_with_brand)
run_products_above_average = at_folder(products_above_average)
run_product_list_view = at_folder(product_list_view)
run_affordable_products = at_folder(affordable_products)
run_priciest_per_category = at_folder(priciest_per_category)
run_price_tiers = at_folder(price_tiers)
run_price_segments = at_folder(price_segments)
run_price_threshold_message = at_folder(price_threshold_message)
run_top_products_per_category = at_folder(top_products_per_category)
run_category_brand_matrix = at_folder(category_brand_matrix)
run_products_by_price_range = at_folder(products_by_price_range)
run_search_products = at_folder(search_products)


# Reference SQL (DuckDB dialect) stating what each catalogue report returns.
PRODUCTS_ABOVE_PRICE_SQL = "SELECT product_name, list_price FROM products WHERE list_price > 1000"
PRICIEST_PRODUCTS_SQL = """
SELECT product_name, list_price FROM products
ORDER BY list_price DESC NULLS LAST, product_id LIMIT 5
"""
PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_id, COUNT(*) AS product_count FROM products GROUP BY category_id
"""
AVG_PRICE_PER_BRAND_SQL = """
SELECT brand_id, CAST(SUM(list_price) AS DOUBLE) / NULLIF(COUNT(list_price), 0) AS avg_price
FROM products GROUP BY brand_id
"""
PRODUCTS_IN_PRICE_BAND_SQL = "SELECT * FROM products WHERE list_price BETWEEN 500 AND 1500"
PRODUCTS_IN_CATEGORIES_SQL = "SELECT * FROM products WHERE category_id IN (1, 2, 3)"
PRODUCT_COUNT_SQL = "SELECT COUNT(*) AS product_count FROM products"
PRICE_SUMMARY_SQL = """
SELECT CAST(SUM(list_price) AS DOUBLE) / NULLIF(COUNT(list_price), 0) AS average_price,
       MIN(list_price) AS min_price, MAX(list_price) AS max_price
FROM products
"""
PRODUCT_NAME_LENGTHS_SQL = """
SELECT product_name, CAST(length(rtrim(product_name, ' ')) AS INTEGER) AS length_product
FROM products ORDER BY product_id LIMIT 10
"""
PRODUCT_CATEGORY_PAGE_SQL = """
SELECT p.product_name, c.category_name
FROM products p JOIN categories c ON p.category_id = c.category_id
ORDER BY lower(rtrim(p.product_name, ' ')) NULLS FIRST, p.product_id
LIMIT 10 OFFSET 0
"""
PRODUCTS_WITH_BRAND_SQL = """
SELECT p.product_name, coalesce(b.brand_name, 'No Brand') AS brand_name
FROM products p LEFT JOIN brands b ON p.brand_id = b.brand_id
"""
PRODUCTS_ABOVE_AVERAGE_SQL = """
SELECT product_name, list_price FROM products
WHERE list_price > (SELECT AVG(list_price) FROM products)
"""
PRODUCT_LIST_VIEW_SQL = """
SELECT p.product_name, c.category_name, p.list_price
FROM products p JOIN categories c ON p.category_id = c.category_id
WHERE p.list_price > 100
"""
AFFORDABLE_PRODUCTS_SQL = """
SELECT product_name, list_price FROM products WHERE list_price BETWEEN 50 AND 200
"""
PRICIEST_PER_CATEGORY_SQL = """
SELECT c.category_name, p.product_name, p.list_price
FROM products p JOIN categories c ON p.category_id = c.category_id
WHERE p.list_price = (SELECT MAX(q.list_price) FROM products q WHERE q.category_id = p.category_id)
"""
PRICE_TIERS_SQL = """
SELECT product_name, list_price,
       CASE WHEN list_price < 300 THEN 'Economy'
            WHEN list_price BETWEEN 300 AND 999 THEN 'Standard'
            WHEN list_price BETWEEN 1000 AND 2499 THEN 'Premium'
            WHEN list_price >= 2500 THEN 'Luxury' END AS price_category
FROM products
"""
PRICE_SEGMENTS_SQL = """
SELECT product_id, product_name, list_price,
       CASE WHEN list_price < 300 THEN 'Budget'
            WHEN list_price BETWEEN 300 AND 800 THEN 'Mid-Range'
            WHEN list_price BETWEEN 801 AND 2000 THEN 'Premium'
            WHEN list_price > 2000 THEN 'Luxury' END AS price_category
FROM products
"""
PRICE_THRESHOLD_MESSAGE_SQL = """
SELECT 'Number of products with price greater than $1500.00 is: '
       || CAST(COUNT(*) FILTER (WHERE list_price > 1500) AS VARCHAR) AS result_message
FROM products
"""
TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_id, product_name, category_name, list_price, row_num, price_rank, dense_price_rank
FROM (
  SELECT p.product_id, p.product_name, c.category_name, p.list_price,
         CAST(ROW_NUMBER() OVER w_row AS INTEGER) AS row_num,
         CAST(RANK() OVER w AS INTEGER) AS price_rank,
         CAST(DENSE_RANK() OVER w AS INTEGER) AS dense_price_rank
  FROM products p JOIN categories c ON p.category_id = c.category_id
  WINDOW w AS (PARTITION BY p.category_id ORDER BY p.list_price DESC NULLS LAST),
         w_row AS (PARTITION BY p.category_id ORDER BY p.list_price DESC NULLS LAST, p.product_id)
) t WHERE row_num <= 3
"""
CATEGORY_BRAND_MATRIX_SQL = """
WITH m AS (
  SELECT c.category_name, lower(rtrim(b.brand_name, ' ')) AS k
  FROM products p JOIN categories c ON p.category_id = c.category_id
  JOIN brands b ON p.brand_id = b.brand_id
  WHERE lower(rtrim(b.brand_name, ' ')) IN ('corvane', 'halberd', 'trevian', 'sorrelline'))
SELECT category_name,
       COUNT(*) FILTER (WHERE k = 'corvane') AS Corvane,
       COUNT(*) FILTER (WHERE k = 'halberd') AS Halberd,
       COUNT(*) FILTER (WHERE k = 'trevian') AS Trevian,
       COUNT(*) FILTER (WHERE k = 'sorrelline') AS Sorrelline
FROM m GROUP BY category_name
"""
PRODUCTS_BY_PRICE_RANGE_SQL = """
SELECT p.product_id, p.product_name, p.list_price, b.brand_name, c.category_name
FROM products p JOIN brands b ON p.brand_id = b.brand_id
JOIN categories c ON p.category_id = c.category_id
WHERE p.list_price BETWEEN 500 AND 1500
"""
SEARCH_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, b.brand_name, c.category_name, p.model_year, p.list_price
FROM products p JOIN brands b ON p.brand_id = b.brand_id
JOIN categories c ON p.category_id = c.category_id
WHERE p.product_name ILIKE '%widget%' AND p.list_price >= 300 AND p.list_price <= 1000
"""
