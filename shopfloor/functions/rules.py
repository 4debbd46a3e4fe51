"""Business rules of the store chain as column expressions (``Column -> Column``).

Each rule is a CASE chain evaluated in the JVM. Band edges are part of the rules: values that
fall between two bands (for example a price of 999.50 for the price tiers) get the rule's
fall-through value, which is NULL where no ELSE is given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.expressions import ColumnLike, _c


def _d(value: str, precision: int = 10, scale: int = 2) -> Column:
    return F.lit(value).cast(f"decimal({precision},{scale})")


def shipping_cost(total: ColumnLike) -> Column:
    """Shipping charge of an order total, after rounding the total to cents.

    Over 100.00 ships free; 50.00 to 99.99 costs 5.99; anything else, exactly 100.00 and NULL
    included, costs 12.99.
    """
    t = F.round(_c(total), 2)
    return (
        F.when(t > 100, _d("0.00"))
        .when(t.between(50, _d("99.99")), _d("5.99"))
        .otherwise(_d("12.99"))
    )


def bulk_discount(quantity: ColumnLike) -> Column:
    """Discount fraction earned by a line quantity: 3-5 -> 0.05, 6-9 -> 0.10, 10+ -> 0.15, else 0."""
    q = _c(quantity)
    return (
        F.when(q.between(3, 5), _d("0.05", 4))
        .when(q.between(6, 9), _d("0.10", 4))
        .when(q >= 10, _d("0.15", 4))
        .otherwise(_d("0.00", 4))
    )


def price_tier(price: ColumnLike) -> Column:
    """Economy under 300; Standard 300-999; Premium 1000-2499; Luxury 2500 and up; else NULL."""
    p = _c(price)
    return (
        F.when(p < 300, "Economy")
        .when(p.between(300, 999), "Standard")
        .when(p.between(1000, 2499), "Premium")
        .when(p >= 2500, "Luxury")
    )


def price_segment(price: ColumnLike) -> Column:
    """Budget under 300; Mid-Range 300-800; Premium 801-2000; Luxury over 2000; else NULL."""
    p = _c(price)
    return (
        F.when(p < 300, "Budget")
        .when(p.between(300, 800), "Mid-Range")
        .when(p.between(801, 2000), "Premium")
        .when(p > 2000, "Luxury")
    )


def stock_level(quantity: ColumnLike) -> Column:
    """Well stocked over 20; Moderate stock 10-20; Low stock under 10; NULL for NULL."""
    q = _c(quantity)
    return (
        F.when(q > 20, "Well stocked")
        .when(q.between(10, 20), "Moderate stock")
        .when(q < 10, "Low stock - reorder needed")
    )


def staff_level(order_count: ColumnLike) -> Column:
    """New Staff at 0 orders; Junior 1-10; Senior 11-25; Expert 26 and more."""
    n = _c(order_count)
    return (
        F.when(n == 0, "New Staff")
        .when(n.between(1, 10), "Junior Staff")
        .when(n.between(11, 25), "Senior Staff")
        .when(n >= 26, "Expert Staff")
    )


def loyalty_tier(spent: ColumnLike) -> Column:
    """Platinum from 10000; Gold 5000-9999.99; Silver 1000-4999.99; Bronze under 1000.

    Anything else, NULL and the gaps such as 4999.995 included, is 'No Orders'.
    """
    s = _c(spent)
    return (
        F.when(s >= 10000, "Platinum")
        .when(s.between(5000, _d("9999.99")), "Gold")
        .when(s.between(1000, _d("4999.99")), "Silver")
        .when(s < 1000, "Bronze")
        .otherwise("No Orders")
    )


def performance_rating(revenue: ColumnLike) -> Column:
    """Excellent over 50000; Good over 20000; else Needs Improvement."""
    r = _c(revenue)
    return F.when(r > 50000, "Excellent").when(r > 20000, "Good").otherwise("Needs Improvement")


def bonus_rate(sales: ColumnLike) -> Column:
    """0.00 under 10000; 0.05 for 10000-20000; 0.10 for 20001-50000; otherwise 0.15."""
    s = _c(sales)
    return (
        F.when(s < 10000, _d("0.00", 4))
        .when(s.between(10000, 20000), _d("0.05", 4))
        .when(s.between(20001, 50000), _d("0.10", 4))
        .otherwise(_d("0.15", 4))
    )


def vip_status(total: ColumnLike) -> Column:
    """'VIP Customer' when the total is over 5000, else 'Regular Customer' (NULL included)."""
    return F.when(_c(total) > 5000, "VIP Customer").otherwise("Regular Customer")


# Order status codes and their names in order listings.
STATUS_LABELS = {1: "Pending", 2: "Processing", 3: "Rejected", 4: "Completed"}

# Order status codes and their customer-facing descriptions.
STATUS_DESCRIPTIONS = {
    1: "Order Received",
    2: "In Preparation",
    3: "Order Cancelled",
    4: "Order Delivered",
}

# Spending quintile (1 = highest spenders) to customer tier.
SPENDING_TIERS = {1: "VIP", 2: "Gold", 3: "Silver", 4: "Bronze", 5: "Standard"}


def code_label(code: ColumnLike, labels: dict[int, str], default: str | None = None) -> Column:
    """Map integer codes to labels; unknown codes and NULL give ``default``."""
    c = _c(code)
    expr = None
    for key, label in labels.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr.otherwise(F.lit(default).cast("string"))


def status_label(status: ColumnLike) -> Column:
    return code_label(status, STATUS_LABELS)


def status_description(status: ColumnLike) -> Column:
    return code_label(status, STATUS_DESCRIPTIONS, "Unknown Status")


def order_priority(status: ColumnLike, age_days: ColumnLike) -> Column:
    """URGENT for pending orders over 5 days old, HIGH for processing over 3 days, else NORMAL."""
    s, age = _c(status), _c(age_days)
    return (
        F.when((s == 1) & (age > 5), "URGENT").when((s == 2) & (age > 3), "HIGH").otherwise("NORMAL")
    )


# Reorder rules per category: (category_id, stock below, quantity to reorder, message).
# Every other category reorders 30 below 5 with 'Restock Other Category'.
REORDER_RULES = (
    (1, 10, 50, "Restock Electronics"),
    (2, 20, 100, "Restock Clothing"),
    (3, 15, 0, "Restock Accessories"),
)
REORDER_OTHER = (5, 30, "Restock Other Category")


def reorder_rule(category_id: ColumnLike, quantity: ColumnLike) -> tuple[Column, Column]:
    """(reorder_quantity, status_message) of a stock row; both NULL when no rule applies."""
    cat, q = _c(category_id), _c(quantity)
    qty_expr = msg_expr = None
    for cid, below, reorder, message in REORDER_RULES:
        cond = (cat == cid) & (q < below)
        qty_expr = F.when(cond, reorder) if qty_expr is None else qty_expr.when(cond, reorder)
        msg_expr = F.when(cond, message) if msg_expr is None else msg_expr.when(cond, message)
    known = cat.isin([cid for cid, *_ in REORDER_RULES])
    other_below, other_qty, other_msg = REORDER_OTHER
    other = (cat.isNull() | ~known) & (q < other_below)
    return qty_expr.when(other, other_qty), msg_expr.when(other, other_msg)
