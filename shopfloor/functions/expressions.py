"""Column expressions with the string, date and number semantics the retail reports need.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def net_amount(
    quantity: ColumnLike = "quantity",
    list_price: ColumnLike = "list_price",
    discount: ColumnLike = "discount",
) -> Column:
    """Exact line value ``quantity * list_price * (1 - discount)`` as ``decimal(27,4)``.

    NULL when any factor is NULL.
    """
    qty = _c(quantity).cast("decimal(10,0)")
    return qty * _c(list_price) * (F.lit(1).cast("decimal(1,0)") - _c(discount))


def gross_amount(quantity: ColumnLike = "quantity", list_price: ColumnLike = "list_price") -> Column:
    """Exact line value before discount, ``quantity * list_price``."""
    return _c(quantity).cast("decimal(10,0)") * _c(list_price)


def joined_name(first: ColumnLike = "first_name", last: ColumnLike = "last_name") -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def joined_name_lenient(first: ColumnLike = "first_name", last: ColumnLike = "last_name") -> Column:
    """``first, ' ', last`` with NULL parts read as ``''``; never NULL."""
    return F.concat_ws("", F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def text_len(col: ColumnLike) -> Column:
    """Number of code points, not counting trailing spaces."""
    return F.length(F.rtrim(_c(col)))


def fold_key(col: ColumnLike) -> Column:
    """Comparison key that ignores case and trailing spaces (leading spaces still count)."""
    return F.lower(F.rtrim(_c(col)))


def is_blank(col: ColumnLike) -> Column:
    """NULL, empty, or only spaces."""
    c = _c(col)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def contains_ci(col: ColumnLike, fragment: str) -> Column:
    """Case-insensitive LIKE '%fragment%'; '%' and '_' inside the fragment stay wildcards.

    The pattern is handed to the ILIKE expression as a value, never spliced into SQL text. A
    backslash is text like any other.
    """
    escaped = fragment.replace("\\", "\\\\")
    return _c(col).ilike(f"%{escaped}%")


def ends_with_ci(col: ColumnLike, suffix: str) -> Column:
    """Ends with ``suffix``, ignoring case; nothing in it is a wildcard."""
    return F.lower(_c(col)).endswith(suffix.lower())


def in_year(col: ColumnLike, year: int) -> Column:
    """Calendar-year test written as a date range, so the parquet scan can prune on it."""
    return _c(col).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def in_years(col: ColumnLike, years: list[int] | tuple[int, ...]) -> Column:
    """Date falls in any of the given calendar years (ORed date ranges)."""
    cond = None
    for year in years:
        part = in_year(col, year)
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)


def month_label(col: ColumnLike) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_c(col), "yyyy-MM")


def cents(col: ColumnLike) -> Column:
    """Round half away from zero to two places."""
    return F.round(_c(col), 2)


def money18(col: ColumnLike) -> Column:
    """Round to cents and hold as ``decimal(18,2)``."""
    return F.round(_c(col), 2).cast("decimal(18,2)")


def narrow_sum(col: ColumnLike) -> Column:
    """A sum of line values narrowed to ``decimal(20,4)`` before it is divided.

    Keeps the quotient of two sums at more than 6 decimal places.
    """
    return _c(col).cast("decimal(20,4)")


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator`` in decimals; NULL when the denominator is 0 or NULL."""
    return F.try_divide(narrow_sum(numerator), _c(denominator))


def growth_percent(current: ColumnLike, previous: ColumnLike) -> Column:
    """``(current - previous) / previous * 100`` to 2 places; NULL on a NULL or zero base."""
    cur, prev = narrow_sum(current), narrow_sum(previous)
    pct = F.try_divide((cur - prev) * F.lit(100), F.nullif(prev, F.lit(0)))
    return F.round(pct, 2).cast("double")


def as_double(col: ColumnLike) -> Column:
    return _c(col).cast("double")
