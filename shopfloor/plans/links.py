"""Customer records that belong together: duplicates and households."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.groups import linked_groups
from shopfloor.sources.tables import RetailData, at_folder

PHONE_DIGITS = 10


def _composed(column: str) -> Column:
    """Lower-case text without white space around it and with accents as part of their letters."""

    # Defined here, it travels with the job: executors need not have this package.
    @F.arrow_udf(T.StringType())
    def compose(text: pa.Array) -> pa.Array:
        return pa.array([None if t is None else unicodedata.normalize("NFC", t.strip().lower()) for t in text.to_pylist()], pa.string())

    return compose(column)


def linked_customers(data: RetailData) -> DataFrame:
    """Per customer the lowest customer_id linked by equal emails or phones, and the group's size.

    Emails are compared without regard to case, white space around them and the form of accents,
    phones by their last ten digits. Blank emails and shorter phones link nothing.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phones = data.customers.where(F.length(digits) >= PHONE_DIGITS).select("customer_id", F.concat(F.lit("p"), F.right(digits, F.lit(PHONE_DIGITS))).alias("key"))
    emails = data.customers.select("customer_id", _composed("email").alias("email")).where("email <> ''")
    links = phones.union(emails.select("customer_id", F.concat(F.lit("e"), F.col("email"))))
    groups = linked_groups(links.withColumnRenamed("customer_id", "id")).withColumnRenamed("id", "customer_id")
    found = data.customers.select("customer_id").join(groups, "customer_id", "left").select("customer_id", F.coalesce("group", "customer_id").alias("group_id"))
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


run_linked_customers = at_folder(linked_customers)
