"""Reports run with given parameters, from the command line or in SQL, with the size of each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.__main__ import main
from shopfloor.functions.sql import register_sql_functions, register_views
from shopfloor.session import new_output_dir
from shopfloor.sources.tables import RetailData


def report_calls(spark: SparkSession, folder: str, output: str, customer_id: int = 5, category_id: int = 3, max_price: int = 800) -> DataFrame:
    """Write one customer's orders, a product search and the customer's years below ``output``.

    The first two are run as command lines, the third as a statement with a SQL table function.
    Returns ``call_no``, ``report`` and ``row_count``, counted from the written results.
    """
    commands = {
        "customer_order_history": {"customer_ids": f"[{customer_id}]"},
        "search_products": {"name": "null", "category_id": category_id, "min_price": "null", "max_price": max_price},
    }
    for report, given in commands.items():
        settings = [part for name, value in given.items() for part in ("--set", f"{name}={value}")]
        if main(["run", report, folder, f"{output}/{report}", *settings]):
            raise ValueError(f"{report} was refused")
    session = spark.newSession()  # so that the caller's views keep their meaning
    register_views(RetailData.from_folder(session, folder))
    register_sql_functions(session)
    years = session.sql("SELECT * FROM customer_yearly_summary(:customer)", {"customer": customer_id})
    years.write.parquet(f"{output}/customer_yearly_summary")
    reports = [*commands, "customer_yearly_summary"]
    counts = [(i, name, spark.read.parquet(f"{output}/{name}").count()) for i, name in enumerate(reports, 1)]
    return spark.createDataFrame(counts, "call_no int, report string, row_count bigint")


def run_report_calls(spark: SparkSession, folder: str) -> DataFrame:
    return report_calls(spark, folder, new_output_dir(spark, "report_calls"))
