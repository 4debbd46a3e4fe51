"""The command line lists every report and job and runs one into a new folder."""

from __future__ import annotations

from shopfloor.__main__ import main, runners
from shopfloor.jobs import calls
from shopfloor.plans import customers, products
from shopfloor.sources.tables import RetailData


def test_list_names_every_runner(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert set(listed) == set(runners())
    assert {"high_value_customers", "process_orders", "stream_order_audit"} <= set(listed)


def test_run_writes_the_result(spark, data_root, scratch):
    out = f"{scratch}/product_count"
    assert main(["run", "product_count", str(data_root / "sf0.001"), out]) == 0
    assert spark.read.parquet(out).first()["product_count"] > 0


def test_unknown_name_is_refused(spark, data_root, scratch):
    assert main(["run", "no_such_report", str(data_root / "sf0.001"), f"{scratch}/x"]) == 2


def test_parameters_reach_the_report(spark, data_root, scratch):
    tables, out = str(data_root / "sf0.001"), f"{scratch}/found"
    given = ["--set", "name=null", "--set", "min_price=null", "--set", "max_price=99.99"]
    assert main(["run", "search_products", tables, out, *given]) == 0
    listed = spark.read.parquet(f"{tables}/products.parquet")
    brands, categories = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("brands", "categories"))
    expected = listed.where("list_price <= 99.99").join(brands, "brand_id").join(categories, "category_id")
    assert spark.read.parquet(out).count() == expected.count() > 0
    assert main(["run", "search_products", tables, f"{scratch}/x", "--set", "colour=red"]) == 2


def test_calls_report_their_row_counts(spark, data_root, scratch):
    tables = str(data_root / "sf0.001")
    data = RetailData.from_folder(spark, tables)
    found = [tuple(row) for row in calls.report_calls(spark, tables, scratch).collect()]
    searched = products.search_products(data, name=None, category_id=3, min_price=None, max_price=800)
    assert found == [
        (1, "customer_order_history", customers.customer_order_history(data, [5]).count()),
        (2, "search_products", searched.count()),
        (3, "customer_yearly_summary", customers.customer_yearly_summary(data, [5]).count()),
    ]
