"""Command line: list the reports and jobs, or run one over a folder of tables.

    python -m shopfloor list
    python -m shopfloor run high_value_customers /data/retail /data/reports/high_value
    python -m shopfloor run search_products /data/retail /data/found --set name=lamp --set max_price=80

``run`` reads the tables in the input folder (``<name>.parquet`` each), runs the named report or
job and writes the result as parquet to the output folder, which must not exist yet. ``--set``
gives a report's parameter a value: a JSON value (``5``, ``[5, 8]``, ``null`` for no filter) or plain
text. Other parameters keep their defaults. Spark settings come from ``spark-submit`` or the usual configuration files.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

Runner = Callable[[SparkSession, str], DataFrame]


def runners() -> dict[str, Runner]:
    """Every ``run_<name>`` function of the report, job and stream modules, by name."""
    from shopfloor.jobs import calls, catalogue, changes, daily, facts, intake, integrity, layout, rollups
    from shopfloor.jobs import search, stock
    from shopfloor.plans import customers, inventory, links, movements, products, requests, sales, staff
    from shopfloor.streaming import jobs as streams

    found: dict[str, Runner] = {}
    modules = (customers, links, products, sales, staff, inventory, movements, requests)
    modules += (calls, daily, facts, rollups, search, intake, stock, catalogue, changes, integrity, layout, streams)
    for module in modules:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def parameter(setting: str) -> tuple[str, object]:
    """Name and value of a ``name=value`` setting."""
    name, given, value = setting.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"expected name=value, found {setting!r}")
    try:
        return name, json.loads(value, parse_float=Decimal)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopfloor", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job and write its result")
    run.add_argument("name")
    run.add_argument("tables", help="folder holding <table>.parquet inputs")
    run.add_argument("output", help="folder to write the result to; must not exist yet")
    run.add_argument("--set", dest="settings", metavar="NAME=VALUE", type=parameter, action="append", default=[])
    args = parser.parse_args(argv)

    found = runners()
    if args.command == "list":
        for name in sorted(found):
            print(name)
        return 0
    if args.name not in found:
        print(f"unknown report or job: {args.name}", file=sys.stderr)
        return 2
    settings, known = dict(args.settings), getattr(found[args.name], "parameters", [])
    if unknown := sorted(set(settings) - set(known)):
        print(f"{args.name} has no parameter {', '.join(unknown)}; it has: {', '.join(known) or 'none'}", file=sys.stderr)
        return 2
    from shopfloor.session import build_session

    spark = SparkSession.getActiveSession() or build_session(app_name=f"shopfloor-{args.name}")
    found[args.name](spark, args.tables, **settings).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
