"""Key checks and the typed load of the raw retail files.

Parquet tables enforce no keys, so keys are checked by queries: duplicate and NULL primary keys,
and references that point to no parent row. Every check is an aggregate or an anti join over
the whole table; only the findings are materialised.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.session import new_output_dir
from shopfloor.sources.schemas import FOREIGN_KEYS, KEYS, RETAIL_TABLES, SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData


def _key_text(cols: tuple[str, ...]) -> F.Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def primary_key_violations(table: DataFrame, name: str, cols: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more rows (exact repeats included), and the NULL-key rows.

    table_name, key_value (NULL on the NULL-key row), problem ('duplicate' or 'null key'),
    row_count.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    dupes = (
        table.where(~any_null)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(name).alias("table_name"),
            _key_text(cols).alias("key_value"),
            F.lit("duplicate").alias("problem"),
            "row_count",
        )
    )
    nulls = (
        table.where(any_null)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 0)
        .select(
            F.lit(name).alias("table_name"),
            F.lit(None).cast("string").alias("key_value"),
            F.lit("null key").alias("problem"),
            "row_count",
        )
    )
    return dupes.unionByName(nulls)


def check_primary_keys(data: RetailData, tables: tuple[str, ...] = RETAIL_TABLES) -> DataFrame:
    """Primary-key violations of every retail table; nothing is written."""
    parts = [primary_key_violations(data[name], name, KEYS[name]) for name in tables]
    return reduce(DataFrame.unionByName, parts)


def orphans(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str
) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows holding each.

    Child values are counted first (partial aggregation), so the anti join sees one row per
    distinct value however often a value repeats.
    """
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("child_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_col).alias("child_value")).where(
        F.col("child_value").isNotNull()
    )
    return values.join(parents, "child_value", "left_anti").select(
        F.lit(relation).alias("relation"),
        F.col("child_value").cast("bigint").alias("child_value"),
        F.col("row_count").cast("bigint"),
    )


def relation_name(child: str, child_col: str, parent: str, parent_col: str) -> str:
    return f"{child}.{child_col} -> {parent}.{parent_col}"


def check_foreign_keys(data: RetailData) -> DataFrame:
    """References between the retail tables that point to no parent row; NULL passes."""
    parts = [
        orphans(data[c], cc, data[p], pc, relation_name(c, cc, p, pc))
        for c, cc, p, pc in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


class SchemaMismatchError(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def _same_schema(found: T.StructType, declared: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in found.fields] == [
        (f.name, f.dataType) for f in declared.fields
    ]


def conflicting_keys(table: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Keys without NULLs that two or more different rows share; exact repeats do not count.

    Only keys and row hashes are shuffled, after a partial aggregate, so a key with very many rows
    costs one row per task.
    """
    # A NULL leaves Spark's hash as it was, so each column goes in with whether it is NULL.
    row = F.xxhash64(*[part for c in table.columns for part in (F.col(c), F.col(c).isNull())])
    return (
        table.dropna(subset=list(cols))
        .select(*cols, row.alias("_row"))
        .groupBy(*cols)
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
        .where("_first <> _last")
        .select(*cols)
    )


def load_table(spark: SparkSession, source: str, name: str, target: TableFolder) -> dict:
    """Load one raw table: check its schema, write clean rows and quarantined rows, count them.

    A row is quarantined when a key column is NULL ('null key') or another, different row has the
    same key ('conflicting key'). The conflicting keys, few as a rule, are written to the shared
    folder first; the table is then shuffled once, to drop exact repeats. Row counts come from the
    files' footers.
    """
    raw = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    declared, cols = SCHEMAS[name], KEYS[name]
    if not _same_schema(raw.schema, declared):
        raise SchemaMismatchError(
            f"{name}: found {raw.schema.simpleString()}, declared {declared.simpleString()}"
        )
    keys = TableFolder(spark, new_output_dir(spark, f"conflicts_{name}"))
    keys.replace("keys", conflicting_keys(raw, cols))
    conflicts = spark.read.parquet(keys.path("keys"))
    keyed = raw.dropna(subset=list(cols))
    no_key = raw.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
    target.replace(name, keyed.join(conflicts, list(cols), "left_anti").select(*raw.columns).distinct())
    conflicting = keyed.join(conflicts, list(cols), "left_semi").select(*raw.columns)
    target.replace(
        f"quarantine/{name}",
        no_key.distinct()
        .withColumn("quarantine_reason", F.lit("null key"))
        .unionByName(conflicting.distinct().withColumn("quarantine_reason", F.lit("conflicting key"))),
    )
    read, written, quarantined = (
        table.count()
        for table in (raw, *(spark.read.parquet(target.path(n)) for n in (name, f"quarantine/{name}")))
    )
    return {
        "table_name": name,
        "rows_read": read,
        "duplicates_dropped": read - written - quarantined,
        "rows_quarantined": quarantined,
        "rows_written": written,
    }


LOAD_SUMMARY_SCHEMA = (
    "table_name string, rows_read bigint, duplicates_dropped bigint, "
    "rows_quarantined bigint, rows_written bigint"
)


def load_retail_tables(
    spark: SparkSession,
    source: str,
    target: TableFolder,
    tables: tuple[str, ...] = RETAIL_TABLES,
    parallel: int = 4,
) -> DataFrame:
    """Load every raw retail file into typed, de-duplicated, key-clean tables below ``target``.

    A rerun over the same files replaces the output with the same tables. Returns one summary
    row per table (a dozen rows, built on the driver from counts).
    """
    # Tables are independent; loading several at once keeps the cluster busy while small tables
    # finish. Spark schedules jobs from several threads side by side.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        summary = list(pool.map(lambda name: load_table(spark, source, name, target), tables))
    return spark.createDataFrame(summary, LOAD_SUMMARY_SCHEMA)


def run_check_primary_keys(spark, folder: str) -> DataFrame:
    return check_primary_keys(RetailData.from_folder(spark, folder))


def run_check_foreign_keys(spark, folder: str) -> DataFrame:
    return check_foreign_keys(RetailData.from_folder(spark, folder))


def run_load_retail_tables(spark, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "retail_tables"))
    return load_retail_tables(spark, folder, target)
