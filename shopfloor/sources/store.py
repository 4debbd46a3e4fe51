"""A folder of parquet tables that jobs append to or replace.

Each table is the parquet folder ``<root>/<name>.parquet``, the same naming
:class:`~shopfloor.sources.tables.RetailData` reads, so one job's output folder can be the next
job's or report's input. Appends add files; a replacement rewrites the table the job owns. A
job never replaces a table it is reading: callers read their inputs from one folder and write
to another, so a failed job leaves its inputs untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.session import new_output_dir
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import table_path


class TableFolder:
    """Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Where table ``name`` lives."""
        return table_path(self.root, name)

    def folder(self, relative: str) -> str:
        """A plain folder below the root, for data that is not a table (such as a ledger)."""
        return f"{self.root}/{relative}"

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to table ``name`` as new files."""
        rows.write.mode("append").parquet(self.path(name))

    def replace(self, name: str, table: DataFrame, **options: str) -> None:
        """Write ``table`` as the whole content of table ``name``."""
        table.write.mode("overwrite").options(**options).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared folder and read from there.

    For results that several later steps need: they are computed once, outlive lost executors, and
    joins know their size from the files.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
