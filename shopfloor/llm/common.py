"""Helpers shared by the text operators: reading tables, storing intermediate tables, batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import new_output_dir

# Words are runs of anything but the six ASCII white-space characters. ``bytes.split()`` cuts at
# exactly these, so Python code splits the UTF-8 form and SQL code uses this pattern.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Rows sent to a Python worker at a time, see :func:`limit_batches`.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Let the session send at most BATCH_BYTES of rows at a time to Python workers.

    The default suits narrow rows; with whole texts, every task would hold tens of megabytes several
    times over, in Spark and in its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the cluster's shared folder and read it from there.

    Cuts the lineage: later steps read the files instead of repeating the work, also after the
    loss of an executor.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as bigint; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def encoded_array(values: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of an array of strings, one at a time; NULL gives an empty value."""
    for value in values.cast(pa.large_binary()):
        yield value.as_py() or b""


def encoded(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """The UTF-8 bytes of a string column, one value at a time; NULL gives an empty value."""
    return encoded_array(batch.column(column))


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
