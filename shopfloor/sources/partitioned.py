"""Tables kept in partitions, of which a run rewrites only those whose rows change.

A :class:`PartitionedTable` has one folder per value of a column. Beside it, a small table holds a
checksum per partition. New contents are compared with the checksums, and Spark's dynamic partition
overwrite replaces just the partitions that differ; the files of all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.store import TableFolder, stored


_LOG = "run int, part string, row_count bigint, total decimal(38,0), mixed bigint"


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """Hash of a row that tells NULL from every value and depends on where the NULLs stand."""
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(c), F.col(c).isNull())])


class PartitionedTable:
    """The table ``name`` below ``folder`` with ``columns``, partitioned by the string column ``by``.

    Choose ``by`` so that it has few values, such as months: their checksums are compared on the driver.
    A partition whose rows all go keeps its files but is no longer read.
    """

    def __init__(self, folder: TableFolder, name: str, columns: T.StructType, by: str):
        self.folder, self.name, self.by = folder, name, by
        self.columns = columns.fieldNames()
        self.schema = T.StructType([*columns.fields, T.StructField(by, T.StringType())])

    def _last_run(self) -> tuple[int, dict[str, tuple]]:
        """Number of the last run, -1 if there was none, and the checksums of the partitions in use."""
        try:
            log = self.folder.spark.read.schema(_LOG).parquet(self.folder.path(f"{self.name}_checksums"))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return -1, {}
            raise
        last = log.agg(F.max("run")).first()[0]
        return last, {r.part: tuple(r)[2:] for r in log.where((F.col("run") == last) & F.col("part").isNotNull()).collect()}

    def _record(self, checksums: dict[str, tuple]) -> None:
        """Append the checksums as one file, so that they count all or not at all."""
        run = self._last_run()[0] + 1
        # The row without a partition stands for the run itself, also when the table is empty.
        rows = [(run, None, None, None, None), *((run, part, *values) for part, values in checksums.items())]
        self.folder.append(f"{self.name}_checksums", self.folder.spark.createDataFrame(rows, _LOG).coalesce(1))

    def _checksums(self, rows: DataFrame) -> dict[str, tuple]:
        found = rows.groupBy(self.by).agg(
            F.count("*"), F.sum(row_hash(self.columns).cast("decimal(38,0)")), F.bit_xor(row_hash(self.columns, 1))
        )
        return {part: tuple(values) for part, *values in found.collect()}

    def _overwrite(self, rows: DataFrame, which: str = "dynamic") -> None:
        # Rebalancing puts a partition into few files, and splits it over tasks where it is large.
        rows = rows.select(*self.columns, self.by).hint("rebalance", self.by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", which).partitionBy(self.by).parquet(self.folder.path(self.name))

    def _files(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path(self.name))

    def refresh(self, rows: DataFrame) -> list[str]:
        """Make ``rows`` the table's contents; returns the partitions that were written anew or dropped.

        ``rows`` are computed once: the first run writes them in place, later ones set them aside to be
        compared. A run that stops halfway is repeated: checksums are recorded last.
        """
        run, before = self._last_run()
        if run < 0:
            self._overwrite(rows, "static")  # with whatever a first run that stopped halfway has left
            after = self._checksums(self._files())
            self._record(after)
            return sorted(after)
        rows = stored(rows.select(*self.columns, self.by), self.name)
        after = self._checksums(rows)
        changed = sorted(part for part in after if after[part] != before.get(part))
        if changed:
            self._overwrite(rows.where(F.col(self.by).isin(changed)))
        gone = sorted(set(before) - set(after))
        if changed or gone:
            self._record(after)
        return sorted([*changed, *gone])

    def update(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Apply ``change``, a function of rows to rows, to the partitions named in ``keys``.

        The other partitions are neither read nor written. ``change`` must leave rows in their
        partition. Returns the partitions written.
        """
        touched = sorted(r[0] for r in keys.select(self.by).distinct().collect())
        if touched:
            rows = stored(change(self.read().where(F.col(self.by).isin(touched))).select(*self.columns, self.by), self.name)
            self._overwrite(rows)
            self._record({**self._last_run()[1], **self._checksums(rows)})
        return touched

    def read(self) -> DataFrame:
        """The table's rows with the partition column last."""
        parts = sorted(self._last_run()[1])
        if not parts:
            return self.folder.spark.createDataFrame([], self.schema)
        return self._files().where(F.col(self.by).isin(parts))
