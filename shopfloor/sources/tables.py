"""Name-to-DataFrame access to a set of retail tables.

A :class:`RetailData` reads ``<folder>/<name>.parquet`` lazily with the declared schema, so
Catalyst prunes columns and pushes filters into every scan. Tests and callers may also hand in
DataFrames directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives below ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class RetailData:
    """The retail tables of one store chain, by name (``data.products``, ``data["stocks"]``)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._counts: dict[str, int | None] = {}
        #: Tables stored in buckets of ``order_id``, which need no shuffle to be grouped or joined by it.
        self.by_order: frozenset[str] = frozenset()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RetailData:
        return cls(spark, folder=folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> RetailData:
        return cls(spark, frames=frames)

    def with_tables(self, **frames: DataFrame) -> RetailData:
        """A copy in which the given tables replace the current ones."""
        copy = RetailData(self.spark, self.folder, {**self._frames, **frames})
        copy.by_order = self.by_order - set(frames)
        copy._counts = self._counts
        return copy

    def stored_by_order(self, *names: str) -> RetailData:
        """A copy that notes that the given tables are stored in buckets of ``order_id``."""
        copy = self.with_tables()
        copy.by_order = self.by_order | set(names)
        return copy

    def stored_rows(self, name: str) -> int | None:
        """How many rows the folder holds of table ``name``, from its files' footers; None if there is none.

        A measure of size also for tables derived from it. Copies share what was counted.
        """
        if name not in self._counts:
            self._counts[name] = None
            if self.folder is not None:
                try:
                    self._counts[name] = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.folder, name)).count()
                except AnalysisException as error:
                    if error.getCondition() != "PATH_NOT_FOUND":
                        raise
        return self._counts[name]

    def __getitem__(self, name: str) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given")
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            frame = reader.parquet(table_path(self.folder, name))
            self._frames[name] = frame
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as err:
            raise AttributeError(str(err)) from err


def at_folder(fn: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a report over :class:`RetailData` into a runner of ``(spark, folder)``.

    The runner reads the tables in ``folder`` and applies the report with its default parameters,
    or with those given by keyword; ``parameters`` on the runner names them.
    """

    def run(spark: SparkSession, folder: str, **parameters) -> DataFrame:
        return fn(RetailData.from_folder(spark, folder), **parameters)

    run.__name__ = f"run_{fn.__name__}"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Run ``{fn.__name__}`` with default parameters over the tables in a folder."
    run.__module__ = fn.__module__
    run.parameters = list(inspect.signature(fn).parameters)[1:]
    return run
