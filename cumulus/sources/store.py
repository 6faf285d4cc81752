"""Tables that change together, stored as Parquet by month and switched by one manifest.

A store holds several keyed tables. Each change writes the months it touches to new folders and then adds
one small manifest file that names the folder of every month of every table. Readers follow the newest
manifest, so they see all of a change or nothing of it: a run that stops between two writes leaves the
tables as they were, and a repeated run starts from there. Months that a change doesn't touch are neither
read nor written.

Files are only ever added. Earlier states stay readable by their version until somebody deletes folders
that no needed manifest names.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "version bigint, name string, month date, folder string"
MONTH = "stored_month"


@dataclass(frozen=True)
class Table:
    """A stored table: its ``schema`` as DDL, the ``keys`` that name a row, and the date its months come from."""

    name: str
    schema: str
    keys: tuple[str, ...]
    date: str = "date"

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]


def months_of(dates: Iterable[dt.date]) -> set[dt.date]:
    return {d.replace(day=1) for d in dates}


class MonthStore:
    """The tables under ``root`` as of one version, with the changes made through this object.

    ``read`` sees changes at once; others see them after ``commit``. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        rows = self._manifest(version)
        self.version = rows[0]["version"] if rows else 0
        self._folders = {(r["name"], r["month"]): r["folder"] for r in rows if r["name"]}

    def _manifest(self, version: int | None) -> list:
        """The rows of the newest manifest, or of the one asked for: one per table and month."""
        try:
            manifests = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        newest = manifests.agg(F.max("version")).first()[0] if version is None else version
        return manifests.filter(F.col("version") == F.lit(newest)).collect()

    def months(self, table: Table) -> set[dt.date]:
        return {month for name, month in self._folders if name == table.name}

    def read(self, table: Table, months: Iterable[dt.date] | None = None) -> DataFrame:
        """The rows of a table, or only those of some ``months``, whose files alone are then read."""
        wanted = self.months(table) if months is None else self.months(table) & set(months)
        if not wanted:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(*[f"{self._folders[table.name, month]}/{MONTH}={month}" for month in sorted(wanted)])

    def _write(self, table: Table, rows: DataFrame, touched: Iterable[dt.date]) -> None:
        folder = f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        dated = rows.select(*table.columns, F.trunc(table.date, "month").alias(MONTH))
        clustered(dated, MONTH).write.partitionBy(MONTH).parquet(folder)
        self._folders |= {(table.name, month): folder for month in touched}

    def _touched(self, table: Table, rows: DataFrame) -> set[dt.date]:
        """The months of some rows; there is one per calendar month, few enough for the driver."""
        return {r[0] for r in rows.select(F.trunc(table.date, "month")).distinct().collect()}

    def upsert(self, table: Table, rows: DataFrame) -> set[dt.date]:
        """Update or insert ``rows`` by the table's keys; returns the months that this touches."""
        rows = rows.select(*table.columns).persist()
        try:
            touched = self._touched(table, rows)
            if touched:
                kept = self.read(table, touched).join(rows.select(*table.keys), list(table.keys), "left_anti")
                self._write(table, kept.unionByName(rows), touched)
            return touched
        finally:
            rows.unpersist()

    def replace(self, table: Table, rows: DataFrame) -> set[dt.date]:
        """Put ``rows`` in place of everything the table holds in their months."""
        touched = self._touched(table, rows)
        if touched:
            self._write(table, rows, touched)
        return touched

    def commit(self) -> int:
        """Make all changes since the last commit visible at once; returns the new version."""
        self.version += 1
        rows = [(self.version, name, month, folder) for (name, month), folder in self._folders.items()]
        manifest = self.spark.createDataFrame(rows or [(self.version, None, None, None)], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return self.version


def clustered(df: DataFrame, partition_by: str) -> DataFrame:
    """Rows grouped by ``partition_by`` before a partitioned write.

    Without this every task writes a file for every value it holds. The
    rebalance hint shuffles by the column but lets adaptive execution split a
    value with too many rows over several tasks and merge small ones.
    """
    return df.hint("rebalance", partition_by)
