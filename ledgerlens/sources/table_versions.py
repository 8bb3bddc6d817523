"""Whole replacement: a table or model kept as numbered versions, of which the last complete one counts.

A new version is written beside the present one and becomes current by one
empty marker file. A run that stops earlier leaves the present version in
force; readers never see a mix. Old versions stay where they are, for readers
that still use them and to go back to.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens import workspace
from ledgerlens.sources.table_store import PartitionedTable


class Versions:
    """Numbered folders under ``path`` (a single writer is assumed)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _numbers(self, pattern: str) -> list[int]:
        found = (re.fullmatch(pattern, name) for name in workspace.list_children(self.spark, self.path))
        return [int(match[1]) for match in found if match]

    def latest(self) -> int | None:
        """The number of the last complete version, or None before the first one."""
        return max(self._numbers(r"v([0-9]+)\.complete"), default=None)

    def unused(self) -> int:
        """The next number; that of a version which a stopped run left unfinished is not used again."""
        return max(self._numbers(r"v([0-9]+)(?:\..*|__.*)?"), default=0) + 1

    def folder(self, number: int) -> str:
        return f"{self.path}/v{number}"

    def complete(self, number: int) -> None:
        """Make a fully written version the current one."""
        workspace.touch(self.spark, f"{self.folder(number)}.complete")


class TableVersions(Versions):
    """Versions of a date-partitioned table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        super().__init__(spark, path)
        self.schema = schema

    def version(self, number: int) -> PartitionedTable:
        return PartitionedTable(self.spark, self.folder(number), self.schema)

    def current(self) -> PartitionedTable | None:
        """The last complete version, or None before the first one."""
        number = self.latest()
        return None if number is None else self.version(number)

    def replace(self, rows: DataFrame, catalog_name: str | None = None) -> PartitionedTable:
        """Write ``rows`` as a new version and make it current, in the catalog too if the table has a name there."""
        number = self.unused()
        table = self.version(number)
        table.create(rows)
        self.complete(number)
        if catalog_name is not None:
            self.register(catalog_name)
        return table

    def register(self, catalog_name: str) -> None:
        """Let the catalog's table of this name show the current version."""
        table = self.current()
        if table is None:
            raise ValueError(f"{self.path} has no complete version")
        if not self.spark.catalog.tableExists(catalog_name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(f"CREATE TABLE {catalog_name} ({columns}) USING parquet PARTITIONED BY ({table.partition_col}) LOCATION '{table.path}'")
        else:
            self.spark.sql(f"ALTER TABLE {catalog_name} SET LOCATION '{table.path}'")
        self.spark.sql(f"MSCK REPAIR TABLE {catalog_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(catalog_name)
