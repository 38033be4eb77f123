"""Publish external catalog tables for any SQL client to query, without exposing empty or partial data on replace."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators.columns import conform_to_schema, to_ddl
from zonewise.sources.files import Folder
from zonewise.sources.tables import StoredTable
from zonewise.workspace import observe_metrics

log = logging.getLogger(__name__)

_PUBLISHED_PROPERTY = "zonewise.published"
# Published name for a partition column that is private in the stored table.
_PART = "part"


class ForeignTableError(ValueError):
    """The name belongs to a table that zonewise did not publish, so dropping it could delete its files."""


class ExternalTable:
    """An external Parquet table ``name`` in ``namespace``. The namespace is created if it does not exist.

    Each version is written to a new folder before the table's location is switched to it. The switch is a single
    catalog operation, so a failed write leaves the previous version in place and running queries finish on the
    files they started with. A session that has already read the table sees the new version after ``REFRESH TABLE``.
    Versions are stored under ``output``, which defaults to the namespace's location, and are never deleted.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, output: str | None = None
    ):
        self.spark = spark
        self.name = f"{namespace}.{name}"
        if not re.fullmatch(r"\w+(\.\w+)+", self.name, re.ASCII):
            raise ValueError(f"not a plain table name: {self.name}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        self._versions = Folder(
            spark,
            f"{output or spark.catalog.getDatabase(namespace).locationUri}/{self.name}",
        )

    def read(self) -> DataFrame:
        """Read the table by name through the catalog, as any other client would."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, schema: Mapping[str, str]) -> int:
        """Overwrite the table with ``df`` conformed to ``schema`` and return the row count.

        Raises if a column is missing. An existing view, or a table with a different schema, is swapped for a new
        table, during which the name briefly does not resolve.
        """
        object_type = self._kind()
        location = f"{self._versions.path}/{uuid4().hex}"
        observed_df, observation = observe_metrics(
            conform_to_schema(df, schema, self.name), rows="count(*)"
        )
        observed_df.write.parquet(location)
        if object_type == "TABLE" and self._has_layout(observed_df.dtypes):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location!r}")
        else:
            self._exchange(_create_table_sql(self.name, schema, location), object_type)
        self.spark.catalog.refreshTable(self.name)
        row_count = observation.get["rows"]
        log.info("published %d rows as %s", row_count, self.name)
        return row_count

    def follow(self, table: StoredTable) -> list[str]:
        """Point this table's partitions at a stored table's files and return the partitions that changed.

        No data is copied. Only partitions whose location has changed are switched, each atomically, so a record
        that stays in its partition is never missing or duplicated. The changes are derived from the catalog, so an
        interrupted sync can be rerun. The partition column comes last and is named ``part`` if it is private.
        Clients must not write to the published table. ``table`` must have exactly one load per partition, which
        holds unless it is appended to.
        """
        locations = table.locations()
        if not table.partition_by or any(
            len(loads) > 1 for loads in locations.values()
        ):
            raise ValueError(
                f"{table.path} must be partitioned, with one load in each partition"
            )
        target_locations = {partition: load for partition, (load,) in locations.items()}
        public_schema = dict(table.read([]).dtypes)
        partition_col = (
            table.partition_by if public_schema.pop(table.partition_by, None) else _PART
        )
        schema = public_schema | {
            partition_col: dict(table.read([], private=True).dtypes)[table.partition_by]
        }

        object_type = self._kind()
        if object_type == "TABLE" and self._has_layout(
            list(schema.items()), partition_col
        ):
            changed = _CatalogPartitions(self.spark, self.name, partition_col).point_at(
                target_locations
            )
        else:
            staging_name = f"{self.name}_draft_{uuid4().hex[:12]}"
            try:
                self.spark.sql(
                    _create_table_sql(staging_name, schema, table.path, partition_col)
                )
                changed = _CatalogPartitions(
                    self.spark, staging_name, partition_col
                ).point_at(target_locations)
                self._exchange(
                    f"ALTER TABLE {staging_name} RENAME TO {self.name}", object_type
                )
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
        self.spark.catalog.refreshTable(self.name)
        log.info("switched %d partitions of %s", len(changed), self.name)
        return changed

    def superseded(self) -> list[str]:
        """Return the folders of previous versions and failed writes, for a retention job to delete."""
        details = dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        )
        current = details["Location"].rpartition("/")[2]
        return [
            f"{self._versions.path}/{version}"
            for version in self._versions.glob("*")
            if version != current
        ]

    def _kind(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        if self.spark.catalog.getTable(self.name).tableType == "VIEW":
            return "VIEW"
        if not any(
            row.key == _PUBLISHED_PROPERTY
            for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        ):
            raise ForeignTableError(
                f"{self.name} was not published by zonewise; rename or drop it first"
            )
        return "TABLE"

    def _has_layout(self, dtypes: list[tuple[str, str]], *partition_by: str) -> bool:
        partition_cols = tuple(
            col.name
            for col in self.spark.catalog.listColumns(self.name)
            if col.isPartition
        )
        return (self.read().dtypes, partition_cols) == (dtypes, partition_by)

    def _exchange(self, statement: str, existing_type: str | None) -> None:
        """Run DDL that creates a table under this name, restoring the existing table or view if it fails."""
        backup_name = f"{self.name}_retired_{uuid4().hex[:12]}"
        if existing_type:
            self.spark.sql(f"ALTER {existing_type} {self.name} RENAME TO {backup_name}")
        try:
            self.spark.sql(statement)
        except BaseException:
            if existing_type:
                self.spark.sql(
                    f"ALTER {existing_type} {backup_name} RENAME TO {self.name}"
                )
            raise
        if existing_type:
            self.spark.sql(f"DROP {existing_type} {backup_name}")


def publish_partitions(table: StoredTable, namespace: str | None) -> None:
    """Publish a stored table under its own name with :meth:`ExternalTable.follow`, if a namespace is given."""
    if namespace:
        ExternalTable(table.spark, namespace, table.name).follow(table)


def _create_table_sql(
    name: str, schema: Mapping[str, str], location: str, partition_by: str | None = None
) -> str:
    definition = f"({to_ddl(schema)}) USING parquet" + (
        f" PARTITIONED BY ({partition_by})" if partition_by else ""
    )
    return f"CREATE TABLE {name} {definition} LOCATION {location!r} TBLPROPERTIES ('{_PUBLISHED_PROPERTY}' = 'true')"


class _CatalogPartitions:
    """Manages an external table's partitions in the catalog. Dropping a partition does not delete its files."""

    def __init__(self, spark: SparkSession, table: str, column: str):
        self._sql = spark.sql
        self._table = table
        self._column = column

    def point_at(self, locations: Mapping[str, str]) -> list[str]:
        """Sync the catalog's partitions to ``locations`` and return those that were added, moved or dropped."""
        existing = {
            row[0].partition("=")[2]
            for row in self._sql(f"SHOW PARTITIONS {self._table}").collect()
        }
        to_add = sorted(locations.keys() - existing)
        to_drop = sorted(existing - locations.keys())
        to_move = [
            part
            for part in sorted(existing & locations.keys())
            if not self._lies_in(part, locations[part])
        ]
        if to_add:
            add_clauses = " ".join(
                f"{self._spec(part)} LOCATION {locations[part]!r}" for part in to_add
            )
            self._sql(f"ALTER TABLE {self._table} ADD {add_clauses}")
        for part in to_move:
            self._sql(
                f"ALTER TABLE {self._table} {self._spec(part)} SET LOCATION {locations[part]!r}"
            )
        if to_drop:
            self._sql(
                f"ALTER TABLE {self._table} DROP {', '.join(map(self._spec, to_drop))}"
            )
        return sorted(to_add + to_move + to_drop)

    def _spec(self, partition: str) -> str:
        return f"PARTITION ({self._column} = {partition!r})"

    def _lies_in(self, partition: str, location: str) -> bool:
        # Compare only the load's folder name: it is unique, and catalogs format the full path differently.
        details = self._sql(
            f"DESCRIBE EXTENDED {self._table} {self._spec(partition)}"
        ).collect()
        return next(row[1] for row in details if row[0] == "Location").endswith(
            location.rpartition("/")[2]
        )
