"""Hash-based change detection: find lookup table rows inserted, updated or deleted since a job's last run.

Source systems rarely provide a change feed. They export full snapshots, or use a catalog that exposes no files.
A 64-bit hash of each row is therefore stored with its key. If a table only gained files, only those files are read.
Any other table that may have changed is diffed against its stored hashes, which shuffles only keys and hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zonewise.sources.catalog import Sources
from zonewise.sources.deliveries import ProcessedFileTracker
from zonewise.sources.tables import StoredTable
from zonewise.workspace import materialize, materialize_with_metrics

# Each table's hashes are stored in their own partition. This reserved partition holds the unprocessed changed keys.
_PENDING_MARKER = 0


class Revision(NamedTuple):
    """The distinct changed ``keys`` per table. If ``everything`` is set, any row may be affected and it is empty."""

    keys: Mapping[str, DataFrame]
    everything: bool = False


class ChangeTracker:
    """Tracks row-level changes to source tables, with state in the tables ``<name>_files`` and ``<name>_hashes``.

    ``key_columns`` maps each table to the integer column that its changes are reported by, or to None if any change
    to it requires a full refresh. The first run also requires a full refresh. A row whose key changes is reported
    under both the old and the new key. Undeclared columns are ignored.
    """

    def __init__(
        self,
        sources: Sources,
        output: str,
        name: str,
        key_columns: Mapping[str, str | None],
    ):
        self._sources, self._keys = sources, key_columns
        self._files = ProcessedFileTracker(
            sources, output, f"{name}_files", list(key_columns)
        )
        self._hashes = StoredTable(
            sources.spark, output, f"{name}_hashes", partition_by="part"
        )

    @contextmanager
    def pending(self) -> Iterator[Revision]:
        """Yield the pending changes. They are stored with the new hashes and stay pending until a block succeeds."""
        increment = self._files.pending()
        has_state = self._hashes.exists()
        # After an interrupted run the hashes may be ahead of the file listing, so the listing cannot be trusted.
        full_scan_tables = (
            increment.rewritten if has_state and not self._due() else set(self._keys)
        )
        hash_dfs = [
            self._hashed(self._sources, table) for table in sorted(full_scan_tables)
        ]
        hash_dfs += [
            self._hashed(increment.sources, table)
            for table in sorted(increment.changed - full_scan_tables)
        ]
        if not has_state:
            metadata = {"due": sorted(full_scan_tables), "everything": True}
            self._hashes.replace(
                reduce(DataFrame.union, hash_dfs), notes=metadata, rebalance=False
            )
        elif hash_dfs:
            self._compare(
                materialize(reduce(DataFrame.union, hash_dfs)), full_scan_tables
            )
        self._files.acknowledge(increment)
        yield self._revision()
        if self._due():
            self._hashes.mark(notes={"due": [], "everything": False})

    def _due(self) -> list[str]:
        return self._hashes.notes()["due"]

    def _hashed(self, sources: Sources, table: str) -> DataFrame:
        columns = sources.columns(table)
        # Spark's hash skips nulls, so without null flags it would miss a value moving to an adjacent null column.
        hash_args = ", ".join(f"{column}, isnull({column})" for column in columns)
        return sources.read(table, *columns).selectExpr(
            f"{_hash_partition_id(table)}L AS part",
            f"bigint({self._keys[table] or 'NULL'}) AS key",
            f"xxhash64({hash_args}) AS hash",
        )

    def _compare(self, new_hashes: DataFrame, full_scan_tables: set[str]) -> None:
        """Store the changed keys and the new hashes. ``new_hashes`` covers every row of ``full_scan_tables``."""
        old_hashes = self._hashes.read(map(_hash_partition_id, full_scan_tables))
        union_df = new_hashes.withColumn("balance", lit(1)).unionByName(
            old_hashes.withColumn("balance", lit(-1))
        )
        diff_df = (
            union_df.groupBy(*new_hashes.columns)
            .agg(F.sum("balance").alias("balance"))
            .filter("balance != 0")
        )
        keys_df, metrics = materialize_with_metrics(
            diff_df.select("part", "key").distinct(), parts="collect_set(part)"
        )
        changed_tables = {
            table
            for table in self._keys
            if _hash_partition_id(table) in metrics["parts"]
        }
        if not changed_tables:
            return
        full_refresh = self._hashes.notes()["everything"] or any(
            self._keys[table] is None for table in changed_tables
        )
        pending_df = keys_df.selectExpr(
            f"{_PENDING_MARKER}L AS part", "key", "part AS hash"
        )
        self._hashes.replace_partitions(
            new_hashes.filter(col("part").isin(metrics["parts"])).union(pending_df),
            [
                *map(_hash_partition_id, changed_tables & full_scan_tables),
                *([] if self._due() else [_PENDING_MARKER]),
            ],
            notes={
                "due": sorted(changed_tables.union(self._due())),
                "everything": full_refresh,
            },
        )
        self._hashes.compact()

    def _revision(self) -> Revision:
        if self._hashes.notes()["everything"]:
            return Revision({}, everything=True)

        def read_pending_keys(table: str) -> DataFrame:
            df = self._hashes.read([_PENDING_MARKER]).filter(
                f"hash = {_hash_partition_id(table)} AND key IS NOT NULL"
            )
            return df.select("key").distinct().toDF(self._keys[table])

        return Revision({table: read_pending_keys(table) for table in self._due()})


def _hash_partition_id(table: str) -> int:
    """Return the partition id for a table's hashes. Pending keys store this id in their ``hash`` column."""
    return crc32(table.encode())
