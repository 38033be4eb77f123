"""Parquet output tables with atomic writes.

Spark's overwrite mode deletes a table before it knows that the new rows can be computed. Here, each
write goes to new directories ("loads") under ``_loads``, and a small commit file in ``_commits`` then
lists the loads that make up the table. A failed or interrupted run leaves the table unchanged, and
files from earlier runs are never modified or deleted. Readers skip names that begin with an
underscore, so reading the table directory directly cannot mix loads. Concurrent writers are not supported.

If ``zonewise.namespace`` is set in the session config, each write also points a catalog view with the
table's name at its current loads, for dashboards and SQL users.
"""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonewise.operators.columns import conform_to_schema, to_ddl
from zonewise.sources.compaction import (
    TARGET_FILE_BYTES,
    MIN_LOADS_PER_COMPACTION,
    select_loads_to_compact,
)
from zonewise.sources.files import Folder, escape_glob
from zonewise.workspace import materialize_with_metrics, observe_metrics

log = logging.getLogger(__name__)

NAMESPACE_CONF_KEY = "zonewise.namespace"

Partitions = Iterable[date | int | str]
CommitMetadata = Mapping[str, Any]
Transform = Callable[[DataFrame], DataFrame]

_EMPTY_COMMIT = {
    "version": 0,
    "batch": None,
    "partition_by": None,
    "folders": {},
    "notes": {},
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StoredTable:
    """A versioned Parquet table called ``name``, stored under the ``output`` directory.

    ``partition_by`` names the partition column, which must be a low-cardinality, non-null date or
    integer. If omitted, the existing partitioning is kept. Writes return the number of rows written.
    A write whose ``batch`` ID is already committed is skipped, which makes replays idempotent.
    ``notes`` is a small metadata mapping that is committed atomically with the rows.
    Columns whose names begin with an underscore are private to the jobs that maintain the table.

    Rows are shuffled so that each partition gets a few well-sized files, regardless of the number of upstream tasks.
    A writer whose tasks each hold only a few partitions can disable this with ``rebalance=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.output = output
        self.name = name
        self._folder = Folder(spark, f"{output}/{name}")
        self.path = self._folder.path
        self._loads = Folder(spark, f"{self.path}/_loads")
        latest_commit_file = self._folder.last_match("_commits/*.json")
        self._seen = (
            json.loads(self._folder.read_text(latest_commit_file))
            if latest_commit_file
            else _EMPTY_COMMIT
        )
        self.partition_by = partition_by or self._seen["partition_by"]

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._latest()["version"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def notes(self) -> CommitMetadata:
        """Return the latest commit metadata. Only :meth:`replace` clears it implicitly."""
        return self._latest()["notes"]

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch. Batches are committed in ascending order."""
        return self._latest()["batch"]

    def is_done(self, batch: int | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_batch_id = None if batch is None else self.last_batch()
        return last_batch_id is not None and batch <= last_batch_id

    def read(
        self, partitions: Partitions | None = None, private: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` or including the ``private`` columns."""
        commit = self._latest()
        return self._scan(
            commit,
            commit["folders"] if partitions is None else self._among(partitions),
            private,
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the loads removed since ``version`` and of those added, as ``(removed, added)``."""
        current_commit = self._latest()
        base_commit = (
            self._commit(version) if version else current_commit | {"folders": {}}
        )
        old_loads = set(base_commit["folders"])
        new_loads = set(current_commit["folders"])
        return self._scan(base_commit, old_loads - new_loads), self._scan(
            current_commit, new_loads - old_loads
        )

    def partitions_since(self, version: int) -> list[str]:
        """Return the partitions that contain rows written after ``version``."""
        new_loads = (
            load
            for load in self._latest()["folders"]
            if int(load.split("load=v")[-1].split("-")[0]) > version
        )
        return sorted(set(map(_parse_partition_value, new_loads)))

    def last_written(self) -> list[str]:
        """Return the partitions that received rows in the latest commit."""
        return self.partitions_since(self.version() - 1)

    def load_sizes(self) -> dict[str, dict[str, int]]:
        """Return the size in bytes of each load, grouped by partition."""
        sizes: dict[str, dict[str, int]] = defaultdict(dict)
        for folder, size in self._latest()["folders"].items():
            sizes[_parse_partition_value(folder)][folder] = size
        return sizes

    def locations(self) -> dict[str, list[str]]:
        """Return the full path of each load, grouped by partition."""
        return {
            part: [f"{self._loads.path}/{load}" for load in loads]
            for part, loads in self.load_sizes().items()
        }

    def stage(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize ``rows`` and return them with their distinct partition values."""
        staged, metrics = materialize_with_metrics(
            rows, partitions=f"collect_set(string({self.partition_by}))"
        )
        return staged, metrics["partitions"]

    def replace(
        self,
        rows: DataFrame,
        batch: int | None = None,
        notes: CommitMetadata | None = None,
        rebalance: bool = True,
    ) -> int:
        """Overwrite the entire table with ``rows``."""
        return self._write(
            rows, self._latest()["folders"], batch, notes or {}, rebalance
        )

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        notes: CommitMetadata | None = None,
        fold: Transform = _identity,
        rebalance: bool = True,
    ) -> int:
        """Append ``rows``, which must match the table's schema, then :meth:`compact` the table if needed."""
        row_count = self._write(rows, [], batch, notes, rebalance)
        self.compact(fold)
        return row_count

    def compact(
        self, fold: Transform = _identity, min_loads: int = MIN_LOADS_PER_COMPACTION
    ) -> int:
        """Merge the small loads of each partition with at least ``min_loads`` of them. ``fold`` may drop redundant rows."""
        partitions = self.load_sizes().values()
        to_compact = {
            load: sizes[load]
            for sizes in partitions
            for load in select_loads_to_compact(sizes, at_least=min_loads)
        }
        if not to_compact:
            return 0
        rows = fold(self._scan(self._latest(), to_compact, private=True))
        num_files = math.ceil(sum(to_compact.values()) / TARGET_FILE_BYTES)
        return self._write(
            rows if self.partition_by else rows.coalesce(num_files), to_compact
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Partitions,
        batch: int | None = None,
        notes: CommitMetadata | None = None,
    ) -> int:
        """Overwrite the given partitions with ``rows``. Partitions that receive no rows are emptied."""
        return self._write(rows, self._among(partitions), batch, notes)

    def accumulate(self, rows: DataFrame, fold: Transform, batch: int) -> int:
        """Merge ``rows`` into their partitions using ``fold``, an aggregation that can be reapplied to its own output."""
        staged, affected_partitions = self.stage(fold(rows))
        merged = (
            fold(self.read(affected_partitions).unionByName(staged))
            if self.exists()
            else staged
        )
        return self.replace_partitions(merged, affected_partitions, batch)

    def upsert(
        self,
        changes: DataFrame,
        key: str,
        batch: int | None = None,
        to_rows: Transform = _identity,
        notes: CommitMetadata | None = None,
    ) -> int:
        """Replace all existing rows whose ``key`` appears in ``changes`` with ``to_rows(changes)``.

        A key must not move between partitions. ``changes`` is evaluated exactly once, even if the batch
        is skipped, as stateful streams require.
        """
        changes, affected_partitions = self.stage(changes)
        if not self.exists():
            return self._write(to_rows(changes), [], batch, notes)
        if not affected_partitions:
            self.mark(batch, notes)
            return 0
        existing = self.read(affected_partitions, private=True)
        unchanged = existing.join(changes, key, "left_anti").select(*existing.columns)
        return self.replace_partitions(
            unchanged.unionByName(to_rows(changes)), affected_partitions, batch, notes
        )

    def mark(
        self, batch: int | None = None, notes: CommitMetadata | None = None
    ) -> None:
        """Commit a batch ID or new metadata without changing any rows."""
        if (batch, notes) != (None, None) and not self.is_done(batch):
            self._publish(self._latest(), batch=batch, notes=notes)

    def create_view(self, view_name: str) -> None:
        """Create or replace a catalog view over the current snapshot."""
        commit = self._latest()
        public_schema = {
            name: commit["columns"][name] for name in _public_columns(commit["columns"])
        }
        if commit["folders"]:
            loads_glob = (
                f"{escape_glob(self._loads.path)}/{{{','.join(commit['folders'])}}}"
            )
            columns = ", ".join(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in public_schema.items()
            )
            query = f"SELECT {columns} FROM parquet.`{loads_glob}` WITH ('basePath' = {self._loads.path!r})"
        else:
            columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in public_schema.items()
            )
            query = f"SELECT {columns} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def superseded(self) -> list[str]:
        """Return the load directories that the latest commit does not reference, for a retention job to delete."""
        on_disk = self._loads.glob("load=*") + self._loads.glob("*/load=*")
        return [
            f"{self._loads.path}/{folder}"
            for folder in sorted(set(on_disk) - set(self._latest()["folders"]))
        ]

    def _commit(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_commit_path(version)))

    def _latest(self) -> dict[str, Any]:
        while self._folder.has(_commit_path(self._seen["version"] + 1)):
            self._seen = self._commit(self._seen["version"] + 1)
        return self._seen

    def _among(self, partitions: Partitions) -> list[str]:
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self._latest()["folders"]
            if _parse_partition_value(folder) in partition_values
        ]

    def _scan(
        self, commit: Mapping[str, Any], folders: Iterable[str], private: bool = False
    ) -> DataFrame:
        if not commit["version"]:
            raise FileNotFoundError(f"table {self.path} has not been written yet")
        reader = self.spark.read.schema(to_ddl(commit["columns"])).option(
            "basePath", self._loads.path
        )
        rows = reader.parquet(*(f"{self._loads.path}/{folder}" for folder in folders))
        return rows.selectExpr(
            *(commit["columns"] if private else _public_columns(commit["columns"]))
        )

    def _write(
        self,
        rows: DataFrame,
        replaced_loads: Iterable[str],
        batch: int | None = None,
        notes: CommitMetadata | None = None,
        rebalance: bool = True,
    ) -> int:
        if self.is_done(batch):
            return 0
        previous_commit, replaced_loads = self._latest(), set(replaced_loads)
        retained_loads = {
            folder: size
            for folder, size in previous_commit["folders"].items()
            if folder not in replaced_loads
        }
        load_id = f"v{previous_commit['version'] + 1}-{uuid4().hex[:12]}"
        if retained_loads and previous_commit["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {previous_commit['partition_by']}, not {self.partition_by}"
            )
        if retained_loads:
            rows = conform_to_schema(
                rows, previous_commit["columns"], f"the addition to {self.name}"
            )

        output_df = (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by and rebalance
            else rows
        )
        observed_df, observation = observe_metrics(output_df, rows="count(*)")
        if self.partition_by:
            with_load_id = observed_df.withColumn("load", lit(load_id))
            with_load_id.write.parquet(
                self._loads.path, "append", [self.partition_by, "load"]
            )
            folders = self._loads.glob(f"*/load={load_id}")
        else:
            observed_df.write.parquet(f"{self._loads.path}/load={load_id}")
            folders = [f"load={load_id}"]

        layout = {"partition_by": self.partition_by, "columns": dict(rows.dtypes)}
        new_loads = {folder: self._loads.size(folder) for folder in folders}
        self._publish(
            previous_commit,
            batch=batch,
            notes=notes,
            folders=retained_loads | new_loads,
            **layout,
        )
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count

    def _publish(self, previous_commit: dict[str, Any], **updates: Any) -> None:
        version = previous_commit["version"] + 1
        commit = (
            previous_commit
            | {name: value for name, value in updates.items() if value is not None}
            | {"version": version}
        )
        self._folder.publish_text(
            _commit_path(version),
            json.dumps(commit),
            draft=f"_commits/{uuid4().hex}.draft",
        )
        if namespace := self.spark.conf.get(NAMESPACE_CONF_KEY, None):
            self.create_view(f"{namespace}.{self.name}")


def _commit_path(version: int) -> str:
    return f"_commits/{version:010}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/")[0].partition("=")[2]


def _public_columns(columns: Iterable[str]) -> list[str]:
    return [name for name in columns if not name.startswith("_")]
