"""Helpers to write source tables and compare results against their SQL definitions."""

from __future__ import annotations

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from zonewise.definitions import get_definition_steps
from zonewise.sources.catalog import SCHEMAS
from zonewise.sources.tables import StoredTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(table: str, rows) -> pa.Table:
    """Convert tuples or dicts to an Arrow table with the source table's schema. Timestamps may be ISO strings."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()
    )
    records = [
        dict(row) if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if SCHEMAS[table][name] == "timestamp_ntz" and isinstance(value, str):
                record[name] = datetime.fromisoformat(value)
    return pa.Table.from_pylist(records, schema)


def append_source_file(folder: Path, table: str, rows) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
    )


class SampleDataset:
    """A directory of source tables that can also be queried with DuckDB."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self._connection = None

    @classmethod
    def of(cls, folder: Path, **tables) -> SampleDataset:
        """Create a dataset from the given tables, writing all other source tables empty."""
        for table in SCHEMAS:
            append_source_file(folder, table, tables.get(table, []))
        return cls(folder)

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def connect(self) -> duckdb.DuckDBPyConnection:
        """Open an in-process DuckDB connection with a view for each table."""
        connection = duckdb.connect()
        for table in SCHEMAS:
            path = self.folder / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection

    def expected(self, name: str) -> pa.Table:
        """Return the result of a SQL definition. Steps shared between definitions are computed only once."""
        self._connection = self._connection or self.connect()
        for step, sql in get_definition_steps(name).items():
            self._connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS\n{sql}")
        return self._connection.table(name).to_arrow_table()


def sorted_rows(result) -> list[tuple]:
    """Return the sorted rows of a DataFrame or Arrow table. Floats are the last sort keys, to tolerate rounding errors."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_rows(result, expected: pa.Table) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], actual.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-8)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


@contextmanager
def partitions_read():
    """Record the partitions read from stored tables, keyed by table name. ``None`` marks a full table scan."""
    original_read = StoredTable.read
    partitions_by_table = defaultdict(set)

    def read_spy(table, partitions=None, **kwargs):
        partitions_by_table[table.name].update(
            [None] if partitions is None else map(str, partitions)
        )
        return original_read(table, partitions, **kwargs)

    with patch.object(StoredTable, "read", read_spy):
        yield partitions_by_table


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
