"""Coordinate corrections persisted alongside the marts to override outdated source values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from zonewise.functions.address import coordinate
from zonewise.operators.partitioning import IDS_PER_RANGE, id_range
from zonewise.operators.spatial_join import POINT
from zonewise.plans.addresses.grading import AddressLookup, read_raw_addresses
from zonewise.sources.catalog import Sources
from zonewise.sources.tables import StoredTable

CORRECTIONS_TABLE = "corrected_points"


class CorrectedAddresses(AddressLookup):
    """Address lookup that overrides source coordinates with the ``corrected_points`` table in ``output``.

    Each correction stores the original point in ``replaced`` and applies only while the parsed source coordinates
    still match it, so a later update in the source takes precedence. The table is partitioned by address ID range
    and keeps the ``ids_per_range`` it was created with.
    """

    def __init__(
        self, sources: Sources, output: str, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(sources)
        self.table = StoredTable(
            sources.spark, output, CORRECTIONS_TABLE, partition_by="id_range"
        )
        self._notes = {"ids_per_range": ids_per_range, **self.table.notes()}
        self._range = id_range("id", self._notes["ids_per_range"])

    def record(self, moved_addresses_df: DataFrame) -> int:
        """Upsert new or changed corrections from :func:`get_moved_addresses` and return the number of rows written."""
        corrections_df = moved_addresses_df.select(
            "id", struct(*POINT).alias("corrected"), "replaced", self._range
        )
        if self.table.exists():
            corrections_df = corrections_df.subtract(self._near(moved_addresses_df))
        return (
            0
            if corrections_df.isEmpty()
            else self.table.upsert(corrections_df, "id", notes=self._notes)
        )

    def typed(self, batch_df: DataFrame) -> DataFrame:
        """Return a batch's raw addresses with corrections applied, reading only the relevant buckets and partitions."""
        raw_addresses_df = super().typed(batch_df)
        return (
            _apply_point_corrections(
                raw_addresses_df, self._near(batch_df.selectExpr("enderecoid AS id"))
            )
            if self.table.exists()
            else raw_addresses_df
        )

    def sources(self) -> Sources:
        """Return the sources with all corrections applied."""
        if not self.table.exists():
            return self._sources
        return self._sources.replacing(
            endereco=_apply_point_corrections(
                read_raw_addresses(self._sources), self.table.read()
            )
        )

    def _near(self, addresses_df: DataFrame) -> DataFrame:
        return self.table.read(
            row.id_range
            for row in addresses_df.select(self._range).distinct().collect()
        )


def get_moved_addresses(moves_df: DataFrame, sources: Sources) -> DataFrame:
    """Return the cleaned addresses in ``moves_df`` with their new coordinates and the original point in ``replaced``.

    ``moves_df`` must be materialized and contain one row per address ID.
    """
    addresses_df = AddressLookup(sources).cleaned(
        moves_df.selectExpr("id AS enderecoid")
    )
    return (
        addresses_df.withColumn("replaced", struct(*POINT))
        .drop(*POINT)
        .join(moves_df, "id")
    )


def _apply_point_corrections(
    raw_addresses_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    correction_applies = col("replaced") == struct(
        *(coordinate(axis).alias(axis) for axis in POINT)
    )
    coordinate_columns = {
        axis: when(correction_applies, col("corrected")[axis].cast("string")).otherwise(
            col(axis)
        )
        for axis in POINT
    }
    return (
        raw_addresses_df.join(corrections_df, "id", "left")
        .withColumns(coordinate_columns)
        .select(*raw_addresses_df.columns)
    )
