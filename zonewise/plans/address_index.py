"""Secondary index for looking up a stored mart's records by address without a full table scan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.operators.partitioning import IDS_PER_RANGE, id_range
from zonewise.sources.tables import StoredTable

# Private column that holds each row's address id in a stored mart.
ADDRESS_COLUMN = "_address"
ADDRESS_SELECT_EXPR = f"enderecoid AS {ADDRESS_COLUMN}"


class AddressIndex:
    """The ``<mart>_by_address`` table, which maps each address to the mart partitions that contain its records.

    There is one entry per address and partition regardless of record count, so hot addresses do not skew the
    index. It is range-partitioned by address id and keeps the ``ids_per_range`` it was created with. It tracks
    the last indexed mart version and, on use, reads only the partitions written since then, regardless of which
    job wrote them. A stale entry causes an unnecessary read but never an incorrect result.
    """

    def __init__(self, mart: StoredTable, ids_per_range: int = IDS_PER_RANGE):
        self.mart = mart
        self.table = StoredTable(
            mart.spark, mart.output, f"{mart.name}_by_address", partition_by="id_range"
        )
        self._notes = {"ids_per_range": ids_per_range, **self.table.notes()}
        self._range = id_range(ADDRESS_COLUMN, self._notes["ids_per_range"])

    def catch_up(self) -> None:
        """Index the partitions written since the last update, or rebuild the index if all of them changed."""
        version = self.mart.version()
        if self.table.is_done(version):
            return
        changed_partitions = self.mart.partitions_since(self.table.last_batch() or 0)
        records = self.mart.read(changed_partitions, private=True).filter(
            f"{ADDRESS_COLUMN} IS NOT NULL"
        )
        entries = records.selectExpr(
            ADDRESS_COLUMN, f"string({self.mart.partition_by}) AS part"
        ).distinct()
        if changed_partitions == self.mart.partitions_since(0):
            self.table.replace(entries.select("*", self._range), version, self._notes)
        else:
            self.table.append(
                entries.select("*", self._range), version, fold=lambda df: df.distinct()
            )

    def partitions_of(self, addresses: DataFrame) -> list[str]:
        """Return the mart partitions with records for any ``id`` in the materialized ``addresses``."""
        self.catch_up()
        address_ids = addresses.select("id").toDF(ADDRESS_COLUMN)
        id_ranges = [
            row.id_range for row in address_ids.select(self._range).distinct().collect()
        ]
        entries = self.table.read(id_ranges, private=True).join(
            address_ids, ADDRESS_COLUMN, "left_semi"
        )
        return sorted(row.part for row in entries.select("part").distinct().collect())

    def rows_at(self, addresses: DataFrame) -> DataFrame:
        """Return the mart's rows for the given addresses, including private columns."""
        candidates = self.mart.read(self.partitions_of(addresses), private=True)
        address_ids = addresses.select("id").toDF(ADDRESS_COLUMN)
        return skew_safe_join(
            candidates,
            address_ids,
            ADDRESS_COLUMN,
            "left_semi",
            find_hot_keys(candidates, ADDRESS_COLUMN),
        )

    @contextmanager
    def records_at(self, addresses: DataFrame) -> Iterator[DataFrame]:
        """Yield the result of :meth:`rows_at` for rewriting, then mark the index as up to date.

        The caller must not change any row's address or partition, because the rows are not reindexed.
        """
        yield self.rows_at(addresses)
        self.table.mark(self.mart.version())
