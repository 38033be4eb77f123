"""Test that compacting small appends limits file count and write amplification while preserving rows."""

import math

import pytest

from tests.support.stops import Stopped, fail_on_write
from tests.support.tables import sorted_rows
from zonewise.plans.current import FactLog
from zonewise.sources.compaction import (
    TARGET_FILE_BYTES,
    MIN_LOADS_PER_COMPACTION,
    select_loads_to_compact,
)
from zonewise.sources.tables import StoredTable


def test_large_loads_are_not_compacted_with_small_loads():
    small_loads = {f"small {n}": 10 + n for n in range(MIN_LOADS_PER_COMPACTION)}
    assert select_loads_to_compact(
        small_loads | {"large": 1000, "full": TARGET_FILE_BYTES}
    ) == list(small_loads)
    assert (
        select_loads_to_compact(dict(list(small_loads.items())[1:]) | {"large": 1000})
        == []
    )
    assert (
        select_loads_to_compact(dict.fromkeys(small_loads, TARGET_FILE_BYTES))
        == select_loads_to_compact({})
        == []
    )


def test_write_amplification_is_logarithmic():
    num_appends = 10_000
    sizes = {}
    bytes_rewritten = 0
    for batch in range(num_appends):
        sizes[f"appended {batch}"] = 1
        if selected_loads := select_loads_to_compact(sizes):
            sizes[f"merged {batch}"] = sum(map(sizes.pop, selected_loads))
            bytes_rewritten += sizes[f"merged {batch}"]
        assert len(sizes) <= MIN_LOADS_PER_COMPACTION + math.log2(num_appends)
    assert bytes_rewritten <= num_appends * math.log2(num_appends)


def test_repeated_appends_are_compacted_without_rewriting_other_partitions(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "log", partition_by="part")
    table.append(spark.sql("SELECT -1 AS id, 0 AS part"))
    other_partition_files = table.read([0]).inputFiles()
    for batch in range(100):
        table.append(spark.sql(f"SELECT {batch // 2} AS id, 1 AS part"), batch)
    assert sorted_rows(table.read()) == [
        (-1, 0),
        *((batch // 2, 1) for batch in range(100)),
    ]
    assert len(table.read([1]).inputFiles()) < MIN_LOADS_PER_COMPACTION
    assert (table.read([0]).inputFiles(), table.last_batch()) == (
        other_partition_files,
        99,
    )


def test_failure_during_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "log")

    def append_all():
        for batch in range(MIN_LOADS_PER_COMPACTION):
            table.append(spark.range(3 * batch, 3 * batch + 3, numPartitions=3), batch)

    with fail_on_write("log", after=MIN_LOADS_PER_COMPACTION), pytest.raises(Stopped):
        append_all()
    before_retry_df = table.read()
    append_all()
    assert (
        sorted_rows(table.read())
        == sorted_rows(before_retry_df)
        == [(n,) for n in range(3 * MIN_LOADS_PER_COMPACTION)]
    )
    assert len(table.read().inputFiles()) == 1


def test_fact_log_keeps_earliest_duplicate_and_original_id_ranges(spark, tmp_path):
    for batch in range(MIN_LOADS_PER_COMPACTION):
        fact_log = FactLog(
            spark, str(tmp_path), "ledger", "id", ids_per_range=10 + batch
        )
        fact_log.record(spark.sql(f"SELECT 100L AS id, {batch // 4} AS fact"), batch)
    assert sorted_rows(fact_log.table.read()) == [(100, 0, 10, 0), (100, 1, 10, 4)]
