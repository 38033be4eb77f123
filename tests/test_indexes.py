"""Tests for persisted data that speeds up later jobs: zone indexes, bucketed addresses and the marts' address index."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.tables import (
    SampleDataset,
    assert_same_rows,
    configured,
    append_source_file,
    partitions_read,
)
from tests.support.town import TABLES, address, block, build_town, feature, lat, lon
from zonewise.plans.address_index import AddressIndex
from zonewise.plans.addresses.grading import AddressLookup, locate_addresses
from zonewise.plans.addresses.names import alias_table
from zonewise.plans.childcare.mart import childcare_mart
from zonewise.plans.incidents.mart import incident_mart
from zonewise.plans.relocation import (
    ADDRESS_CHANGE_SCHEMA,
    get_changed_addresses,
    relocate_children,
    relocate_incidents,
)
from zonewise.session import run_concurrently
from zonewise.sources.buckets import NAMESPACE
from zonewise.sources.catalog import Sources
from zonewise.sources.derived import INDEX_DIR_CONF_KEY, BuildCache
from zonewise.sources.tables import StoredTable
from zonewise.sources.zone_indexes import STORE_ZONES_CONF_KEY, content_hash
from zonewise.workspace import materialize


@pytest.fixture
def builds(spark, tmp_path):
    """Configure an empty index directory and yield a function that lists its builds of a given kind."""
    with configured(spark, {INDEX_DIR_CONF_KEY: str(tmp_path / "indexes")}):
        yield lambda kind: sorted((tmp_path / "indexes" / kind).glob("*/*.json"))


def test_zone_index_is_reused_until_boundaries_change(spark, tmp_path, builds):
    zones = TABLES["dim_geometria"]
    versions = [
        ("first", zones, 1),
        ("in other files and order", zones[::-1], 1),
        ("another layer changed", zones[:-1], 1),
        (
            "a border moved",
            [feature("bairros", 1, "ÁGUA FRIA", block(0, 0, 2, 4)), *zones[1:]],
            2,
        ),
    ]
    for name, features, expected_builds in versions:
        town = build_town(tmp_path / name, dim_geometria=features)
        assert_same_rows(
            locate_addresses(spark, town.path), town.expected("locate_addresses")
        )
        assert len(builds("zones")) == expected_builds


def test_zone_index_persistence_can_be_disabled(spark, town, builds):
    with configured(spark, {STORE_ZONES_CONF_KEY: "false"}):
        assert_same_rows(
            locate_addresses(spark, town.path), town.expected("locate_addresses")
        )
    assert builds("zones") == []


def test_content_hash_is_sensitive_to_duplicates_and_null_position(spark):
    tables = [[], [("a", None)], [(None, "a")], [("a", None)] * 2, [("a", None)] * 3]
    assert len(
        {
            content_hash(spark.createDataFrame(rows, "x string, y string"))
            for rows in tables
        }
    ) == len(tables)


def test_build_cache_ignores_incomplete_or_corrupt_builds(spark, builds):
    def write_build(path, fail=False):
        Path(urlparse(path).path).mkdir(parents=True)
        Path(urlparse(path).path, "part").write_text("cells")
        return {"cells": 1 / (not fail)}

    cache = BuildCache(spark, "trial", "key")
    with pytest.raises(ZeroDivisionError):
        cache.add(lambda path: write_build(path, fail=True))
    assert cache.latest() is None
    build = cache.add(write_build)
    assert (cache.latest(), BuildCache(spark, "trial", "other key").latest()) == (
        build,
        None,
    )
    Path(urlparse(build.path).path, "part").write_text("")
    assert cache.latest() is None


def test_sparse_id_lookup_does_not_shuffle_addresses(spark, tmp_path, builds):
    dataset = SampleDataset.of(
        tmp_path / "in",
        endereco=[address(n * 10**9, str(n), 1, 1) for n in range(3000)],
    )
    lookup = AddressLookup(Sources(spark, dataset.path))

    def run_lookup(step):
        result_df = lookup.typed(
            materialize(
                spark.range(0, 9000, step).selectExpr(
                    "id % 4500 * 1000000000 AS enderecoid"
                )
            )
        )
        assert sorted(int(row.bairro) for row in result_df.collect()) == list(
            range(0, 3000, step)
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return plan.partition("== Initial Plan ==")[0], result_df.rdd.getNumPartitions()

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (multi_id_plan, num_buckets), (single_id_plan, num_tasks) = run_lookup(
            2
        ), run_lookup(4500)
    plan_above_scan, bucketed_scan, _ = multi_id_plan.partition("Bucketed: true")
    assert (
        bucketed_scan
        and "SortMergeJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )
    assert len(re.findall(r"\bExchange", multi_id_plan)) == 1
    assert (
        "EqualTo(id,0)" in single_id_plan
        and "Join" not in single_id_plan
        and num_tasks == 1 < num_buckets
    )


def test_bucketed_addresses_stay_in_sync_with_source(spark, tmp_path, builds):
    dataset = SampleDataset.of(
        tmp_path / "in", endereco=[address(n, f"old {n}", 1, 1) for n in range(5000)]
    )
    batch_df = materialize(
        spark.createDataFrame(
            [(1,), (1,), (None,), (5000,), (6000,)], "enderecoid long"
        )
    )

    def get_names_and_build_count():
        rows = (
            AddressLookup(Sources(spark, dataset.path))
            .typed(batch_df)
            .orderBy("id")
            .collect()
        )
        return [row.bairro for row in rows], len(builds("endereco"))

    assert get_names_and_build_count() == (["old 1"], 1)
    spark.sql(f"DROP TABLE {NAMESPACE}.copy_{builds('endereco')[0].stem}")
    append_source_file(dataset.folder, "endereco", [address(5000, "late", 1, 1)])
    assert get_names_and_build_count() == (["old 1", "late"], 1)
    append_source_file(
        dataset.folder,
        "endereco",
        [address(n, f"new {n}", 1, 1) for n in range(6000, 9000)],
    )
    assert get_names_and_build_count() == (["old 1", "late", "new 6000"], 2)
    late_file = dataset.folder / "endereco.parquet" / "part-0001.parquet"
    pq.write_table(pq.read_table(late_file)[:0], late_file)
    assert get_names_and_build_count() == (["old 1", "new 6000"], 3)


def test_single_address_change_reads_and_rewrites_only_affected_partitions(
    spark, town, tmp_path
):
    sources = Sources(spark, town.path)
    output = str(tmp_path / "out")
    alias_table(spark, output).replace(
        spark.createDataFrame([("Moro Alto", "Morro alto")], ["typed", "target"])
    )
    changes_df = spark.createDataFrame(
        [(9, lat(50), lon(50))], list(ADDRESS_CHANGE_SCHEMA)
    )
    rebuilt = build_town(
        tmp_path / "moved",
        endereco=[
            address(9, r[2], 50, 50, r[3]) if r[0] == 9 else r
            for r in TABLES["endereco"]
        ],
    )
    *_, changed_addresses_df, expected_incidents = run_concurrently(
        spark,
        lambda: incident_mart(spark, sources, output, aliases=output),
        lambda: childcare_mart(spark, sources, output, ids_per_range=5),
        lambda: get_changed_addresses(changes_df, sources),
        lambda: incident_mart(spark, rebuilt.path, aliases=output).toArrow(),
    )
    assert expected_incidents.to_pandas().query(
        "atendimento_id == 9"
    ).bairro.tolist() == ["Morro alto"]

    cases = [
        ("incident_mart", relocate_incidents, "2026-01-01", expected_incidents),
        ("childcare_mart", relocate_children, "1", rebuilt.expected("childcare_mart")),
    ]
    for name, relocate, partition, expected in cases:
        index = AddressIndex(StoredTable(spark, output, name), ids_per_range=4)
        index.catch_up()
        with partitions_read() as scanned:
            assert relocate(index, changed_addresses_df, sources) > 0
            assert relocate(index, changed_addresses_df, sources) == 0
        assert (scanned[name], scanned[index.table.name]) == ({partition}, {"2"})
        assert (index.mart.version(), index.mart.last_written()) == (2, [partition])
        assert_same_rows(index.mart.read(), expected)


def test_address_index_refresh_reads_only_partitions_changed_by_other_writers(
    spark, tmp_path
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "_address long, month int").coalesce(1)

    mart = StoredTable(spark, str(tmp_path), "mart", "month")
    address_ids_df = spark.range(7, 8)
    mart.replace(make_df((7, 1), (7, 1), (8, 2), (None, 3)))
    assert AddressIndex(mart).partitions_of(address_ids_df) == ["1"]
    assert AddressIndex(mart).table.read().count() == 2
    mart.replace_partitions(make_df((7, 2)), [2])
    with partitions_read() as scanned:
        assert AddressIndex(mart).partitions_of(address_ids_df) == ["1", "2"]
    assert scanned["mart"] == {"2"}
    mart.replace(make_df((7, 3)))
    assert AddressIndex(mart).partitions_of(address_ids_df) == ["3"]
