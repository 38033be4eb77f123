"""Tests that incremental loads into stored tables lose no data and read and rewrite only the affected partitions."""

from pathlib import Path
from unittest.mock import patch

from tests.support.tables import (
    SampleDataset,
    assert_same_rows,
    append_source_file,
    sorted_rows,
)
from tests.support.town import EARLY, TABLES, build_town, lat, lon
from zonewise.plans.addresses.grading import lookup_batch_addresses
from zonewise.plans.incidents.maintenance import incident_mart_merge
from zonewise.plans.relocation import ADDRESS_CHANGE_SCHEMA, propagate_address_changes
from zonewise.sources.catalog import Sources
from zonewise.sources.tables import StoredTable
from zonewise.streaming.vouchers import stream_latest_award


def test_late_arriving_link_merges_only_its_id_range_and_date_partition(
    spark, tmp_path
):
    town = build_town(tmp_path / "in")
    output = str(tmp_path / "out")

    def run_merge():
        return incident_mart_merge(
            spark, town.path, output, cutoffs=[], ids_per_range=10, month_bytes=100
        )

    run_merge()
    commits = set(Path(output).rglob("*.json"))
    run_merge()
    assert set(Path(output).rglob("*.json")) == commits

    append_source_file(town.folder, "atendimentonatureza", [(48, 1, "2026-10-09")])
    with patch.object(
        StoredTable, "read", autospec=True, side_effect=StoredTable.read
    ) as read_spy:
        merged_df = run_merge()
    assert_same_rows(
        merged_df.drop("inserted_in", "updated_in"), town.expected("incident_mart")
    )
    assert [
        call.args[1]
        for call in read_spy.call_args_list
        if call.args[0].name == "incident_ledger"
    ] == [["4"], ["4"]]
    mart = StoredTable(spark, output, "incident_mart_merged", "data_ocorrencia")
    assert mart.last_written() == ["2026-05-05"]

    append_source_file(town.folder, "atendimentonatureza", [(48, 1, "2026-12-01")])
    run_merge()
    assert mart.last_batch() == 2


def test_batch_lookup_pushes_down_address_id_range(spark, town):
    batch_df = spark.createDataFrame([(3,), (5,), (None,)], "enderecoid long")
    result_df = lookup_batch_addresses(batch_df, Sources(spark, town.path)).select("id")
    assert (
        "GreaterThanOrEqual(id,3), LessThanOrEqual(id,5)"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_rows(result_df) == [(3,), (5,)]


def test_catalog_stream_rewrites_only_ranges_whose_latest_award_changed(
    spark, tmp_path
):
    initial_rows = [
        (child_id, child_id, "2026-03-01", "Contemplado", EARLY)
        for child_id in range(40)
    ]
    dataset = SampleDataset.of(tmp_path / "in", valecrechehistorico=initial_rows)
    output = str(tmp_path / "out")
    spark.sql("CREATE NAMESPACE lake")
    spark.catalog.createTable(
        "lake.valecrechehistorico", f"{dataset.path}/valecrechehistorico.parquet"
    )
    stream_latest_award(spark, "catalog:lake", output, ids_per_range=10)

    older = (91, 15, "2026-02-01", "Contemplado", EARLY)
    newer = (92, 25, "2026-04-01", "Contemplado", EARLY)
    append_source_file(
        dataset.folder, "valecrechehistorico", [initial_rows[5], older, newer]
    )
    awards_df = stream_latest_award(spark, "catalog:lake", output, ids_per_range=10)
    assert sorted_rows(awards_df.select("criancaid", "intencaovagaid")) == [
        (n, 92 if n == 25 else n) for n in range(40)
    ]
    assert StoredTable(spark, output, "latest_award", "id_range").last_written() == [
        "2"
    ]


def test_propagated_address_changes_match_full_rebuild(spark, town, tmp_path):
    # The moves cover entering an overlap in both layers, leaving an overlap and the town, and gaining coordinates.
    moves = {1: (lat(3.5), lon(3.5)), 4: (lat(50), lon(50)), 18: (lat(1), lon(6))}
    repairs = dict.fromkeys((20, 21, 22), (lat(1.5), lon(1.5)))
    changes_path = str(tmp_path / "changes")
    output = str(tmp_path / "out")
    spark.createDataFrame(
        [(n, *point) for n, point in moves.items()] * 2, list(ADDRESS_CHANGE_SCHEMA)
    ).write.parquet(changes_path)
    propagate_address_changes(spark, town.path, output)
    first_df, rerun_df = (
        propagate_address_changes(spark, town.path, output, changes=changes_path)
        for _ in range(2)
    )
    assert_same_rows(rerun_df, first_df.toArrow())
    relocated_children = first_df.filter(
        "relocated AND target != 'incidents'"
    ).collect()
    assert {row.record_id for row in relocated_children} == {1, 21, 4, 27, 18}

    updated_addresses = [
        (*row[:4], *map(str, (moves | repairs).get(row[0], row[4:])))
        for row in TABLES["endereco"]
    ]
    rebuilt = build_town(tmp_path / "rebuilt", endereco=updated_addresses)
    for name in ("incident_mart", "childcare_mart"):
        assert_same_rows(
            StoredTable(spark, output, name).read(), rebuilt.expected(name)
        )
