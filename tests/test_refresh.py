"""Tests for jobs that maintain stored tables: reruns, recovery after interruption and failure handling."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support.archives import make_geometry_archive
from tests.support.stops import Stopped, fail_on_write
from tests.support.tables import (
    SampleDataset,
    assert_same_rows,
    append_source_file,
    sorted_rows,
)
from tests.support.town import TABLES, build_town, feature
from zonewise.cli import main
from zonewise.plans.addresses.upkeep import address_correction_merge
from zonewise.plans.boundaries.coverage import boundary_revision_impact
from zonewise.plans.boundaries.loading import LAYERS, RejectedArchiveError
from zonewise.plans.childcare.cohorts import queue_cohort
from zonewise.plans.childcare.mart import childcare_mart, childcare_monthly_snapshots
from zonewise.plans.incidents.maintenance import (
    incident_mart_backfill,
    incident_mart_merge,
)
from zonewise.plans.incidents.mart import incident_mart
from zonewise.plans.refresh import full_refresh
from zonewise.sources.catalog import SCHEMAS
from zonewise.sources.normalized import union_boundary_dimensions
from zonewise.sources.tables import StoredTable


@pytest.mark.parametrize("place", ["city", "town"])
def test_refresh_and_revision_impact_use_delivered_boundaries(
    spark, request, tmp_path, place
):
    dataset = request.getfixturevalue(place)
    output = str(tmp_path / "out")
    summary_df = full_refresh(
        spark, dataset.path, output, publish_to=f"refreshed_{place}"
    )
    row_counts = {row[:2]: row.row_count for row in summary_df.collect()}

    dimension_df = union_boundary_dimensions(
        *(StoredTable(spark, output, layer.table).read() for layer in LAYERS)
    )
    features = dimension_df.select(*SCHEMAS["dim_geometria"]).toArrow().to_pylist()
    revised_dataset = SampleDataset.of(
        tmp_path / "revised",
        **{name: dataset.table(name) for name in SCHEMAS} | {"dim_geometria": features},
    )
    expected_counts = Counter(
        ("regions" if row["camada"] == "regionais" else "neighbourhoods", row["nome"])
        for row in features
    )
    for target, table in (
        ("incidents", "incident_mart"),
        ("childcare", "childcare_mart"),
    ):
        expected_mart = revised_dataset.expected(table)
        assert_same_rows(StoredTable(spark, output, table).read(), expected_mart)
        assert_same_rows(
            spark.newSession().table(f"refreshed_{place}.{table}"), expected_mart
        )
        expected_counts.update(
            (target, name) for name in expected_mart["bairro"].to_pylist()
        )
    assert row_counts == expected_counts

    old_zones, new_zones = (
        dict(
            sorted_rows(
                s.expected("address_verdicts").select(["id", "bairro_coordenada"])
            )
        )
        for s in (dataset, revised_dataset)
    )
    incident_counts, child_counts = (
        Counter({r["id"]: r["enderecoid"] for r in dataset.table(t)}.values())
        for t in ("atendimento", "crianca")
    )
    assert sorted_rows(boundary_revision_impact(spark, dataset.path)) == [
        (
            n,
            old_zones[n],
            new_zones[n],
            "entered" if not old_zones[n] else "moved" if new_zones[n] else "left",
            incident_counts[n],
            child_counts[n],
        )
        for n in old_zones
        if old_zones[n] != new_zones[n]
    ]


@pytest.mark.parametrize(
    "regions",
    [
        [],
        [
            make_geometry_archive(
                "sede/DIVISA_DE_REGIONAIS.zip", [], layer="regionais", prj=None
            )
        ],
    ],
)
def test_refresh_writes_nothing_unless_both_archives_are_valid(
    spark, tmp_path, regions
):
    town = build_town(
        tmp_path / "in", arquivo_limites=TABLES["arquivo_limites"][:1] + regions
    )
    with pytest.raises(RejectedArchiveError, match="sede/DIVISA_DE_REGIONAIS.zip"):
        full_refresh(spark, town.path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_refresh_resumes_after_failure(spark, town, tmp_path):
    with fail_on_write("childcare_mart"), pytest.raises(Stopped):
        full_refresh(spark, town.path, str(tmp_path))
    assert sorted_rows(full_refresh(spark, town.path, str(tmp_path))) == sorted_rows(
        full_refresh(spark, town.path)
    )


def test_incident_mart_is_sorted_and_overwrites_previous_run(spark, town, tmp_path):
    sort_keys = [
        (-row.data_ocorrencia.toordinal(), row.atendimento_id)
        for row in incident_mart(spark, town.path, str(tmp_path)).collect()
    ]
    assert sort_keys == sorted(sort_keys)
    assert [
        row.atendimento_id
        for row in incident_mart(spark, town.path, str(tmp_path), year=2025).collect()
    ] == [44]


def test_four_month_age_threshold_clamps_to_month_end(spark, town):
    born_31_october = "criancaid = 27"
    queue_dfs = [queue_cohort(spark, town.path, date(2026, 2, day)) for day in (27, 28)]
    assert [df.filter(born_31_october).count() for df in queue_dfs] == [0, 1]


@pytest.mark.parametrize("job", [incident_mart, childcare_mart])
def test_mart_fails_on_malformed_wkt(spark, tmp_path, job):
    town = build_town(
        tmp_path,
        dim_geometria=[feature("bairros", 3, "ILHA", geometry_wkt="POLYGON ((1 2, 3")],
    )
    with pytest.raises(Exception, match="malformed WKT in feature bairros/3"):
        job(spark, town.path)


def test_merge_resumes_after_failure_between_table_writes(spark, town, tmp_path):
    with fail_on_write("incident_mart_merged", after=2), pytest.raises(Stopped):
        incident_mart_merge(spark, town.path, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            incident_mart_merge(spark, town.path, str(tmp_path)),
            town.expected("incident_mart_merge"),
        )


def test_incremental_merge_upserts_new_records(spark, tmp_path):
    town = build_town(tmp_path / "in")
    output = str(tmp_path / "out")
    incident_mart_merge(spark, town.path, output, cutoffs=[])
    append_source_file(
        town.folder,
        "atendimentonatureza",
        [(48, 1, "2026-11-01"), (7, 5, "2026-11-01"), (4, 1, "2026-11-01")],
    )
    merged_df = incident_mart_merge(spark, town.path, output, cutoffs=[])
    history_df = merged_df.select("atendimento_id", "inserted_in", "updated_in")
    assert sorted_rows(history_df.filter("2 IN (inserted_in, updated_in)")) == [
        (7, 1, 2),
        (48, 2, None),
    ]
    assert_same_rows(
        merged_df.drop("inserted_in", "updated_in"), town.expected("incident_mart")
    )


def changed_partitions(spark, output, table, rerun):
    files_before = set(StoredTable(spark, output, table).read().inputFiles())
    rerun()
    return {
        Path(file).parent.parent.name
        for file in files_before
        ^ set(StoredTable(spark, output, table).read().inputFiles())
    }


def test_backfill_overwrites_only_selected_month_partitions(spark, town, tmp_path):
    def run_backfill():
        assert_same_rows(
            incident_mart_backfill(spark, town.path, str(tmp_path)),
            town.expected("incident_mart_backfill"),
        )

    run_backfill()
    partitions = changed_partitions(spark, tmp_path, "incident_mart", run_backfill)
    assert partitions == {"mes_ano=2026-08-01", "mes_ano=2026-09-01"}


def test_snapshot_rerun_overwrites_only_its_partition(spark, town, tmp_path):
    def rerun_february():
        summary_df = childcare_monthly_snapshots(
            spark, town.path, str(tmp_path), date(2026, 2, 28), months=1
        )
        assert_same_rows(summary_df, town.expected("childcare_monthly_snapshots"))

    childcare_monthly_snapshots(spark, town.path, str(tmp_path))
    assert changed_partitions(
        spark, tmp_path, "childcare_snapshots", rerun_february
    ) == {"run_date=2026-02-28"}


def test_correction_merge_is_idempotent_for_table_and_change_log(spark, town, tmp_path):
    expected = town.expected("address_correction_merge")
    with fail_on_write("endereco_corrigido", after=1), pytest.raises(Stopped):
        address_correction_merge(spark, town.path, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            address_correction_merge(spark, town.path, str(tmp_path)), expected
        )
        change_log_df = StoredTable(spark, str(tmp_path), "endereco_change_log").read()
        assert change_log_df.count() == sum(expected["corrected"].to_pylist())


def test_cli_passes_typed_options(spark, town, tmp_path):
    save_path = str(tmp_path / "labels")
    main(
        [
            "label_incidents",
            "--source",
            town.path,
            "--year",
            "2025",
            "--run-date",
            "2026-02-01",
            "--save",
            save_path,
        ]
    )
    assert [row.atendimento_id for row in spark.read.parquet(save_path).collect()] == [
        44
    ]
