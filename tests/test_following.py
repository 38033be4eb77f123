"""Tests for syncing published marts by partition and preserving coordinate corrections across recomputation."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.support.stops import Stopped
from tests.support.tables import assert_same_rows, sorted_rows
from tests.support.town import TABLES, address, build_town, lat, lon
from zonewise.plans.addresses.grading import addresses
from zonewise.plans.childcare.cohorts import COHORT_COLUMNS
from zonewise.plans.corrections import CorrectedAddresses
from zonewise.plans.incidents.maintenance import incident_mart_backfill
from zonewise.plans.incidents.mart import MART_COLUMNS
from zonewise.plans.nightly import nightly_mart_update
from zonewise.plans.relocation import get_changed_addresses, propagate_address_changes
from zonewise.sources.catalog import Sources
from zonewise.sources.publishing import ExternalTable, ForeignTableError
from zonewise.sources.tables import StoredTable

CHANGES_SCHEMA = "id long, latitude double, longitude double"


def visits(spark, *rows):
    return spark.sql(
        f"SELECT *, 0 AS _hidden FROM VALUES {', '.join(map(str, rows))} AS visits (week, note)"
    )


def read_in_new_session(spark, name):
    return sorted_rows(spark.newSession().table(name))


def fail_on_sql(spark, substrings):
    """Patch ``spark.sql`` to raise ``Stopped`` on statements containing all of ``substrings``."""
    original_sql = spark.sql

    def run_or_fail(statement):
        if all(substring in statement for substring in substrings):
            raise Stopped(statement)
        return original_sql(statement)

    return patch.object(spark, "sql", run_or_fail)


def test_sync_updates_only_changed_partitions_without_touching_files(spark, tmp_path):
    stored = StoredTable(
        spark, str(tmp_path / "my marts"), "visits", partition_by="week"
    )
    table = ExternalTable(spark, "followed", "visits")
    stored.replace(visits(spark, (1, "a"), (2, "b"), (3, "c")))
    assert table.follow(stored) == ["1", "2", "3"]
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"

    stored.replace_partitions(visits(spark, (2, "B"), (4, "d")), [2, 3, 4])
    files = set(tmp_path.rglob("*"))
    assert read_in_new_session(spark, table.name) == [("a", 1), ("b", 2), ("c", 3)]
    with fail_on_sql(spark, ["SET LOCATION"]), pytest.raises(Stopped):
        table.follow(stored)
    assert read_in_new_session(spark, table.name) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    assert (table.follow(stored), table.follow(stored)) == (["2", "3"], [])
    assert (
        read_in_new_session(spark, table.name)
        == sorted_rows(table.read())
        == [("B", 2), ("a", 1), ("d", 4)]
    )
    assert set(tmp_path.rglob("*")) == files

    stored.replace(visits(spark, (1, "a")).limit(0))
    assert (table.follow(stored), read_in_new_session(spark, table.name)) == (
        ["1", "2", "4"],
        [],
    )


def test_table_layout_change_is_atomic(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), "visits", partition_by="week")
    table = ExternalTable(spark, "laid_out", "visits")
    columns = {"note": "string", "week": "int"}
    stored.replace(visits(spark, (1, "stored")))
    table.replace(visits(spark, (9, "copied")), columns)
    with fail_on_sql(spark, ["_draft_", "RENAME"]), pytest.raises(Stopped):
        table.follow(stored)
    assert read_in_new_session(spark, table.name) == [("copied", 9)]
    table.follow(stored)
    assert read_in_new_session(spark, table.name) == [("stored", 1)]
    table.replace(visits(spark, (8, "again")), columns)
    assert (read_in_new_session(spark, table.name), sorted_rows(stored.read())) == (
        [("again", 8)],
        [(1, "stored")],
    )
    assert [
        entry.name
        for entry in spark.catalog.listTables("laid_out")
        if not entry.isTemporary
    ] == ["visits"]

    spark.range(1).write.saveAsTable("laid_out.theirs")
    with pytest.raises(ForeignTableError):
        ExternalTable(spark, "laid_out", "theirs").follow(stored)
    stored.append(visits(spark, (1, "more")))
    with pytest.raises(ValueError, match="one load"):
        table.follow(stored)


def test_correction_applies_until_source_coordinates_change(spark, town, tmp_path):
    def make_address_sources(*points):
        rows = [
            (address_id, "Ilha", None, *point)
            for address_id, point in enumerate(points)
        ]
        raw_df = spark.createDataFrame(
            rows,
            "id long, bairro string, cep string, latitude string, longitude string",
        )
        sources = Sources(spark, town.path).replacing(endereco=raw_df)
        return sources, CorrectedAddresses(sources, str(tmp_path), ids_per_range=2)

    sources, corrected = make_address_sources(
        ("1,5", "2"), ("junk", None), ("3", "4"), ("5", "6"), ("7", "8")
    )
    changes = [
        (0, 0.1 + 0.2, -1e-9),
        (1, 10.0, 11.0),
        (2, 12.0, 13.0),
        (3, None, None),
        (99, 0.0, 0.0),
        (None, 0.0, 0.0),
    ]
    changed_df = get_changed_addresses(
        spark.createDataFrame(changes * 2, CHANGES_SCHEMA), sources
    )
    assert (
        corrected.record(changed_df.limit(0)),
        corrected.record(changed_df),
        corrected.record(changed_df),
    ) == (0, 4, 0)
    corrected.record(
        get_changed_addresses(
            spark.createDataFrame([(1, 20.0, 21.0)], CHANGES_SCHEMA), sources
        )
    )
    assert (corrected.table.version(), corrected.table.last_written()) == (2, ["0"])

    _, reloaded = make_address_sources(
        (" 1.50", "2e0"), (None, None), ("3", "40"), ("5", "6"), ("7", "8")
    )
    expected = [
        (0, 0.1 + 0.2, -1e-9),
        (1, 20, 21),
        (2, 3, 40),
        (3, None, None),
        (4, 7, 8),
    ]
    for result_df in (
        addresses(reloaded.sources()),
        reloaded.cleaned(spark.range(9).toDF("enderecoid")),
    ):
        assert (
            sorted(result_df.select("id", "latitude", "longitude").collect())
            == expected
        )


def test_published_marts_preserve_corrections_across_updates_rebuilds_and_backfills(
    spark, town, tmp_path
):
    output = str(tmp_path / "out")
    changes_path = str(tmp_path / "changes")
    spark.createDataFrame([(1, lat(1.5), lon(1.5))], CHANGES_SCHEMA).write.parquet(
        changes_path
    )
    updated_addresses = [
        address(1, row[2], 1.5, 1.5, row[3]) if row[0] == 1 else row
        for row in TABLES["endereco"]
    ]
    rebuilt = build_town(tmp_path / "moved", endereco=updated_addresses)

    def run_nightly_update(*days):
        nightly_mart_update(spark, town.path, output, days, publish_to="nightly")

    def assert_published_marts_match_rebuild():
        for name, columns in (
            ("incident_mart", MART_COLUMNS),
            ("childcare_mart", COHORT_COLUMNS),
        ):
            assert (
                rebuilt.expected(name).to_pandas().latitude.sum()
                != town.expected(name).to_pandas().latitude.sum()
            )
            assert_same_rows(
                spark.newSession().table(f"nightly.{name}").select(*columns),
                rebuilt.expected(name),
            )

    propagate_address_changes(
        spark, town.path, output, date(2025, 12, 31), changes_path, publish_to="nightly"
    )
    run_nightly_update(date(2026, 3, 4), date(2026, 9, 30))
    assert_published_marts_match_rebuild()
    incident_mart_backfill(
        spark,
        town.path,
        output,
        months=[date(2026, n, 1) for n in (1, 3, 9)],
        publish_to="nightly",
    )
    assert_published_marts_match_rebuild()
    assert (
        ExternalTable(spark, "nightly", "incident_mart").follow(
            StoredTable(spark, output, "incident_mart")
        )
        == []
    )
