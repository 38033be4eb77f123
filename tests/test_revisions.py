"""Tests for row-level change detection on re-exported lookup tables and the resulting incremental mart updates."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support.stops import Stopped
from tests.support.tables import (
    SampleDataset,
    to_arrow_table,
    assert_same_rows,
    append_source_file,
    sorted_rows,
)
from tests.support.town import TABLES, address, build_town
from zonewise.plans.incidents.maintenance import incident_mart_merge
from zonewise.plans.incidents.mart import MART_COLUMNS
from zonewise.plans.nightly import nightly_mart_update
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Sources
from zonewise.sources.revisions import ChangeTracker
from zonewise.sources.tables import StoredTable
from zonewise.streaming.incidents import stream_incident_mart

INCIDENT_MARTS = ("incident_mart", "incident_mart_merged", "incident_mart_live")


def overwrite_source_files(dataset, **tables):
    """Overwrite the first file of each table."""
    for table, rows in tables.items():
        pq.write_table(
            to_arrow_table(table, rows),
            dataset.folder / f"{table}.parquet" / "part-0000.parquet",
        )


def test_changed_keys_are_reported_once_and_stay_pending_after_failure(spark, tmp_path):
    children = [
        (1, 7, 10, None),
        (2, None, 20, None),
        (3, 7, 30, None),
        (4, 7, 40, None),
        (5, None, 50, None),
    ]
    dataset = SampleDataset.of(
        tmp_path / "in", crianca=children, natureza=[(1, "Roubo", True)]
    )
    key_columns = {"crianca": "enderecoid", "natureza": None}

    def detect_changes(fail=False):
        with ChangeTracker(
            Sources(spark, dataset.path), str(tmp_path / "out"), "seen", key_columns
        ).pending() as changes:
            if fail:
                raise Stopped
            return changes.everything or [
                key
                for keys_df in changes.keys.values()
                for (key,) in sorted_rows(keys_df)
            ]

    assert detect_changes() is True
    overwrite_source_files(
        dataset, crianca=children[::-1], natureza=[(1, "Roubo", True)]
    )
    assert detect_changes() == []

    # Covers a changed key, a value moved to a null column, a deleted row, a duplicate row and a null key.
    revised_children = [
        (1, 7, 11, None),
        (None, 2, 20, None),
        *[children[3]] * 2,
        children[4],
        (6, 7, None, None),
    ]
    overwrite_source_files(dataset, crianca=revised_children)
    with pytest.raises(Stopped):
        detect_changes(fail=True)
    append_source_file(dataset.folder, "crianca", [(8, 7, 80, None)])
    assert detect_changes() == [10, 11, 20, 30, 40, 80]

    append_source_file(dataset.folder, "crianca", [(9, 7, 90, None)])
    assert detect_changes() == [90]
    overwrite_source_files(dataset, crianca=revised_children[1:])
    assert detect_changes() == [11]
    overwrite_source_files(dataset, natureza=[])
    assert detect_changes() is True


def test_tracker_diffs_non_file_source_and_skips_writes_when_unchanged(spark, tmp_path):
    def detect_changes(num_rows):
        natures_df = spark.range(num_rows).selectExpr(
            "id", "'Roubo' AS nomenatureza", "rand() AS undeclared"
        )
        sources = Sources(spark, "catalog:nowhere").replacing(natureza=natures_df)
        with ChangeTracker(
            sources, str(tmp_path), "seen", {"natureza": "id"}
        ).pending() as changes:
            return {
                table: sorted_rows(keys_df) for table, keys_df in changes.keys.items()
            }

    detect_changes(3)
    files_before = set(tmp_path.rglob("*"))
    assert detect_changes(3) == {} and set(tmp_path.rglob("*")) == files_before
    assert detect_changes(2) == {"natureza": [(2,)]}


def test_all_marts_apply_reexported_tables_without_full_rebuild(spark, tmp_path):
    moved_address = address(1, "Ilha", 3.5, 3.5)
    modified_tables = {
        "endereco": [
            moved_address,
            *(row for row in TABLES["endereco"] if row[0] not in (1, 4)),
        ],
        "crianca": [row for row in TABLES["crianca"] if row[0] != 2],
        "intencaovaga": [
            (row[0], 5, *row[2:]) if row[1] == 3 else row
            for row in TABLES["intencaovaga"]
        ],
        "intencaovagaunidade": [
            row for row in TABLES["intencaovagaunidade"] if row[1] not in (6, 7)
        ],
        "dim_geometria": TABLES["dim_geometria"][::-1],
    }
    town = build_town(tmp_path / "in")
    output = str(tmp_path / "out")
    mart_names = (*INCIDENT_MARTS, "childcare_mart")

    def update_and_verify_marts():
        run_concurrently(
            spark,
            partial(
                nightly_mart_update,
                spark,
                town.path,
                output,
                [date(2026, 9, 30)],
                ids_per_range=10,
            ),
            partial(incident_mart_merge, spark, town.path, output, cutoffs=[]),
            partial(stream_incident_mart, spark, town.path, output),
        )
        dataset = SampleDataset(town.folder)
        tables = {name: StoredTable(spark, output, name) for name in mart_names}
        for name in INCIDENT_MARTS:
            assert_same_rows(
                tables[name].read().select(*MART_COLUMNS),
                dataset.expected("incident_mart"),
            )
        assert_same_rows(
            tables["childcare_mart"].read(), dataset.expected("childcare_mart")
        )
        return [
            {load for loads in table.load_sizes().values() for load in loads}
            for table in tables.values()
        ]

    loads_before = update_and_verify_marts()
    for exported_tables in (
        modified_tables,
        {table: TABLES[table] for table in modified_tables},
    ):
        overwrite_source_files(town, **exported_tables)
        loads_after = update_and_verify_marts()
        assert all(
            old & new and old != new for old, new in zip(loads_before, loads_after)
        )
        loads_before = loads_after
