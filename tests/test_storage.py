"""Tests for reading source tables and writing results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.support.tables import configured, sorted_rows
from zonewise.operators.columns import MissingColumnError
from zonewise.plans.addresses.grading import clean_addresses
from zonewise.sources.catalog import Sources
from zonewise.sources.normalized import (
    join_child_guardian,
    join_incident_channel,
    union_voucher_history,
)
from zonewise.sources.tables import NAMESPACE_CONF_KEY, StoredTable
from zonewise.workspace import materialize, materialize_with_metrics, get_checkpoint_dir

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id int, month date, note string"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "notes", partition_by="month")


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(FileNotFoundError, match="not been written"):
        table.read()
    assert table.replace(rows((1, MAY, "old"))) == 1
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, MAY, "x")).selectExpr(
                "id", "month", "string(raise_error(note)) AS note"
            )
        )
    assert sorted_rows(table.read()) == [(1, MAY, "old")]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert table.replace(flaky_df.selectExpr("id", f"DATE '{MAY}' AS month")) == 50_000
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        50_000,
        50_000,
    )
    assert materialize_with_metrics(flaky_df, rows="count(*)")[1] == {"rows": 50_000}


def test_replace_partitions_can_empty_partition_without_deleting_files(table, rows):
    table.replace(rows((1, MAY, "a"), (2, JUNE, "b")))
    files_before = set(Path(table.path).rglob("*.parquet"))
    assert table.replace_partitions(rows(), [JUNE]) == 0
    assert sorted_rows(table.read()) == [(1, MAY, "a")]
    assert set(Path(table.path).rglob("*.parquet")) == files_before
    assert [Path(folder).parent.name for folder in table.superseded()] == [
        "month=2026-06-01"
    ]


def test_direct_parquet_read_cannot_mix_loads_and_file_count_is_independent_of_tasks(
    spark, table
):
    for _ in range(2):
        table.replace(
            spark.range(64, numPartitions=16).selectExpr(
                "id", f"add_months('{MAY}', int(id % 2)) AS month"
            )
        )
    assert spark.read.schema("id long").parquet(table.path).count() == 0
    assert (table.read().count(), len(table.read().inputFiles())) == (64, 2)


def test_upsert_replaces_all_rows_for_key_and_skips_replayed_batch(table, rows):
    table.upsert(
        rows((1, MAY, "a"), (1, MAY, "b"), (2, MAY, "c"), (3, JUNE, "d")), "id", batch=0
    )
    table.upsert(rows((1, MAY, "new")), "id", batch=1)
    assert table.upsert(rows((2, MAY, "replayed")), "id", batch=1) == 0
    assert table.append(rows((9, MAY, "replayed")), batch=0) == 0
    assert sorted_rows(table.read()) == [(1, MAY, "new"), (2, MAY, "c"), (3, JUNE, "d")]


def test_append_enforces_table_schema(table, rows):
    table.append(rows((1, MAY, "a")))
    table.append(
        rows((2, MAY, "b")).selectExpr(
            "note", "month", "bigint(id) AS id", "0 AS extra"
        )
    )
    with pytest.raises(MissingColumnError, match="note"):
        table.append(rows((3, MAY, "c")).drop("note"))
    assert sorted_rows(table.read()) == [(1, MAY, "a"), (2, MAY, "b")]


def test_catalog_view_is_updated_on_every_write(spark, table, rows):
    with configured(spark, {NAMESPACE_CONF_KEY: "default"}):
        table.replace(rows())
        assert spark.table("default.notes").collect() == []
        table.replace(rows((1, MAY, "a"), (2, JUNE, "b")))
        table.replace_partitions(rows((3, JUNE, "c")), [JUNE])
    assert sorted_rows(spark.table("default.notes")) == [(1, MAY, "a"), (3, JUNE, "c")]
    assert sorted(spark.table("default.notes").inputFiles()) == sorted(
        table.read().inputFiles()
    )


def test_catalog_sources_are_conformed_to_schema(spark):
    source_df = spark.sql(
        "SELECT 1 AS ID, 'centro' AS Bairro, 80010000 AS CEP, -25.5D AS latitude, '-49,25' AS longitude"
    )
    source_df.createOrReplaceGlobalTempView("endereco")
    assert sorted_rows(clean_addresses(spark, "catalog:global_temp")) == [
        (1, "80010000", -25.5, -49.25, "Centro", "CENTRO")
    ]
    with pytest.raises(MissingColumnError, match="endereco lacks the column.* sistema"):
        Sources(spark, "catalog:global_temp").read("endereco")


def test_parquet_sources_with_mismatched_types_or_missing_columns(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 1 AS id, 'centro' AS bairro, 80010000 AS cep, -25.5D AS latitude, '-49,25' AS longitude"
    )
    source_df.write.partitionBy("bairro").parquet(str(tmp_path / "endereco.parquet"))
    assert sorted_rows(clean_addresses(spark, str(tmp_path))) == [
        (1, "80010000", -25.5, -49.25, "Centro", "CENTRO")
    ]
    with pytest.raises(MissingColumnError, match="sistema"):
        Sources(spark, str(tmp_path)).read("endereco")


def test_normalised_tables_are_flattened(spark):
    def make_df(columns, values_sql):
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t({columns})")

    incidents_df = join_incident_channel(
        make_df("id, origemid", "(1, 7), (2, 8)"),
        make_df("id, descricao", "(7, '156')"),
    )
    assert sorted_rows(incidents_df.select("id", "origem")) == [(1, "156"), (2, None)]
    children_df = join_child_guardian(
        make_df("id, responsavelid, pessoaid", "(1, 5, 6), (2, NULL, 0)"),
        make_df("id, enderecoid", "(5, 50)"),
        make_df("id, datanascimento", "(6, DATE '2026-05-01')"),
    )
    assert sorted_rows(children_df.select("id", "enderecoid", "datanascimento")) == [
        (1, 50, MAY),
        (2, None, None),
    ]
    columns = "intencaovagaid, criancaid, data, situacao"
    history_df, current_df = (
        make_df(columns, f"({n}, 1, 1, 'Contemplado'), ({n}, 1, 1, 'Deferido')")
        for n in (1, 2)
    )
    voucher_log_df = union_voucher_history(history_df, current_df, ("Deferido",))
    assert sorted_rows(voucher_log_df) == [
        (1, 1, 1, "Contemplado"),
        (2, 1, 1, "Deferido"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
