"""Streaming jobs match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.stops import fail_on_write
from tests.support.tables import assert_same_rows, append_source_file, sorted_rows
from tests.support.town import TABLES, build_town
from zonewise.plans.boundaries.loading import (
    LAYERS,
    load_neighbourhood_boundaries,
    load_region_boundaries,
    validate_boundary_archives,
)
from zonewise.sources.tables import StoredTable
from zonewise.streaming.addresses import stream_address_verdicts
from zonewise.streaming.boundaries import stream_boundary_ingest
from zonewise.streaming.incidents import (
    stream_incident_hourly_counts,
    stream_incident_mart,
)
from zonewise.streaming.vouchers import stream_latest_award


def run_with_restart(spark, folder, job, streamed_tables, failing_table):
    """Stream the town dataset in three shuffled batches, inject a write failure in the second, and restart."""
    shuffled = {
        name: random.Random(5).sample(TABLES[name], len(TABLES[name]))
        for name in streamed_tables
    }
    town = build_town(
        folder / "in", **{name: rows[0::3] for name, rows in shuffled.items()}
    )
    output = str(folder / "out")
    for name, rows in shuffled.items():
        append_source_file(town.folder, name, rows[1::3])
    with fail_on_write(failing_table, after=1), pytest.raises(
        StreamingQueryException, match="stopped while writing"
    ):
        job(spark, town.path, output, files_per_batch=1)
    for name, rows in shuffled.items():
        append_source_file(town.folder, name, rows[2::3])
    return job(spark, town.path, output, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "streamed", "table"),
    [
        (
            stream_incident_mart,
            ["atendimento", "atendimentonatureza"],
            "incident_mart_live",
        ),
        (stream_incident_hourly_counts, ["atendimento"], "incident_hourly_counts"),
        (stream_latest_award, ["valecrechehistorico"], "latest_award"),
    ],
)
def test_stateful_streams_match_batch_after_restart_and_replay(
    spark, town, tmp_path, job, streamed, table
):
    assert_same_rows(
        run_with_restart(spark, tmp_path, job, streamed, table),
        town.expected(job.__name__),
    )
    for name in streamed:
        append_source_file(tmp_path / "in", name, TABLES[name])
    assert_same_rows(
        job(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        town.expected(job.__name__),
    )


def test_address_stream_routes_flagged_rows_to_review_exactly_once(
    spark, town, tmp_path
):
    verdicts_df = run_with_restart(
        spark, tmp_path, stream_address_verdicts, ["endereco"], "addresses_to_review"
    )
    assert_same_rows(verdicts_df, town.expected("stream_address_verdicts"))
    review_df = StoredTable(spark, str(tmp_path / "out"), "addresses_to_review").read()
    assert_same_rows(review_df, verdicts_df.filter("verdict != 'OK'").toArrow())


def test_archive_stream_dimensions_match_batch_load(spark, town, tmp_path):
    summary_df = run_with_restart(
        spark,
        tmp_path,
        stream_boundary_ingest,
        ["arquivo_limites"],
        "archive_quarantine",
    )
    assert sorted_rows(summary_df) == [
        ("sede/DIVISA_DE_BAIRROS.zip", "bairros", "ok", 4, 15),
        ("sede/DIVISA_DE_REGIONAIS.zip", "regionais", "ok", 1, 5),
        ("vizinha/DIVISA_DE_BAIRROS.zip", "bairros", "no_crs", 0, 0),
    ]
    for layer, load in zip(
        LAYERS, (load_neighbourhood_boundaries, load_region_boundaries)
    ):
        assert_same_rows(
            StoredTable(spark, str(tmp_path / "out"), layer.table).read(),
            load(spark, town.path).toArrow(),
        )


def test_archive_stream_statuses_match_batch_validation(spark, city):
    validated_df = validate_boundary_archives(spark, city.path).selectExpr(
        "caminho", "status", "coalesce(records, 0) AS records"
    )
    ingested_df = stream_boundary_ingest(spark, city.path).select(
        "caminho", "status", "rows_loaded"
    )
    assert sorted_rows(ingested_df) == sorted_rows(validated_df)
