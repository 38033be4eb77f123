"""Loading an archive in chunks produces the same rows, or the same rejection, as loading it unsplit."""

import io
import zipfile
from unittest.mock import patch

import pytest

from tests.support.archives import (
    FIELDS,
    make_archive_row,
    box,
    bundle_archives,
    make_geometry_archive,
)
from tests.support.tables import (
    SampleDataset,
    assert_same_rows,
    configured,
    sorted_rows,
)
from zonewise.operators.overlay import sampled_strip_boundaries
from zonewise.plans.boundaries import loading, topology
from zonewise.plans.boundaries.loading import (
    LAYERS,
    RejectedArchiveError,
    load_neighbourhood_boundaries,
)
from zonewise.plans.refresh import full_refresh
from zonewise.session import run_concurrently
from zonewise.sources.archives import read_archive_folder
from zonewise.sources.catalog import Sources
from zonewise.sources.shapefile import unpack_archive
from zonewise.sources.splitting import iter_archive_chunks, split_archives
from zonewise.sources.tables import StoredTable
from zonewise.streaming.boundaries import stream_boundary_ingest

RECORDS = [({"NOME": f"São {n}"}, [box(n, 0, n + 1, 1)] * (n % 3)) for n in range(300)]


@pytest.mark.parametrize("index", ["sound", "missing", "stale"])
def test_chunks_are_small_and_contain_each_record_once(index):
    overrides = {"sound": {}, "missing": {"shx": None}, "stale": {"shx": bytes(116)}}
    content = make_archive_row(
        "a", RECORDS, encoding="UTF-8", edit=lambda parts: parts | overrides[index]
    )["conteudo"]
    with patch.object(
        zipfile.ZipExtFile, "seek", autospec=True, side_effect=zipfile.ZipExtFile.seek
    ) as seek:
        chunks = list(iter_archive_chunks(io.BytesIO(content), 5000))
    assert seek.called == (index != "sound")
    assert len(chunks) > 25 and max(len(chunk) for _, chunk in chunks) < 7000
    expected = unpack_archive(content)
    values = []
    shapes = []
    for record_offset, chunk in chunks:
        assert record_offset == len(values)
        values += unpack_archive(chunk).values
        shapes += unpack_archive(chunk).shapes
    assert (values, str(shapes)) == (expected.values, str(expected.shapes))


def test_oversized_archive_is_loaded_across_multiple_tasks(spark, tmp_path):
    folder = tmp_path / "zips of 100% é"
    folder.mkdir()
    (folder / "large.zip").write_bytes(make_archive_row("", RECORDS)["conteudo"])
    (folder / "small.zip").write_bytes(make_archive_row("", RECORDS[:2])["conteudo"])
    conf = {
        "spark.sql.sources.binaryFile.maxLength": "2000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with configured(spark, conf):
        loaded_df = load_neighbourhood_boundaries(
            spark, "", archive_folder=str(folder), split_bytes=2000
        )
        large_df = read_archive_folder(spark, str(folder), "bairros", 2000)[1]
        assert (
            len(
                set(
                    split_archives(large_df, 2000)
                    .selectExpr("spark_partition_id()")
                    .collect()
                )
            )
            > 4
        )
    assert sorted_rows(
        loaded_df.selectExpr(
            "endswith(caminho, 'small.zip') AS small", "record", "nome", "vertices"
        )
    ) == [
        (is_small, n + 1, f"São {n}", 5 * (n % 3))
        for is_small, count in ((False, 300), (True, 2))
        for n in range(count)
    ]


def test_invalid_chunk_rejects_archive_same_as_unsplit_load(spark, city, tmp_path):
    # These archives are deliberately corrupted.
    valid = make_archive_row("sound", RECORDS)
    missing_fields = make_archive_row("lacking", RECORDS, fields=FIELDS["bairros"][:-2])
    checksum = valid["conteudo"][14:18]
    archives = [
        valid,
        missing_fields,
        {**valid, "caminho": "cut zip", "conteudo": valid["conteudo"][:-30]},
        {
            **valid,
            "caminho": "wrong checksum",
            "conteudo": valid["conteudo"].replace(checksum, b"????"),
        },
        make_archive_row(
            "cut shapes", RECORDS, edit=lambda parts: parts | {"shp": parts["shp"][:-9]}
        ),
        make_archive_row(
            "cut table",
            RECORDS,
            prj=None,
            edit=lambda parts: parts | {"dbf": parts["dbf"][:-9]},
        ),
        make_archive_row("no table", RECORDS, edit=lambda parts: parts | {"dbf": None}),
        make_archive_row(
            "one bad point", [*RECORDS, ({}, [box(0, 0, 1, float("nan"))]), *RECORDS]
        ),
        make_archive_row("no prj", RECORDS, prj=None),
        bundle_archives(
            "two sound",
            valid,
            make_geometry_archive("empty", []),
            make_archive_row("b", RECORDS, fields=FIELDS["bairros"][::-1]),
        ),
        bundle_archives("second lacks fields", valid, missing_fields),
        bundle_archives("two systems", valid, make_archive_row("b", RECORDS, prj=None)),
    ]
    source = SampleDataset.of(
        tmp_path / "in", arquivo_limites=city.table("arquivo_limites") + archives
    ).path

    def load(split_bytes):
        output = str(tmp_path / str(split_bytes))
        loaded_df = load_neighbourhood_boundaries(
            spark, source, output, split_bytes=split_bytes
        )
        return (
            loaded_df.toArrow(),
            StoredTable(spark, output, "dim_bairros_geometria_rejected")
            .read()
            .toArrow(),
        )

    unsplit, split = run_concurrently(spark, lambda: load(None), lambda: load(3000))
    for actual, expected in zip(split, unsplit):
        assert_same_rows(actual, expected)
    assert {row["caminho"] for row in archives} - set(
        split[1]["caminho"].to_pylist()
    ) == {"sound", "two sound"}


@pytest.mark.parametrize(
    "job",
    [
        loading.validate_boundary_archives,
        loading.reproject_boundary_vertices,
        topology.boundary_ring_faults,
        topology.boundary_adjacency,
        topology.boundary_overlaps,
        topology.simplify_boundaries,
    ],
)
def test_boundary_jobs_match_for_split_and_unsplit_archives(spark, city, job):
    actual, expected = run_concurrently(
        spark,
        lambda: job(spark, city.path, split_bytes=3000),
        lambda: job(spark, city.path).toArrow(),
    )
    assert len(expected)
    assert_same_rows(actual, expected)


def test_oversized_archive_is_validated_and_repaired(spark, tmp_path):
    overlapping_records = [
        ({}, [box(n / 1024, 0, (n + 1.25) / 1024, 1 / 1024)]) for n in range(200)
    ]
    large_archive = make_archive_row("large", overlapping_records)
    folder = tmp_path / "zips"
    folder.mkdir()
    (folder / "large.zip").write_bytes(large_archive["conteudo"])
    source = SampleDataset.of(tmp_path / "in", arquivo_limites=[large_archive]).path

    def get_repaired_areas(source, **options):
        repaired_df = topology.repair_boundary_coverage(
            spark, source, points_per_strip=200, **options
        )
        return [
            area
            for row in sorted_rows(repaired_df.drop("caminho", "geometry_wkt"))
            for area in row
        ]

    def validate(layer):
        return sorted_rows(
            loading.validate_boundary_archives(
                spark, "", str(folder), 2000, layer
            ).drop("caminho")
        )

    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "2000"}):
        assert validate("bairros") == validate(None) == [("ok", None, 200)]
        assert validate("regionais") == [("missing_column", "cod_leg,nome_leg", None)]
        split, unsplit = run_concurrently(
            spark,
            lambda: get_repaired_areas(
                "", archive_folder=str(folder), split_bytes=2000
            ),
            lambda: get_repaired_areas(source, archive_tables=["arquivo_limites"]),
        )
    assert len(unsplit) == 5 * 200 and sum(unsplit[2::5]) > 0
    assert split == pytest.approx(unsplit, rel=1e-6)


def test_sampled_strip_boundaries_balance_skewed_layer(spark):
    points_sql = "transform(sequence(1, 100), n -> named_struct('x', pow(100 * id + n, 4))) AS points"
    (boundaries,) = (
        spark.range(200)
        .selectExpr("id", points_sql)
        .agg(sampled_strip_boundaries("points", "id", 1000))
        .first()
    )
    ranks = [0, *(round(boundary**0.25) for boundary in boundaries), 20_000]
    assert len(boundaries) < 25 and all(
        0 <= end - start < 1700 for start, end in zip(ranks, ranks[1:])
    )


def assert_same_dimensions(spark, output, expected_output):
    for layer in LAYERS:
        actual, expected = (
            StoredTable(spark, folder, layer.table).read()
            for folder in (output, expected_output)
        )
        assert_same_rows(actual, expected.toArrow())


def test_full_refresh_loads_split_archives_and_reports_missing_archive(
    spark, city, tmp_path
):
    contents = {
        row["caminho"]: row["conteudo"] for row in city.table("arquivo_limites")
    }
    folder = tmp_path / "zips [1]"
    unsplit_output = str(tmp_path / "whole")
    split_output = str(tmp_path / "split")
    (folder / "sede").mkdir(parents=True)
    sources = Sources(spark, city.path)
    sources = sources.replacing(
        arquivo_limites=sources.read("arquivo_limites").limit(0)
    )
    min_archive_bytes = min(len(contents[layer.city_archive]) for layer in LAYERS)

    def refresh_from_files():
        return full_refresh(
            spark,
            sources,
            split_output,
            archive_folder=str(folder),
            split_bytes=min_archive_bytes,
        )

    for layer in LAYERS:
        with pytest.raises(RejectedArchiveError, match=layer.city_archive):
            refresh_from_files()
        (folder / layer.city_archive).write_bytes(contents[layer.city_archive])
    with configured(
        spark, {"spark.sql.sources.binaryFile.maxLength": str(min_archive_bytes)}
    ):
        actual, expected = run_concurrently(
            spark,
            refresh_from_files,
            lambda: full_refresh(spark, city.path, unsplit_output).toArrow(),
        )
    assert_same_rows(actual, expected)
    assert_same_dimensions(spark, split_output, unsplit_output)


def test_stream_tables_match_for_split_and_unsplit_archives(spark, city, tmp_path):
    unsplit_output = str(tmp_path / "whole")
    split_output = str(tmp_path / "split")
    actual, expected = run_concurrently(
        spark,
        lambda: stream_boundary_ingest(
            spark, city.path, split_output, split_bytes=3000
        ),
        lambda: stream_boundary_ingest(spark, city.path, unsplit_output).toArrow(),
    )
    assert_same_rows(actual, expected)
    assert_same_dimensions(spark, split_output, unsplit_output)
