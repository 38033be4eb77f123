"""Tests for validating, reprojecting and loading boundary archives."""

import json

import numpy as np
import pytest

from tests.support.archives import (
    GEOGRAPHIC_PRJ,
    FIELDS,
    make_archive_row,
    box,
    bundle_archives,
    read_archive,
    make_geometry_archive,
    to_utm_south,
)
from tests.support.plane import contains, parse_wkt, parse_rings
from tests.support.tables import SampleDataset, sorted_rows
from tests.support.town import block
from zonewise.operators.rings import encloses
from zonewise.plans.boundaries.coverage import (
    locate_in_delivered_boundaries,
    neighbourhood_map_features,
)
from zonewise.plans.boundaries.loading import (
    RejectedArchiveError,
    load_neighbourhood_boundaries,
    load_region_boundaries,
    reproject_boundary_vertices,
    validate_boundary_archives,
)
from zonewise.sources.shapefile import unpack_archive
from zonewise.sources.tables import StoredTable

SQUARE = [box(0, 0, 1, 1)]


def test_validation_assigns_first_matching_status(spark, tmp_path):
    # The invalid archives below are intentionally malformed.
    valid = make_geometry_archive("sound", [SQUARE, []])
    archives = [
        valid,
        make_geometry_archive("no records", []),
        {**valid, "caminho": "cut zip", "conteudo": valid["conteudo"][:-30]},
        {
            **valid,
            "caminho": "flipped bytes",
            "conteudo": valid["conteudo"][:45] + b"??" + valid["conteudo"][47:],
        },
        make_geometry_archive(
            "no table", [SQUARE], prj=None, edit=lambda parts: parts | {"dbf": None}
        ),
        make_geometry_archive(
            "cut table", [SQUARE], edit=lambda parts: parts | {"dbf": parts["dbf"][:-9]}
        ),
        make_geometry_archive(
            "cut shapes",
            [SQUARE],
            edit=lambda parts: parts | {"shp": parts["shp"][:-9]},
        ),
        make_geometry_archive(
            "lines",
            [SQUARE],
            edit=lambda parts: parts
            | {"shp": parts["shp"][:32] + b"\3" + parts["shp"][33:]},
        ),
        make_geometry_archive("no prj", [SQUARE], prj=None, fields=["NOME"]),
        make_geometry_archive("blank prj", [SQUARE], prj=" \n"),
        make_geometry_archive(
            "old datum",
            [SQUARE],
            prj=GEOGRAPHIC_PRJ.replace("SIRGAS_2000", "Corrego_Alegre"),
            fields=["NOME"],
        ),
        make_geometry_archive(
            "other layer", [SQUARE], layer="regionais", fields=FIELDS["bairros"]
        ),
    ]
    status_df = validate_boundary_archives(
        spark, SampleDataset.of(tmp_path, arquivo_limites=archives).path
    )
    assert {row.caminho: row[1:] for row in status_df.collect()} == {
        "sound": ("ok", None, 2),
        "no records": ("ok", None, 0),
        **dict.fromkeys(
            [
                "cut zip",
                "flipped bytes",
                "no table",
                "cut table",
                "cut shapes",
                "lines",
            ],
            ("unreadable", None, None),
        ),
        **dict.fromkeys(["no prj", "blank prj"], ("no_crs", None, None)),
        "old datum": ("unsupported_crs", None, None),
        "other layer": ("missing_column", "cod_leg,nome_leg", None),
    }


def test_attributes_are_decoded_and_typed(spark, tmp_path):
    values = {
        "NOME": "  SÃO JOÃO ",
        "CODIGO": "3.50000",
        "SHAPE_AREA": "*****",
        "SHAPE_LEN": "NaN",
        "cod-leg": "007",
    }
    archives = [
        make_archive_row(
            str(encoding),
            [(values, SQUARE), ({}, [])],
            "regionais",
            fields=(*FIELDS["regionais"], "EXTRA"),
            encoding=encoding,
        )
        for encoding in ("UTF-8", "1252", None)
    ]
    loaded_df = load_region_boundaries(
        spark, SampleDataset.of(tmp_path, arquivo_limites=archives).path
    ).drop("caminho")
    wkt = "POLYGON ((0.0 0.0, 0.0 1.0, 1.0 1.0, 1.0 0.0, 0.0 0.0))"
    polygon_row = (
        1,
        1,
        3.5,
        None,
        "SÃO JOÃO",
        None,
        "007",
        None,
        None,
        None,
        wkt,
        5,
        0,
        0,
        1,
        1,
    )
    assert (
        sorted_rows(loaded_df)
        == [polygon_row] * 3 + [(2, 2, *[None] * 9, 0, *[None] * 4)] * 3
    )


def test_holes_are_assigned_to_their_enclosing_ring(spark, tmp_path):
    outer = box(0, 0, 9, 9)
    island = box(2, 2, 7, 7)
    disjoint = box(20, 0, 21, 1)
    hole = box(1, 1, 8, 8)[::-1]
    island_hole = box(3, 3, 4, 4)[::-1]
    shapes = [[disjoint, island_hole, outer, island, hole], [outer, hole], [hole]]
    loaded_df = load_neighbourhood_boundaries(
        spark,
        SampleDataset.of(
            tmp_path, arquivo_limites=[make_geometry_archive("a", shapes)]
        ).path,
    )
    polygons = [
        parse_wkt(row.geometry_wkt) for row in loaded_df.orderBy("record").collect()
    ]
    assert polygons == [
        [[disjoint], [outer, hole], [island, island_hole]],
        [[outer, hole]],
        [[hole]],
    ]


def test_folder_load_overwrites_table_unless_strict_validation_fails(spark, tmp_path):
    folder = tmp_path / "zips"
    output = str(tmp_path / "out")
    folder.mkdir()
    (folder / "good.zip").write_bytes(
        make_geometry_archive("", [SQUARE, SQUARE])["conteudo"]
    )

    def load(strict):
        return sorted_rows(
            load_neighbourhood_boundaries(spark, "", output, str(folder), strict)
        )

    initial_rows = load(strict=True)
    assert len(initial_rows) == 2
    (folder / "bad.zip").write_bytes(
        make_geometry_archive("", [SQUARE], prj=None)["conteudo"]
    )
    with pytest.raises(RejectedArchiveError, match="bad.zip: no_crs"):
        load(strict=True)
    assert (
        sorted_rows(StoredTable(spark, output, "dim_bairros_geometria").read())
        == initial_rows
    )
    assert load(strict=False) == initial_rows
    (rejected,) = (
        StoredTable(spark, output, "dim_bairros_geometria_rejected").read().collect()
    )
    assert rejected.caminho.endswith("bad.zip")


def test_reprojected_vertices_round_trip_to_source_coordinates(spark, city):
    files = {row["caminho"]: row["conteudo"] for row in city.table("arquivo_limites")}
    reprojected = {
        row[:4]: row[4:]
        for row in sorted_rows(reproject_boundary_vertices(spark, city.path))
    }
    for (path,) in (
        validate_boundary_archives(spark, city.path)
        .where("status = 'ok'")
        .select("caminho")
        .collect()
    ):
        meridian, shapes = read_archive(files[path])
        for record, rings in enumerate(shapes, 1):
            for ring, points in enumerate(rings, 1):
                actual = [
                    reprojected.pop((path, record, ring, vertex + 1))
                    for vertex in range(len(points))
                ]
                if meridian is None:
                    assert actual == points
                else:
                    assert np.allclose(
                        [to_utm_south(*point, meridian) for point in actual],
                        points,
                        rtol=0,
                        atol=0.005,
                    )
    assert not reprojected


def test_address_spatial_join_matches_brute_force(spark, city):
    addresses = city.expected("clean_addresses")
    ids, x, y = (addresses[name].to_numpy() for name in ("id", "longitude", "latitude"))
    expected = []
    for zone in (
        load_neighbourhood_boundaries(spark, city.path).where("vertices > 0").collect()
    ):
        in_bbox = (
            (x >= zone.min_lon)
            & (x <= zone.max_lon)
            & (y >= zone.min_lat)
            & (y <= zone.max_lat)
        )
        name = zone.nome and zone.nome.strip().capitalize()
        expected += [
            (address_id, zone.caminho, zone.record, name)
            for address_id in ids[in_bbox][
                contains(parse_rings(zone.geometry_wkt), x[in_bbox], y[in_bbox])
            ]
        ]
    expected += [
        (address_id, None, None, None)
        for address_id in set(ids) - {row[0] for row in expected}
    ]
    assert sorted_rows(locate_in_delivered_boundaries(spark, city.path)) == sorted(
        expected
    )


def test_map_features_are_anticlockwise_geojson_with_address_counts(spark, town):
    ring_by_name = {
        "Água fria": block(-1, 0, 3.25, 4),
        "Morro novo": block(3.25, 0, 8, 4),
        None: block(8, 0, 10, 4),
    }
    addresses = (
        town.expected("clean_addresses").to_pandas().query("abs(longitude) < 180")
    )
    expected = [
        {
            "type": "Feature",
            "properties": {
                "bairro": name,
                "addresses": sum(
                    contains([ring], addresses.longitude, addresses.latitude)
                ),
            },
            "geometry": {
                "type": "MultiPolygon",
                "coordinates": [[[list(point) for point in reversed(ring)]]],
            },
        }
        for name, ring in ring_by_name.items()
    ]
    features = (
        neighbourhood_map_features(spark, town.path, decimals=9)
        .orderBy("record")
        .collect()
    )
    assert [json.loads(row.feature) for row in features] == expected


def test_multi_shapefile_zip_is_fully_loaded_or_rejected(spark, tmp_path):
    first = make_archive_row("a", [({"NOME": "A"}, SQUARE)])
    second = make_archive_row(
        "b",
        [({"NOME": name}, SQUARE) for name in "BCD"],
        fields=FIELDS["bairros"][::-1],
    )
    archives = [
        bundle_archives("both", first, second),
        bundle_archives("mixed", first, make_geometry_archive("b", [SQUARE], prj=None)),
    ]
    source = SampleDataset.of(tmp_path / "in", arquivo_limites=archives).path
    output = str(tmp_path / "out")
    loaded_df = load_neighbourhood_boundaries(spark, source, output).select(
        "caminho", "record", "nome"
    )
    assert sorted_rows(loaded_df) == [
        ("both", 1, "A"),
        ("both", 2, "B"),
        ("both", 3, "C"),
        ("both", 4, "D"),
    ]
    rejected_df = StoredTable(spark, output, "dim_bairros_geometria_rejected").read()
    assert sorted_rows(rejected_df.select("caminho", "status")) == [
        ("mixed", "unreadable")
    ]


@pytest.mark.parametrize(
    ("page", "codec"),
    [
        ("65001", "utf-8"),
        ("ANSI 1252", "cp1252"),
        ("885915", "latin9"),
        ("28605", "latin9"),
        ("OEM 858", "cp858"),
    ],
)
def test_decodes_numeric_code_pages(page, codec):
    records = [({"NOME": "SÃO JOÃO €"}, [])]
    row = make_archive_row(
        "a",
        records,
        fields=["NOME"],
        encoding=codec,
        edit=lambda parts: parts | {"cpg": page},
    )
    assert unpack_archive(row["conteudo"]).values == [["SÃO JOÃO €"]]


def test_hole_containment_considers_every_edge():
    # Every fifth edge lies outside, so an evenly spaced sample could select only those edges.
    inner = np.array([(n / 100, 1.5 if n % 5 < 2 else 0.1) for n in range(1, 66)])
    assert all(
        encloses(np.array(SQUARE[0], float), np.roll(inner, shift, axis=0))
        for shift in range(5)
    )
