"""Tests for column expressions, focusing on edge cases where the obvious Spark built-in gives the wrong result."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat_ws, isnan

from tests.support.archives import GEOGRAPHIC_PRJ, UTM_22_SOUTH_PRJ
from zonewise.functions.address import coordinate, postal_code
from zonewise.functions.calendar import (
    iso_weekday,
    month_end,
    past_month_ends,
    weekday_name,
    year_reporting_period,
)
from zonewise.functions.geometry import RING_TYPE, from_wkt, to_wkt, vertex_count
from zonewise.functions.labels import first_flag_label
from zonewise.functions.projection import parse_crs, to_lonlat
from zonewise.functions.text import contains_any, name_key, sentence_case
from zonewise.functions.verdicts import corrected, verdict


def assert_column_cases(spark, column, cases, data_type="string"):
    rows = (
        spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        .select("value", column)
        .collect()
    )
    assert dict(rows) == cases


def test_postal_code(spark):
    valid = {
        "80.010-000": "80010000",
        "80000000": "80000000",
        "CEP 83999-999": "83999999",
        "080010000": "08001000",
    }
    invalid = dict.fromkeys(
        [
            "79999999",
            "84000000",
            "",
            "abc",
            "9" * 20,
            "8001000",
            "800100000",
            "8.001E7",
            None,
        ]
    )
    assert_column_cases(spark, postal_code("value"), valid | invalid)


def test_coordinate(spark):
    valid = {
        "-25,4284": -25.4284,
        " -25.4\t": -25.4,
        "-2,54E+01": -25.4,
        "+.5": 0.5,
        "7.": 7.0,
        "-Infinity": -math.inf,
    }
    invalid = dict.fromkeys(
        [
            "-25.428,4",
            "",
            "n/a",
            "inf",
            "nan",
            "+Infinity",
            "1.5d",
            "0x1p3",
            "\xa01",
            "1e",
            "-",
            None,
        ]
    )
    assert_column_cases(
        spark,
        coordinate("value"),
        valid | invalid | {"\u20031\u3000": 1.0, "\x001": None},
    )
    assert_column_cases(spark, isnan(coordinate("value")), {"NaN": True})


def test_sentence_case(spark):
    cases = {
        " ÁGUA VERDE\t\n": "Água verde",
        "ALTO  DA GLÓRIA": "Alto  da glória",
        "\xa0Ilha": "\xa0ilha",
        "📍A": "📍a",
    }
    assert_column_cases(spark, sentence_case("value"), cases | {" ": "", None: None})


def test_name_key(spark):
    cases = {
        "  São \t\n Brás ": "SAO BRAS",
        "Ac\u0327ude": "ACUDE",
        "Açude": "ACUDE",
        "a\xa0b": "A\xa0B",
        "nº 1": "Nº 1",
    }
    assert_column_cases(
        spark,
        name_key("value"),
        cases | {" \t": None, None: None, "a\u2003b": "A B", "Dvořák": "DVORAK"},
    )


def test_keywords_ignore_case_but_not_accents(spark):
    assert_column_cases(
        spark,
        contains_any("value", "trânsito"),
        {"no TRÂNSITO": True, "transito": False, "tra\u0302nsito": False},
    )


def test_weeks_start_on_monday(spark):
    weekday_label = concat_ws(" ", iso_weekday("value"), weekday_name("value"))
    assert_column_cases(
        spark,
        weekday_label,
        {date(2026, 1, 4): "7 Domingo", date(2026, 1, 5): "1 Segunda-feira"},
        "date",
    )


def test_reporting_periods():
    assert year_reporting_period(2025, date(2026, 9, 30)) == (
        date(2025, 1, 1),
        date(2025, 12, 31),
    )
    assert month_end(date(2024, 2, 10)) == date(2024, 2, 29)
    assert past_month_ends(date(2026, 1, 31), 2) == [
        date(2025, 12, 31),
        date(2026, 1, 31),
    ]
    assert past_month_ends(date(2026, 1, 30), 1) == [date(2025, 12, 31)]


def test_first_flag_label_uses_lowest_set_bit(spark):
    assert_column_cases(
        spark,
        first_flag_label("value", "abc", "none"),
        {0: "none", 4: "c", 6: "b", 7: "a"},
        "int",
    )


def test_verdict_and_correction(spark):
    cases = [
        (None, "Centro", None, "SEM COORDENADA", "Centro"),
        (math.nan, "Centro", None, "FORA DE CURITIBA", "Centro"),
        (1.0, "CENTRO", "Centro", "OK", "Centro"),
        (1.0, None, "Centro", "BAIRRO DIVERGENTE", "Centro"),
        (1.0, "Agua fria", "Água fria", "BAIRRO DIVERGENTE", "Água fria"),
        (1.0, None, "", "OK", ""),
    ]
    df = spark.createDataFrame(
        [(1.0, *case[:3]) for case in cases],
        "longitude double, latitude double, a string, b string",
    )
    assert df.select(verdict("a", "b"), corrected("a", "b")).collect() == [
        case[3:] for case in cases
    ]


def test_wkt_round_trip(spark):
    triangle = "POLYGON ((0.0 0.0, 1.0 0.5, 0.0 -10.0, 0.0 0.0))"
    multipolygon = "MULTIPOLYGON (((0.0 0.0, 4.0 0.0, 0.0 4.0, 0.0 0.0), (1.0 1.0, 1.0 2.0, 2.0 1.0, 1.0 1.0)), ((7.0 7.0)))"
    cases = {
        triangle: triangle,
        multipolygon: multipolygon,
        " polygon(\n( 0  0,+1\t.5 , 0 -1e1,0. 0 ) )": triangle,
        "POLYGON Z ((0 0 9, 1 0.5 9, 0 -10 9, 0 0 9))": triangle,
        "MULTIPOLYGON (EMPTY, ((0 0, 1 0.5, 0 -10, 0 0)))": triangle,
        "MULTIPOLYGON EMPTY": "POLYGON EMPTY",
        None: None,
    }
    wkt_df = spark.createDataFrame([(text,) for text in cases], "wkt string")
    parsed_df = wkt_df.withColumn("shape", from_wkt("wkt", "'x'"))
    assert dict(parsed_df.select("wkt", to_wkt("shape")).collect()) == cases


def test_from_wkt_parses_very_long_ring(spark):
    wkt = "POLYGON ((" + ", ".join(f"{n}.25 {n % 7}" for n in range(100_000)) + "))"
    shape_df = spark.createDataFrame([(wkt,)], "wkt string").select(
        from_wkt("wkt", "'x'").alias("shape")
    )
    assert shape_df.select(vertex_count("shape")).first()[0] == 100_000


@pytest.mark.parametrize(
    "wkt",
    [
        "",
        "POINT (1 2)",
        "POLYGON ((0 0, 1 1, 2",
        "POLYGON ((0 0, 1, 0 0))",
        "POLYGON (0 0, 1 1)",
    ],
)
def test_malformed_wkt_error_includes_feature_id(spark, wkt):
    with pytest.raises(PySparkException, match="malformed WKT in feature 7"):
        spark.createDataFrame([(wkt, "7")], "wkt string, id string").select(
            from_wkt("wkt", "id")
        ).collect()


def test_parse_crs(spark):
    supported = {
        GEOGRAPHIC_PRJ: (None, None),
        UTM_22_SOUTH_PRJ: (-51.0, 1e7),
        UTM_22_SOUTH_PRJ.replace(",", ",\n  "): (-51.0, 1e7),
    }
    unsupported = [
        GEOGRAPHIC_PRJ.replace("D_SIRGAS_2000", "D_South_American_1969"),
        GEOGRAPHIC_PRJ.replace("0.0174532925199433", "0.015707963267949"),
        UTM_22_SOUTH_PRJ.replace('"Meter",1.0', '"Foot",0.3048'),
        UTM_22_SOUTH_PRJ.replace("Transverse_Mercator", "Polyconic"),
        UTM_22_SOUTH_PRJ.replace("0.9996", "0.999995"),
        UTM_22_SOUTH_PRJ.replace("-51.0", "-49.5"),
        "nonsense",
    ]
    assert_column_cases(
        spark, parse_crs("value"), supported | dict.fromkeys(unsupported)
    )


def test_utm_control_points(spark):
    control_points = {
        (500000.0, 10000000.0): (-51.0, 0.0),
        (500000.0, 7186000.0): (-51.0, -25.4429822),
        (673000.0, 7186000.0): (-49.2796831, -25.4329078),
        (665000.0, 7165000.0): (-49.3566277, -25.6233788),
    }
    df = spark.createDataFrame(
        [([list(control_points)], UTM_22_SOUTH_PRJ)],
        f"rings array<{RING_TYPE}>, prj string",
    )
    (ring,) = (
        df.withColumn("crs", parse_crs("prj"))
        .selectExpr(to_lonlat("rings", "crs"))
        .first()[0]
    )
    assert [tuple(point) for point in ring] == [
        pytest.approx(point, abs=1e-7) for point in control_points.values()
    ]
