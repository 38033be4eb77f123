"""Tests for published tables and SQL functions, queried from sessions that share no state with the jobs."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support.tables import assert_same_rows, sorted_rows
from tests.support.town import TABLES, block, build_town, feature, lat, lon
from zonewise.cli import main
from zonewise.operators.columns import MissingColumnError
from zonewise.plans.addresses.spellings import sql_spelling_audit
from zonewise.plans.publication import DASHBOARD_TABLES
from zonewise.plans.sql_rules import register_sql_functions
from zonewise.sources.catalog import Sources
from zonewise.sources.publishing import ExternalTable, ForeignTableError

COLUMNS = {"id": "int", "note": "string"}


def read_in_new_session(spark, name):
    df = spark.newSession().sql(f"SELECT * FROM {name}")
    return dict(df.dtypes), sorted_rows(df)


def test_table_replacement_is_atomic(spark):
    table = ExternalTable(spark, "shelf", "notes")
    assert (
        table.replace(spark.sql("SELECT 'old' AS note, 1L AS id, 0 AS extra"), COLUMNS)
        == 1
    )
    assert spark.catalog.getTable("shelf.notes").tableType == "EXTERNAL"
    with pytest.raises(PySparkException, match="no room"):
        table.replace(
            spark.range(4).selectExpr(
                "id", "IF(id < 3, 'new', raise_error('no room')) AS note"
            ),
            COLUMNS,
        )
    with pytest.raises(MissingColumnError, match="note"):
        table.replace(spark.range(1), COLUMNS)
    assert read_in_new_session(spark, "shelf.notes") == (COLUMNS, [(1, "old")])

    old_df = spark.newSession().table("shelf.notes")
    table.replace(
        table.read().selectExpr("id + 1 AS id", "note || 'er' AS note"), COLUMNS
    )
    assert read_in_new_session(spark, "shelf.notes") == (COLUMNS, [(2, "older")])
    assert (sorted_rows(old_df), sorted_rows(table.read())) == (
        [(1, "old")],
        [(2, "older")],
    )
    old_dir, new_dir = (
        Path(urlparse(df.inputFiles()[0]).path).parent.name
        for df in (old_df, table.read())
    )
    assert {old_dir, new_dir} & {
        Path(folder).name for folder in table.superseded()
    } == {old_dir}


def test_replace_overwrites_views_and_old_schemas_but_rejects_foreign_tables(
    spark, tmp_path
):
    table = ExternalTable(spark, "desk", "notes", str(tmp_path))
    spark.sql("CREATE VIEW desk.notes AS SELECT 0 AS id")
    table.replace(spark.range(1, 2), {"id": "bigint"})
    assert read_in_new_session(spark, "desk.notes") == ({"id": "bigint"}, [(1,)])
    table.replace(spark.sql("SELECT 1 AS id, '' AS note WHERE false"), COLUMNS)
    assert read_in_new_session(spark, "desk.notes") == (COLUMNS, [])
    assert [
        row.tableName
        for row in spark.sql("SHOW TABLES IN desk").filter("NOT isTemporary").collect()
    ] == ["notes"]

    spark.range(1).write.saveAsTable("desk.theirs")
    with pytest.raises(ForeignTableError, match="desk.theirs"):
        ExternalTable(spark, "desk", "theirs").replace(spark.range(5), {"id": "bigint"})
    assert sorted_rows(spark.table("desk.theirs")) == [(0,)]


def test_republishing_casts_unrepresentable_numbers_to_null(spark, town, tmp_path):
    overflowing = [
        feature("bairros", 2**40 + n, "GÊMEO", block(0, 0, 3, 1), codigo=1.5 + n / 2)
        for n in range(2)
    ]
    non_finite = feature(
        "regionais",
        4,
        "X",
        codigo=float("nan"),
        shape_area=float("inf"),
        shape_len=-0.0,
    )
    updated_town = build_town(
        tmp_path / "in",
        dim_geometria=[*TABLES["dim_geometria"], *overflowing, non_finite],
    )
    for source, save_path in (
        (town, tmp_path / "first"),
        (updated_town, tmp_path / "second"),
    ):
        main(
            [
                "publish_dashboard_tables",
                "--source",
                source.path,
                "--namespace",
                "maps",
                "--save",
                str(save_path),
            ]
        )
    assert_same_rows(
        spark.read.parquet(str(save_path)),
        updated_town.expected("publish_dashboard_tables"),
    )

    session = spark.newSession()
    assert all(
        session.table(f"maps.{name}").dtypes == list(schema.items())
        for name, schema in DASHBOARD_TABLES.items()
    )
    for name in ("incident_mart", "childcare_mart"):
        assert_same_rows(session.table(f"maps.{name}"), updated_town.expected(name))
    cast_df = session.sql(
        "SELECT objectid, codigo FROM maps.dim_bairros_geometria WHERE nome = 'GÊMEO'"
    )
    assert sorted_rows(cast_df) == [(None, 2), (None, None)]


def test_sql_functions_match_job_output_in_new_session_without_python_udfs(spark, town):
    register_sql_functions(Sources(spark, town.path), "rules")
    session = spark.newSession()
    session.read.parquet(f"{town.path}/endereco.parquet").createOrReplaceTempView(
        "places"
    )
    queries = {
        "clean_addresses": """
            SELECT id, rules.clean_postal_code(cep) AS cep, rules.clean_coordinate(latitude) AS latitude,
                rules.clean_coordinate(longitude) AS longitude, rules.sentence_case(bairro) AS bairro_typed,
                rules.name_key(bairro) AS bairro_chave
            FROM places""",
        "canonical_neighbourhood_names": """
            SELECT id, rules.name_key(bairro) AS bairro_chave,
                rules.official_name(rules.name_key(bairro)) IS NOT NULL AS mapped,
                rules.canonical_name(bairro) AS bairro_original
            FROM places""",
        "address_verdicts": """
            SELECT id, zone.objectid, bairro_original, zone.name AS bairro_coordenada,
                rules.location_verdict(longitude, latitude, bairro_original, zone.name) AS verdict,
                coalesce(zone.name, bairro_original) AS bairro
            FROM (SELECT *, rules.official_zone(longitude, latitude) AS zone FROM clean_addresses)
            JOIN canonical_neighbourhood_names USING (id)""",
    }
    for name, query in queries.items():
        result_df = session.sql(query)
        result_df.createOrReplaceTempView(name)
        assert_same_rows(result_df, town.expected(name))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_session_scoped_sql_functions_work_on_any_table_and_can_be_replaced(
    spark, town
):
    session = spark.newSession()
    assert_same_rows(
        sql_spelling_audit(session, town.path), town.expected("sql_spelling_audit")
    )
    points = [(3.5, 3.5), (1.5, 1.5), (4, 1), (9, 1)]
    stops_df = session.createDataFrame(
        [(lon(x), lat(y), "moro  ALTO") for x, y in points], ["x", "y", "key"]
    )
    located_df = session.sql(
        "SELECT zones_at(x, y).name, canonical_name(key) FROM {stops}", stops=stops_df
    )
    assert located_df.collect() == [
        (names, "Moro alto") for names in (["Água fria", "Beira"], ["Ilha"], [], [])
    ]
    assert (
        "SortMergeJoin"
        not in located_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        session.sql(
            "SELECT * FROM {stops} WHERE official_zone(x, y).name = 'Ilha'",
            stops=stops_df,
        ).count()
        == 1
    )

    aliases_df = session.createDataFrame(
        [("Moro Alto", "Morro alto")], ["typed", "target"]
    )
    register_sql_functions(Sources(session, town.path), aliases=aliases_df)
    select_list = "canonical_name('moro alto'), canonical_name(NULL), clean_postal_code(80010000), official_zone(NULL, 0)"
    assert session.sql(f"SELECT {select_list}").first() == (
        "Morro alto",
        None,
        "80010000",
        None,
    )
    assert session.sql(
        "SELECT count(*) = count(DISTINCT bairro_chave) FROM name_map"
    ).first()[0]
