"""Tests for business rules against hand-computed expected rows. All names and records are synthetic."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.support.tables import sorted_rows
from tests.support.town import (
    EARLY,
    BOUNDARY_TYPE,
    TABLES,
    address,
    build_town,
    lat,
    lon,
)
from zonewise.operators import clustering
from zonewise.plans.addresses.grading import (
    canonical_neighbourhood_names,
    locate_addresses,
    locate_two_layers,
)
from zonewise.plans.addresses.names import (
    alias_table,
    apply_name_aliases,
    mine_name_aliases,
)
from zonewise.plans.addresses.repair import resolve_addresses
from zonewise.plans.boundaries.zones import boundary_preview, prepare_zones
from zonewise.plans.childcare.cohorts import (
    approved_cohort,
    awarded_cohort,
    child_addresses,
    child_class_groups,
    first_choice_region,
    queue_cohort,
)
from zonewise.plans.childcare.mart import childcare_location_audit
from zonewise.plans.childcare.placement import public_demand_map
from zonewise.plans.incidents.mart import (
    classify_incidents,
    incident_location_audit,
    incident_mart,
    label_incidents,
)
from zonewise.plans.patrols import incidents_near_childcare_units
from zonewise.plans.refresh import two_system_refresh
from zonewise.sources.catalog import Sources
from zonewise.sources.tables import StoredTable

WRONG = "BAIRRO DIVERGENTE"
OUTSIDE = "FORA DE CURITIBA"
NO_POINT = "SEM COORDENADA"


def test_incident_types_are_assigned_by_priority(spark, town):
    assert sorted_rows(
        classify_incidents(spark, town.path).filter(
            "atendimento_id <= 7 OR atendimento_id IN (13, 48)"
        )
    ) == [
        (1, 0, 1, 0, 0, 0, "Maria da Penha"),
        (2, 0, 0, 0, 1, 0, "Trânsito"),
        (3, 0, 0, 0, 0, 0, "Outros"),
        (4, 1, 0, 0, 0, 0, "Crime"),
        (5, 0, 0, 0, 1, 1, "Trânsito"),
        (6, 1, 0, 0, 0, 1, "Crime"),
        (7, 0, 0, 1, 0, 0, "Defesa Civil"),
        (13, 0, 0, 0, 0, 1, "Drogas"),
    ]


def test_year_defaults_to_run_date_year(spark, town):
    assert sorted_rows(
        label_incidents(spark, town.path, run_date=date(2025, 12, 31)).select(
            "atendimento_id"
        )
    ) == [(44,)]


def test_two_layers_are_joined_independently(spark, town):
    assert sorted_rows(
        locate_two_layers(spark, town.path).filter("id IN (3, 4, 5, 11, 18)")
    ) == [
        (3, 3, 1, "Ilha", "Sul"),
        (4, 1, 1, "Água fria", "Sul"),
        (4, 1, 2, "Água fria", "Norte"),
        (4, 4, 1, "Beira", "Sul"),
        (4, 4, 2, "Beira", "Norte"),
        (5, None, 1, None, "Sul"),
        (11, None, 3, None, ""),
        (18, None, None, None, None),
    ]


def test_incident_audit_handles_enclaves_overlaps_borders_and_missing_coordinates(
    spark, town
):
    audit_df = incident_location_audit(spark, town.path).filter(
        "atendimento_id IN (3, 4, 5, 7, 18, 47)"
    )
    assert sorted_rows(
        audit_df.select("atendimento_id", "objectid", "validacao_coordenada", "bairro")
    ) == [
        (3, 3, WRONG, "Ilha"),
        (4, 1, WRONG, "Água fria"),
        (4, 4, "OK", "Beira"),
        (5, None, OUTSIDE, "Ilha"),
        (7, 5, OUTSIDE, None),
        (18, None, NO_POINT, "Ilha"),
        (47, None, NO_POINT, None),
    ]


@pytest.mark.parametrize(
    ("cohort", "children", "expected"),
    [
        (
            queue_cohort,
            "1, 21, 22, 23, 24, 25",
            [
                (1, 1, "2026-02-10", 7, 1),
                (1, 1, "2026-02-10", 8, 1),
                (1, 30, "2026-01-01", 7, None),
                (1, 30, "2026-01-01", 8, None),
                (21, 21, "2026-02-10", 7, None),
            ],
        ),
        (
            awarded_cohort,
            "1, 2, 4, 5, 7, 77",
            [
                (1, 30, "2026-03-01", 7, None),
                (1, 30, "2026-03-01", 8, None),
                (2, 2, "2026-06-30", 7, None),
                (4, None, "2026-05-01", 7, None),
            ],
        ),
        (
            approved_cohort,
            "1, 2, 4",
            [
                (1, 1, "2026-04-01", 7, 1),
                (1, 1, "2026-04-01", 8, 1),
                (2, 2, "2026-02-01", 7, None),
                (2, 2, "2026-02-02", 7, None),
                (4, None, "2026-05-01", 7, None),
            ],
        ),
    ],
)
def test_cohorts_handle_duplicates_ties_and_nulls(
    spark, town, cohort, children, expected
):
    cohort_df = cohort(spark, town.path).filter(f"criancaid IN ({children})")
    columns = (
        "criancaid",
        "intencaovagaid",
        "string(data_referencia)",
        "grupo_turma",
        "nucleoid",
    )
    assert sorted_rows(cohort_df.selectExpr(*columns)) == expected


def test_childcare_audit_validates_neighbourhood_and_region_separately(spark, town):
    audit_df = childcare_location_audit(spark, town.path).filter(
        "criancaid IN (5, 10, 19)"
    )
    assert sorted_rows(
        audit_df.select(
            "criancaid", "validacao_bairro", "nucleo_original", "validacao_nucleo"
        )
    ) == [
        (5, OUTSIDE, "Sul", "OK"),
        (10, WRONG, "Sul", "OK"),
        (10, WRONG, "Sul", "OK"),
        (19, OUTSIDE, None, OUTSIDE),
    ]


def test_address_resolution_ignores_default_coordinates(spark, town):
    resolved_df = resolve_addresses(spark, town.path).filter("id IN (3, 29)")
    assert sorted_rows(resolved_df) == [
        (3, "Ilha", "coordinate"),
        (29, "Beira", "typed"),
    ]


def test_stored_name_map_has_one_row_per_official_key(spark, town, tmp_path):
    mine_name_aliases(spark, town.path, str(tmp_path))
    name_map_df = StoredTable(spark, str(tmp_path), "name_map").read()
    assert sorted_rows(name_map_df.select("bairro_chave", "bairro", "official")) == [
        ("AGUA FRIA", "Água fria", True),
        ("BEIRA", "Beira", True),
        ("ILHA", "Ilha", True),
        ("MORO ALTO", "Morro alto", False),
        ("MORRO ALTO", "Morro alto", True),
        ("SEM MAPA", "Sem mapa", True),
        ("VAZIO", "Vazio", True),
    ]


def test_user_aliases_are_validated_and_applied_to_mart(spark, tmp_path):
    addresses = [
        address(1, "ILHOTA", 1.5, 1.5),
        address(2, "ilhota", 50, 50),
        address(3, "Alto", 6, 3),
    ]
    town = build_town(tmp_path / "in", endereco=addresses)
    output = str(tmp_path / "out")
    valid_aliases = [("Ilhota", "ilha"), (" ILHÓTA", "Ilha")]
    invalid_aliases = [
        (" ", "Ilha", "blank"),
        ("Alto", "Beira", "ambiguous"),
        ("Beira", "Ilha", "already_official"),
        ("Ilhota", "Lugar nenhum", "unknown_target"),
        ("alto", "Morro  alto", "ambiguous"),
    ]
    alias_table(spark, output).append(
        spark.createDataFrame(
            valid_aliases + [row[:2] for row in invalid_aliases], ["typed", "target"]
        )
    )
    assert sorted_rows(apply_name_aliases(spark, town.path, output)) == [
        (1, "alias", "Ilha", WRONG, "OK", "Ilha"),
        (2, "alias", "Ilha", OUTSIDE, OUTSIDE, "Ilha"),
        (3, "unmapped", "Alto", WRONG, WRONG, "Morro alto"),
    ]
    assert (
        sorted_rows(StoredTable(spark, output, "name_aliases_rejected").read())
        == invalid_aliases
    )
    assert (
        incident_mart(spark, town.path, aliases=output)
        .filter("atendimento_id = 2")
        .first()
        .bairro
        == "Ilha"
    )


def test_refresh_from_two_normalised_systems_with_colliding_address_ids(
    spark, town, tmp_path
):
    def write_source_system(name, copied_tables, **tables):
        for table in copied_tables:
            Sources(spark, town.path).read(table).write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
        for table, columns in tables.items():
            spark.sql(f"SELECT {columns}").write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
        return f"{tmp_path}/{name}"

    def build_address_sql(x, y):
        *_, latitude, longitude = address(1, None, x, y)
        return f"1 AS id, 'x' AS bairro, '' AS cep, '{latitude}' AS latitude, '{longitude}' AS longitude"

    def build_vouchers_sql(day):
        status_expr = "explode(array('Contemplado', 'Deferido')) AS situacao"
        return f"1 AS intencaovagaid, 99 AS criancaid, TIMESTAMP_NTZ '{day}' AS data, {status_expr}"

    guard_path = write_source_system(
        "guard",
        ["natureza", "atendimentonatureza"],
        endereco=build_address_sql(1.5, 1.5),
        origem="7 AS id, '156' AS descricao",
        atendimento=f"1 id, '{EARLY}' datacriacaoatendimento, 1 statusatendimento, 7 origemid, 1 enderecoid",
    )
    education_path = write_source_system(
        "education",
        [
            "intencaovaga",
            "intencaovagaunidade",
            "vagaporunidade",
            "configuracaocorteetario",
        ],
        endereco=build_address_sql(6, 2.5),
        crianca="99 AS id, 5 AS responsavelid, 6 AS pessoaid",
        responsavel="5 AS id, 1 AS enderecoid",
        pessoa="6 AS id, '2025-05-05' AS datanascimento",
        valecrechehistorico=build_vouchers_sql("2026-03-01"),
        valecreche=build_vouchers_sql("2026-04-01"),
    )
    summary_df = two_system_refresh(
        spark,
        town.path,
        None,
        [date(2026, 6, 1)],
        guard_path,
        education_path,
        normalised=True,
    )
    assert sorted_rows(
        summary_df.selectExpr("target", "bairro", "row_count", "string(last_day)")
    ) == [
        ("contemplado", "Morro alto", 1, "2026-03-01"),
        ("deferido", "Morro alto", 1, "2026-04-01"),
        ("incidents", "Ilha", 1, EARLY),
    ]


def test_k_means_refines_unconverged_centroids(spark):
    points_df = spark.createDataFrame(
        [(x, 0.0) for x in (0.0, 0.5, 10.0, 10.5)], "longitude double, latitude double"
    )
    with patch.object(
        clustering, "_learn_centres", return_value=[(0.0, 0.0), (0.5, 0.0)]
    ):
        assert sorted_rows(
            clustering.k_means(points_df, 2, 0).select("centre_longitude").distinct()
        ) == [(0.25,), (10.25,)]


def test_locate_addresses_handles_enclaves_overlaps_parks_and_borders(spark, town):
    assert sorted_rows(
        locate_addresses(spark, town.path).filter("id BETWEEN 3 AND 8")
    ) == [
        (3, 3, "Ilha"),
        (4, 1, "Água fria"),
        (4, 4, "Beira"),
        (5, None, None),
        (6, 2, "Morro alto"),
        (6, 7, "Parque"),
        (7, 5, ""),
        (8, 6, None),
    ]


def test_typed_names_map_to_max_official_spelling_per_key(spark, town):
    assert sorted_rows(
        canonical_neighbourhood_names(spark, town.path).filter(
            "id IN (2, 3, 8, 9, 11, 12)"
        )
    ) == [
        (2, "AGUA FRIA", True, "Água fria"),
        (3, "AGUA FRIA", True, "Água fria"),
        (8, None, False, None),
        (9, "MORO ALTO", False, "Moro alto"),
        (11, "\xa0BEIRA", False, "\xa0beira"),
        (12, "SEM MAPA", True, "Sem mapa"),
    ]


def test_zone_metadata_and_preview_match_stored_boundaries(spark, town):
    assert sorted_rows(
        prepare_zones(spark, town.path).filter(
            "camada = 'bairros' AND objectid IN (1, 7, 9, 10)"
        )
    ) == [
        ("bairros", 1, "Água fria", True, 1, 1, 10, lon(0), lat(0), lon(4), lat(4)),
        ("bairros", 7, "Parque", False, 1, 0, 5, lon(5), lat(1), lon(6), lat(2)),
        ("bairros", 10, "Vazio", True, 0, 0, 0, None, None, None, None),
    ]
    names = ["ÁGUA FRIA", " MORRO ALTO\t", "ILHA", "BEIRA", " "]
    assert sorted_rows(
        boundary_preview(spark, town.path).select("camada", "objectid", "tipo", "nome")
    ) == [
        *(
            ("bairros", object_id, BOUNDARY_TYPE, name)
            for object_id, name in enumerate(names, 1)
        ),
        *(
            ("regionais", object_id, None, name)
            for object_id, name in enumerate(["SUL", "NORTE", ""], 1)
        ),
    ]


def test_child_address_class_group_and_first_choice_lookups(spark, town):
    assert sorted_rows(
        child_addresses(spark, town.path).filter("criancaid IN (1, 18, 24, 25)")
    ) == [
        (1, "80010000", lat(0.5), lon(0.5), "água fria"),
        (18, "80010000", None, lon(1), "Ilha"),
    ]
    assert sorted_rows(
        child_class_groups(spark, town.path).filter("criancaid IN (1, 21, 22, 23, 26)")
    ) == [
        (1, 7, "Berçário", True),
        (1, 8, "Maternal", True),
        (21, 7, "Berçário", True),
        (22, 7, "Berçário", False),
    ]
    assert sorted_rows(
        first_choice_region(spark, town.path).filter("intencaovagaid IN (1, 2, 3, 20)")
    ) == [
        (1, 10, 1, "sul "),
        (2, None, None, None),
        (3, 90, 9, None),
        (20, None, None, None),
    ]


def test_public_map_coarsens_cells_to_k_anonymity_of_ten(spark, tmp_path):
    address_ids = [1] * 10 + [2] * 6 + [3] * 5 + [4] * 9 + [5] * 10
    town = build_town(
        tmp_path,
        endereco=[
            address(address_id, "", x, 0.01)
            for address_id, x in enumerate([0.01, 0.07, 0.2, 6, 50], 1)
        ],
        crianca=[
            (child_id, child_id, address_id, "2025-01-01")
            for child_id, address_id in enumerate(address_ids)
        ],
        intencaovaga=[
            (request_id, request_id // 2, "2026-02-02", 1, False)
            for request_id in range(2 * len(address_ids))
        ],
    )
    published_cells = [
        (8, -49.5 * 2**8, -25.5 * 2**8, 11),
        (10, -49.5 * 2**10, -25.5 * 2**10, 10),
    ]
    assert sorted_rows(public_demand_map(spark, town.path)) == [
        *published_cells,
        (None, None, None, 9),
    ]


def test_counts_incidents_within_200_metres_of_unit_across_borders(spark, tmp_path):
    # An eastward offset of 0.1 grid units is 157 metres.
    addresses = [
        address(address_id, "", x, 2)
        for address_id, x in enumerate([3.95, 4.05, 4.1, 7, 50], 1)
    ]
    incidents = [
        (1, "2026-01-05", 1),
        (2, "2026-02-05", 2),
        (3, "2026-03-05", 3),
        (4, "2025-12-05", 1),
    ]
    town = build_town(
        tmp_path,
        endereco=addresses,
        vagaporunidade=[
            (unit_id, 1, "Sul", 1, 0, address_id)
            for unit_id, address_id in [(10, 1), (10, 4), (20, 4), (30, 5)]
        ],
        atendimento=[
            (incident_id, day, 1, "156", address_id, EARLY)
            for incident_id, day, address_id in incidents
        ]
        * 2,
        atendimentonatureza=[(1, 5, EARLY), *TABLES["atendimentonatureza"]],
    )
    assert sorted_rows(incidents_near_childcare_units(spark, town.path)) == [
        (10, "Água fria", 2, 1, date(2026, 2, 5)),
        (20, "Morro alto", 0, 0, None),
    ]
