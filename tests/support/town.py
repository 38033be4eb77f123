"""A small synthetic test dataset that covers edge cases. All names, codes and records are fictional."""

from __future__ import annotations

from pathlib import Path

from tests.support.archives import make_archive_row, box
from tests.support.plane import polygon_wkt
from tests.support.tables import SampleDataset

BOUNDARY_TYPE = "DIVISA DE BAIRROS"
EARLY = "2026-01-02"
MIDYEAR = "2026-08-15"
LATE = "2026-10-10"


def lon(x: float) -> float:
    """Convert a grid coordinate to longitude. The 1/64 degree spacing keeps floating-point arithmetic exact."""
    return -49.5 + x / 64


def lat(y: float) -> float:
    return -25.5 + y / 64


def block(west, south, east, north):
    return box(lon(west), lat(south), lon(east), lat(north))


def feature(layer, objectid, name, *rings, kind=BOUNDARY_TYPE, **columns):
    wkt = polygon_wkt(*rings) if rings else None
    return {
        "camada": layer,
        "objectid": objectid,
        "tipo": kind,
        "nome": name,
        "geometry_wkt": wkt,
        **columns,
    }


def address(address_id, raw_neighbourhood, x, y, cep="80010-000", system="guarda"):
    return (
        address_id,
        system,
        raw_neighbourhood,
        cep,
        str(lat(y)).replace(".", ","),
        str(lon(x)),
    )


TABLES = {
    "dim_geometria": [
        feature(
            "bairros",
            1,
            "ÁGUA FRIA",
            block(0, 0, 4, 4),
            block(1, 1, 2, 2)[::-1],
            nm_regiona="SUL",
            shape_area=2e6,
        ),
        feature(
            "bairros",
            2,
            " MORRO ALTO\t",
            block(4, 0, 8, 4),
            nm_regiona="NORTE",
            shape_area=0.0,
        ),
        feature("bairros", 3, "ILHA", block(1, 1, 2, 2)),
        feature("bairros", 4, "BEIRA", block(3, 3, 5, 5), nm_regiona=" sul "),
        feature("bairros", 5, " ", block(8, 0, 10, 4)),
        feature("bairros", 6, None, block(10, 0, 12, 4)),
        feature("bairros", 7, "PARQUE", block(5, 1, 6, 2), kind="PARQUE MUNICIPAL"),
        feature("bairros", 8, "Morro alto", block(7, 0, 7.5, 1)),
        feature("bairros", 9, "SEM MAPA"),
        feature("bairros", 10, "VAZIO", geometry_wkt="POLYGON EMPTY"),
        feature("bairros", 11, "AGUA FRIA", block(0, 6, 2, 8)),
        feature("bairros", 12, "SEM TIPO", block(2, 6, 4, 8), kind=None),
        feature("regionais", 1, "SUL", block(0, 0, 12, 4), kind=None),
        feature("regionais", 2, "NORTE", block(0, 3, 12, 8), kind=None),
        feature("regionais", 3, "", block(20, 20, 21, 21), kind=None),
    ],
    "endereco": [
        address(1, "água fria", 0.5, 0.5),
        address(2, "A\u0301GUA \t FRIA\n", 0.5, 1, system="educacao"),
        address(3, "Agua Fria", 1.5, 1.5),
        address(4, "beira", 3.5, 3.5, system="educacao"),
        address(5, "Ilha", 4, 1),
        address(6, "ilha", 5.5, 1.5, cep="080010000"),
        address(7, None, 9, 1, cep=None),
        address(8, "", 11, 1, cep="9" * 20),
        address(9, "Moro Alto", 7.25, 0.5, cep="81.000-000"),
        address(10, "moro alto", 6, 3, cep="81000000"),
        address(11, "\xa0Beira", 20.5, 20.5),
        address(12, "Sem mapa", 2.5, 0.5),
        address(13, "Vazio", 3, 0.5),
        address(14, "Agua fria", 1, 7, cep="84000000"),
        address(15, "perto da ponte 📍\n" * 150, 3, 7),
        address(16, "Morro alto", 3.9375, 2),
        address(17, "Beira", -0.125, 2),
        (18, "guarda", "Ilha", "80010000", None, str(lon(1))),
        (19, "guarda", " ", "s/n", "NaN", "Infinity"),
        (20, "educacao", "Ilha", "80010000", str(lon(1.5)), str(lat(1.5))),
        (21, "guarda", "Ilha", "80010000", str(-lat(1.5)), str(lon(1.5))),
        (
            22,
            "guarda",
            "Ilha",
            "80010000",
            str(lat(1.5) * 1e6),
            f"{lon(1.5) * 1e6:.8E}",
        ),
        (23, "guarda", "Ilha", "80010000", "1.5d", "0x10"),
        *(
            (24 + n, "guarda", "Ilha", f"8200000{n}", "-0.0" if n % 2 else "0", "0,0")
            for n in range(5)
        ),
        *(
            address(29 + n, "Beira", 2.5, 2.5, cep=f"8300000{n // 2}")
            for n in range(10)
        ),
    ],
    "natureza": [
        (1, "Alagamento", False),
        (2, "Lei MARIA DA PENHA", None),
        (3, "Acidente de TRÂNSITO", False),
        (4, "tra\u0302nsito", False),
        (5, "Furto", True),
        (6, None, None),
        (12, "Porte", True),
    ],
    "atendimento": [
        *(
            (
                n,
                f"2026-0{n % 9 + 1}-04 {n % 24:02}:30",
                n % 6,
                ("156", " 156 ", "\t", None)[n % 4],
                n,
                EARLY,
            )
            for n in range(1, 25)
        ),
        *((30 + n, f"2026-03-08 02:{n:02}", 1, "Rádio", 4, EARLY) for n in range(9)),
        (30, "2026-03-08 02:00", 1, "Rádio", 4, EARLY),
        (40, "2026-03-10 02:08", 2, "156", 4, MIDYEAR),
        (41, "2026-03-12 02:08:00.000001", 2, "156", 4, LATE),
        (42, "2026-09-30 23:59:59.999999", None, "", None, LATE),
        (43, "2026-10-01", 1, "156", 1, LATE),
        (44, "2025-12-31 23:59:59", 1, "156", 1, EARLY),
        (45, "2026-01-01", 1, "156", 1, EARLY),
        (46, None, 1, "156", 1, EARLY),
        (47, "2026-05-05", 1, "156", 999, EARLY),
        (48, "2026-05-05", 1, "156", 1, EARLY),
        (49, "1969-12-31 23:30", 1, "156", 1, EARLY),
    ],
    "atendimentonatureza": [
        *((n, (1, 2, 3, 4, 5, 6, 12)[n % 7], EARLY) for n in range(1, 48)),
        (5, 12, "2026-05-01"),
        (5, 3, MIDYEAR),
        (5, 6, LATE),
        (6, 5, LATE),
        (6, 5, LATE),
        (48, 99, EARLY),
        (48, None, EARLY),
        (None, 5, EARLY),
    ],
    "configuracaocorteetario": [
        (1, "2025-04-01 03:00", "2026-12-31"),
        (2, "2024-02-01", "2025-06-30"),
        (2, "2024-02-01", "2025-06-30"),
        (3, "2023-04-01", "2024-03-31 23:59:59"),
        (4, "2021-04-01", None),
        (8, "2023-03-31", "2022-04-01"),
        (5, "2020-01-01", "2022-12-31"),
        (None, "2019-01-01", "2026-12-31"),
    ],
    "crianca": [
        *((n, n, n, f"202{3 + n % 3}-0{2 + n % 5}-15 08:00") for n in range(1, 21)),
        (1, 1, 1, "2024-03-15 08:00"),
        (21, 1, 1, "2026-05-31"),
        (22, 1, 1, "2026-06-01"),
        (23, 1, 1, None),
        (24, None, None, "2025-01-01"),
        (25, 2, 999, "2025-01-01"),
        (26, 1, 4, "1900-01-01"),
        (27, 1, 4, "2025-10-31"),
    ],
    "intencaovaga": [
        *((n, n, f"2026-0{1 + n % 2}-10", 1, False) for n in range(1, 29)),
        (1, 1, "2026-02-10", 1, False),
        (30, 1, "2026-01-01", 1, False),
        (31, 2, "2025-12-31 23:59", 1, False),
        (32, 2, "2026-03-01", None, False),
        (33, 2, "2026-03-01", 1, None),
        (34, 2, None, 1, False),
        (35, None, "2026-09-30 23:00", 1, False),
    ],
    "intencaovagaunidade": [
        (1, 1, 3, None, 30),
        (9, 1, 2, 2, 20),
        (8, 1, 1, 2, 10),
        (8, 1, 1, 2, 10),
        (10, 2, None, 1, None),
        (11, 3, 9, 1, 90),
        (12, None, 1, 1, 10),
        *(
            (100 + 3 * n + rank, n, 1 + rank, rank + 2, 10 + 10 * rank)
            for n in range(2, 18)
            for rank in range(3)
        ),
    ],
    "vagaporunidade": [
        (10, 1, "SUL", 1, 2, 1),
        (10, 1, "SUL", 1, 2, 1),
        (10, 1, "sul ", 3, 1, 4),
        (20, 2, " ", 2, 3, 6),
        (20, 2, None, 4, -5, None),
        (30, 3, "Norte", 7, 1, 6),
        (30, 3, "Norte", 8, None, 6),
        (40, None, "Leste", 7, 4, 10),
        (50, 4, "Oeste", 1, 4, 18),
        (None, 1, "Sul", 1, 7, 2),
        (60, 5, "Fora", 5, 9, 2),
    ],
    "valecrechehistorico": [
        (1, 1, "2026-03-01", "Contemplado", EARLY),
        (1, 1, "2026-03-01", "Contemplado", EARLY),
        (30, 1, "2026-03-01", "ContemplacaoCanceladaViaAdm", EARLY),
        (None, 1, "2026-03-01", "Contemplado", EARLY),
        (1, 1, "2026-04-01", "Expirado", EARLY),
        (1, 1, "2026-04-01", "Deferido", EARLY),
        (2, 2, "2025-11-05", "Contemplado", LATE),
        (2, 2, "2026-02-01 08:00", "Contemplado", EARLY),
        (2, 2, "2026-02-01 08:10", "Deferido", EARLY),
        (2, 2, "2026-02-01 19:00", "Deferido", EARLY),
        (2, 2, "2026-02-02", "DeferimentoCanceladoViaPortal", EARLY),
        (2, 2, "2026-06-30 12:00", "ContemplacaoCanceladaViaPortal", EARLY),
        (2, 2, "2026-10-01", "Contemplado", LATE),
        (None, 4, "2026-05-01", "Deferido", EARLY),
        (None, 4, "2026-05-01", "Contemplado", EARLY),
        (5, 5, "2026-05-01", "contemplado", EARLY),
        (5, 5, None, "Contemplado", EARLY),
        (5, None, "2026-05-02", "Contemplado", EARLY),
        (77, 77, "2026-05-02", "Contemplado", EARLY),
        (7, 7, "2026-05-02", None, EARLY),
    ],
    "arquivo_limites": [
        make_archive_row(
            "sede/DIVISA_DE_BAIRROS.zip",
            [
                ({"TIPO": BOUNDARY_TYPE, "NOME": "ÁGUA FRIA"}, [block(-1, 0, 3.25, 4)]),
                ({"TIPO": BOUNDARY_TYPE, "NOME": "MORRO NOVO"}, [block(3.25, 0, 8, 4)]),
                ({"TIPO": BOUNDARY_TYPE}, [block(8, 0, 10, 4)]),
                ({"TIPO": BOUNDARY_TYPE, "NOME": "ILHA"}, []),
            ],
        ),
        make_archive_row(
            "sede/DIVISA_DE_REGIONAIS.zip",
            [({"NOME": "CENTRO"}, [block(0, 0, 12, 8)])],
            "regionais",
        ),
        make_archive_row(
            "vizinha/DIVISA_DE_BAIRROS.zip", [({}, [block(30, 0, 31, 1)])], prj=None
        ),
    ],
}


def build_town(folder: Path, **overrides) -> SampleDataset:
    """Write the town dataset to `folder`, replacing any tables given in `overrides`."""
    return SampleDataset.of(folder, **{**TABLES, **overrides})
