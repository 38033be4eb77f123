"""Helpers to build zipped shapefiles and read them back independently of the library under test."""

from __future__ import annotations

import io
import math
import re
import struct
import zipfile

GEOGRAPHIC_PRJ = (
    'GEOGCS["GCS_SIRGAS_2000",DATUM["D_SIRGAS_2000",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
UTM_22_SOUTH_PRJ = (
    f'PROJCS["SIRGAS_2000_UTM_Zone_22S",{GEOGRAPHIC_PRJ},PROJECTION["Transverse_Mercator"],'
    'PARAMETER["False_Easting",500000.0],PARAMETER["False_Northing",10000000.0],PARAMETER["Central_Meridian",-51.0],'
    'PARAMETER["Scale_Factor",0.9996],PARAMETER["Latitude_Of_Origin",0.0],UNIT["Meter",1.0]]'
)
FIELDS = {
    "bairros": (
        "OBJECTID",
        "CODIGO",
        "TIPO",
        "NOME",
        "FONTE",
        "CD-REGIONA",
        "NM REGIONA",
        "Shape.Area",
        "shape_len",
    ),
    "regionais": (
        "NOME",
        "OBJECTID",
        "CODIGO",
        "TIPO",
        "NOME_LEG",
        "cod-leg",
        "FONTE",
        "SHAPE_AREA",
        "SHAPE_LEN",
    ),
}


def box(west, south, east, north):
    """Return a rectangle as a closed clockwise ring."""
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def make_archive_row(
    path,
    records,
    layer="bairros",
    prj=GEOGRAPHIC_PRJ,
    fields=None,
    encoding=None,
    edit=lambda parts: parts,
):
    """Build an ``arquivo_limites`` row. Each record is a pair of a field-value dict and a list of rings."""
    fields = fields or FIELDS[layer]
    field_width = 40
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    dbf += (
        b"".join(
            struct.pack("11sc4xB15x", name.encode(), b"C", field_width)
            for name in fields
        )
        + b"\r"
    )
    shp_body, shx_body = b"", b""
    for record_number, (values, rings) in enumerate(records, 1):
        values = {"OBJECTID": record_number, **values}
        dbf += b" " + b"".join(
            str(values.get(name, "")).encode(encoding or "latin-1").ljust(field_width)
            for name in fields
        )
        content = struct.pack("<i", 0)
        if rings:
            ring_offsets = [sum(map(len, rings[:n])) for n in range(len(rings))]
            coords = [coord for ring in rings for point in ring for coord in point]
            content = struct.pack(
                f"<i32xii{len(rings)}i{len(coords)}d",
                5,
                len(rings),
                len(coords) // 2,
                *ring_offsets,
                *coords,
            )
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">ii", record_number, len(content) // 2) + content
    polygon_header = struct.pack("<ii64x", 1000, 5)
    shp, shx = (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2) + polygon_header + body
        for body in (shp_body, shx_body)
    )

    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for extension, data in edit(
            {"shp": shp, "shx": shx, "dbf": dbf, "prj": prj, "cpg": encoding}
        ).items():
            if data is not None:
                zip_file.writestr(f"layer.{extension}", data)
    return {
        "caminho": path,
        "camada": layer,
        "datacarga": "2026-01-01",
        "conteudo": content.getvalue(),
    }


def make_geometry_archive(path, shapes, **options):
    return make_archive_row(path, [({}, rings) for rings in shapes], **options)


def bundle_archives(path, *archives):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as bundle:
        for archive in archives:
            with zipfile.ZipFile(io.BytesIO(archive["conteudo"])) as zip_file:
                for name in zip_file.namelist():
                    bundle.writestr(f"{archive['caminho']}/{name}", zip_file.read(name))
    return {**archives[0], "caminho": path, "conteudo": content.getvalue()}


def read_archive(content: bytes):
    """Return the central meridian (``None`` if unprojected) and the rings of every record."""
    with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
        parts = {name[-3:].lower(): zip_file.read(name) for name in zip_file.namelist()}
    meridian_match = re.search(rb'Central_Meridian",([-\d.]+)', parts["prj"])
    stream = io.BytesIO(parts["shp"][100:])
    shapes = []
    while header := stream.read(8):
        record = stream.read(2 * int.from_bytes(header[4:]))
        num_rings = int.from_bytes(record[36:40], "little")
        ring_offsets = [
            offset
            for (offset,) in struct.iter_unpack("<i", record[44 : 44 + 4 * num_rings])
        ]
        points = list(struct.iter_unpack("<dd", record[44 + 4 * num_rings :]))
        shapes.append(
            [
                points[start:end]
                for start, end in zip(ring_offsets, [*ring_offsets[1:], None])
            ]
        )
    return meridian_match and float(meridian_match[1]), shapes


def to_utm_south(longitude, latitude, meridian):
    """Project to southern-hemisphere UTM using the series in Snyder, "Map projections: a working manual", 1987."""
    a, f = 6378137.0, 1 / 298.257222101
    e2 = f * (2 - f)
    ep2, phi = e2 / (1 - e2), math.radians(latitude)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    d = math.radians(longitude - meridian) * math.cos(phi)
    meridian_arc = a * (
        (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
        - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
        + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
        - 35 * e2**3 / 3072 * math.sin(6 * phi)
    )
    easting = n * (
        d
        + (1 - t + c) * d**3 / 6
        + (5 - 18 * t + t**2 + 72 * c - 58 * ep2) * d**5 / 120
    )
    northing_series = d**2 / 2 + (5 - t + 9 * c + 4 * c**2) * d**4 / 24
    northing_series += (61 - 58 * t + t**2 + 600 * c - 330 * ep2) * d**6 / 720
    return 500_000 + 0.9996 * easting, 10_000_000 + 0.9996 * (
        meridian_arc + n * math.tan(phi) * northing_series
    )
