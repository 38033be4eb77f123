"""Parse a shapefile's coordinate reference system (CRS) and reproject to longitude and latitude.

Geographic and UTM coordinates on SIRGAS 2000 or WGS 84 are supported. The two datums agree to centimetres
and are treated as equivalent; older datums would need a datum shift and are rejected. The inverse projection is the
Krüger series, as given by Karney, "Transverse Mercator with an accuracy of a few nanometers",
Journal of Geodesy 85(8), 2011. Three terms keep the error under a millimetre.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

# GRS 80 ellipsoid and UTM grid parameters.
SEMI_MAJOR_AXIS = 6_378_137.0
FLATTENING = 1 / 298.257222101
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500_000
UTM_SOUTHERN_FALSE_NORTHING = 10_000_000

_N = FLATTENING / (2 - FLATTENING)
_RADIUS = UTM_SCALE * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_TO_SPHERE = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_TO_GEODETIC = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)

# ESRI and OGC names of the supported datums, in lower case and without separators.
_SUPPORTED_DATUMS_PATTERN = "sirgas2000|sistemadereferenciageocentricoparalasamericas2000|wgs1984|wgs84|worldgeodeticsystem1984"


def parse_crs(prj: str) -> Column:
    """Parse ``.prj`` text into ``struct<central_meridian, false_northing>``.

    Both fields are null for a geographic CRS. The struct is null for an unsupported CRS.
    """
    normalized_prj = rf"regexp_replace(lower({prj}), r'[\s_]', '')"

    def extract_number(prefix_pattern: str) -> str:
        return rf"try_cast(nullif(regexp_extract({normalized_prj}, r'{prefix_pattern},([^,\]]+)'), '') AS double)"

    def extract_parameter(name: str) -> str:
        return extract_number(rf'parameter\["{name}"')

    angular_unit = extract_number(r'unit\["[^"]*"')
    linear_unit = extract_number(r'^.*unit\["[^"]*"')
    prime_meridian = extract_number(r'primem\["[^"]*"')
    central_meridian = extract_parameter("centralmeridian")
    false_northing = extract_parameter("falsenorthing")
    has_supported_geogcs = rf"""{normalized_prj} RLIKE r'datum\["d?({_SUPPORTED_DATUMS_PATTERN})"'
        AND coalesce({prime_meridian}, 0) = 0 AND abs({angular_unit} - {math.radians(1)}) < 1e-10"""
    is_utm = rf"""{normalized_prj} RLIKE r'^projcs\[.*projection\["transversemercator"' AND {linear_unit} = 1
        AND {extract_parameter("scalefactor")} = {UTM_SCALE}D AND coalesce({extract_parameter("latitudeoforigin")}, 0) = 0
        AND {extract_parameter("falseeasting")} = {UTM_FALSE_EASTING} AND {false_northing} IN (0, {UTM_SOUTHERN_FALSE_NORTHING})
        AND pmod({central_meridian}, 6) = 3"""
    return expr(
        f"""IF({has_supported_geogcs} AND (startswith({normalized_prj}, 'geogcs[') OR {is_utm}),
            named_struct('central_meridian', {central_meridian}, 'false_northing', {false_northing}), NULL)"""
    )


def to_lonlat(rings: str, crs: str) -> str:
    """Return SQL that reprojects an array of rings from ``crs``, a :func:`parse_crs` struct, to EPSG:4326."""

    def build_series(coefficients: tuple[float, ...], term_template: str) -> str:
        return " + ".join(
            f"{c}D * {term_template.format(k=2 * order)}"
            for order, c in enumerate(coefficients, 1)
        )

    # Spark does not eliminate common subexpressions inside a lambda, so each stage is a separate transform.
    stages = [
        (
            f"(v.x - {UTM_FALSE_EASTING}) / {_RADIUS}D",
            f"(v.y - {crs}.false_northing) / {_RADIUS}D",
        ),
        (
            f"v.x - ({build_series(_TO_SPHERE, 'cos({k} * v.y) * sinh({k} * v.x)')})",
            f"v.y - ({build_series(_TO_SPHERE, 'sin({k} * v.y) * cosh({k} * v.x)')})",
        ),
        ("atan2(sinh(v.x), cos(v.y))", "asin(sin(v.y) / cosh(v.x))"),
        (
            f"{crs}.central_meridian + degrees(v.x)",
            f"degrees(v.y + {build_series(_TO_GEODETIC, 'sin({k} * v.y)')})",
        ),
    ]
    ring = "ring"
    for x, y in stages:
        ring = f"transform({ring}, v -> named_struct('x', {x}, 'y', {y}))"
    return f"IF({crs}.central_meridian IS NULL, {rings}, transform({rings}, ring -> {ring}))"
