"""Parse a ZIP archive of polygon shapefiles within a task. Validation and conversion are left to Spark.

The binary layouts follow the ESRI Shapefile Technical Description (1998) and the dBASE III table format.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import zipfile
import zlib
from typing import NamedTuple

import numpy as np

from zonewise.operators.columns import normalize_column_name

_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_FILE_CODE = 9994
HEADER_BYTES = 100
# Windows code pages for ISO 8859 parts 1 to 16.
_ISO_8859_PAGES = range(28591, 28607)

# Exceptions raised by the ZIP, compression and binary readers on corrupt input.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class Shapefile(NamedTuple):
    """The parsed contents of an archive. ``values`` and ``shapes`` have one entry per record."""

    prj: str | None
    fields: list[str]
    values: list[list[str | None]]
    shapes: list[list[np.ndarray]]


def unpack_archive(archive: bytes) -> Shapefile | None:
    """Concatenate the records of all shapefiles in the archive, keeping only their common fields.

    Returns ``None`` unless the ZIP is valid and contains polygon ``.shp`` files with their ``.dbf`` files, all in
    the same coordinate reference system.
    """
    try:
        shapefiles = [_read_shapefile(members) for members in _read_members(archive)]
    except CORRUPT_ARCHIVE_ERRORS:
        return None
    if len({shapefile.prj and shapefile.prj.strip() for shapefile in shapefiles}) != 1:
        return None
    common_fields = [
        name
        for name in shapefiles[0].fields
        if all(name in shapefile.fields for shapefile in shapefiles)
    ]
    values, shapes = [], []
    for shapefile in shapefiles:
        field_indices = [shapefile.fields.index(name) for name in common_fields]
        values += [
            [record[index] for index in field_indices] for record in shapefile.values
        ]
        shapes += shapefile.shapes
    return Shapefile(shapefiles[0].prj, common_fields, values, shapes)


def group_member_names(zip_file: zipfile.ZipFile) -> list[dict[str, str]]:
    """Return, for each ``.shp`` file, the names of the members that share its stem, keyed by extension."""
    names = [name for name in zip_file.namelist() if not name.startswith("__MACOSX/")]
    stems = [name[:-3].lower() for name in names if name.lower().endswith(".shp")]
    if len(set(stems)) < len(stems):
        raise ValueError("two shapefiles have the same name")
    return [
        {name[-3:].lower(): name for name in names if name[:-3].lower() == stem}
        for stem in stems
    ]


def decode_prj(prj: bytes) -> str:
    """Decode the contents of a ``.prj`` file as text."""
    return prj.decode("utf-8-sig", "replace")


def _read_members(archive: bytes) -> list[dict[str, bytes]]:
    with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
        return [
            {ext: zip_file.read(name) for ext, name in names.items()}
            for names in group_member_names(zip_file)
        ]


def _read_shapefile(members: dict[str, bytes]) -> Shapefile:
    fields, values = _read_dbf(
        members.get("dbf", b""), _resolve_encoding(members.get("cpg", b""))
    )
    shapes = _read_shapes(members.get("shp", b""))
    if len(values) != len(shapes):
        raise ValueError("the attribute table does not match the shapes")
    return Shapefile(
        decode_prj(members["prj"]) if "prj" in members else None, fields, values, shapes
    )


def _resolve_encoding(cpg: bytes) -> str:
    """Resolve the codec name, code page or ISO 8859 part in a ``.cpg`` file to a codec, defaulting to Latin-1."""
    encoding = cpg.decode("ascii", "ignore").strip()
    if iso_match := re.fullmatch(r"(?i)(?:ISO)?[ _-]?8859[ _-]?(\d+)", encoding):
        encoding = f"iso8859-{iso_match[1]}"
    elif page_match := re.fullmatch(r"(?i)(?:ANSI|OEM)? ?(\d+)", encoding):
        code_page = int(page_match[1])
        encoding = (
            f"iso8859-{_ISO_8859_PAGES.index(code_page) + 1}"
            if code_page in _ISO_8859_PAGES
            else f"cp{code_page}"
        )
    try:
        b" ".decode(encoding, "replace")
    except (LookupError, ValueError):
        return "latin-1"
    return encoding


def _read_dbf(dbf: bytes, encoding: str) -> tuple[list[str], list[list[str | None]]]:
    record_count, header_bytes, record_bytes = struct.unpack_from("<IHH", dbf, 4)
    field_slices: dict[str, slice] = {}
    field_offset = 1
    for descriptor_offset in range(32, header_bytes - 31, 32):
        raw_name, width = struct.unpack_from("11s5xB", dbf, descriptor_offset)
        if raw_name.startswith(b"\r"):
            break
        field = normalize_column_name(
            raw_name.split(b"\0")[0].decode(encoding, "replace").strip()
        )
        field_slices.setdefault(field, slice(field_offset, field_offset + width))
        field_offset += width
    if field_offset > record_bytes or header_bytes + record_count * record_bytes > len(
        dbf
    ):
        raise ValueError("the attribute table is cut off")

    def parse_record(record: bytes) -> list[str | None]:
        return [
            record[span].strip(b" \0").decode(encoding, "replace") or None
            for span in field_slices.values()
        ]

    record_offsets = range(
        header_bytes, header_bytes + record_count * record_bytes, record_bytes
    )
    return list(field_slices), [
        parse_record(dbf[start : start + record_bytes]) for start in record_offsets
    ]


def _read_shapes(shp: bytes) -> list[list[np.ndarray]]:
    file_code, file_words = struct.unpack_from(">i20xi", shp)
    if (
        file_code != _FILE_CODE
        or struct.unpack_from("<i", shp, 32)[0] not in _POLYGON_SHAPES
        or 2 * file_words > len(shp)
    ):
        raise ValueError("not a complete polygon shapefile")
    shapes, offset = [], HEADER_BYTES
    while offset < 2 * file_words:
        end = offset + 8 + 2 * struct.unpack_from(">I", shp, offset + 4)[0]
        shapes.append(_read_rings(shp[offset + 8 : end]))
        offset = end
    return shapes


def _read_rings(record: bytes) -> list[np.ndarray]:
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE:
        return []
    ring_count, point_count = struct.unpack_from("<II", record, 36)
    ring_offsets = [*struct.unpack_from(f"<{ring_count}I", record, 44), point_count]
    if shape_type not in _POLYGON_SHAPES or ring_offsets != sorted(ring_offsets):
        raise ValueError("not a polygon record")
    points = np.frombuffer(record, "<f8", 2 * point_count, 44 + 4 * ring_count).reshape(
        -1, 2
    )
    if not np.isfinite(points).all():
        raise ValueError("the format forbids NaN and infinite coordinates")
    return [
        points[start:end]
        for start, end in zip(ring_offsets, ring_offsets[1:])
        if end > start
    ]
