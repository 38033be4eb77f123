"""Cutting a large boundary archive into small ones, so that it loads in many tasks and need not fit in a row.

A compressed stream has no way in but its start. So one task inflates an archive, holding a piece of it at a time,
and cuts it where the ``.shx`` index says that records begin. Each piece is a sound archive of its own. The pieces
are dealt out for the costly part: decoding, assembling polygons and reprojecting.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from itertools import pairwise
from typing import IO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, min_by
from pyspark.sql.pandas.types import from_arrow_schema

from zonewise.operators.joins import skew_safe_join
from zonewise.sources.archives import (
    ERROR_STATUSES,
    IS_ACCEPTED,
    explode_archive_records,
    parse_archives,
)
from zonewise.sources.shapefile import (
    CORRUPT_ARCHIVE_ERRORS,
    HEADER_BYTES,
    group_member_names,
    decode_prj,
)
from zonewise.workspace import materialize

CHUNK_BYTES = 2**20

_CHUNK_SCHEMA = pa.schema(
    {
        "caminho": pa.string(),
        "camada": pa.string(),
        "skipped": pa.int32(),
        "conteudo": pa.binary(),
    }
)


class StorageError(Exception):
    """A file could not be read. That fails the task, which is tried again; it does not make the archive unreadable."""


def split_archives(archives: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Archives of about ``piece_bytes``, or of one record, each with the number of records ``skipped`` before it.

    An archive whose ``conteudo`` is null is read from its ``file``. A damaged one gives an unreadable piece.
    """
    given = archives.selectExpr(
        "caminho",
        "camada",
        "conteudo",
        "file" if "file" in archives.columns else "'' AS file",
    )
    pieces = given.mapInArrow(
        partial(_split_batches, piece_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )
    return pieces.hint("rebalance", "caminho", "skipped")


def read_records_chunked(
    archives: DataFrame,
    required: Mapping[str, Sequence[str]],
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """What ``archive_records`` gives for the whole archives. A fault in any piece rejects all of its archive."""
    records = materialize(
        explode_archive_records(
            parse_archives(split_archives(archives, piece_bytes), required)
        )
    )
    first_fault = min_by(
        "status", array_position(lit(list(ERROR_STATUSES)), col("status"))
    ).alias("status")
    missing = expr(
        "sort_array(array_distinct(flatten(collect_set(missing)))) AS missing"
    )
    faulty = materialize(
        records.where(f"NOT {IS_ACCEPTED}")
        .groupBy("caminho", "camada")
        .agg(first_fault, missing)
    )
    sound = skew_safe_join(records, faulty.select("caminho"), "caminho", "left_anti")
    numbered = sound.withColumn("record", col("skipped") + col("record")).drop(
        "skipped"
    )
    return numbered.unionByName(faulty, allowMissingColumns=True)


class _ArrowFileReader:
    """A file on any file system that Arrow can reach, whose failures cannot be taken for damage."""

    def __init__(self, path: str):
        files, name = FileSystem.from_uri(quote(path, safe=":/@"))
        self._file = file = files.open_input_file(name)
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell
        self.close = file.close

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(error) from error


def _split_batches(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, layer, content, stored in zip(*batch.columns):
            with closing(
                io.BytesIO(content.as_py())
                if content.is_valid
                else _ArrowFileReader(stored.as_py())
            ) as file:
                for skipped, piece in iter_archive_chunks(file, piece_bytes):
                    yield pa.record_batch(
                        [[path], [layer], [skipped], [piece]], schema=_CHUNK_SCHEMA
                    )


def iter_archive_chunks(
    file: IO[bytes], piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """The pieces of one zip, each after the number of records before it. Damage ends them with an empty one."""
    try:
        with zipfile.ZipFile(file) as archive:
            shapefiles, skipped = group_member_names(archive), 0
            systems = {
                (
                    decode_prj(archive.read(names["prj"])).strip()
                    if "prj" in names
                    else None
                )
                for names in shapefiles
            }
            if len(systems) != 1 or not all("dbf" in names for names in shapefiles):
                raise ValueError("not one layer of complete shapefiles")
            for names in shapefiles:
                for records, piece in _iter_shapefile_chunks(
                    archive, names, piece_bytes
                ):
                    yield skipped, piece
                    skipped += records
    except CORRUPT_ARCHIVE_ERRORS:
        yield 0, b""


def _iter_shapefile_chunks(
    archive: zipfile.ZipFile, names: dict[str, str], piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    companions = {
        kind: archive.read(names[kind]) for kind in ("prj", "cpg") if kind in names
    }
    with archive.open(names["shp"]) as shapes, archive.open(names["dbf"]) as table:
        shapes_header, table_header = bytearray(shapes.read(HEADER_BYTES)), bytearray(
            table.read(32)
        )
        records, header_bytes, row_bytes = struct.unpack_from("<IHH", table_header, 4)
        table_header += table.read(max(0, header_bytes - len(table_header)))
        bounds = _read_record_offsets(
            archive, names, 2 * struct.unpack_from(">I", shapes_header, 24)[0]
        )
        if len(bounds) - 1 != records:
            raise ValueError("the attribute table does not match the shapes")
        piece_of_record = (bounds[:-1] + row_bytes * np.arange(records)) // piece_bytes
        for first, end in pairwise(
            [0, *(np.flatnonzero(np.diff(piece_of_record)) + 1).tolist(), records]
        ):
            count, size = end - first, int(bounds[end] - bounds[first])
            struct.pack_into(">I", shapes_header, 24, (HEADER_BYTES + size) // 2)
            struct.pack_into("<I", table_header, 4, count)
            own = {
                "shp": shapes_header + shapes.read(size),
                "dbf": table_header + table.read(count * row_bytes),
            }
            yield count, _zip_members(own | companions)
        # A member's checksum is tested when its end is reached.
        while shapes.read(piece_bytes) or table.read(piece_bytes):
            pass


def _read_record_offsets(
    archive: zipfile.ZipFile, names: dict[str, str], length: int
) -> np.ndarray:
    """Where each record begins and the last one ends. Without a fitting index, the records' own headers tell."""
    index = archive.read(names["shx"])[HEADER_BYTES:] if "shx" in names else b""
    starts, sizes = 2 * np.frombuffer(index, ">u4", len(index) // 8 * 2).reshape(
        -1, 2
    ).T.astype(np.int64)
    if np.array_equal(
        np.append(HEADER_BYTES, starts + 8 + sizes), np.append(starts, length)
    ):
        return np.append(starts, length)
    bounds = [HEADER_BYTES]
    with archive.open(names["shp"]) as shapes:
        while bounds[-1] < length:
            shapes.seek(bounds[-1] + 4)
            bounds.append(bounds[-1] + 8 + 2 * struct.unpack(">I", shapes.read(4))[0])
    return np.array(bounds)


def _zip_members(members: Mapping[str, bytes]) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for kind, data in members.items():
            archive.writestr(zipfile.ZipInfo(f"piece.{kind}"), data)
    return content.getvalue()
