"""Parse boundary archives into DataFrames: first one row per archive, then one row per record.

The archive is the unit of parallelism, so ``splitting`` first splits large archives into smaller ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from zonewise.functions.geometry import RING_TYPE
from zonewise.functions.projection import parse_crs, to_lonlat
from zonewise.operators.rings import (
    group_into_polygons,
    nest_by_lengths,
    shapes_to_arrow,
    signed_area,
)
from zonewise.sources.shapefile import Shapefile, unpack_archive

STATUS_ACCEPTED = "ok"
IS_ACCEPTED = f"status = '{STATUS_ACCEPTED}'"
ERROR_STATUSES = ("unreadable", "no_crs", "unsupported_crs", "missing_column")

_UNPACKED_SCHEMA = (
    "readable boolean, prj string, fields array<string>,"
    f" attributes array<array<string>>, shapes array<array<{RING_TYPE}>>, polygons array<array<array<int>>>"
)
_ARCHIVES_PER_BATCH = 64


def read_archive_folder(
    spark: SparkSession, folder: str, layer: str, max_bytes: int, pattern: str = "*.zip"
) -> tuple[DataFrame, DataFrame]:
    """Recursively read a folder's zip files as archives of one layer: ``caminho``, ``camada`` and ``conteudo``.

    Returns two DataFrames. The first contains the archives of up to ``max_bytes``. The second lists the larger
    ones without reading them: ``conteudo`` is null and ``file`` holds the path to read.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    id_cols = col("path").alias("caminho"), lit(layer).alias("camada")
    small_df = files.filter(f"length <= {max_bytes}").select(
        *id_cols, col("content").alias("conteudo")
    )
    deferred_cols = expr("binary(NULL) AS conteudo"), col("path").alias("file")
    return small_df, files.filter(f"length > {max_bytes}").select(
        *id_cols, *deferred_cols
    )


def parse_archives(
    archives: DataFrame,
    required_fields: Mapping[str, Sequence[str]],
    with_shapes: bool = True,
) -> DataFrame:
    """Unpack each archive and validate it against its layer's required fields.

    Invalid archives do not fail the job: ``status`` is the first of ``ERROR_STATUSES`` that applies, otherwise
    ``ok``. All input columns except ``conteudo`` are preserved.
    """
    passthrough_ddl = archives.drop("conteudo").schema.toDDL()
    unpacked_df = archives.mapInArrow(
        partial(_unpack_batches, with_shapes), f"{passthrough_ddl}, {_UNPACKED_SCHEMA}"
    )
    layer_cases = " ".join(
        f"WHEN '{layer}' THEN {_sorted_array_sql(names)}"
        for layer, names in required_fields.items()
    )
    common_fields = _sorted_array_sql(
        set.intersection(*map(set, required_fields.values()))
    )
    checked_df = unpacked_df.select(
        "*",
        parse_crs("prj").alias("crs"),
        expr(
            f"array_except(CASE camada {layer_cases} ELSE {common_fields} END, fields) AS missing"
        ),
    )
    return checked_df.selectExpr(
        "* EXCEPT (readable, prj)",
        rf"""CASE WHEN NOT readable THEN 'unreadable'
            WHEN prj IS NULL OR prj NOT RLIKE r'\S' THEN 'no_crs'
            WHEN crs IS NULL THEN 'unsupported_crs'
            WHEN size(missing) > 0 THEN 'missing_column'
            ELSE '{STATUS_ACCEPTED}' END AS status""",
    )


def explode_archive_records(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted archives to one row per ``record``.

    A rejected or empty archive yields one row with a null ``record``. ``attributes`` maps field names to string
    values, and ``rings`` keep the source file's order and coordinates.
    """
    records_sql = f"IF({IS_ACCEPTED}, arrays_zip(attributes, shapes, polygons), NULL)"
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (attributes, shapes, polygons)",
        f"posexplode_outer({records_sql}) AS (place, r)",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (fields, place, r)",
        "place + 1 AS record",
        "map_from_arrays(fields, r.attributes) AS attributes",
        "r.shapes AS rings",
        "r.polygons",
    )


def reproject(records: DataFrame) -> DataFrame:
    """Reproject the ``rings`` of archive records to longitude and latitude."""
    return records.withColumn("rings", expr(to_lonlat("rings", "crs")))


def geometry_from_rings() -> Column:
    """Build a geometry from ``rings`` and the ring indices in ``polygons``, or null if there are no rings."""
    return expr(
        "IF(size(rings) > 0, transform(polygons, numbers -> transform(numbers, n -> rings[n])), NULL)"
    )


def _sorted_array_sql(names: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, sorted(names)))})"


def _group_rings_into_polygons(rings: list[np.ndarray]) -> list[list[int]]:
    """Return the ring indices of each polygon.

    Per the shapefile format, if only one ring is clockwise, it is the exterior and all other rings are its holes.
    """
    exteriors = [
        i for i, ring in enumerate(rings) if len(rings) == 1 or signed_area(ring) < 0
    ]
    if len(exteriors) == 1:
        return [exteriors + [i for i in range(len(rings)) if i not in exteriors]]
    return group_into_polygons(rings)


def _unpack_batches(
    with_shapes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())
    for batch in batches:
        for start in range(0, len(batch), _ARCHIVES_PER_BATCH):
            archives = batch.slice(start, _ARCHIVES_PER_BATCH)
            results = [
                unpack_archive(content) for content in archives["conteudo"].to_pylist()
            ]
            files = [result or Shapefile(None, [], [], []) for result in results]
            shapes = [
                shape if with_shapes else [] for file in files for shape in file.shapes
            ]
            polygons = pa.array(
                map(_group_rings_into_polygons, shapes), pa.list_(pa.list_(pa.int32()))
            )
            record_counts = [len(file.shapes) for file in files]
            yield pa.record_batch(
                {
                    **{
                        name: archives[name]
                        for name in archives.column_names
                        if name != "conteudo"
                    },
                    "readable": [result is not None for result in results],
                    "prj": pa.array([file.prj for file in files], pa.string()),
                    "fields": pa.array(
                        [file.fields for file in files], string_list_type
                    ),
                    "attributes": pa.array(
                        [file.values for file in files], pa.list_(string_list_type)
                    ),
                    "shapes": nest_by_lengths(shapes_to_arrow(shapes), record_counts),
                    "polygons": nest_by_lengths(polygons, record_counts),
                }
            )
