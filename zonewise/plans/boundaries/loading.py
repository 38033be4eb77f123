"""Load delivered boundary archives into the neighbourhood and region dimension tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length

from zonewise.functions.geometry import bounds, to_wkt, vertex_count
from zonewise.operators.columns import nan_to_null
from zonewise.operators.partitioning import spread
from zonewise.sources.archives import (
    STATUS_ACCEPTED,
    IS_ACCEPTED,
    explode_archive_records,
    geometry_from_rings,
    parse_archives,
    read_archive_folder,
    reproject,
)
from zonewise.sources.catalog import NEIGHBOURHOODS, REGIONS, Source, Sources
from zonewise.sources.files import Folder, escape_glob
from zonewise.sources.splitting import CHUNK_BYTES, read_records_chunked
from zonewise.sources.tables import StoredTable
from zonewise.workspace import cached, materialize_with_metrics, resolve_output_dir

log = logging.getLogger(__name__)


class RejectedArchiveError(ValueError):
    """Raised when a required archive is missing or fails validation."""


@dataclass(frozen=True)
class Layer:
    """A boundary layer definition: its dimension table, city archive path and required attribute schema."""

    name: str
    table: str
    city_archive: str
    attributes: Mapping[str, str]


NEIGHBOURHOOD_LAYER = Layer(
    NEIGHBOURHOODS,
    "dim_bairros_geometria",
    "sede/DIVISA_DE_BAIRROS.zip",
    {
        "objectid": "int",
        "codigo": "int",
        "tipo": "string",
        "nome": "string",
        "fonte": "string",
        "cd_regiona": "int",
        "nm_regiona": "string",
        "shape_area": "double",
        "shape_len": "double",
    },
)
REGION_LAYER = Layer(
    REGIONS,
    "dim_regionais_geometria",
    "sede/DIVISA_DE_REGIONAIS.zip",
    {
        "objectid": "int",
        "codigo": "double",
        "tipo": "string",
        "nome": "string",
        "nome_leg": "string",
        "cod_leg": "string",
        "fonte": "string",
        "shape_area": "double",
        "shape_len": "double",
    },
)
LAYERS = (NEIGHBOURHOOD_LAYER, REGION_LAYER)

SPLIT_BYTES = 2**24

_REQUIRED_FIELDS = {layer.name: list(layer.attributes) for layer in LAYERS}
_MISSING_COLUMNS_EXPR = (
    "IF(status = 'missing_column', array_join(missing, ','), NULL) AS missing_columns"
)


def validate_archives(archives_df: DataFrame, with_shapes: bool = True) -> DataFrame:
    """Parse archives and validate them against their layer's required fields."""
    return parse_archives(
        archives_df.select("caminho", "camada", "conteudo"),
        _REQUIRED_FIELDS,
        with_shapes,
    )


def delivered(sources: Sources, layer: Layer | None = None) -> DataFrame:
    """Read the delivered archives, optionally filtered by layer, and repartition them for parallel parsing."""
    archives_df = sources.read("arquivo_limites", "caminho", "camada", "conteudo")
    return spread(
        archives_df.filter(col("camada") == layer.name) if layer else archives_df,
        "caminho",
    )


@dataclass(frozen=True)
class Archives:
    """The ``small`` archives, each parsed by one task, and the materialized records of any ``split`` into chunks."""

    small: DataFrame
    split: DataFrame | None = None

    @classmethod
    def find(
        cls,
        sources: Sources,
        layer: Layer | None = None,
        folder: str | None = None,
        split_bytes: int | None = None,
    ) -> Archives:
        """Find the delivered archives, or the zip files under ``folder``, optionally filtered by layer.

        Archives larger than ``split_bytes`` (default 16 MB for files) are split across tasks.
        """
        if not folder:
            return cls.in_table(delivered(sources, layer), split_bytes)
        split_bytes = split_bytes or SPLIT_BYTES
        layer_name = layer.name if layer else ""
        return cls.by_size(
            *read_archive_folder(sources.spark, folder, layer_name, split_bytes),
            split_bytes,
        )

    @classmethod
    def in_table(cls, archives_df: DataFrame, split_bytes: int | None) -> Archives:
        """Build from a table of archives, chunking those larger than ``split_bytes`` if it is set."""
        if not split_bytes:
            return cls(archives_df)
        is_large = octet_length("conteudo") > split_bytes
        return cls.by_size(
            archives_df.filter(~is_large.eqNullSafe(True)),
            archives_df.filter(is_large),
            split_bytes,
        )

    @classmethod
    def by_size(
        cls, small_df: DataFrame, large_df: DataFrame, split_bytes: int
    ) -> Archives:
        """Keep the archives in ``small_df`` whole and read those in ``large_df`` in chunks."""
        if large_df.isEmpty():
            return cls(small_df)
        return cls(
            small_df,
            read_records_chunked(
                large_df, _REQUIRED_FIELDS, min(split_bytes, CHUNK_BYTES)
            ),
        )

    def records(self) -> DataFrame:
        """Return the records of all archives with their validation status."""
        records_df = explode_archive_records(validate_archives(self.small))
        return records_df if self.split is None else records_df.unionByName(self.split)


def read_delivered_records(
    sources: Sources,
    layer: Layer | None = None,
    folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the records of the accepted archives found by :meth:`Archives.find`, in each file's source CRS."""
    return (
        Archives.find(sources, layer, folder, split_bytes)
        .records()
        .filter("record IS NOT NULL")
    )


def to_layer_features(records_df: DataFrame, layer: Layer) -> DataFrame:
    """Convert a layer's archive records to features with typed attributes and a longitude/latitude ``geometry``."""

    def cast_attribute_sql(name: str, data_type: str) -> str:
        raw_sql = f"attributes['{name}']"
        return (
            f"{raw_sql} AS {name}"
            if data_type == "string"
            else f"try_cast(try_cast({raw_sql} AS double) AS {data_type}) AS {name}"
        )

    layer_df = reproject(
        records_df.filter(f"camada = '{layer.name}' AND record IS NOT NULL")
    )
    attribute_cols = (
        expr(cast_attribute_sql(name, data_type))
        for name, data_type in layer.attributes.items()
    )
    return nan_to_null(
        layer_df.select(
            "caminho",
            "record",
            *attribute_cols,
            geometry_from_rings().alias("geometry"),
        )
    )


def to_dimension_rows(records_df: DataFrame, layer: Layer) -> DataFrame:
    """Build a layer's dimension rows: source, attributes, WKT, vertex count and bounding box."""
    return to_layer_features(records_df, layer).select(
        expr("* EXCEPT (geometry)"),
        to_wkt("geometry").alias("geometry_wkt"),
        vertex_count("geometry").alias("vertices"),
        *bounds("geometry"),
    )


def get_rejected_archives(records_df: DataFrame) -> DataFrame:
    """Return the path and rejection reason of each rejected archive."""
    return records_df.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        "caminho", "camada", "status", _MISSING_COLUMNS_EXPR
    )


def read_city_records(
    sources: Sources,
    *layers: Layer,
    folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read and materialize the city archives' records. Raise an error naming the file if one is missing or invalid.

    Reads the delivered archives, or the files at the same paths under ``folder``. Archives larger than
    ``split_bytes`` (default 16 MB for files) are split across tasks.
    """
    paths = [layer.city_archive for layer in layers]
    if folder:
        split_bytes = split_bytes or SPLIT_BYTES
        small_large_pairs = [
            _read_city_archive(sources.spark, folder, layer, split_bytes)
            for layer in layers
        ]
        validated_df = Archives.by_size(
            *(
                reduce(DataFrame.union, size_group)
                for size_group in zip(*small_large_pairs)
            ),
            split_bytes,
        ).records()
    else:
        archives_df = sources.read("arquivo_limites", "caminho", "camada", "conteudo")
        validated_df = extract_validated_records(
            archives_df.filter(col("caminho").isin(paths)), split_bytes
        )
    records_df, metrics = materialize_with_metrics(
        validated_df, grades="collect_set(array(caminho, status))"
    )
    status_by_path = dict(map(tuple, metrics["grades"]))
    for path in paths:
        if status_by_path.get(path) != STATUS_ACCEPTED:
            raise RejectedArchiveError(
                f"cannot load {path}: {status_by_path.get(path, 'not delivered')}"
            )
    return records_df


def _read_city_archive(
    spark: SparkSession, folder: str, layer: Layer, split_bytes: int
) -> list[DataFrame]:
    if not Folder(spark, folder).has(layer.city_archive):
        raise RejectedArchiveError(
            f"cannot load {layer.city_archive}: not delivered to {folder}"
        )
    dfs_by_size = read_archive_folder(
        spark, escape_glob(f"{folder}/{layer.city_archive}"), layer.name, split_bytes
    )
    return [df.withColumn("caminho", lit(layer.city_archive)) for df in dfs_by_size]


def extract_validated_records(
    archives_df: DataFrame, split_bytes: int | None = None
) -> DataFrame:
    """Extract records and validation status from a table of archives, chunking those over ``split_bytes`` if set."""
    return Archives.in_table(archives_df, split_bytes).records()


def load_boundaries(
    records_df: DataFrame, layer: Layer, output: str, strict: bool = False
) -> int:
    """Overwrite a layer's dimension table with the records of the valid archives, and return the row count.

    Invalid archives are listed by path in the ``<dimension>_rejected`` table. With ``strict``, any
    invalid archive fails the load. A failed load leaves the dimension table unchanged.
    """
    spark = records_df.sparkSession
    rejected_table = StoredTable(spark, output, f"{layer.table}_rejected")
    with cached(records_df):
        if rejected_count := rejected_table.replace(get_rejected_archives(records_df)):
            if strict:
                first_rejected = rejected_table.read().orderBy("caminho").first()
                raise RejectedArchiveError(
                    f"cannot load {first_rejected.caminho}: {first_rejected.status}; see {rejected_table.path}"
                )
            log.warning(
                "skipped %d archives, which are listed in %s",
                rejected_count,
                rejected_table.path,
            )
        return StoredTable(spark, output, layer.table).replace(
            to_dimension_rows(records_df, layer)
        )


def _load_layer(
    sources: Sources,
    layer: Layer,
    output: str | None,
    folder: str | None,
    strict: bool,
    split_bytes: int | None,
) -> DataFrame:
    spark = sources.spark
    output = resolve_output_dir(sources.spark, output)
    load_boundaries(
        Archives.find(sources, layer, folder, split_bytes).records(),
        layer,
        output,
        strict,
    )
    return StoredTable(spark, output, layer.table).read()


def load_neighbourhood_boundaries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    archive_folder: str | None = None,
    strict: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Rebuild ``dim_bairros_geometria`` from the delivered archives, or from the zip files in ``archive_folder``.

    Archives larger than ``split_bytes`` (default 16 MB for files) are split across tasks.
    """
    return _load_layer(
        Sources.of(spark, source),
        NEIGHBOURHOOD_LAYER,
        output,
        archive_folder,
        strict,
        split_bytes,
    )


def load_region_boundaries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    archive_folder: str | None = None,
    strict: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Rebuild ``dim_regionais_geometria`` from the delivered archives, or from the zip files in ``archive_folder``.

    Archives larger than ``split_bytes`` (default 16 MB for files) are split across tasks.
    """
    return _load_layer(
        Sources.of(spark, source),
        REGION_LAYER,
        output,
        archive_folder,
        strict,
        split_bytes,
    )


def validate_boundary_archives(
    spark: SparkSession,
    source: Source,
    archive_folder: str | None = None,
    split_bytes: int | None = None,
    layer: str | None = None,
) -> DataFrame:
    """Report the validation status of each delivered archive, or of each zip file in ``archive_folder``.

    ``layer`` is ``bairros`` or ``regionais``. It filters delivered archives and sets the required fields for files;
    if omitted, files need only the fields common to both layers. Archives larger than ``split_bytes`` are split
    across tasks.
    """
    layers_by_name = {None: None} | {
        known_layer.name: known_layer for known_layer in LAYERS
    }
    if layer not in layers_by_name:
        raise ValueError(f"no such layer: {layer}")
    archives = Archives.find(
        Sources.of(spark, source), layers_by_name[layer], archive_folder, split_bytes
    )
    status_cols = ("caminho", "status", "missing")
    validated_df = validate_archives(archives.small, with_shapes=False).selectExpr(
        *status_cols, "size(shapes) AS records"
    )
    if archives.split is not None:
        validated_df = validated_df.union(
            archives.split.groupBy(*status_cols).agg(expr("int(count(record))"))
        )
    return validated_df.selectExpr(
        "caminho",
        "status",
        _MISSING_COLUMNS_EXPR,
        f"IF({IS_ACCEPTED}, records, NULL) AS records",
    )


def reproject_boundary_vertices(
    spark: SparkSession,
    source: Source,
    archive_folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return every vertex of the delivered boundaries in longitude and latitude, numbered in file order."""
    return (
        reproject(
            read_delivered_records(
                Sources.of(spark, source), None, archive_folder, split_bytes
            )
        )
        .selectExpr("caminho", "record", "posexplode_outer(rings) AS (ring, points)")
        .selectExpr(
            "caminho", "record", "ring", "posexplode(points) AS (vertex, point)"
        )
        .selectExpr(
            "caminho",
            "record",
            "ring + 1 AS ring",
            "vertex + 1 AS vertex",
            "point.x AS longitude",
            "point.y AS latitude",
        )
    )
