"""A persistent cache of zone indexes, keyed by a content hash of their source boundaries."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from zonewise.operators.joins import BROADCAST_BYTES
from zonewise.operators.spatial_join import CELL_FORMAT_VERSION, ZoneIndex
from zonewise.sources.derived import BuildCache
from zonewise.workspace import observe_metrics

# Set this to false to avoid a small caching overhead in sessions that run only one point lookup.
STORE_ZONES_CONF_KEY = "zonewise.index.storeZones"


def content_hash(df: DataFrame) -> str:
    """Hash all rows, including duplicates, independently of row order and file layout. Requires no shuffle."""
    hashes = df.selectExpr("CAST(xxhash64(to_json(struct(*))) AS decimal(28)) AS hash")
    hashes, observation = observe_metrics(
        hashes, rows="count(*)", total="string(sum(hash))"
    )
    hashes.write.format("noop").mode("append").save()
    return "{rows}:{total}".format(**observation.get)


def get_or_build_zone_index(
    source_df: DataFrame,
    load_zones: Callable[[], DataFrame],
    broadcast_bytes: float = BROADCAST_BYTES,
) -> ZoneIndex:
    """Return the cached index for ``source_df``, building it from ``load_zones()`` on a cache miss.

    ``source_df`` must contain everything the zones are derived from, in a form that is cheap to read, such as their
    attributes and WKT. Reloading the same boundaries, even at another location, reuses the index; changing a name or
    a vertex invalidates it.
    """
    spark = source_df.sparkSession
    if spark.conf.get(STORE_ZONES_CONF_KEY, "true").lower() == "false":
        return ZoneIndex.build(load_zones(), broadcast_bytes)

    def build_index(path: str) -> dict[str, Any]:
        def store_cells(cells: DataFrame) -> DataFrame:
            cells.write.parquet(path)
            return spark.read.schema(cells.schema).parquet(path)

        index = ZoneIndex.build(load_zones(), store=store_cells)
        return {
            "schema": index.cells.schema.toDDL(),
            "grids": index.grids,
            "size_bytes": index.size_bytes,
        }

    cache = BuildCache(
        spark, "zones", CELL_FORMAT_VERSION, source_df.dtypes, content_hash(source_df)
    )
    path, metadata = cache.latest() or cache.add(build_index)
    cells = spark.read.schema(metadata["schema"]).parquet(path)
    return ZoneIndex(
        cells, tuple(metadata["grids"]), metadata["size_bytes"], broadcast_bytes
    )
