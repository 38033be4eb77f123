"""Clean addresses, assign them to zones by coordinates, and grade the user-entered neighbourhood."""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from zonewise.functions.address import coordinate, postal_code
from zonewise.functions.text import name_key, sentence_case
from zonewise.functions.verdicts import WRONG_NEIGHBOURHOOD, corrected, verdict
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.partitioning import spread
from zonewise.operators.raster import join_first_approximately
from zonewise.operators.spatial_join import ZoneIndex
from zonewise.plans.boundaries.zones import (
    IN_NEIGHBOURHOOD_LAYER,
    IS_NEIGHBOURHOOD,
    IS_OFFICIAL,
    NEIGHBOURHOOD_ATTRIBUTES,
    CombinedLayerIndex,
    validate_aliases,
    name_map,
    neighbourhood_zones,
    get_zone_index,
)
from zonewise.sources.buckets import BucketedCopy
from zonewise.sources.catalog import Source, Sources

IS_LOCATED = "objectid IS NOT NULL"
IS_DIVERGENT = f"verdict = '{WRONG_NEIGHBOURHOOD}'"

_IDS_PER_BLOCK, _MOST_BLOCKS = 2**18, 64


def read_raw_addresses(sources: Sources, *extra_cols: str) -> DataFrame:
    """Read the address table without cleaning it."""
    return sources.read(
        "endereco", "id", "bairro", "cep", "latitude", "longitude", *extra_cols
    )


def clean_address_fields(df: DataFrame) -> DataFrame:
    """Parse the ``cep``, ``latitude`` and ``longitude`` strings, setting invalid values to null."""
    return df.withColumns(
        {
            "cep": postal_code("cep"),
            "latitude": coordinate("latitude"),
            "longitude": coordinate("longitude"),
        }
    )


def addresses(sources: Sources, *extra_cols: str) -> DataFrame:
    """Return all addresses with cleaned postal codes and coordinates. ``bairro`` is left as entered."""
    return clean_address_fields(spread(read_raw_addresses(sources, *extra_cols), "id"))


def lookup_addresses(df: DataFrame, sources: Sources) -> DataFrame:
    """Return the cleaned addresses referenced by the distinct ``enderecoid`` values in ``df``."""
    return clean_address_fields(_lookup_raw_addresses(df, sources))


def lookup_batch_addresses(batch: DataFrame, sources: Sources) -> DataFrame:
    """Like :func:`lookup_addresses`, for a materialized batch. Prunes the scan if the ids fall in few ranges."""
    return lookup_addresses(batch, _prune_address_source(batch, sources))


def _lookup_raw_addresses(df: DataFrame, sources: Sources) -> DataFrame:
    return spread(read_raw_addresses(sources), "id").join(
        df.selectExpr("enderecoid AS id").distinct(), "id"
    )


def _prune_address_source(batch: DataFrame, sources: Sources) -> Sources:
    blocks = batch.filter("enderecoid IS NOT NULL").groupBy(
        expr(f"enderecoid DIV {_IDS_PER_BLOCK}")
    )
    id_ranges = blocks.agg(F.min("enderecoid"), F.max("enderecoid")).take(
        _MOST_BLOCKS + 1
    )
    if len(id_ranges) > _MOST_BLOCKS:
        return sources
    predicate = " OR ".join(
        f"id BETWEEN {min_id} AND {max_id}" for _, min_id, max_id in id_ranges
    )
    return sources.replacing(
        endereco=read_raw_addresses(sources).filter(predicate or "false")
    )


class AddressLookup:
    """Looks up addresses for successive materialized batches without shuffling the address table.

    Addresses are read from a lazily opened :class:`BucketedCopy`. If the source is not a directory of files,
    no bucketed copy is available and the lookup works like :func:`lookup_batch_addresses`.
    """

    def __init__(self, sources: Sources):
        self._sources, self._opening = sources, Lock()

    @cached_property
    def _copy(self) -> BucketedCopy | None:
        return BucketedCopy.open(
            self._sources, "endereco", read_raw_addresses(self._sources).columns
        )

    def typed(self, batch: DataFrame) -> DataFrame:
        """Return the raw addresses referenced by the distinct ``enderecoid`` values in ``batch``."""
        with self._opening:
            bucketed_copy = self._copy
        if bucketed_copy is None:
            return _lookup_raw_addresses(
                batch, _prune_address_source(batch, self._sources)
            )
        return bucketed_copy.rows_for(batch.selectExpr("enderecoid AS id"))

    def cleaned(self, batch: DataFrame) -> DataFrame:
        """Like :meth:`typed`, with cleaned postal codes and coordinates."""
        return clean_address_fields(self.typed(batch))


class AddressGrader:
    """Grades cleaned addresses against the city's neighbourhoods.

    The zone index is loaded lazily and reused across calls. Grading adds ``bairro_original``
    (the entered name, normalized to its official spelling if it has one), ``objectid`` and
    ``bairro_coordenada`` (the zone containing the point) and ``verdict``, and corrects ``bairro``.
    ``aliases`` (columns ``typed, target``) extends the name map. ``layers`` is an existing index to reuse.
    """

    def __init__(
        self,
        sources: Sources,
        aliases: DataFrame | None = None,
        layers: CombinedLayerIndex | None = None,
    ):
        self.sources = sources
        self._aliases = aliases
        self._layers = layers

    @cached_property
    def official_index(self) -> ZoneIndex:
        """Index of the named neighbourhoods."""
        return get_zone_index(self.sources, IS_OFFICIAL, *NEIGHBOURHOOD_ATTRIBUTES)

    @cached_property
    def full_index(self) -> ZoneIndex:
        """Index of all neighbourhoods, with blank names set to null."""
        if self._layers:
            return self._layers.neighbourhoods()
        return get_zone_index(
            self.sources,
            IS_NEIGHBOURHOOD,
            "objectid",
            "nullif(name, '') AS bairro_coordenada",
        )

    @cached_property
    def names(self) -> DataFrame:
        """Lookup table from name key to official name, including valid aliases."""
        official_names = name_map(self.sources)
        if self._aliases is None:
            return official_names
        valid_aliases = validate_aliases(self._aliases, official_names).filter(
            "rejection IS NULL"
        )
        return official_names.union(
            valid_aliases.select(*official_names.columns).distinct()
        )

    def spell(self, df: DataFrame) -> DataFrame:
        """Add the name key ``bairro_chave``, ``mapped`` (whether it has an official name) and ``bairro_original``."""
        joined = skew_safe_join(
            df.withColumn("bairro_chave", name_key("bairro")),
            self.names,
            "bairro_chave",
        )
        return joined.select(
            expr("* EXCEPT (official_name)"),
            expr("official_name IS NOT NULL AS mapped"),
            coalesce("official_name", sentence_case("bairro_chave")).alias(
                "bairro_original"
            ),
        )

    def grade(self, df: DataFrame) -> DataFrame:
        """Return one graded row per address. Where zones overlap, use the one with the smallest ``objectid``."""
        return _with_verdict(self.spell(self.official_index.join_first(df)))

    def grade_per_zone(self, df: DataFrame) -> DataFrame:
        """Return one graded row per address and containing zone, named or not. Unmatched addresses get one row."""
        return _with_verdict(self.spell(self.full_index.join_all(df)))

    def correct_per_zone(self, df: DataFrame) -> DataFrame:
        """Like :meth:`grade_per_zone`, but only correct ``bairro``, skipping normalization of overwritten names."""
        fallback_name = expr("IF(bairro_coordenada IS NULL, bairro, NULL)")
        located = self.full_index.join_all(df).withColumn("bairro", fallback_name)
        return _with_verdict(self.spell(located)).select(*df.columns)


def _with_verdict(df: DataFrame) -> DataFrame:
    name_cols = ("bairro_original", "bairro_coordenada")
    return df.withColumns(
        {"verdict": verdict(*name_cols), "bairro": corrected(*name_cols)}
    )


def graded_addresses(sources: Sources, *extra_cols: str) -> DataFrame:
    """Return one cleaned and graded row per address. Spark prunes unused columns."""
    return AddressGrader(sources).grade(addresses(sources, *extra_cols))


def located_addresses(sources: Sources) -> DataFrame:
    """Return addresses in an official zone: ``enderecoid``, ``cep``, coordinates and the zone name as ``bairro``."""
    located = (
        AddressGrader(sources)
        .official_index.join_first(addresses(sources))
        .filter(IS_LOCATED)
    )
    return located.selectExpr(
        "id AS enderecoid",
        "cep",
        "latitude",
        "longitude",
        "bairro_coordenada AS bairro",
    )


def clean_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each address's parsed postal code and coordinates, and its entered name in display and key form."""
    return addresses(Sources.of(spark, source)).select(
        "id",
        "cep",
        "latitude",
        "longitude",
        sentence_case("bairro").alias("bairro_typed"),
        name_key("bairro").alias("bairro_chave"),
    )


def canonical_neighbourhood_names(spark: SparkSession, source: Source) -> DataFrame:
    """Map each entered neighbourhood name to its official spelling, ignoring case, accents and whitespace."""
    sources = Sources.of(spark, source)
    return (
        AddressGrader(sources)
        .spell(addresses(sources))
        .select("id", "bairro_chave", "mapped", "bairro_original")
    )


def locate_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return every neighbourhood-layer feature that strictly contains each address, or nulls if there is none."""
    sources = Sources.of(spark, source)
    index = get_zone_index(sources, IN_NEIGHBOURHOOD_LAYER, *NEIGHBOURHOOD_ATTRIBUTES)
    return index.join_all(addresses(sources)).select(
        "id", "objectid", "bairro_coordenada"
    )


def locate_two_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the neighbourhood and region features containing each address, matching each layer independently."""
    sources = Sources.of(spark, source)
    return (
        CombinedLayerIndex(sources)
        .locate(addresses(sources))
        .select(
            "id",
            "bairro_objectid",
            "regional_objectid",
            "bairro_coordenada",
            "nucleo_coordenada",
        )
    )


def approx_locate_addresses(
    spark: SparkSession, source: Source, tolerance_m: float = 25.0
) -> DataFrame:
    """Look up each address's official zone in a raster. Errors occur only within ``tolerance_m`` of a boundary."""
    sources = Sources.of(spark, source)
    located = join_first_approximately(
        addresses(sources), neighbourhood_zones(sources), tolerance_m
    )
    return located.select("id", "objectid", "bairro_coordenada")


def address_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each address's actual neighbourhood and whether the entered name matches it."""
    return graded_addresses(Sources.of(spark, source)).select(
        "id", "objectid", "bairro_original", "bairro_coordenada", "verdict", "bairro"
    )
