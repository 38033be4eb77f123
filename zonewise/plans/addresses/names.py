"""Extend the name map by finding unmapped neighbourhood names and resolving them to official ones."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from zonewise.functions.text import name_key, sentence_case
from zonewise.functions.verdicts import verdict
from zonewise.operators.fuzzy import fuzzy_join
from zonewise.operators.joins import skew_safe_join
from zonewise.plans.addresses.grading import IS_LOCATED, AddressGrader, addresses
from zonewise.plans.boundaries.zones import validate_aliases, name_map
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.workspace import resolve_output_dir

log = logging.getLogger(__name__)

MAX_EDITS = 2


def _count_unmapped_names(
    df: DataFrame, names: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``addresses`` per name key missing from ``names``. Pre-aggregates to avoid computing a key per row."""
    spellings = (
        df.groupBy("bairro", *group_cols)
        .count()
        .withColumn("bairro_chave", name_key("bairro"))
    )
    counts = spellings.groupBy("bairro_chave", *group_cols).agg(
        expr("sum(IF(bairro_chave IS NULL, 0, count)) AS addresses")
    )
    return counts.filter("addresses > 0").join(names, "bairro_chave", "left_anti")


def suggest_names(
    keys: DataFrame, names: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Add the closest official ``suggested_name`` and edit distance ``edits`` to distinct ``bairro_chave`` rows."""
    official_names = names.withColumnRenamed("bairro_chave", "official_key")
    best_match = expr(
        "min(struct(edits, official_key, official_name)) FILTER (WHERE edits IS NOT NULL) AS closest"
    )
    return (
        fuzzy_join(keys, "bairro_chave", official_names, "official_key", max_edits)
        .groupBy(*keys.columns)
        .agg(best_match)
        .selectExpr(
            *keys.columns, "closest.official_name AS suggested_name", "closest.edits"
        )
    )


def fuzzy_match_typed_names(
    spark: SparkSession, source: Source, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each unmapped name key to the closest official name within ``max_edits``, if any."""
    sources = Sources.of(spark, source)
    names = name_map(sources)
    return suggest_names(
        _count_unmapped_names(sources.read("endereco", "bairro"), names),
        names,
        max_edits,
    )


def mine_name_aliases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_support: int = 2,
    min_share: float = 0.6,
) -> DataFrame:
    """Find aliases, such as nicknames and abbreviations, whose addresses mostly fall in one neighbourhood.

    Writes both the official keys and the mined aliases to the ``name_map`` table.
    """
    if min_share <= 0.5:
        raise ValueError(
            "min_share must exceed a half, or one alias could name two neighbourhoods"
        )
    sources = Sources.of(spark, source)
    grader = AddressGrader(sources)
    located = grader.official_index.join_first(addresses(sources)).filter(IS_LOCATED)
    aliases = (
        _count_unmapped_names(located, grader.names, "bairro_coordenada")
        .selectExpr(
            "bairro_chave",
            "bairro_coordenada AS bairro",
            "addresses AS support",
            "sum(addresses) OVER (PARTITION BY bairro_chave) AS addresses",
        )
        .selectExpr("*", "support / addresses AS share", "false AS official")
        .filter(f"support >= {min_support} AND share >= {min_share}D")
    )
    official_names = grader.names.selectExpr(
        "bairro_chave", "official_name AS bairro", "true AS official"
    )
    table = StoredTable(spark, resolve_output_dir(spark, output), "name_map")
    table.replace(aliases.unionByName(official_names, allowMissingColumns=True))
    return table.read().filter("NOT official").drop("official")


def alias_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the ``name_aliases`` table (columns ``typed, target``). Append rows to register more aliases."""
    return StoredTable(spark, output, "name_aliases")


def apply_name_aliases(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Grade all addresses using the stored aliases to resolve nicknames and misspellings to official names.

    The first run seeds ``name_aliases`` with mined aliases and fuzzy matches. Invalid aliases are written to
    ``name_aliases_rejected`` with the rejection reason. ``verdict_before`` is the verdict without aliases.
    """
    sources = Sources.of(spark, source)
    output = resolve_output_dir(spark, output)
    table = alias_table(spark, output)
    official_names = name_map(sources)
    if not table.exists():
        mined_aliases = mine_name_aliases(spark, sources, output).select(
            "bairro_chave", "bairro"
        )
        fuzzy_matches = (
            fuzzy_match_typed_names(spark, sources)
            .select("bairro_chave", "suggested_name")
            .dropna()
        )
        table.replace(mined_aliases.union(fuzzy_matches).toDF("typed", "target"))

    rejected_table = StoredTable(spark, output, "name_aliases_rejected")
    invalid_aliases = validate_aliases(table.read(), official_names).filter(
        "rejection IS NOT NULL"
    )
    if rejected_count := rejected_table.replace(
        invalid_aliases.select("typed", "target", "rejection")
    ):
        log.warning(
            "%d aliases were rejected; see %s", rejected_count, rejected_table.path
        )

    graded = skew_safe_join(
        AddressGrader(sources, table.read()).grade(addresses(sources)),
        official_names,
        "bairro_chave",
    )
    name_source = "CASE WHEN official_name IS NOT NULL THEN 'official' WHEN mapped THEN 'alias' ELSE 'unmapped' END"
    return graded.withColumn(
        "unaided", coalesce("official_name", sentence_case("bairro_chave"))
    ).select(
        "id",
        expr(name_source).alias("name_source"),
        "bairro_original",
        verdict("unaided", "bairro_coordenada").alias("verdict_before"),
        "verdict",
        "bairro",
    )


def approx_frequent_unmapped_names(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find name keys that account for at least ``min_share`` of unmapped addresses, using a fixed-size sketch.

    This avoids shuffling the long tail of one-off typos. The count error is at most ``min_share / 20``
    of the total, so keys slightly below the threshold may also be returned.
    """
    sources = Sources.of(spark, source)
    threshold = 0.9 * min_share
    # The sketch's error is at most 3.5 / max_items_tracked of the total.
    top_k = math.ceil(1 / threshold) + 1
    max_items_tracked = math.ceil(70 / min_share)
    unmapped = (
        AddressGrader(sources)
        .spell(addresses(sources))
        .selectExpr("IF(mapped, NULL, bairro_chave) AS name")
    )
    return (
        unmapped.selectExpr(
            f"approx_top_k(name, {top_k}, {max_items_tracked}) AS frequent",
            "count(name) AS total",
        )
        .selectExpr("total", "inline(frequent) AS (bairro_chave, addresses)")
        .filter(f"bairro_chave IS NOT NULL AND addresses >= {threshold}D * total")
        .drop("total")
    )
