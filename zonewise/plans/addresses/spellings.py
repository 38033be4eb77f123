"""Audit the entered spellings of neighbourhood names using a SQL model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators.partitioning import spread
from zonewise.plans.addresses.grading import IS_DIVERGENT, read_raw_addresses
from zonewise.plans.sql_rules import register_sql_functions
from zonewise.sources.catalog import Source, Sources

SPELLING_AUDIT_SQL = """
WITH cleaned AS (
    SELECT bairro AS spelling, {rules}clean_postal_code(cep) AS cep,
        {rules}clean_coordinate(longitude) AS longitude, {rules}clean_coordinate(latitude) AS latitude
    FROM {{addresses}}
), placed AS (
    SELECT *, {rules}canonical_name(spelling) AS bairro_original, {rules}official_zone(longitude, latitude) AS zone
    FROM cleaned
), graded AS (
    SELECT *, {rules}location_verdict(longitude, latitude, bairro_original, zone.name) AS verdict FROM placed
), counted AS (
    SELECT spelling, bairro_original, count(*) AS addresses, count(DISTINCT cep) AS postal_codes,
        count(zone) AS located, count_if({divergent}) AS divergent
    FROM graded GROUP BY spelling, bairro_original
), keyed AS (
    SELECT *, {rules}sentence_case(spelling) AS bairro_typed, {rules}name_key(spelling) AS bairro_chave FROM counted
)
SELECT spelling, bairro_typed, bairro_chave, official_name IS NOT NULL AS mapped, bairro_original,
    addresses, postal_codes, located, divergent
FROM keyed LEFT JOIN {rules}name_map USING (bairro_chave)
"""


def sql_spelling_audit(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Register the rules as SQL functions and use them to audit each entered neighbourhood spelling.

    Returns one row per raw spelling, including null, with its display, key and canonical forms, and counts of its
    addresses, distinct postal codes, addresses inside a zone, and addresses inside a zone with a different name.
    The functions remain registered in the session, or in ``namespace`` for use by all sessions.
    """
    sources = Sources.of(spark, source)
    query = SPELLING_AUDIT_SQL.format(
        rules=register_sql_functions(sources, namespace), divergent=IS_DIVERGENT
    )
    return spark.sql(query, addresses=spread(read_raw_addresses(sources), "id"))
