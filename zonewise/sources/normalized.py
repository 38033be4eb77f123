"""Denormalize the source systems' tables into the tables that the jobs read.

Pass the results to :meth:`Sources.replacing` when the data lake holds the raw, normalized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from zonewise.operators.joins import skew_safe_join
from zonewise.sources.catalog import NEIGHBOURHOODS, REGIONS


def join_incident_channel(atendimento: DataFrame, origem: DataFrame) -> DataFrame:
    """Build ``atendimento`` by looking up the description of each ``origemid``, or null if it is unknown."""
    return skew_safe_join(
        atendimento,
        origem.selectExpr("id AS origemid", "descricao AS origem"),
        "origemid",
    )


def join_child_guardian(
    crianca: DataFrame, responsavel: DataFrame, pessoa: DataFrame
) -> DataFrame:
    """Build ``crianca`` by adding the guardian's ``enderecoid`` and the child's ``datanascimento``."""
    joined_df = skew_safe_join(
        crianca,
        responsavel.selectExpr("id AS responsavelid", "enderecoid"),
        "responsavelid",
    )
    return skew_safe_join(
        joined_df, pessoa.selectExpr("id AS pessoaid", "datanascimento"), "pessoaid"
    )


def union_voucher_history(
    history: DataFrame, current: DataFrame, current_states: tuple[str, ...]
) -> DataFrame:
    """The table ``valecrechehistorico``, with ``current_states`` taken from the table of current vouchers."""
    columns = ("intencaovagaid", "criancaid", "data", "situacao")
    is_current_state = col("situacao").isin(*current_states)
    return (
        history.filter(~is_current_state)
        .select(*columns)
        .union(current.filter(is_current_state).select(*columns))
    )


def union_boundary_dimensions(
    neighbourhoods: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build ``dim_geometria`` as the union of both boundary dimensions, with ``camada`` identifying the layer."""
    tagged_df = neighbourhoods.withColumn("camada", lit(NEIGHBOURHOODS))
    return tagged_df.unionByName(
        regions.withColumn("camada", lit(REGIONS)), allowMissingColumns=True
    )
