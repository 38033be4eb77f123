"""Address table maintenance: deduplication and write-back of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from zonewise.functions.address import is_finite
from zonewise.operators.columns import with_pushdown_barrier
from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.operators.ranking import first_per_key
from zonewise.plans.addresses.grading import IS_DIVERGENT, addresses, graded_addresses
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.workspace import materialize, resolve_output_dir


def merge_duplicate_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Assign one master id to addresses that share a postal code and the same finite, non-zero coordinates."""
    dedup_keys = ["cep", "latitude", "longitude"]
    cleaned_df = materialize(
        addresses(Sources.of(spark, source)).select("id", *dedup_keys)
    )
    duplicate_groups_df = (
        cleaned_df.filter("cep IS NOT NULL AND latitude != 0 AND longitude != 0")
        .filter(is_finite("latitude") & is_finite("longitude"))
        .groupBy(*dedup_keys)
        .agg(F.min("id").alias("master_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return skew_safe_join(
        cleaned_df,
        duplicate_groups_df,
        dedup_keys,
        hot=find_hot_keys(cleaned_df, *dedup_keys),
    ).selectExpr(
        "id",
        "coalesce(master_id, id) AS master_id",
        "coalesce(group_size, 1) AS group_size",
    )


def apply_corrections(
    table: StoredTable, change_log: StoredTable, corrections_df: DataFrame
) -> None:
    """Set ``bairro`` to ``new_bairro`` for each ``id`` in ``corrections_df``, and log the previous value.

    The change log is written first and both steps are idempotent, so an interrupted run is safe to retry.
    """
    changes_df = materialize(table.read().join(corrections_df, "id"))
    log_entries_df = changes_df.selectExpr("id", "bairro AS old_bairro", "new_bairro")
    if change_log.exists():
        already_logged = expr(
            "new.id = old.id AND new.new_bairro = old.new_bairro"
            " AND (new.old_bairro <=> old.old_bairro OR new.old_bairro = old.new_bairro)"
        )
        log_entries_df = log_entries_df.alias("new").join(
            change_log.read().alias("old"), already_logged, "left_anti"
        )
    change_log.append(log_entries_df)
    outdated_df = changes_df.filter("NOT bairro <=> new_bairro")
    table.upsert(
        outdated_df.withColumn("bairro", col("new_bairro")).drop("new_bairro"), "id"
    )


def address_correction_merge(
    spark: SparkSession, source: Source, output: str | None = None, buckets: int = 8
) -> DataFrame:
    """Upsert corrections for divergent names into a copy of the address table, created on first run, and log them."""
    sources = Sources.of(spark, source)
    output = resolve_output_dir(spark, output)
    table = StoredTable(spark, output, "endereco_corrigido", partition_by="bucket")
    change_log = StoredTable(spark, output, "endereco_change_log")
    if not table.exists():
        table.replace(
            sources.read("endereco").selectExpr(
                "*", f"pmod(hash(id), {buckets}) AS bucket"
            )
        )

    graded_df = with_pushdown_barrier(
        graded_addresses(sources).selectExpr("id", "verdict", "bairro AS new_bairro")
    )
    apply_corrections(table, change_log, graded_df.filter(IS_DIVERGENT).drop("verdict"))

    log_entries_df = change_log.read().selectExpr(
        "id", "new_bairro AS bairro", "old_bairro", "true AS logged"
    )
    return (
        table.read()
        .join(
            first_per_key(log_entries_df, ["id", "bairro"], "old_bairro"),
            ["id", "bairro"],
            "left",
        )
        .selectExpr(
            "id",
            "bairro",
            "old_bairro AS previous_bairro",
            "logged IS NOT NULL AS corrected",
            "cep",
            "latitude",
            "longitude",
        )
    )
