"""Streaming job that grades incoming addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.functions.verdicts import OK
from zonewise.operators.partitioning import spread
from zonewise.plans.addresses.grading import (
    AddressGrader,
    clean_address_fields,
    read_raw_addresses,
)
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.streaming.runner import FILES_PER_BATCH, with_streaming_tables, catch_up
from zonewise.workspace import cached, resolve_output_dir


def stream_address_verdicts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new addresses to ``graded_addresses``, and also to ``addresses_to_review`` if their verdict is not OK."""
    sources, output = Sources.of(spark, source), resolve_output_dir(spark, output)
    graded_table, review_table = (
        StoredTable(spark, output, name)
        for name in ("graded_addresses", "addresses_to_review")
    )
    grader = AddressGrader(sources)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdicts = grader.grade(
            clean_address_fields(spread(batch_df, "id"))
        ).selectExpr(
            "id",
            "cep",
            "latitude",
            "longitude",
            "verdict",
            "bairro",
            f"verdict != '{OK}' AS needs_review",
        )
        with cached(verdicts) as cached_verdicts:
            graded_table.append(cached_verdicts, batch_id)
            review_table.append(cached_verdicts.filter("needs_review"), batch_id)

    catch_up(
        read_raw_addresses(with_streaming_tables(sources, files_per_batch, "endereco")),
        output,
        graded_table.name,
        write_batch,
    )
    return graded_table.read()
