"""Streaming ingestion of boundary archives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from zonewise.operators.partitioning import spread
from zonewise.plans.boundaries.loading import (
    LAYERS,
    SPLIT_BYTES,
    to_dimension_rows,
    extract_validated_records,
    get_rejected_archives,
)
from zonewise.sources.archives import IS_ACCEPTED
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.streaming.runner import FILES_PER_BATCH, with_streaming_tables, catch_up
from zonewise.workspace import cached, resolve_output_dir


def stream_boundary_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Append each valid archive to its layer's dimension exactly once, and record the rest in ``archive_quarantine``.

    Archives larger than ``split_bytes`` are split across tasks so that they do not delay their micro-batch.
    Returns every archive processed so far, with its status and the number of rows and vertices loaded.
    """
    sources, output = Sources.of(spark, source), resolve_output_dir(spark, output)
    dimensions = [StoredTable(spark, output, layer.table) for layer in LAYERS]
    accepted, quarantine = (
        StoredTable(spark, output, name)
        for name in ("archives_accepted", "archive_quarantine")
    )
    archive_columns = ["caminho", "camada", "status"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            extract_validated_records(spread(batch_df, "caminho"), split_bytes)
        ) as records:
            for table, layer in zip(dimensions, LAYERS):
                table.append(to_dimension_rows(records, layer), batch_id)
            accepted.append(
                records.filter(IS_ACCEPTED).select(*archive_columns).distinct(),
                batch_id,
            )
            quarantine.append(get_rejected_archives(records), batch_id)

    catch_up(
        with_streaming_tables(sources, files_per_batch, "arquivo_limites").read(
            "arquivo_limites"
        ),
        output,
        "boundaries",
        write_batch,
    )

    dimension_rows = reduce(
        DataFrame.union,
        (table.read().select("caminho", "vertices") for table in dimensions),
    )
    load_stats = dimension_rows.groupBy("caminho").agg(
        count("*").alias("rows_loaded"), F.sum("vertices").alias("vertices_loaded")
    )
    return (
        accepted.read()
        .union(quarantine.read().select(*archive_columns))
        .join(load_stats, "caminho", "left")
        .fillna(0)
    )
