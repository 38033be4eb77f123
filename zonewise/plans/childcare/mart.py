"""Build the childcare mart: all three cohorts, with neighbourhood and region assigned from home coordinates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, lit

from zonewise.functions.calendar import RUN_DATE, past_month_ends, year_to_date
from zonewise.functions.text import sentence_case
from zonewise.functions.verdicts import WRONG_REGION, corrected, verdict
from zonewise.operators.partitioning import IDS_PER_RANGE, id_range
from zonewise.plans.address_index import ADDRESS_SELECT_EXPR
from zonewise.plans.boundaries.zones import CombinedLayerIndex
from zonewise.plans.childcare.cohorts import (
    APPLICATIONS,
    COHORT_COLUMNS,
    MIN_AGE_DATE_EXPR,
    QUEUED,
    VOUCHER_LOG,
    get_approval_entries,
    get_award_entries,
    enrich_entries,
    get_queue_entries,
)
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.workspace import resolve_output_dir

MART_TABLE = "childcare_mart"
CHILD_PARTITION_COLUMN = "_range"


def union_cohort_entries(sources: Sources, run_date: date) -> DataFrame:
    """Union the entries of all three cohorts so that enrichment and the spatial join run only once."""
    period = year_to_date(run_date)
    queued_df = get_queue_entries(sources, *period).drop("data")
    return queued_df.unionByName(get_award_entries(sources, *period)).unionByName(
        get_approval_entries(sources, *period)
    )


def enrich_and_locate(
    entries_df: DataFrame,
    sources: Sources,
    run_date: date,
    index: CombinedLayerIndex | None = None,
) -> DataFrame:
    """Enrich cohort entries, correct ``bairro`` and ``nucleo`` using home coordinates, and add audit columns.

    A home in overlapping zones produces one row per zone. ``nucleoid`` remains the first-choice region's ID,
    while ``nucleo`` becomes the home region's name, so the two may refer to different regions.
    """
    layer_index, enriched_df = run_concurrently(
        sources.spark,
        lambda: index or CombinedLayerIndex(sources),
        lambda: enrich_entries(
            entries_df, sources, run_date, APPLICATIONS, VOUCHER_LOG
        ),
    )
    return locate_homes(enriched_df, layer_index)


def locate_homes(enriched_df: DataFrame, layer_index: CombinedLayerIndex) -> DataFrame:
    """Validate and correct the ``bairro`` and ``nucleo`` of enriched cohort rows using their home coordinates."""
    with_originals_df = enriched_df.withColumns(
        {
            "bairro_original": sentence_case("bairro"),
            "nucleo_original": sentence_case("nucleo"),
        }
    )
    neighbourhood_columns = ("bairro_original", "bairro_coordenada")
    region_columns = ("nucleo_original", "nucleo_coordenada")
    return layer_index.locate(with_originals_df).withColumns(
        {
            "bairro": corrected(*neighbourhood_columns),
            "nucleo": corrected(*region_columns),
            "validacao_bairro": verdict(*neighbourhood_columns),
            "validacao_nucleo": verdict(*region_columns, mismatch=WRONG_REGION),
        }
    )


def build_located_cohorts(sources: Sources, run_date: date) -> DataFrame:
    """Build the mart rows, including the audit columns."""
    return enrich_and_locate(union_cohort_entries(sources, run_date), sources, run_date)


def mart_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the stored mart table, partitioned by child ID range."""
    return StoredTable(spark, output, MART_TABLE, partition_by=CHILD_PARTITION_COLUMN)


def build_mart_rows(
    sources: Sources,
    run_date: date,
    ids_per_range: int,
    index: CombinedLayerIndex | None = None,
) -> DataFrame:
    """Build the mart rows in the storage schema. Pass ``index`` to reuse an index of the sources' boundaries."""
    return to_storage_schema(
        enrich_and_locate(
            union_cohort_entries(sources, run_date), sources, run_date, index
        ),
        ids_per_range,
    )


def to_storage_schema(located_df: DataFrame, ids_per_range: int) -> DataFrame:
    """Project the output of :func:`enrich_and_locate` to the mart columns plus the internal ones."""
    return located_df.selectExpr(*COHORT_COLUMNS, ADDRESS_SELECT_EXPR).withColumn(
        CHILD_PARTITION_COLUMN, id_range("criancaid", ids_per_range)
    )


def store_childcare_mart(
    sources: Sources,
    output: str,
    run_date: date,
    index: CombinedLayerIndex | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Overwrite the stored mart and return its contents."""
    table = mart_table(sources.spark, output)
    table.replace(build_mart_rows(sources, run_date, ids_per_range, index))
    return table.read()


def childcare_mart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Rebuild the stored childcare mart for the map dashboard, and return it.

    Each partition covers ``ids_per_range`` child IDs. A change to one child rewrites that child's whole partition.
    """
    sources = Sources.of(spark, source)
    output = resolve_output_dir(spark, output)
    return store_childcare_mart(sources, output, run_date, ids_per_range=ids_per_range)


def childcare_location_audit(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether each mart row's entered neighbourhood and first-choice region match its home coordinates."""
    return build_located_cohorts(Sources.of(spark, source), run_date).select(
        "situacao",
        "intencaovagaid",
        "criancaid",
        "data_referencia",
        "grupo_turma",
        "bairro_original",
        "bairro_coordenada",
        "validacao_bairro",
        "nucleo_original",
        "nucleo_coordenada",
        "validacao_nucleo",
    )


def build_snapshot_rows(sources: Sources, run_dates: list[date]) -> DataFrame:
    """Build a mart snapshot for each of ``run_dates`` in a single pass over the sources.

    Each entry is enriched and located once, then exploded to one row per run date on which it is valid.
    """
    period = year_to_date(min(run_dates))[0], max(run_dates)
    next_award_expr = "lead(data_referencia) OVER (PARTITION BY criancaid ORDER BY data_referencia) AS superseded_on"
    entries_df = (
        get_award_entries(sources, *period, "data_referencia")
        .selectExpr("*", next_award_expr)
        .unionByName(
            get_queue_entries(sources, *period).drop("data"), allowMissingColumns=True
        )
        .unionByName(get_approval_entries(sources, *period), allowMissingColumns=True)
    )
    exploded_df = enrich_and_locate(entries_df, sources, max(run_dates)).withColumn(
        "run_date", explode(lit(run_dates))
    )
    return exploded_df.filter(
        f"""data_referencia BETWEEN trunc(run_date, 'year') AND run_date
        AND (superseded_on IS NULL OR run_date < superseded_on)
        AND (situacao != '{QUEUED}' OR {MIN_AGE_DATE_EXPR} <= run_date)"""
    ).select("run_date", *COHORT_COLUMNS)


def childcare_monthly_snapshots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Write a mart snapshot for each of the last ``months`` month ends, and summarise all stored snapshots.

    Partitions for other dates are left unchanged.
    """
    run_dates = past_month_ends(run_date, months)
    table = StoredTable(
        spark,
        resolve_output_dir(spark, output),
        "childcare_snapshots",
        partition_by="run_date",
    )
    table.replace_partitions(
        build_snapshot_rows(Sources.of(spark, source), run_dates), run_dates
    )
    return (
        table.read()
        .groupBy("run_date", "situacao", "nucleo")
        .agg(
            count("*").alias("row_count"), count_distinct("criancaid").alias("children")
        )
    )
