"""Entry points for the nightly full refresh jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from zonewise.functions.calendar import RUN_DATE, year_reporting_period
from zonewise.plans.addresses.grading import AddressGrader
from zonewise.plans.boundaries.loading import (
    NEIGHBOURHOOD_LAYER,
    REGION_LAYER,
    Layer,
    read_city_records,
    to_dimension_rows,
)
from zonewise.plans.boundaries.zones import CombinedLayerIndex
from zonewise.plans.childcare.mart import store_childcare_mart
from zonewise.plans.incidents.mart import build_mart_rows, get_mart_table
from zonewise.plans.publication import DASHBOARD_TABLES, publish
from zonewise.plans.systems import EDUCATION, GUARD
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.normalized import union_boundary_dimensions
from zonewise.sources.tables import StoredTable
from zonewise.workspace import resolve_output_dir

DEFAULT_RUN_DATES = (date(RUN_DATE.year - 1, 12, 31), RUN_DATE)


def refresh_marts(
    guard: Sources,
    education: Sources,
    boundaries: DataFrame,
    output: str,
    run_date: date,
    year: int | None = None,
) -> list[DataFrame]:
    """Overwrite the incident and childcare marts, each from its own source system, and return them.

    Both share one spatial index of ``boundaries`` and cover the run date's year. ``year`` overrides the year for
    incidents only.
    """
    guard, education = (
        system.replacing(dim_geometria=boundaries) for system in (guard, education)
    )
    layer_index = CombinedLayerIndex(guard)

    def store_incident_mart() -> DataFrame:
        table = get_mart_table(guard.spark, output)
        table.replace(
            build_mart_rows(
                guard,
                *year_reporting_period(year, run_date),
                AddressGrader(guard, layers=layer_index),
            )
        )
        return table.read()

    return run_concurrently(
        guard.spark,
        store_incident_mart,
        lambda: store_childcare_mart(education, output, run_date, layer_index),
    )


def full_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int | None = None,
    run_date: date = RUN_DATE,
    guard_source: Source | None = None,
    education_source: Source | None = None,
    normalised: bool = False,
    publish_to: str | None = None,
    archive_folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Load the city's two boundary archives, rebuild both marts, and return row counts by table and zone name.

    Each mart is built from ``source`` unless its system has a dedicated source, whose tables may be
    ``normalised``. Both archives are validated before any table is written. Every table is replaced
    atomically, so an interrupted job can simply be rerun. If ``publish_to`` is given, all four tables are
    published to that catalog namespace once they have been written.

    With ``archive_folder``, the archives are read from the zip files in its ``sede`` subfolder. An archive larger
    than ``split_bytes`` (16 MB by default for files) is split across multiple tasks.
    """
    sources, output = Sources.of(spark, source), resolve_output_dir(spark, output)
    guard = GUARD.open(spark, guard_source, normalised) if guard_source else sources
    education = (
        EDUCATION.open(spark, education_source, normalised)
        if education_source
        else sources
    )
    records = read_city_records(
        sources,
        NEIGHBOURHOOD_LAYER,
        REGION_LAYER,
        folder=archive_folder,
        split_bytes=split_bytes,
    )

    def load_dimension(layer: Layer) -> DataFrame:
        table = StoredTable(spark, output, layer.table)
        table.replace(to_dimension_rows(records, layer))
        return table.read()

    neighbourhoods, regions = run_concurrently(
        spark,
        lambda: load_dimension(NEIGHBOURHOOD_LAYER),
        lambda: load_dimension(REGION_LAYER),
    )
    boundaries = union_boundary_dimensions(neighbourhoods, regions)
    incidents, childcare = refresh_marts(
        guard, education, boundaries, output, run_date, year
    )
    if publish_to:
        tables = zip(DASHBOARD_TABLES, (neighbourhoods, regions, incidents, childcare))
        run_concurrently(
            spark, *(partial(publish, df, publish_to, name) for name, df in tables)
        )
    names_by_target = {
        "neighbourhoods": neighbourhoods.select("nome"),
        "regions": regions.select("nome"),
        "incidents": incidents.select("bairro"),
        "childcare": childcare.select("bairro"),
    }
    tagged_dfs = (
        df.select(lit(target), "*").toDF("target", "name")
        for target, df in names_by_target.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("target", "name")
        .agg(count("*").alias("row_count"))
    )


def two_system_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
    guard_source: Source | None = None,
    education_source: Source | None = None,
    normalised: bool = False,
) -> DataFrame:
    """Rebuild both marts for each of ``run_dates`` in order, keeping the two systems' addresses separate.

    ``source`` provides the boundaries. It is also the fallback for a system without a dedicated source, in which
    case addresses are filtered by that system's tag. Each mart is year-to-date as of the run date. The result
    holds the row counts after each refresh, by cohort and neighbourhood.
    """
    sources = Sources.of(spark, source)
    output = resolve_output_dir(spark, output)
    guard, education = (
        (
            system.open(spark, system_source, normalised)
            if system_source
            else system.within(sources)
        )
        for system, system_source in (
            (GUARD, guard_source),
            (EDUCATION, education_source),
        )
    )
    boundaries = sources.read(
        "dim_geometria", "camada", "objectid", "tipo", "nome", "geometry_wkt"
    )
    snapshots = []
    for run_date in dict.fromkeys(run_dates):
        incidents, childcare = refresh_marts(
            guard, education, boundaries, output, run_date
        )
        snapshot = incidents.selectExpr(
            "'incidents' AS target", "bairro", "data_ocorrencia AS day"
        )
        snapshot = snapshot.union(
            childcare.select("situacao", "bairro", "data_referencia")
        )
        snapshots.append(snapshot.withColumn("run_date", lit(run_date)))
    grouped = reduce(DataFrame.union, snapshots).groupBy("run_date", "target", "bairro")
    return grouped.agg(
        count("*").alias("row_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
