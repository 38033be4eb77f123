"""Match queued children to childcare units and identify where new units are needed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zonewise.functions.calendar import RUN_DATE
from zonewise.operators.centres import geometric_medians
from zonewise.operators.clustering import k_means
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.matching import allocate_by_priority
from zonewise.operators.nearest import find_nearest_sites
from zonewise.operators.ranking import first_per_key
from zonewise.operators.sequences import time_bucket_sql
from zonewise.plans.addresses.grading import (
    IS_LOCATED,
    AddressGrader,
    clean_address_fields,
)
from zonewise.plans.childcare.cohorts import build_queue_cohort, with_raw_address
from zonewise.plans.childcare.demand import count_free_places
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import materialize

# Grid resolution levels for the public map, from finest to coarsest.
PUBLIC_LEVELS = range(10, 3, -1)


def _locate_distinct_points(
    df: DataFrame, grader: AddressGrader, *columns: str
) -> DataFrame:
    """Return distinct ``columns`` and coordinates for points in an official zone, with the zone name as ``bairro``."""
    points_df = df.select(*columns, "longitude", "latitude").distinct()
    located_df = grader.official_index.join_first(points_df).filter(IS_LOCATED)
    return located_df.selectExpr(*points_df.columns, "bairro_coordenada AS bairro")


def nearest_childcare_units(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, count: int = 3
) -> DataFrame:
    """For each queued child with a located home, find the nearest units with a free place in their class group."""
    sources = Sources.of(spark, source)
    grader = AddressGrader(sources)
    homes_df = _locate_distinct_points(
        build_queue_cohort(sources, run_date), grader, "criancaid", "grupo_turma"
    ).drop("bairro")
    unit_address_ids_df = (
        sources.read("vagaporunidade")
        .groupBy("unidadeid")
        .agg(F.min("enderecoid").alias("enderecoid"))
    )
    available_units_df = (
        count_free_places(sources, "unidadeid")
        .filter("places > 0")
        .join(unit_address_ids_df, "unidadeid")
    )
    unit_addresses_df = clean_address_fields(
        with_raw_address(available_units_df, sources, "vagaporunidade")
    )
    units_df = _locate_distinct_points(
        unit_addresses_df, grader, "unidadeid", "grupo_turma"
    )
    nearest_df = find_nearest_sites(
        homes_df, units_df, "grupo_turma", "unidadeid", count
    )
    return nearest_df.select(
        "criancaid", "grupo_turma", "position", "unidadeid", "distance_m"
    )


def allocate_childcare_places(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Allocate queued children, in registration order, to their highest-ranked unit with remaining capacity.

    Each child is considered once, using their earliest application and youngest class group.
    """
    sources = Sources.of(spark, source)
    queued_df = build_queue_cohort(sources, run_date).select(
        "criancaid", "intencaovagaid", "grupo_turma", "data"
    )
    applicants_df = materialize(
        first_per_key(queued_df, ["criancaid"], "data, intencaovagaid, grupo_turma")
    )

    preference_order = "ordempreferencia NULLS LAST, id"
    choices_df = sources.read(
        "intencaovagaunidade", "id", "intencaovagaid", "ordempreferencia", "unidadeid"
    )
    vacancies_df = count_free_places(sources, "unidadeid").filter("places > 0")
    hot_keys = sources.hot_keys("intencaovagaunidade", "intencaovagaid")
    applicant_choices_df = skew_safe_join(
        choices_df, applicants_df, "intencaovagaid", "inner", hot_keys
    )
    available_choices_df = skew_safe_join(
        applicant_choices_df, vacancies_df, ["unidadeid", "grupo_turma"], "inner"
    )
    preferences_df = first_per_key(
        available_choices_df, ["intencaovagaid", "unidadeid"], preference_order
    ).selectExpr(
        "intencaovagaid AS applicant",
        f"{time_bucket_sql('data', timedelta(minutes=10))} AS slice",
        "data AS turn",
        f"row_number() OVER (PARTITION BY intencaovagaid ORDER BY {preference_order}) AS preference",
        "struct(unidadeid, grupo_turma) AS offer",
        "places",
    )
    allocations_df = allocate_by_priority(preferences_df).selectExpr(
        "applicant AS intencaovagaid", "offer.unidadeid"
    )
    result_df = applicants_df.join(allocations_df, "intencaovagaid", "left")
    return result_df.select("criancaid", "intencaovagaid", "grupo_turma", "unidadeid")


def demand_median_sites(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the site for a new unit in each neighbourhood that minimises total distance to its queued children."""
    sources = Sources.of(spark, source)
    homes_df = _locate_distinct_points(
        build_queue_cohort(sources, run_date), AddressGrader(sources), "criancaid"
    )
    return geometric_medians(homes_df, "bairro").withColumnRenamed("points", "children")


def cluster_queue_demand(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    clusters: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster queued children's homes into catchment areas with k-means, independently of the official regions."""
    sources = Sources.of(spark, source)
    homes_df = _locate_distinct_points(
        build_queue_cohort(sources, run_date), AddressGrader(sources), "criancaid"
    ).drop("bairro")
    return k_means(homes_df, clusters, seed).select(
        "criancaid", "cluster_id", "centre_latitude", "centre_longitude"
    )


def public_demand_map(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    min_children: int = 10,
) -> DataFrame:
    """Count queued children per grid cell, coarsening cells with fewer than ``min_children`` to anonymise homes.

    A cell is ``2 ** -level`` degrees wide and excludes children already counted in a finer cell. A single row
    with a null cell counts the children suppressed because even their coarsest cell is below the threshold.
    """
    sources = Sources.of(spark, source)
    cells_df = _locate_distinct_points(
        build_queue_cohort(sources, run_date), AddressGrader(sources), "criancaid"
    ).selectExpr(
        f"{PUBLIC_LEVELS[0]} AS level",
        "int(floor(longitude * pow(2, level))) AS cell_x",
        "int(floor(latitude * pow(2, level))) AS cell_y",
        "1L AS children",
    )

    def sum_by_cell(df: DataFrame) -> DataFrame:
        return df.groupBy("level", "cell_x", "cell_y").agg(
            F.sum("children").alias("children")
        )

    def remap_sparse_cells(df: DataFrame, **column_exprs: str) -> DataFrame:
        below_threshold = f"children < {min_children}"
        return sum_by_cell(df).withColumns(
            {
                name: expr(f"IF({below_threshold}, {sql}, {name})")
                for name, sql in column_exprs.items()
            }
        )

    for _ in PUBLIC_LEVELS[1:]:
        cells_df = remap_sparse_cells(
            cells_df, level="level - 1", cell_x="cell_x >> 1", cell_y="cell_y >> 1"
        )
    anonymised_df = remap_sparse_cells(
        cells_df, level="NULL", cell_x="NULL", cell_y="NULL"
    )
    return sum_by_cell(
        anonymised_df.unionByName(
            spark.range(1).selectExpr("0L AS children"), allowMissingColumns=True
        )
    )
