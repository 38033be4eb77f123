"""Publish the dimensions and marts as catalog tables that dashboards can query by name."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from zonewise.functions.calendar import RUN_DATE, year_reporting_period
from zonewise.operators.columns import nan_to_null
from zonewise.plans.addresses.grading import AddressGrader
from zonewise.plans.boundaries.loading import LAYERS, Layer
from zonewise.plans.boundaries.zones import CombinedLayerIndex
from zonewise.plans.childcare import mart as childcare
from zonewise.plans.childcare.cohorts import COHORT_SCHEMA
from zonewise.plans.incidents import mart as incidents
from zonewise.session import rebind_to_session, run_concurrently
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.normalized import union_boundary_dimensions
from zonewise.sources.publishing import ExternalTable

# The declared schema of each published table.
DASHBOARD_TABLES = {
    **{layer.table: {**layer.attributes, "geometry_wkt": "string"} for layer in LAYERS},
    incidents.MART_TABLE: incidents.MART_SCHEMA,
    childcare.MART_TABLE: COHORT_SCHEMA,
}
_DATE_FILTER_COLUMNS = {
    incidents.MART_TABLE: "data_ocorrencia",
    childcare.MART_TABLE: "data_referencia",
}


def publish(
    rows: DataFrame, namespace: str, name: str, output: str | None = None
) -> DataFrame:
    """Overwrite a dashboard table with ``rows`` and return it as read back from the catalog.

    Marts are clustered by date so that a dashboard's date filter can skip most files.
    """
    if date_column := _DATE_FILTER_COLUMNS.get(name):
        rows = rows.hint("rebalance", date_column).sortWithinPartitions(date_column)
    table = ExternalTable(rows.sparkSession, namespace, name, output)
    table.replace(rows, DASHBOARD_TABLES[name])
    return table.read()


def build_layer_dimension(sources: Sources, layer: Layer) -> DataFrame:
    """Cast a layer's features to its declared schema. NaN and values that cannot be cast losslessly become null."""

    def lossless_cast(name: str, data_type: str) -> str:
        return f"IF(try_cast({name} AS {data_type}) = {name}, try_cast({name} AS {data_type}), NULL) AS {name}"

    schema = DASHBOARD_TABLES[layer.table]
    features = sources.read("dim_geometria", "camada", *schema).filter(
        col("camada") == layer.name
    )
    return nan_to_null(
        features.selectExpr(
            *(lossless_cast(name, data_type) for name, data_type in schema.items())
        )
    )


def dimensions_to_boundaries(
    neighbourhoods: DataFrame, regions: DataFrame
) -> DataFrame:
    """Combine the published dimensions into ``dim_geometria`` with the unique feature ids that the marts require.

    A published ``objectid`` may be null or duplicated, so it is replaced by a surrogate key: a hash of the feature's
    content and its row number among duplicates.
    """
    content_hash = "xxhash64(camada, objectid, tipo, nome, geometry_wkt)"
    surrogate_key = expr(
        f"xxhash64({content_hash}, row_number() OVER (PARTITION BY {content_hash} ORDER BY objectid))"
    )
    return union_boundary_dimensions(neighbourhoods, regions).withColumn(
        "objectid", surrogate_key
    )


def build_data_dictionary(
    spark: SparkSession, namespace: str, tables: Iterable[str]
) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts, scanning each table once."""

    def profile_table(name: str) -> DataFrame:
        table = spark.table(f"{namespace}.{name}")
        stats_exprs = (
            f"""named_struct('column_name', '{column}', 'position', {position}, 'data_type', '{data_type}',
                'row_count', count(*), 'null_count', count(*) - count(`{column}`),
                'distinct_count', count(DISTINCT `{column}`))"""
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        )
        stats = table.selectExpr(f"array({', '.join(stats_exprs)}) AS described")
        return stats.selectExpr(f"'{name}' AS table_name", "inline(described)")

    return reduce(DataFrame.union, map(profile_table, tables))


def publish_dashboard_tables(
    spark: SparkSession,
    source: Source,
    namespace: str = "dashboards",
    year: int | None = None,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Publish both dimensions and both marts as tables in ``namespace`` and return their data dictionary.

    The marts are built from the newly published dimensions. Each table is swapped to its new files atomically, so a
    failed run leaves the previous version readable. Files are written to ``location``, which defaults to the
    namespace's directory. The dictionary is read in a separate session by table name only, as a dashboard would.
    """
    sources = Sources.of(spark, source)
    tasks = (
        partial(
            publish,
            build_layer_dimension(sources, layer),
            namespace,
            layer.table,
            location,
        )
        for layer in LAYERS
    )
    sources = sources.replacing(
        dim_geometria=dimensions_to_boundaries(*run_concurrently(spark, *tasks))
    )
    layer_index = CombinedLayerIndex(sources)

    def publish_incidents() -> None:
        rows = incidents.build_mart_rows(
            sources,
            *year_reporting_period(year, run_date),
            AddressGrader(sources, layers=layer_index),
        )
        publish(rows, namespace, incidents.MART_TABLE, location)

    def publish_childcare() -> None:
        rows = childcare.enrich_and_locate(
            childcare.union_cohort_entries(sources, run_date),
            sources,
            run_date,
            layer_index,
        )
        publish(rows, namespace, childcare.MART_TABLE, location)

    run_concurrently(spark, publish_incidents, publish_childcare)
    return rebind_to_session(
        spark, build_data_dictionary(spark.newSession(), namespace, DASHBOARD_TABLES)
    )
