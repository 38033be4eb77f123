"""Row count reconciliation between the incident mart and its source: excluded, duplicated and late-arriving rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from zonewise.functions.calendar import RUN_DATE
from zonewise.plans.addresses.grading import IS_LOCATED, AddressGrader, addresses
from zonewise.plans.incidents.dashboard import aggregate_by_address
from zonewise.plans.incidents.mart import year_incidents
from zonewise.sources.catalog import Source, Sources


def _get_arrival_times(sources: Sources) -> DataFrame:
    """Return each incident's creation time and the load times of its row, first link and links to known natures."""
    incidents = sources.read(
        "atendimento", "id", "datacriacaoatendimento", "datacarga"
    ).toDF("id", "created", "row_came")
    natures = sources.read("natureza", "id").selectExpr(
        "id AS naturezaid", "true AS known"
    )
    links = sources.read("atendimentonatureza").join(natures, "naturezaid", "left")
    return (
        incidents.unionByName(
            links.withColumnRenamed("atendimentoid", "id"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            expr("max(created) AS created"),
            expr("max(row_came) AS row_came"),
            expr("min(datacarga) AS any_link_came"),
            expr("min(IF(known, datacarga, NULL)) AS first_nature_came"),
            expr("max(IF(known, datacarga, NULL)) AS last_nature_came"),
        )
        .filter("row_came IS NOT NULL")
    )


def incident_exclusion_reasons(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Label each incident with the first rule that excludes it from the mart, or ``in_mart`` if none does."""
    return _get_arrival_times(Sources.of(spark, source)).selectExpr(
        "id AS atendimento_id",
        f"""CASE WHEN created IS NULL THEN 'no_date'
            WHEN year(created) != {year or run_date.year} THEN 'other_year'
            WHEN to_date(created) > DATE '{run_date}' THEN 'after_run_date'
            WHEN any_link_came IS NULL THEN 'no_nature'
            WHEN first_nature_came IS NULL THEN 'unknown_nature'
            ELSE 'in_mart' END AS outcome""",
    )


def incident_delivery_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per month, the lag in days until incidents became reportable and the latest load time.

    A month that was written before its ``last_delivery`` needs a backfill.
    """
    reportable = _get_arrival_times(Sources.of(spark, source)).filter(
        "created IS NOT NULL AND first_nature_came IS NOT NULL"
    )
    reportable_at = "greatest(row_came, first_nature_came)"
    return reportable.groupBy(expr("trunc(created, 'month') AS mes_ano")).agg(
        expr("count(*) AS incidents"),
        expr(
            f"count_if(to_date({reportable_at}) > last_day(created)) AS after_month_end"
        ),
        expr(f"percentile(datediff({reportable_at}, created), 0.99) AS p99_days"),
        expr("max(greatest(row_came, last_nature_came)) AS last_delivery"),
    )


def overlap_double_counting(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count the ``extra_rows`` each pair of overlapping neighbourhoods adds to the mart, to prioritise boundary fixes.

    An address's first zone is paired with each of its other zones, so the counts sum to the mart's total excess rows.
    """
    sources = Sources.of(spark, source)
    zone_matches = (
        AddressGrader(sources)
        .full_index.join_all(addresses(sources))
        .filter(IS_LOCATED)
    )
    zone_pairs = zone_matches.selectExpr(
        "id AS enderecoid",
        "min(objectid) OVER (PARTITION BY id) AS first_objectid",
        "objectid AS other_objectid",
    )
    return (
        zone_pairs.filter("first_objectid < other_objectid")
        .join(
            aggregate_by_address(year_incidents(sources, year, run_date)),
            "enderecoid",
            "left",
        )
        .groupBy("first_objectid", "other_objectid")
        .agg(
            count("*").alias("addresses"),
            expr("coalesce(sum(incidents), 0) AS extra_rows"),
        )
    )
