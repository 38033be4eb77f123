"""Reports on childcare demand by eligibility, location and wait time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from zonewise.functions.calendar import RUN_DATE, in_date_range, year_to_date
from zonewise.functions.text import sentence_case
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.range_join import range_join
from zonewise.plans.boundaries.zones import IN_REGION_LAYER, get_zone_index
from zonewise.plans.childcare.cohorts import (
    ACTIVE_STATUS,
    APPROVED,
    AWARDED,
    MIN_AGE_DATE_EXPR,
    QUEUED,
    children,
    class_group,
    queue_cohort,
    with_class_groups,
    with_region_name,
)
from zonewise.plans.childcare.mart import build_located_cohorts
from zonewise.sources.catalog import Source, Sources


def count_free_places(sources: Sources, group_column: str) -> DataFrame:
    """Sum free ``places`` by ``group_column`` and class group, ignoring duplicate rows and null keys."""
    vacancies_df = (
        sources.read("vagaporunidade")
        .distinct()
        .select(group_column, class_group(), "vagas")
    )
    return (
        vacancies_df.groupBy(group_column, "grupo_turma")
        .agg(expr("sum(greatest(vagas, 0)) AS places"))
        .dropna()
    )


def queue_exclusion_reasons(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first queue eligibility rule that each application fails, or ``queued`` if it passes them all."""
    sources = Sources.of(spark, source)
    applications_df = (
        sources.read("intencaovaga")
        .dropDuplicates(["id"])
        .withColumnRenamed("id", "intencaovagaid")
    )
    address_flags_df = sources.read("endereco", "id").selectExpr(
        "id AS enderecoid", "true AS has_address"
    )
    birth_date_groups_df = with_class_groups(
        children(sources).select("born").distinct(), sources
    )
    class_flags_df = birth_date_groups_df.selectExpr(
        "born", "true AS has_class"
    ).distinct()
    children_df = skew_safe_join(
        children(sources),
        address_flags_df,
        "enderecoid",
        hot=sources.hot_keys("crianca", "enderecoid"),
    )
    child_flags_df = skew_safe_join(children_df, class_flags_df, "born").withColumn(
        "has_child", lit(True)
    )
    joined_df = skew_safe_join(
        applications_df,
        child_flags_df,
        "criancaid",
        hot=sources.hot_keys("intencaovaga", "criancaid"),
    )

    eligibility_rules = {
        "not_active": expr(f"status = {ACTIVE_STATUS}"),
        "voucher": expr("NOT valecrechedeferido"),
        "out_of_period": in_date_range("datacadastro", *year_to_date(run_date)),
        "no_child": col("has_child"),
        "no_address": col("has_address"),
        "no_birth_date": expr("born IS NOT NULL"),
        "too_young": expr(f"{MIN_AGE_DATE_EXPR} <= DATE '{run_date}'"),
        "no_class": col("has_class"),
    }
    failure_reasons = (
        when(condition, None).otherwise(reason)
        for reason, condition in eligibility_rules.items()
    )
    outcome = coalesce(*failure_reasons, lit("queued")).alias("outcome")
    return joined_df.select("intencaovagaid", "criancaid", outcome)


def age_band_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the children in each distinct age band, to help detect reversed, open-ended or stale bands."""
    sources = Sources.of(spark, source)
    band_expr = "struct(turma, to_date(datainicial) AS first_day, to_date(datafinal) AS last_day) AS band"
    age_bands_df = sources.read("configuracaocorteetario").selectExpr(band_expr)
    ranges_df = age_bands_df.selectExpr(
        "band", "unix_date(band.first_day) AS first", "unix_date(band.last_day) AS last"
    )
    matched_df = range_join(
        children(sources).groupBy("born").count(), "unix_date(born)", ranges_df
    )
    return (
        matched_df.unionByName(age_bands_df, allowMissingColumns=True)
        .groupBy("band")
        .agg(expr("coalesce(sum(count), 0) AS children"))
        .select("band.*", "children")
        .select("turma", class_group(), "first_day", "last_day", "children")
    )


def childcare_demand_rollup(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count distinct children per cohort by corrected region, neighbourhood and class group, with subtotals.

    ``depth`` is the number of those dimensions that a row is grouped by.
    """
    dimensions = ["nucleo", "bairro", "turma"]
    cohort_labels = {"queued": QUEUED, "awarded": AWARDED, "approved": APPROVED}
    mart_df = build_located_cohorts(Sources.of(spark, source), run_date)
    exploded_df = mart_df.selectExpr(
        "*", f"explode(sequence(0, {len(dimensions)})) AS depth"
    )
    group_columns = (
        expr(f"IF(depth > {i}, {name}, NULL) AS {name}")
        for i, name in enumerate(dimensions)
    )
    child_flags_df = exploded_df.groupBy("criancaid", "depth", *group_columns).agg(
        *(
            expr(f"bool_or(situacao = '{label}') AS {name}")
            for name, label in cohort_labels.items()
        )
    )
    grand_total_df = spark.range(1).selectExpr("0 AS depth")
    return (
        child_flags_df.unionByName(grand_total_df, allowMissingColumns=True)
        .groupBy("depth", *dimensions)
        .agg(*(count_if(name).alias(name) for name in cohort_labels))
    )


def childcare_demand_vs_places(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the number of queued children with free places, per first-choice region and class group."""
    sources = Sources.of(spark, source)
    group_columns = ["nucleoid", "grupo_turma"]
    queued_df = queue_cohort(spark, sources, run_date).filter("nucleoid IS NOT NULL")
    demand_df = queued_df.groupBy(*group_columns).agg(
        count_distinct("criancaid").alias("children")
    )
    joined_df = demand_df.join(
        count_free_places(sources, "nucleoid"), group_columns, "full"
    ).fillna(0)
    return with_region_name(joined_df, sources).selectExpr(
        *group_columns,
        "nucleo",
        "children",
        "places",
        "greatest(children - places, 0) AS shortfall",
        "try_divide(places, children) AS coverage",
    )


def home_to_choice_flows(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the count and share of each home region's queued applications by first-choice region."""
    sources = Sources.of(spark, source)
    applications_df = queue_cohort(spark, sources, run_date).select(
        "intencaovagaid", "longitude", "latitude", "nucleo"
    )
    region_index = get_zone_index(
        sources, IN_REGION_LAYER, "objectid", "name AS home_region"
    )
    return (
        region_index.join_first(applications_df.distinct())
        .groupBy("home_region", sentence_case("nucleo").alias("chosen_region"))
        .agg(count("*").alias("applications"))
        .selectExpr(
            "*",
            "applications / sum(applications) OVER (PARTITION BY home_region) AS share",
        )
    )


def approx_queue_wait_quantiles(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate queue wait percentiles in days per first-choice region and class group, within 0.1% rank error."""
    percentiles_expr = f"percentile_approx(datediff(DATE '{run_date}', data_referencia), array(0.5, 0.9, 0.99), 1000) AS days"
    return (
        queue_cohort(spark, source, run_date)
        .groupBy("nucleoid", "grupo_turma")
        .agg(count("*").alias("applications"), expr(percentiles_expr))
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )
