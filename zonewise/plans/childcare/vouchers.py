"""Application state history and wait times derived from the voucher change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from zonewise.operators.joins import skew_safe_join
from zonewise.operators.ranking import first_per_key
from zonewise.operators.sequences import build_state_intervals
from zonewise.plans.childcare.cohorts import (
    APPROVAL_STATES,
    AWARD_STATES,
    get_first_choices,
)
from zonewise.sources.catalog import Source, Sources

AWARD = AWARD_STATES[0]
APPROVAL = APPROVAL_STATES[0]


def _read_voucher_history(sources: Sources) -> DataFrame:
    history_df = sources.read(
        "valecrechehistorico", "intencaovagaid", "data", "situacao"
    )
    return history_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in history_df.columns)
    )


def voucher_state_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Build numbered, contiguous state intervals per application. Timestamp ties keep the state that sorts last."""
    changes_df = first_per_key(
        _read_voucher_history(Sources.of(spark, source)),
        ["intencaovagaid", "data"],
        "situacao DESC",
    )
    intervals_df = build_state_intervals(
        changes_df, "intencaovagaid", "data", "situacao"
    )
    return intervals_df.selectExpr("*", "valid_to IS NULL AS is_current")


def voucher_wait_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return award and subsequent approval counts, and days-to-award percentiles, per first-choice region."""
    sources = Sources.of(spark, source)
    join_key = "intencaovagaid"
    registered_df = sources.read("intencaovaga", "id", "datacadastro").filter(
        "datacadastro IS NOT NULL"
    )
    applications_df = registered_df.withColumnRenamed("id", join_key).dropDuplicates(
        [join_key]
    )
    decisions_df = _read_voucher_history(sources).filter(
        col("situacao").isin(AWARD, APPROVAL)
    )
    milestones_df = (
        skew_safe_join(
            decisions_df,
            applications_df,
            join_key,
            "inner",
            sources.hot_keys("valecrechehistorico", join_key),
        )
        .filter("data >= datacadastro")
        .groupBy(join_key)
        .agg(
            expr(f"min(IF(situacao = '{AWARD}', data, NULL)) AS first_award"),
            expr(f"max(IF(situacao = '{APPROVAL}', data, NULL)) AS last_approval"),
        )
    )
    # An exact percentile stores one count per distinct value, which is cheap because whole days have low cardinality.
    return (
        applications_df.join(milestones_df, join_key, "left")
        .join(get_first_choices(sources), join_key, "left")
        .groupBy("nucleoid")
        .agg(
            expr("count(*) AS applications"),
            expr("count(first_award) AS awarded"),
            expr("count_if(last_approval >= first_award) AS approved"),
            expr(
                "percentile(datediff(first_award, datacadastro), array(0.5, 0.9)) AS days"
            ),
        )
        .selectExpr("* EXCEPT (days)", "days[0] AS median_days", "days[1] AS p90_days")
    )
