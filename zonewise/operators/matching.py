"""Priority allocation (serial dictatorship): each applicant in turn gets their top choice with remaining capacity.

The rule is sequential, but most outcomes are independent of each other, so each parallel round
resolves all those that are already determined:

* a top choice is granted if the offer has capacity for everyone who listed it, up to and including this applicant;
* a preference is dropped if the capacity is exhausted by earlier applicants for whom the offer is the top choice.

Each round resolves at least the top choice of the first pending applicant, and typically most pending ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from zonewise.operators.joins import skew_safe_join
from zonewise.operators.sequences import with_running_counts
from zonewise.workspace import materialize, materialize_with_metrics

_PREFERENCE_COLUMNS = ["applicant", "slice", "turn", "preference", "offer", "places"]


def allocate_by_priority(preferences_df: DataFrame) -> DataFrame:
    """Return the ``offer`` allocated to each ``applicant``, omitting unmatched applicants.

    ``preferences_df`` has one row per ``applicant`` and ``offer``, with the offer's capacity in ``places``
    and the applicant's ``preference`` rank, lowest first. Applicants are processed by ``turn``, then by id.
    ``slice`` is a coarse bucket of ``turn``, used to partition a popular offer across tasks.
    """
    preferences_df = materialize(preferences_df.select(*_PREFERENCE_COLUMNS))
    granted_dfs = []
    while True:
        round_df, metrics = materialize_with_metrics(
            _run_allocation_round(preferences_df), undecided="count_if(NOT granted)"
        )
        granted_df = round_df.filter("granted").select("applicant", "offer")
        granted_dfs.append(granted_df)
        if not metrics["undecided"]:
            break
        used_capacity_df = granted_df.groupBy("offer").agg(count("*").alias("taken"))
        preferences_df = (
            skew_safe_join(round_df.filter("NOT granted"), used_capacity_df, "offer")
            .withColumn("places", expr("places - coalesce(taken, 0)"))
            .select(*_PREFERENCE_COLUMNS)
        )
    return reduce(DataFrame.union, granted_dfs)


def _run_allocation_round(preferences_df: DataFrame) -> DataFrame:
    """Return the preferences ``granted`` in this round and those that are still pending."""
    ranked_df = preferences_df.selectExpr(
        "*", "preference = min(preference) OVER (PARTITION BY applicant) AS best"
    )
    running_counts_df = with_running_counts(
        ranked_df, ["offer"], "turn, applicant", wishing="true", insisting="best"
    )
    return (
        running_counts_df.filter("insisting - int(best) < places")
        .selectExpr(*_PREFERENCE_COLUMNS, "best AND wishing <= places AS granted")
        .selectExpr("*", "bool_or(granted) OVER (PARTITION BY applicant) AS served")
        .filter("granted OR NOT served")
        .drop("served")
    )
