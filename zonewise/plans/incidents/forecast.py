"""Daily incident forecasts per neighbourhood.

The forecast is the product of the neighbourhood's long-run mean, a trend and a weekday factor. The trend
is the ratio of the exponentially weighted recent average to that mean, shrunk towards the city-wide trend
for neighbourhoods with few incidents. Weekday factors are estimated city-wide.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    weekday,
)

from zonewise.functions.calendar import RUN_DATE, month_end, in_date_range
from zonewise.plans.incidents.patterns import (
    count_daily_incidents,
    read_dated_incidents,
)
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import materialize_with_metrics

# Prior strengths: the incident count at which a neighbourhood's own trend, or a city-wide factor, gets 50% weight.
_LOCAL_CREDIBILITY = 200
_CITY_CREDIBILITY = 50


def _city_factor(observed: float, expected: float) -> float:
    return (observed + _CITY_CREDIBILITY) / (expected + _CITY_CREDIBILITY)


def _aggregate_history(
    daily: DataFrame, start_date: date, half_life_days: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return per-neighbourhood training sums with the ``actuals`` from ``start_date`` on, and the city-wide sums."""
    with_age = daily.selectExpr(
        "*", f"datediff(DATE '{start_date}', data_ocorrencia) AS age"
    )
    train_count = "IF(age > 0, incidents, 0)"
    sums = {
        "total": train_count,
        "recent": f"{train_count} * pow(0.5, age / {half_life_days}D)",
    }
    sums |= {
        f"weekday_{n}": f"IF(weekday(data_ocorrencia) = {n}, {train_count}, 0)"
        for n in range(7)
    }
    history = with_age.groupBy("bairro").agg(
        expr(
            "map_from_entries(collect_list(struct(data_ocorrencia, incidents)) FILTER (WHERE age <= 0)) AS actuals"
        ),
        *(expr(f"sum({sql}) AS {name}") for name, sql in sums.items()),
    )
    return materialize_with_metrics(
        history.filter("total > 0"),
        **{name: f"coalesce(sum({name}), 0)" for name in sums},
    )


def forecast_daily_incidents(
    spark: SparkSession,
    source: Source,
    month: date = RUN_DATE,
    learn_from: date = date(2025, 1, 1),
    half_life_days: float = 60.0,
) -> DataFrame:
    """Forecast each neighbourhood's incidents for every day of ``month``, with the actual count and baseline mean.

    The training window starts at ``learn_from`` and ends the day before that month begins.
    """
    sources = Sources.of(spark, source)
    start_date = month.replace(day=1)
    end_date = month_end(month)
    train_days = [
        learn_from + timedelta(days=n) for n in range((start_date - learn_from).days)
    ]
    if not train_days:
        raise ValueError("learn_from must lie before the month to forecast")
    incidents = (
        read_dated_incidents(sources)
        .filter(in_date_range("created", learn_from, end_date))
        .distinct()
    )
    daily = count_daily_incidents(
        incidents.withColumn("data_ocorrencia", to_date("created")), sources
    )
    history, city_totals = _aggregate_history(daily, start_date, half_life_days)

    city_mean = city_totals["total"] / len(train_days)
    weekday_counts = Counter(day.weekday() for day in train_days)
    weekday_factors = [
        _city_factor(city_totals[f"weekday_{n}"], city_mean * weekday_counts[n])
        for n in range(7)
    ]
    weighted_days = sum(
        0.5 ** ((start_date - day).days / half_life_days) for day in train_days
    )
    city_trend = _city_factor(city_totals["recent"], city_mean * weighted_days)

    day = col("data_ocorrencia")
    baseline = col("total") / len(train_days)
    trend = (col("recent") + _LOCAL_CREDIBILITY * city_trend) / (
        baseline * weighted_days + _LOCAL_CREDIBILITY
    )
    return history.withColumn(
        "data_ocorrencia", explode(sequence(lit(start_date), lit(end_date)))
    ).select(
        "bairro",
        day,
        coalesce(col("actuals")[day], lit(0)).alias("actual"),
        baseline.alias("baseline"),
        (baseline * trend * lit(weekday_factors)[weekday(day)]).alias("forecast"),
    )
