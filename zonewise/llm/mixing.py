"""Source mixing to target word counts by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among the sampling rates that meet the targets, those closest in relative entropy to sampling each document once
are ``exp(tilt * size)``, capped at the maximum number of copies, with one tilt per source. The tilts minimise the
convex dual, whose gradient is a source's expected word count minus its target. The objective favours changing
few documents, so long documents are more likely than short ones to be repeated or dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    lit,
    md5,
    regexp_count,
    row_number,
    struct,
    when,
    xxhash64,
)

from zonewise.llm.scratch import ScratchTables
from zonewise.llm.text import WORD_PATTERN
from zonewise.operators.joins import broadcast_if_small

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
_DOCUMENTS_PER_CELL = 1024
# Allowed overshoot for each rounding pass, as a fraction of the document's size.
_OVERSHOOTS = (0, 0, 0.5, 0)
_DETOUR_OVERSHOOTS = (1, 0, 0, 0.5)


def plan_mix(
    documents: DataFrame,
    weights: Sequence[float],
    *,
    volume: float = 1.0,
    max_copies: int = 2,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, rate, copies, document`` for each input row.

    ``size`` is the word count. Sources are sorted by code point, nulls last, and assigned the positive
    ``weights`` round-robin. A budget of ``volume`` times the total word count is split between them by weight.
    Each ``target`` is capped at ``max_copies`` times the source's size, and the excess is redistributed to the
    other sources. ``copies`` is ``rate`` rounded up or down so that each source approximates its target with
    whole documents. Ties are broken deterministically by hashes of the id and text. ``document`` is the input row.

    Duplicate rows and rows with a null id each count separately. Texts are never truncated. A null or blank
    text has size zero and is sampled once. Other columns are preserved, and empty input produces empty output.
    """
    if not weights or min(weights) <= 0 or volume <= 0 or max_copies < 1:
        raise ValueError("weights, volume and max_copies must be positive")
    source = col("source").cast("string")
    sized_df = documents.select(
        col("doc_id").cast("long"),
        source.alias("source"),
        coalesce(md5(source), lit("")).alias("key"),
        regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        xxhash64("text").alias("content"),
        struct("*").alias("document"),
    )
    with ScratchTables(documents.sparkSession) as scratch:
        histogram = scratch.table(sized_df.groupBy("key", "source", "size").count())
        targets, num_sources = scratch.measured(
            _compute_targets(histogram, weights, volume, max_copies), "count(*)"
        )
        table_bytes = 256 * num_sources
        tilts = scratch.result(
            _solve_tilts(histogram, targets, table_bytes, max_copies, scratch)
        )
    rates_df = sized_df.join(broadcast_if_small(tilts, table_bytes), "key").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return _sample_copy_counts(rates_df).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        "document",
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float], **options: float
) -> DataFrame:
    """Resample the rows, with all their columns, according to the copy counts from :func:`plan_mix`."""
    plan = plan_mix(documents, weights, **options)
    return plan.selectExpr("document", "explode(array_repeat(0, int(copies)))").select(
        "document.*"
    )


def _compute_targets(
    histogram: DataFrame, weights: Sequence[float], volume: float, max_copies: int
) -> DataFrame:
    """Return ``key, documents, source_size, target``. The unpartitioned windows process only one row per source."""
    totals = histogram.groupBy("key", "source").agg(
        F.sum("count").alias("documents"), expr("sum(count * size) AS source_size")
    )
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weights)
    weighted_df = totals.withColumns(
        {
            "weight": lit([float(weight) for weight in weights])[weight_index],
            "cap": col("source_size") * max_copies,
        }
    )
    # Water-filling: sources reach their caps in this order. A row's level is the words per unit of weight if exactly
    # the preceding sources are capped. Any wrong cutoff underestimates the level, so the maximum is the true one.
    order_by = "ORDER BY cap / weight, key"
    remaining_words = f"{float(volume)}D * sum(source_size) OVER () - sum(cap) OVER ({order_by}) + cap"
    remaining_weight = f"sum(weight) OVER () - sum(weight) OVER ({order_by}) + weight"
    levels_df = weighted_df.selectExpr(
        "*", f"({remaining_words}) / ({remaining_weight}) AS level"
    )
    return levels_df.selectExpr(
        "key",
        "documents",
        "source_size",
        "least(cap, weight * max(level) OVER ()) AS target",
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return when(exponent >= math.log(max_copies), float(max_copies)).otherwise(
        exp(exponent)
    )


def _solve_tilts(
    histogram: DataFrame,
    targets: DataFrame,
    table_bytes: int,
    max_copies: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Add each source's ``tilt`` using Newton's method, with one aggregation over the size histogram per iteration.

    The Hessian is diagonal because each document has exactly one source. The rate cap can make a step overshoot,
    so the root is kept bracketed, with a fallback to bisection when a step would leave the bracket.
    """
    log_max_copies = math.log(max_copies)
    initial_tilt = when(
        col("target") >= col("source_size") * max_copies, log_max_copies
    ).otherwise(0.0)
    lower_bound = expr("least(0D, ln(try_divide(target, source_size))) - 1")
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lower_bound, "high": lit(log_max_copies)}
    )
    expected_words = col("count") * col("size") * _sampling_rate(max_copies)
    is_uncapped = col("tilt") * col("size") <= log_max_copies
    for _ in range(_MAX_ITERATIONS):
        derivatives = (
            histogram.join(broadcast_if_small(state, table_bytes), "key")
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(
                (F.sum(expected_words) - col("target")).alias("gradient"),
                F.sum(when(is_uncapped, expected_words * col("size"))).alias(
                    "curvature"
                ),
            )
        )
        bracketed_df = derivatives.withColumns(
            {
                "solved": expr(
                    f"abs(gradient) <= greatest(0.25, {_TOLERANCE} * target)"
                ),
                "low": expr("if(gradient < 0, tilt, low)"),
                "high": expr("if(gradient > 0, tilt, high)"),
                "step": expr("tilt - try_divide(gradient, curvature)"),
            }
        )
        next_tilt = "CASE WHEN solved THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END AS tilt"
        state, num_unconverged = scratch.measured(
            bracketed_df.selectExpr(
                *targets.columns, next_tilt, "low", "high", "solved"
            ),
            "count_if(NOT solved)",
        )
        if not num_unconverged:
            return state.select(*targets.columns, "tilt")
    raise RuntimeError(
        f"the tilts of {num_unconverged} sources did not settle in {_MAX_ITERATIONS} steps"
    )


def _sample_copy_counts(rates_df: DataFrame) -> DataFrame:
    """Add ``copies`` by Pareto sampling within small hash buckets (cells) of each source, to avoid partition skew.

    Documents are rounded up in a random order that favours large fractional rates, until the word budget given
    by those fractions is used up. Later passes reduce the residual, positive or negative, by flipping the rounding
    of smaller documents. This stalls if only large documents remain, so a second round deliberately overshoots
    by one document and compensates with small ones. Each cell keeps the result with the smaller residual.
    """
    hash_input = "coalesce(doc_id, content), size"
    uniform_draw = (
        f"(shiftrightunsigned(xxhash64({hash_input}, 1), 12) + 0.5D) / pow(2, 52)"
    )
    prioritized_df = rates_df.selectExpr(
        "*",
        f"pmod(xxhash64({hash_input}), ceil(documents / {_DOCUMENTS_PER_CELL})) AS cell",
        "rate - floor(rate) AS fraction",
        f"{uniform_draw} AS draw",
        "false AS up",
    ).selectExpr("*", "fraction / (1 - fraction) * (1 - draw) / draw AS priority")
    cell_window = Window.partitionBy("key", "cell").orderBy(
        desc("priority"), "doc_id", "size", "content"
    )
    full_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def residual(round_up_col: str) -> Column:
        return F.sum(expr(f"size * (fraction - int({round_up_col}))")).over(full_window)

    def apply_rounding_pass(df: DataFrame, overshoot: float) -> DataFrame:
        budget = F.abs("gap") + overshoot * col("size")
        is_candidate = expr("fraction > 0 AND up = (gap < 0)") & (col("size") <= budget)
        should_flip = is_candidate & (
            F.sum(when(is_candidate, col("size"))).over(running_window) <= budget
        )
        return df.withColumn("gap", residual("up")).withColumn(
            "up", col("up") != should_flip
        )

    first_round_df = reduce(
        apply_rounding_pass, _OVERSHOOTS, prioritized_df
    ).withColumn("direct", col("up"))
    second_round_df = reduce(apply_rounding_pass, _DETOUR_OVERSHOOTS, first_round_df)
    round_up = when(
        F.abs(residual("up")) < F.abs(residual("direct")), col("up")
    ).otherwise(col("direct"))
    return second_round_df.withColumn("copies", floor("rate") + round_up.cast("int"))
