"""Predict the neighbourhood of addresses without coordinates, using located addresses as training data.

The model is naive Bayes with two features: the postal code and the entered name. Training is a
count aggregation and inference is a join. Rare postal codes back off to progressively shorter
prefixes, and finally to the city-wide prior. Names that exactly or fuzzily match an official name
get pseudocounts for that neighbourhood, so even misspellings unseen in training can be classified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.plans.addresses.grading import IS_LOCATED, AddressGrader, addresses
from zonewise.plans.addresses.names import suggest_names
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import materialize

# Hold out one in five located addresses as the test set.
DATASET_SPLIT_EXPR = f"CASE WHEN NOT {IS_LOCATED} THEN 'apply' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END"

_POSTAL_AREA_DIGITS = (5, 6, 8)
_OFFICIAL_NAME_VOTES = 2


def _count_votes(df: DataFrame, feature: str) -> DataFrame:
    """Sum ``votes`` per feature value into a ``tally`` struct with counts ``by_label`` and their ``total``."""
    label_counts = (
        df.filter(f"{feature} IS NOT NULL")
        .groupBy(feature, "label")
        .agg(F.sum("votes").alias("votes"))
    )
    counts_sql = "struct(map_from_entries(collect_list(struct(label, votes))) AS by_label, sum(votes) AS total) AS tally"
    return label_counts.groupBy(feature).agg(expr(counts_sql))


def _smoothed_shares_sql(counts_col: str, backoff_probs: str) -> str:
    """Return SQL for label probabilities, smoothed with one pseudocount distributed as in ``backoff_probs``."""
    probability = f"(coalesce({counts_col}.by_label[label], 0) + share) / (coalesce({counts_col}.total, 0) + 1)"
    return f"zip_with(labels, {backoff_probs}, (label, share) -> {probability})"


def _score_addresses(sources: Sources) -> DataFrame:
    """Return every address with the ``labels`` seen in training, its per-label ``scores`` and their ``total``."""
    grader = AddressGrader(sources)
    examples = materialize(
        grader.grade(addresses(sources)).selectExpr(
            "id",
            "cep",
            "bairro_chave",
            f"{DATASET_SPLIT_EXPR} AS split",
            "bairro_coordenada AS label",
            "IF(mapped, bairro_original, NULL) AS typed_label",
        )
    )
    training = examples.filter("split = 'train'").withColumn("votes", lit(1))

    # Safe to collect: there is at most one row per official neighbourhood.
    label_counts = dict(sorted(training.groupBy("label").count().collect()))
    prior = ", ".join(
        f"{count / sum(label_counts.values())}D" for count in label_counts.values()
    )
    prior_cols = {
        "labels": lit(list(label_counts)).cast("array<string>"),
        "prior": expr(f"CAST(array({prior}) AS array<double>)"),
    }

    prefixes = {digits: f"left(cep, {digits})" for digits in _POSTAL_AREA_DIGITS}
    by_prefix = _count_votes(
        training.selectExpr(
            "*", f"explode(array({', '.join(prefixes.values())})) AS area"
        ),
        "area",
    )
    codes = examples.select("cep").distinct()
    code_probs_sql = "prior"
    for digits, prefix in prefixes.items():
        codes = codes.join(
            by_prefix.toDF(f"area_{digits}", f"tally_{digits}"),
            expr(f"area_{digits} = {prefix}"),
            "left",
        )
        code_probs_sql = _smoothed_shares_sql(f"tally_{digits}", code_probs_sql)
    by_code = codes.withColumns(prior_cols).selectExpr(
        "cep", f"{code_probs_sql} AS by_code"
    )

    suggestions = suggest_names(
        examples.select("bairro_chave").distinct(), grader.names
    ).dropna()
    pseudocounts = suggestions.selectExpr(
        "bairro_chave", "suggested_name AS label", f"{_OFFICIAL_NAME_VOTES} AS votes"
    )
    by_name = _count_votes(
        training.select(*pseudocounts.columns).union(pseudocounts), "bairro_chave"
    ).withColumns(prior_cols)
    lift = f"zip_with({_smoothed_shares_sql('tally', 'prior')}, prior, (share, usual) -> share / usual) AS name_lift"

    features = examples
    for key, lookup in (
        ("bairro_chave", by_name.selectExpr("bairro_chave", lift)),
        ("cep", by_code),
    ):
        features = skew_safe_join(
            features, lookup, key, hot=find_hot_keys(examples, key)
        )
    base_probs = "coalesce(by_code, prior)"
    return features.withColumns(prior_cols).selectExpr(
        "id",
        "split",
        "typed_label",
        "labels",
        f"coalesce(zip_with({base_probs}, name_lift, (share, lift) -> share * lift), {base_probs}) AS scores",
        "aggregate(scores, 0D, (sum, score) -> sum + score) AS total",
    )


def learn_neighbourhood_from_text(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each address's neighbourhood from its entered name and postal code, with a confidence score."""
    return _score_addresses(Sources.of(spark, source)).selectExpr(
        "id",
        "split",
        "get(labels, int(array_position(scores, array_max(scores))) - 1) AS predicted_bairro",
        "coalesce(try_divide(array_max(scores), total), 0) AS confidence",
    )


def learn_divergence_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability that each address's entered name differs from its actual neighbourhood."""
    match_prob = (
        "try_divide(get(scores, int(array_position(labels, typed_label)) - 1), total)"
    )
    return _score_addresses(Sources.of(spark, source)).selectExpr(
        "id",
        "split",
        f"IF(typed_label IS NULL, 1, coalesce(1 - {match_prob}, 0.5D)) AS risk",
    )
