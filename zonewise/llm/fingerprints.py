"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the ``k`` smallest distinct hashes. The ``k`` smallest hashes across several sketches
form the sketch of the union of their sets, and a uniform sample of it. Sets with fewer than ``k`` shingles are stored
in full, so their estimates are exact. Sketches must be compared using the same ``k`` they were built with.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    least,
    lit,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from zonewise.llm.corpus import to_utf8_bytes
from zonewise.llm.text import shingle_set
from zonewise.operators.ranking import top_n_per_key

SKETCH_SIZE = 64


def fingerprint_documents(
    documents: DataFrame, *, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``sketch``, hex-encoded ``fingerprint`` and estimated ``n_shingles``.

    Rows are sketched independently, including those with duplicate or null ids, and identical texts get identical
    sketches. Texts are never truncated. A null or blank text has an empty sketch, and a text with fewer than
    ``shingle_words`` words has a single hash. Other columns are ignored. Empty input gives empty output.
    """
    sketches_df = documents.select(
        "doc_id", sketch("text", k=k, shingle_words=shingle_words).alias("sketch")
    )
    hashes = col("sketch")
    return sketches_df.withColumns(
        {
            "fingerprint": sketch_to_hex(hashes),
            "n_shingles": estimate_distinct_shingles(hashes, k=k),
        }
    )


def sketch(
    text: str | Column, *, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute the bottom-k sketch of a text's lowercased word shingles."""
    if k < 2:
        raise ValueError("k must be at least 2")

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(value.as_py(), shingle_words)[:k].copy() for value in texts],
            pa.list_(pa.int64()),
        )

    return arrow_udf(compute_bottom_k, "array<long>")(to_utf8_bytes(text))


def merge_sketches(
    sketches_df: DataFrame, key: str, *, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per ``key``, such as a book, site or source. Null keys form their own group.

    Each task outputs at most ``k`` hashes per key, so skewed keys are safe.
    """
    hashes_df = sketches_df.select(
        col(key).alias("owner"), explode_outer("sketch").alias("hash")
    ).distinct()
    bottom_k_df = top_n_per_key(hashes_df, ["owner"], "hash NULLS LAST", k)
    return bottom_k_df.groupBy(col("owner").alias(key)).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )


def merge(left: Column, right: Column, *, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def estimate_jaccard(left: Column, right: Column, *, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Two empty sketches give 1."""
    sample_size = _count_comparable_hashes(array_union(left, right), left, right, k)
    return coalesce(
        try_divide(size(array_intersect(left, right)), sample_size), lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, *, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of ``query`` that also occur in ``reference``.

    Returns 1 for an empty query, and null if the query is so small relative to the reference that none of it is sampled.
    """
    containment = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, *, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``1 / sqrt(k - 2)``."""
    normalized_kth_hash = get(hashes, k - 1).cast("double") / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(
        (k - 1) / normalized_kth_hash
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def _count_comparable_hashes(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the hashes that fall in the range where both sketches are complete."""
    upper_bound = least(get(left, k - 1), get(right, k - 1), lit(2**63 - 1))
    num_below = (
        array_position(sort_array(concat(hashes, array(upper_bound))), upper_bound) - 1
    )
    return num_below + array_contains(hashes, upper_bound).cast("int")
