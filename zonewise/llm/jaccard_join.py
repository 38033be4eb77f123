"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Deduplicate identical shingle sets, and filter out sets with too many unique shingles to match
   any other set.
2. Partition the remaining sets into bounded-size shards by their minimum shingle, which similar sets tend
   to share. Each shard builds an inverted index and runs a T-occurrence search for each of its sets.
3. Probe each set against every other shard that the prefix filter cannot rule out, skipping sets already
   in its component. One representative per component is probed first. This merges large clusters of near
   duplicates without shuffling all their members, and pairs within a known component are never compared.
4. Before shuffling a set, send its signature once to each target group of 64 shards. Shingles are sent only to
   shards with a similar enough signature, so documents that only share boilerplate are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, lit, size, struct
from xxhash import xxh3_128_digest

from zonewise.llm.corpus import (
    Corpus,
    compute_num_groups,
    flat_map_documents,
    values_of,
)
from zonewise.llm.inverted_index import InvertedIndex
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.sharing import find_duplicate_items
from zonewise.llm.signatures import Signatures, signature
from zonewise.llm.text import shingle_set
from zonewise.operators.components import connected_components, relabel
from zonewise.operators.joins import broadcast_if_small, skew_safe_join
from zonewise.workspace import materialize

# A set's contribution to the size of its shard. The minimum bounds the number of sets per shard.
_SET_LOAD_EXPR = "greatest(size(shingles), 100)"
_PARTY_SIZE, _SIGNATURE_PARTY_SIZE = 2000, 8000
# The shards of a group (the ``wing`` column) are encoded as a bitmask in one long.
_SHARDS_PER_GROUP = 64
_BYTES_PER_WORD = 6


def cluster_near_duplicates(
    documents: DataFrame | Corpus,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    shard_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each document.

    Two documents match when the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    ``component_id`` is the smallest id in the document's connected component of matches. Shingles are
    compared by 64-bit hash. ``shard_shingles`` bounds a task's memory and does not affect the result.

    Texts are never truncated. A null or blank text has no shingles and matches nothing; a text with fewer
    than ``shingle_words`` words has one shingle. Null and duplicate ids are handled as in
    :class:`Corpus`, other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must lie in 1..100 and shingle_words be positive")
    corpus = Corpus.of(documents)
    with ScratchTables(corpus.rows.sparkSession) as scratch:
        members = _group_identical_sets(corpus, shingle_words, scratch)
        candidates = _filter_candidate_sets(
            corpus, members, shingle_words, percent, scratch
        )
        sharded, shards = _assign_shards(candidates, shard_shingles, scratch)
        sets = scratch.table(_cluster_within_shards(sharded, percent))
        prefixes = scratch.table(_compute_prefixes(sets, percent))

        routes = _route_probes(
            prefixes, _representative_probe_requests(prefixes), shards, percent, scratch
        )
        initial_components = connected_components(
            _search_abroad(sets, routes, shards, percent), scratch.table
        )
        prefixes = scratch.table(
            _recompute_weights(relabel(prefixes, "component_id", initial_components))
        )
        routes = _route_probes(
            prefixes,
            _remaining_probe_requests(prefixes, percent),
            shards,
            percent,
            scratch,
        )
        edges = _search_abroad(
            relabel(sets, "component_id", initial_components), routes, shards, percent
        )
        final_components = connected_components(
            edges.union(initial_components), scratch.table
        )

        roots = relabel(
            sets.select("doc_id", "component_id"), "component_id", final_components
        )
        clusters = relabel(
            members,
            "component_id",
            roots.selectExpr("doc_id AS node", "component_id AS root"),
        )
        return scratch.result(clusters.select("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_near_duplicates` cluster, with all its columns."""
    corpus = Corpus.of(documents)
    # Materialize the ids to drop so Spark knows their size and can broadcast a small set instead of shuffling the texts.
    clusters = cluster_near_duplicates(corpus, **options)
    duplicate_ids = materialize(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    return corpus.rows.join(
        duplicate_ids, corpus.rows["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def _group_identical_sets(
    corpus: Corpus, shingle_words: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labelling identical non-empty sets with their smallest id."""

    def compute_digest(doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = shingle_set(text, shingle_words)
        yield doc_id, len(shingles), (
            xxh3_128_digest(shingles.tobytes()) if len(shingles) else b"%d" % doc_id
        )

    digests = scratch.table(
        flat_map_documents(
            corpus.texts, compute_digest, "doc_id long, n_shingles long, digest binary"
        )
    )
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("component_id"))
    return scratch.table(
        skew_safe_join(digests, min_ids, "digest", "inner").drop("digest")
    )


def _filter_candidate_sets(
    corpus: Corpus,
    members: DataFrame,
    shingle_words: int,
    percent: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``doc_id, shingles`` for the distinct sets that share enough shingles with the rest of the corpus."""
    shared_counts = (
        find_duplicate_items(
            corpus, lambda text: [shingle_set(text, shingle_words)], _BYTES_PER_WORD
        )
        .groupBy("doc_id")
        .count()
    )
    distinct_sets = members.filter("doc_id = component_id").join(
        shared_counts, "doc_id"
    )
    candidate_ids = scratch.table(
        distinct_sets.filter(f"100 * count >= {percent} * n_shingles").select("doc_id")
    )
    return flat_map_documents(
        corpus.texts.join(candidate_ids, "doc_id", "semi"),
        lambda doc_id, text: [(doc_id, shingle_set(text, shingle_words))],
        "doc_id long, shingles array<long>",
    )


def _assign_shards(
    sets: DataFrame, shard_shingles: int, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Assign each set a ``shard`` by its minimum shingle, salting hot keys. Return the sets and the shard count."""
    sets, total_load = scratch.measured(
        sets.selectExpr("*", "shingles[0] AS least", f"{_SET_LOAD_EXPR} AS load"),
        "sum(load)",
    )
    salt_counts = sets.groupBy("least").agg(
        expr(f"ceil(2 * sum(load) / {shard_shingles}) AS parts")
    )
    hot_keys, num_hot_keys = scratch.measured(
        salt_counts.filter("parts > 1"), "count(*)"
    )
    shards = compute_num_groups(scratch.spark, total_load, shard_shingles)
    shard_expr = f"(pmod(xxhash64(least), {shards}) + pmod(xxhash64(doc_id), coalesce(parts, 1))) % {shards} AS shard"
    salted = sets.join(broadcast_if_small(hot_keys, 64 * num_hot_keys), "least", "left")
    return salted.selectExpr(shard_expr, "doc_id", "shingles"), shards


def _cluster_within_shards(sets: DataFrame, percent: int) -> DataFrame:
    """Cluster each shard, adding ``signature``, ``rank``, ``component_id``, ``weight`` and ``scout``.

    ``weight`` is the component's size and ``scout`` is the id of its representative. ``rank`` orders a shard's
    sets by descending mean shingle frequency. A near duplicate is most likely to match the top-ranked set
    of its cluster, so searches try that set first and it serves as the representative.
    """

    def cluster_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        shard = shard.take(_order_by_shingle_frequency(values_of(shard["shingles"])))
        queries = values_of(shard["shingles"])
        doc_ids = shard["doc_id"].to_numpy()
        index = InvertedIndex(queries)
        ranks = np.arange(len(doc_ids))
        labels = doc_ids.copy()
        for rank, query in enumerate(queries):
            _union_similar_sets(
                index, query, percent, labels[rank], labels, ranks < rank
            )
        _, first_indices, inverse, weights = np.unique(
            labels, return_index=True, return_inverse=True, return_counts=True
        )
        cluster_columns = {
            "rank": ranks,
            "component_id": labels,
            "weight": weights[inverse],
            "scout": doc_ids[first_indices][inverse],
        }
        signature_column = {"signature": pa.array(map(signature, queries), pa.binary())}
        return pa.table(
            dict(zip(shard.column_names, shard.columns))
            | cluster_columns
            | signature_column
        )

    schema = "shard long, doc_id long, shingles array<long>, rank long, component_id long, weight long, scout long"
    return sets.groupBy("shard").applyInArrow(
        cluster_shard, f"{schema}, signature binary"
    )


def _order_by_shingle_frequency(sets: list[np.ndarray]) -> np.ndarray:
    """Return the indices that sort the sets by the mean document frequency of their shingles, descending."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_indices, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return np.argsort(
        -np.add.reduceat(frequencies[shingle_indices], np.cumsum(sizes) - sizes)
        / sizes,
        kind="stable",
    )


def _union_similar_sets(
    index: InvertedIndex,
    query: np.ndarray,
    percent: int,
    label: int,
    labels: np.ndarray,
    candidate_mask: np.ndarray,
) -> None:
    """Merge the query's component with that of each similar indexed set, updating ``labels`` in place.

    The labels of the indexed sets must come first in ``labels``.
    """
    indexed_labels = labels[: len(candidate_mask)]
    search_mask = candidate_mask & (indexed_labels != label)
    for match in index.similar(query, percent, search_mask):
        merge_mask = (labels == label) | (labels == labels[match])
        labels[merge_mask] = label = min(label, labels[match])
        search_mask &= indexed_labels != label


def _compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute the ``prefix`` used by the prefix filter for each set that may match a set in another shard.

    Only shingles that occur in multiple shards count. If a set has ``n`` of them and needs an overlap of ``t``,
    the rarest shingle it shares with a match is among its ``n - t + 1`` rarest. The same holds for the match.
    """
    postings = sets.selectExpr("doc_id", "shard", "explode(shingles) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(shard) < max(shard) AS split")
    )
    cross_shard_postings = skew_safe_join(
        postings, shingle_stats.filter("split").drop("split"), "shingle", "inner"
    )
    rarest_first = cross_shard_postings.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(holders, shingle))).shingle AS crossing")
    )
    with_size = sets.withColumn("size", size("shingles")).drop("shingles")
    with_min_overlap = with_size.withColumn(
        "needed", expr(f"(size * {percent}L + 99) DIV 100")
    )
    candidates = with_min_overlap.join(rarest_first, "doc_id").filter(
        "size(crossing) >= needed"
    )
    prefix_expr = "slice(crossing, 1, int(size(crossing) - needed + 1)) AS prefix"
    set_columns = (
        "doc_id",
        "shard",
        "component_id",
        "weight",
        "scout",
        "size",
        "signature",
    )
    return candidates.selectExpr(
        *set_columns, "size(crossing) AS crossing", prefix_expr
    )


def _recompute_weights(prefixes: DataFrame) -> DataFrame:
    weights = prefixes.groupBy("component_id").agg(count("*").alias("weight"))
    return skew_safe_join(prefixes.drop("weight"), weights, "component_id", "inner")


def _entries(prefixes: DataFrame) -> DataFrame:
    """Explode to one row per prefix shingle. ``standing`` is a component's priority: lower probes higher."""
    priority_expr = "struct(weight, component_id) AS standing"
    explode_expr = "posexplode(prefix) AS (place, shingle)"
    return prefixes.selectExpr(
        "doc_id", "shard", "scout", "size", "crossing", priority_expr, explode_expr
    )


def _entries_outside_top_component(entries: DataFrame) -> DataFrame:
    """Return entries outside their shingle's top-priority component, with one of its shards in ``top.shard``."""
    top_components = entries.groupBy("shingle").agg(
        F.max(struct("standing", "shard")).alias("top")
    )
    return skew_safe_join(entries, top_components, "shingle", "inner").filter(
        "standing < top.standing"
    )


def _shard_group_and_bit(shard: str) -> tuple[str, str]:
    """Return SQL expressions for a shard's group (``wing``) and its bit in the group's bitmask (``hosts``)."""
    return (
        f"{shard} DIV {_SHARDS_PER_GROUP} AS wing",
        f"shiftleft(1L, int({shard} % {_SHARDS_PER_GROUP})) AS hosts",
    )


def _representative_probe_requests(prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id, wing, hosts`` requests for representatives to probe each prefix shingle's top component."""
    entries = (
        _entries(prefixes).select("shard", "scout", "standing", "shingle").distinct()
    )
    return (
        _entries_outside_top_component(entries)
        .filter("top.shard != shard")
        .selectExpr("scout AS doc_id", *_shard_group_and_bit("top.shard"))
    )


def _remaining_probe_requests(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return ``doc_id, wing, hosts`` requests for each set to probe shards where a higher-priority component may match.

    Applies the length and position filter: the overlap of two sets cannot exceed the number of shingles either has
    from their first common shingle onward. Given that shingle's position, ``largest`` is the maximum size of a match.
    """
    max_size_expr = (
        f"(crossing - place) * {100 + percent}L DIV {percent} - size AS largest"
    )
    entries = _entries(prefixes).selectExpr("*", max_size_expr)
    group_stats = (
        entries.selectExpr("*", *_shard_group_and_bit("shard"))
        .groupBy("shingle", "wing")
        .agg(
            bit_or("hosts").alias("hosts"),
            F.max("standing").alias("highest"),
            F.min("size").alias("smallest_host"),
            F.max("largest").alias("largest_guest"),
        )
    )
    joined = skew_safe_join(
        _entries_outside_top_component(entries), group_stats, "shingle", "inner"
    )
    candidates = joined.filter(
        "standing < highest AND smallest_host <= largest AND size <= largest_guest"
    )
    return candidates.select("doc_id", "wing", "hosts")


def _route_probes(
    prefixes: DataFrame,
    requests: DataFrame,
    shards: int,
    percent: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``doc_id, shard`` for the requested cross-shard probes that pass the signature filter."""

    def filter_by_signature(rows: pa.Table) -> pa.Table:
        doc_ids, shard_ids, is_probe = (
            rows[name].to_numpy() for name in ("doc_id", "shard", "guest")
        )
        target_bitmasks = rows["hosts"].fill_null(0).to_numpy()
        priority_keys = np.column_stack(
            [rows["weight"].to_numpy(), rows["component_id"].to_numpy()]
        )
        priorities = np.unique(priority_keys, axis=0, return_inverse=True)[1].ravel()
        signatures = Signatures(values_of(rows["signature"]), rows["size"].to_numpy())
        routes = []
        for shard in np.unique(shard_ids[~is_probe]):
            probes = np.flatnonzero(
                (target_bitmasks >> (shard % _SHARDS_PER_GROUP))
                & 1
                & (shard_ids != shard)
            )
            candidates = signatures.may_link(
                probes,
                np.flatnonzero(~is_probe & (shard_ids == shard)),
                priorities,
                percent,
            )
            routes.append(
                pa.table(
                    {
                        "doc_id": doc_ids[candidates],
                        "shard": np.full(len(candidates), shard),
                    }
                )
            )
        return pa.concat_tables(routes)

    merged_requests = scratch.table(
        requests.groupBy("doc_id", "wing").agg(bit_or("hosts").alias("hosts"))
    )
    records = prefixes.selectExpr(
        _shard_group_and_bit("shard")[0],
        "shard",
        "doc_id",
        "weight",
        "component_id",
        "size",
        "signature",
    )
    grouped = _group_probes_by_shard(
        records, merged_requests, "wing", shards, _SIGNATURE_PARTY_SIZE
    )
    return scratch.table(
        grouped.applyInArrow(filter_by_signature, "doc_id long, shard long")
    )


def _search_abroad(
    sets: DataFrame, routes: DataFrame, shards: int, percent: int
) -> DataFrame:
    """Probe each routed set against its target shard, and return ``node, root`` edges between matching components."""

    def probe_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("guest", "ascending"), ("rank", "ascending"), ("doc_id", "ascending")]
        )
        num_indexed = np.count_nonzero(~rows["guest"].to_numpy())
        original_labels = rows["component_id"].to_numpy()
        labels = original_labels.copy()
        shingles = values_of(rows["shingles"])
        index = InvertedIndex(shingles[:num_indexed])
        for probe in range(num_indexed, len(rows)):
            _union_similar_sets(
                index,
                shingles[probe],
                percent,
                labels[probe],
                labels,
                np.ones(num_indexed, bool),
            )
        return pa.table({"node": original_labels, "root": labels}).filter(
            labels != original_labels
        )

    records = sets.select("shard", "doc_id", "rank", "component_id", "shingles")
    return _group_probes_by_shard(
        records, routes, "shard", shards, _PARTY_SIZE
    ).applyInArrow(probe_shard, "node long, root long")


def _group_probes_by_shard(
    records: DataFrame,
    probes: DataFrame,
    partition_key: str,
    num_partitions: int,
    bucket_size: int,
) -> GroupedData:
    """Group each probed partition's records with its probes, which are flagged as ``guest``.

    Probes are salted into buckets (``party``) of about ``bucket_size``, and the records are replicated to each bucket.
    """
    bucket_counts = probes.groupBy(partition_key).agg(
        expr(f"ceil(count(*) / {bucket_size}) AS parties")
    )
    bucket_counts = broadcast_if_small(bucket_counts, 64 * num_partitions)
    build_side = records.join(bucket_counts, partition_key).selectExpr(
        "*", "explode(sequence(0L, parties - 1)) AS party"
    )
    salted_probes = probes.join(bucket_counts, partition_key).selectExpr(
        "*", "pmod(xxhash64(doc_id), parties) AS party"
    )
    probe_side = (
        records.drop(partition_key)
        .join(salted_probes, "doc_id")
        .withColumn("guest", lit(True))
    )
    return (
        build_side.withColumn("guest", lit(False))
        .unionByName(probe_side, allowMissingColumns=True)
        .groupBy(partition_key, "party")
    )
