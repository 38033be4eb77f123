"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

1. Each vector is represented by its nearest pivots in order, and added to the inverted files of the first few.
2. A query probes the inverted files of its own nearest pivots and ranks the candidates by footrule distance.
3. The top candidates are reranked by exact inner product.

The number of files to probe and the reranking depth depend on the data, so both are tuned to the target recall
by running an exact search on a sample of the queries.

Inverted files are grouped into shards (the ``volume`` column), and a query is shuffled once to each shard it probes.
A shard with many vectors or queries is split into tiles of bounded size. Duplicate vectors are pruned on both
sides first.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from zonewise.llm.corpus import SharedBroadcast, compute_num_groups, split_batches
from zonewise.llm.pivots import Pivots, footrule_distance
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.text import run_start_mask
from zonewise.llm.vectors import (
    IS_FINITE,
    IS_NOT_ZERO,
    longest,
    to_list_array,
    to_matrix,
)
from zonewise.operators.joins import broadcast_if_small, skew_safe_join
from zonewise.operators.ranking import top_n_per_key

log = logging.getLogger(__name__)

MAX_PIVOTS = 2**14
_MIN_PIVOTS = 256
_POSTINGS_PER_PAGE = 512
_TERMS_PER_BATCH = 2**17
# Share of the allowed recall loss budgeted for unprobed files. The rest is for neighbours outside the rerank radius.
_PROBE_MISS_SHARE = 0.7
_NEAREST_FIRST_ORDER = "score DESC, vec_id"
_RESULT_SCHEMA = "query long, vec_id long, score double"
_EMPTY_RESULT = pa.schema(
    {"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()


class SearchParams(NamedTuple):
    """The number of inverted files a query ``probes``, and the footrule ``radius`` within which it reranks."""

    probes: int
    radius: int


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``entries`` (``vec_id, embedding, permutation``), each listed under its first ``postings`` pivots.

    Vectors that are null, empty, all zero or have a null or non-finite component are dropped from both entries and
    queries, as are rows with a null id. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
    are treated as zero-padded. Other columns are ignored.
    """

    entries: DataFrame
    pivots: Pivots
    postings: int
    file_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        most_pivots: int = MAX_PIVOTS,
        prefix: int = 32,
        postings: int = 2,
    ) -> PermutationIndex:
        """Index each ``vec_id, embedding`` row by its ``prefix`` nearest pivots.

        The number of pivots is four times the square root of the row count, capped at ``most_pivots``. Pivots are
        chosen from a sample of twice that size, and only those vectors are collected to the driver.
        """
        if not 1 <= postings <= prefix or not 1 <= most_pivots < 2**15:
            raise ValueError(
                "postings must lie in 1..prefix, and most_pivots in 1..32767"
            )
        with ScratchTables(embeddings.sparkSession) as scratch:
            vectors_df, num_rows = _select_valid_vectors(embeddings, scratch)
            num_pivots = min(most_pivots, max(_MIN_PIVOTS, 4 * math.isqrt(num_rows)))
            sample_df = vectors_df.filter(
                f"pmod(xxhash64(vec_id), {num_rows + 1}) < {3 * num_pivots}"
            )
            pivots = Pivots(
                sample_df.orderBy(xxhash64("vec_id"))
                .limit(2 * num_pivots)
                .toArrow()["embedding"],
                num_pivots,
            )
            entries = scratch.result(
                _with_permutations(vectors_df, pivots, min(prefix, len(pivots)))
            )
        file_sizes_df = (
            entries.selectExpr(f"explode(slice(permutation, 1, {postings})) AS pivot")
            .groupBy("pivot")
            .count()
        )
        file_sizes = np.zeros(len(pivots), np.int64)
        for pivot, size in file_sizes_df.collect():
            file_sizes[pivot] = size
        return cls(entries, pivots, min(postings, len(pivots)), file_sizes)

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        *,
        recall: float = 0.95,
        trial_queries: int = 256,
        tile_rows: int = 2**14,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``count`` nearest entries found per ``vec_id, embedding``.

        ``score`` is the double-precision inner product. ``rank`` starts at 1, with ties broken by the smaller id.
        A query never matches the entry with its own id, and returns all other entries if there are at most ``count``.
        The search uses the smallest parameters that reach ``recall`` on a sample of up to ``trial_queries`` queries.
        ``tile_rows`` bounds memory per task. The result is empty if there are no queries or no entries.
        """
        if count < 1 or trial_queries < 1 or not 0 < recall <= 1:
            raise ValueError(
                "count and trial_queries must be positive, and recall lie above 0 and up to 1"
            )
        spark, k = self.entries.sparkSession, count + 1
        with ScratchTables(spark) as scratch:
            valid_df, num_queries = _select_valid_vectors(queries, scratch)
            if not num_queries or not len(self.pivots):
                return spark.createDataFrame(
                    [], "query_id long, rank int, vec_id long, score double"
                )
            distinct_df = scratch.table(
                valid_df.groupBy("embedding").agg(F.min("vec_id").alias("query"))
            )
            query_sample = (
                distinct_df.orderBy(xxhash64("query")).limit(trial_queries).toArrow()
            )
            candidates_df = self._read_files(
                distinct_df,
                k,
                self._fit_effort(query_sample, k, recall),
                tile_rows,
                scratch,
            )

            nearest_agg = expr(
                "sort_array(collect_list(struct(position, vec_id, score))) AS nearest"
            )
            neighbours_df = (
                top_n_per_key(candidates_df, ["query"], _NEAREST_FIRST_ORDER, k)
                .groupBy("query")
                .agg(nearest_agg)
            )
            query_ids_df = skew_safe_join(
                valid_df, distinct_df, "embedding", "inner"
            ).selectExpr("vec_id AS query_id", "query")
            exclude_self_expr = f"posexplode(slice(filter(nearest, n -> n.vec_id != query_id), 1, {count})) AS (place, n)"
            ranked_df = skew_safe_join(
                query_ids_df, neighbours_df, "query", "inner"
            ).selectExpr("query_id", exclude_self_expr)
            return scratch.result(
                ranked_df.selectExpr(
                    "query_id", "place + 1 AS rank", "n.vec_id", "n.score"
                )
            )

    def _fit_effort(
        self, query_sample: pa.Table, k: int, recall: float
    ) -> SearchParams:
        """Tune the search parameters from the probes and radius needed to reach the sample's exact neighbours."""
        ground_truth = _exact_neighbours(
            self.entries, query_sample["embedding"], k
        ).toArrow()
        permutations = to_matrix(
            ground_truth["permutation"], longest(ground_truth["permutation"]), np.int16
        )
        ranks = self.pivots.query_ranks(query_sample["embedding"])[
            permutations, ground_truth["query"].to_numpy()[:, None]
        ]
        probes = ranks[:, : self.postings].min(axis=1).astype(int) + 1
        distances = np.abs(ranks - np.arange(ranks.shape[1])).sum(axis=1)
        params = SearchParams(
            int(
                np.quantile(
                    probes, 1 - (1 - recall) * _PROBE_MISS_SHARE, method="higher"
                )
            ),
            int(
                np.quantile(
                    distances,
                    1 - (1 - recall) * (1 - _PROBE_MISS_SHARE),
                    method="higher",
                )
            ),
        )
        sample_recall = np.mean(
            (probes <= params.probes) & (distances <= params.radius)
        )
        log.info(
            "reading %d of %d files gives the trial queries recall %.3f",
            params.probes,
            len(self.pivots),
            sample_recall,
        )
        return params

    def _read_files(
        self,
        queries: DataFrame,
        k: int,
        params: SearchParams,
        tile_rows: int,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Return ``query, vec_id, score`` for the top ``k`` in each tile a query probes, with no duplicate pairs."""
        num_shards = min(
            len(self.pivots),
            compute_num_groups(scratch.spark, 2 * self.file_sizes.sum(), tile_rows),
        )
        context_bc = SharedBroadcast(
            scratch.spark,
            _SearchContext(
                self.pivots, self.postings, self.file_sizes, num_shards, params, k
            ),
        )
        routed_df = queries.mapInArrow(
            lambda batches: context_bc.load().route(batches),
            f"{queries.schema.toDDL()}, volumes array<int>",
        )
        sharded_queries = scratch.table(routed_df).selectExpr(
            "query", "embedding", "explode(volumes) AS volume"
        )

        # Ties go to the smaller id, so only the first ``k`` duplicates of a vector can appear in a result.
        pruned_entries = _limit_per_key(
            k, self.entries, "embedding", "vec_id", scratch
        )[0]
        shards_expr = f"explode(array_distinct(transform(slice(permutation, 1, {self.postings}), p -> p % {num_shards})))"
        sharded_entries = pruned_entries.selectExpr("*", f"{shards_expr} AS volume")

        def count_splits(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy("volume").agg(
                expr(f"ceil(count(*) / {tile_rows}) AS {alias}")
            )

        # There is at most one shard per pivot, which bounds the broadcast size.
        layout_df = broadcast(
            scratch.table(
                count_splits(sharded_entries, "blocks").join(
                    count_splits(sharded_queries, "parties"), "volume"
                )
            )
        )
        tile_keys = ("volume", "block", "party")
        entry_tiles = sharded_entries.join(layout_df, "volume").selectExpr(
            "*",
            "pmod(xxhash64(vec_id), blocks) AS block",
            "explode(sequence(0L, parties - 1)) AS party",
        )
        query_tiles = sharded_queries.join(layout_df, "volume").selectExpr(
            "*",
            "pmod(xxhash64(query), parties) AS party",
            "explode(sequence(0L, blocks - 1)) AS block",
        )
        entry_tiles, query_tiles = (
            df.drop("blocks", "parties").groupBy(*tile_keys)
            for df in (entry_tiles, query_tiles)
        )
        return entry_tiles.cogroup(query_tiles).applyInArrow(
            lambda left, right: context_bc.load().search(left, right), _RESULT_SCHEMA
        )


def _select_valid_vectors(
    embeddings: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and their row count."""
    input_df = embeddings.select(col("vec_id").cast("long"), "embedding")
    valid_df, num_rows = scratch.measured(
        input_df.filter(f"vec_id IS NOT NULL AND {IS_FINITE} AND {IS_NOT_ZERO}"),
        "count(*)",
    )
    deduplicated_df, num_duplicates = _limit_per_key(
        1, valid_df, "vec_id", "embedding DESC", scratch
    )
    return deduplicated_df, num_rows - num_duplicates


def _limit_per_key(
    limit: int, df: DataFrame, key: str, order_by: str, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Return the first ``limit`` rows per key of a materialized ``df``, and the excess row count by key hash.

    Key hashes are counted first, so that only the vectors of keys over the limit are sorted and shuffled.
    """
    hashed_df = df.withColumn("hash", xxhash64(key))
    hot_keys_df = hashed_df.groupBy("hash").count().filter(f"count > {limit}")
    hot_keys_df, (num_hot_keys, num_excess) = scratch.measured(
        hot_keys_df, f"array(count(*), sum(count - {limit}))"
    )
    if not num_hot_keys:
        return df, 0
    hot_keys_df = broadcast_if_small(hot_keys_df.select("hash"), 64 * num_hot_keys)
    top_rows_df = top_n_per_key(
        hashed_df.join(hot_keys_df, "hash", "left_semi"), ["hash", key], order_by, limit
    ).drop("position")
    return (
        hashed_df.join(hot_keys_df, "hash", "left_anti")
        .unionByName(top_rows_df)
        .select(*df.columns),
        num_excess,
    )


def _iter_slices(
    rows: pa.Table | pa.RecordBatch, size: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def _with_permutations(
    vectors_df: DataFrame, pivots: Pivots, prefix_length: int
) -> DataFrame:
    pivots_bc = SharedBroadcast(vectors_df.sparkSession, pivots)

    def append_permutations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_pivots = pivots_bc.load()
        for batch in batches:
            for chunk in _iter_slices(batch, local_pivots.batch_rows):
                yield chunk.append_column(
                    "permutation",
                    to_list_array(
                        local_pivots.permutations(chunk["embedding"], prefix_length)
                    ),
                )

    return vectors_df.mapInArrow(
        append_permutations, f"{vectors_df.schema.toDDL()}, permutation array<short>"
    )


def _top_k(keys: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` smallest keys per row.

    A key is ``-score + 1j * row``, because complex numbers sort by real part and then by imaginary part.
    """
    return np.partition(keys, min(k, keys.shape[1]) - 1, axis=1)[:, :k]


def _update_top_k(
    top_keys: np.ndarray, query_indices: np.ndarray, keys: np.ndarray
) -> None:
    """Merge ``keys`` into each query's :func:`_top_k` in place. ``query_indices`` must be sorted ascending.

    Keys that do not beat a query's current worst are filtered out first, so they add little cost.
    """
    is_better = keys < top_keys[query_indices, -1]
    updated_queries, first_indices, row_indices = np.unique(
        query_indices[is_better], return_index=True, return_inverse=True
    )
    col_indices = np.arange(len(row_indices)) - first_indices[row_indices]
    candidates = np.full(
        (len(updated_queries), col_indices.max(initial=0) + 1), np.inf, complex
    )
    candidates[row_indices, col_indices] = keys[is_better]
    top_keys[updated_queries] = _top_k(
        np.hstack([top_keys[updated_queries], candidates]), top_keys.shape[1]
    )


def _exact_neighbours(
    entries: DataFrame, queries: pa.ChunkedArray, k: int
) -> DataFrame:
    """Return ``query, permutation`` for the ``k`` nearest entries of a few queries, by brute-force search.

    ``query`` is the zero-based index into ``queries``.
    """
    queries_bc = SharedBroadcast(
        entries.sparkSession, to_matrix(queries, longest(queries))
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_matrix = queries_bc.load()
        for batch in split_batches(batches, 2**20):
            batch = batch.sort_by("vec_id")
            scores = (
                query_matrix @ to_matrix(batch["embedding"], query_matrix.shape[1]).T
            )
            top_keys = _top_k(1j * np.arange(len(batch)) - scores, k)
            neighbours = batch.select(["vec_id", "permutation"]).take(
                top_keys.imag.astype(int).ravel()
            )
            query_indices = np.repeat(np.arange(len(query_matrix)), top_keys.shape[1])
            columns = {
                "query": query_indices,
                "vec_id": neighbours["vec_id"],
                "score": -top_keys.real.ravel(),
            }
            yield pa.record_batch(columns | {"permutation": neighbours["permutation"]})

    scored_df = entries.mapInArrow(
        score_batches, f"{_RESULT_SCHEMA}, permutation array<short>"
    )
    return top_n_per_key(scored_df, ["query"], _NEAREST_FIRST_ORDER, k).select(
        "query", "permutation"
    )


@dataclass(frozen=True)
class _SearchContext:
    """State broadcast to the tasks of a single search."""

    pivots: Pivots
    postings: int
    file_sizes: np.ndarray
    volumes: int
    effort: SearchParams
    count: int

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``volumes`` column listing the shards that hold the files each query probes."""
        for batch in batches:
            for chunk in _iter_slices(batch, self.pivots.batch_rows):
                probe_mask = self._files_read(
                    self.pivots.query_ranks(chunk["embedding"])
                )
                shards = [
                    np.unique(np.flatnonzero(is_probed) % self.volumes)
                    for is_probed in probe_mask.T
                ]
                yield chunk.append_column(
                    "volumes", pa.array(shards, pa.list_(pa.int32()))
                )

    def search(self, entries: pa.Table, queries: pa.Table) -> pa.Table:
        """Return the nearest neighbours found for a tile's queries among that tile's entries."""
        results = [_EMPTY_RESULT]
        if len(entries):
            entries = entries.sort_by("vec_id")
            vectors = to_matrix(
                entries["embedding"],
                min(longest(entries["embedding"]), longest(queries["embedding"])),
            )
            permutations = to_matrix(
                entries["permutation"], longest(entries["permutation"]), np.int16
            )
            pages = self._pages(permutations, entries["volume"][0].as_py())
            for chunk in _iter_slices(queries, self.pivots.batch_rows):
                top_keys = self._nearest(
                    chunk["embedding"], vectors, permutations, pages
                )
                is_filled = np.isfinite(top_keys)
                query_ids = chunk["query"].take(np.nonzero(is_filled)[0])
                keys = top_keys[is_filled]
                vec_ids = entries["vec_id"].take(keys.imag.astype(int))
                results.append(
                    pa.table(
                        {"query": query_ids, "vec_id": vec_ids, "score": 0 - keys.real}
                    )
                )
        return pa.concat_tables(results)

    def _files_read(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the files each query probes. A query probes extra files if it has too few candidates."""
        sizes_by_rank = np.empty(ranks.shape, np.int64)
        np.put_along_axis(sizes_by_rank, ranks, self.file_sizes[:, None], axis=0)
        insufficient_probes = np.count_nonzero(
            sizes_by_rank.cumsum(axis=0) < self.postings * self.count, axis=0
        )
        return ranks < np.maximum(self.effort.probes, insufficient_probes + 1)

    def _pages(self, permutations: np.ndarray, shard: int) -> list[np.ndarray]:
        """Split the shard's inverted files into bounded pages of ``(row, pivot position)`` postings."""
        postings = np.argwhere(permutations[:, : self.postings] % self.volumes == shard)
        file_ids = permutations[tuple(postings.T)]
        is_page_start = run_start_mask(np.sort(file_ids))
        is_page_start[::_POSTINGS_PER_PAGE] = True
        return np.split(
            postings[np.argsort(file_ids, kind="stable")],
            np.flatnonzero(is_page_start)[1:],
        )

    def _nearest(
        self,
        queries: pa.ChunkedArray,
        vectors: np.ndarray,
        permutations: np.ndarray,
        pages: list[np.ndarray],
    ) -> np.ndarray:
        """Return each query's :func:`_top_k` keys, padded with infinity if it has too few candidates."""
        query_matrix = to_matrix(queries, vectors.shape[1])
        ranks = self.pivots.query_ranks(queries)
        probe_mask = self._files_read(ranks)
        top_keys = np.full((len(query_matrix), self.count), np.inf, complex)
        for page in pages:
            rows, positions = page.T
            active_queries = np.flatnonzero(
                probe_mask[permutations[rows[0], positions[0]]]
            )
            if not len(active_queries):
                continue
            distances = footrule_distance(
                permutations[rows], ranks.take(active_queries, axis=1)
            )
            # Deduplicate pairs by scoring each only in the first of the vector's files that the query probes.
            is_duplicate = np.zeros(distances.shape, bool)
            for position in range(self.postings - 1):
                is_duplicate |= (
                    probe_mask[np.ix_(permutations[rows, position], active_queries)]
                    & (position < positions)[:, None]
                )
            distances[is_duplicate] = np.iinfo(distances.dtype).max
            # Widen the radius as needed for queries that still have too few results.
            is_candidate = distances <= self.effort.radius
            underfilled = np.flatnonzero(np.isinf(top_keys[active_queries, -1]))
            kth = min(self.count, len(rows)) - 1
            is_candidate[:, underfilled] |= (
                distances[:, underfilled]
                <= np.partition(distances[:, underfilled], kth, axis=0)[kth]
            )
            active_indices, posting_indices = np.nonzero(
                (is_candidate & ~is_duplicate).T
            )
            query_rows = active_queries[active_indices]
            entry_rows = rows[posting_indices]
            _update_top_k(
                top_keys,
                query_rows,
                1j * entry_rows
                - _pairwise_inner_products(
                    vectors, entry_rows, query_matrix, query_rows
                ),
            )
        return top_keys


def _pairwise_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs.

    Unlike with a matrix product, equal pairs give bitwise identical results.
    """
    products = np.empty(len(left_rows))
    chunk_size = max(1, _TERMS_PER_BATCH // left.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return products
