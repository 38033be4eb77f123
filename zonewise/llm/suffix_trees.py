"""Deduplicate word sequences across documents using prefix-partitioned suffix trees.

Suffixes are partitioned by variable-length prefix, as in ERa (Mansour et al., 2011): a prefix shared by too
many suffixes is extended by one word, and rare prefixes are grouped together, until every group fits in
memory. Each task builds a group's subtrees top-down. An internal node whose depth equals the window size is
a repeat, and its leaves are the occurrences. Deeper nodes would only subdivide those leaves, so suffixes
are truncated at that depth, and repeats at consecutive positions are merged into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonewise.llm.corpus import (
    Corpus,
    compute_num_groups,
    flat_map_documents,
    split_batches,
)
from zonewise.llm.passages import (
    SPANS_TYPE,
    WINDOW_RANGE_SCHEMA,
    WindowConfig,
    extract_candidate_passages,
    find_candidate_runs,
    with_original_ranges,
)
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.text import chain, ranges_to_mask, word_hashes

# Cap the number of extended prefixes to limit their broadcast to 64 MB.
_MAX_EXTENDED_PREFIXES = 2**23
_SAMPLES_PER_PREFIX = 64


def remove_repeated_words(
    documents: DataFrame, *, window_words: int = 13, group_suffixes: int = 100_000
) -> DataFrame:
    """Remove repeated word spans and return ``doc_id, n_words, n_removed, removed, text`` per document.

    A word is removed if it lies in a window of ``window_words`` consecutive words that also occurs verbatim in
    a document with a smaller id. Repeats within a document are kept, and windows are matched against the
    original input. ``removed`` lists the maximal removed spans as zero-based word ranges, and ``text`` is the
    remaining words joined by single spaces. ``group_suffixes`` bounds memory use per task and does not affect
    the result.

    Texts are never truncated, and a null text is treated as empty. Among identical texts, the smallest id is
    the first occurrence. Null and duplicate ids are handled as in :class:`Corpus`, other columns are ignored,
    and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    corpus = Corpus.of(documents)
    config = WindowConfig(
        window_words, window_words // 2 + 1, 6, bytes.split, b" ".join, word_hashes
    )
    with ScratchTables(documents.sparkSession) as scratch:
        runs_df = scratch.table(find_candidate_runs(corpus, config))
        space_count_sql = (
            "length(passage) - octet_length(replace(string(passage), ' '))"
        )
        passages, num_suffixes = scratch.measured(
            extract_candidate_passages(corpus, runs_df, config).drop("anchor"),
            f"sum({space_count_sql} + 2 - {window_words})",
        )
        max_suffixes = max(
            group_suffixes / 4, window_words * num_suffixes / _MAX_EXTENDED_PREFIXES
        )
        hot_prefixes = _find_hot_prefixes(passages, window_words, max_suffixes)
        suffixes_df = _partition_suffixes(
            passages,
            window_words,
            hot_prefixes,
            compute_num_groups(scratch.spark, num_suffixes, group_suffixes),
        )
        originals_df = suffixes_df.groupBy("group").applyInArrow(
            _find_first_occurrence_windows, WINDOW_RANGE_SCHEMA
        )
        ranges_df = scratch.result(with_original_ranges(runs_df, originals_df))

    def remove_spans(
        doc_id: int,
        text: bytes,
        starts: np.ndarray,
        counts: np.ndarray,
        *original_ranges: np.ndarray,
    ) -> Iterator[tuple]:
        words = text.split()
        is_repeated = ranges_to_mask(starts, counts, len(words)) & ~ranges_to_mask(
            *original_ranges, len(words)
        )
        # A passage repeated within a document was indexed at most once, so reuse its first occurrence's result.
        first_starts: dict[bytes, int] = {}
        for passage, start, count in zip(
            config.passages(words, starts, counts), starts.tolist(), counts.tolist()
        ):
            if (first_start := first_starts.setdefault(passage, start)) != start:
                is_repeated[start : start + count] = is_repeated[
                    first_start : first_start + count
                ]
        is_removed, spans = config.removal(is_repeated)
        yield doc_id, len(words), int(is_removed.sum()), spans, b" ".join(
            compress(words, (~is_removed).tolist())
        )

    schema = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text binary"
    )
    cleaned_df = flat_map_documents(
        corpus.texts.join(ranges_df, "doc_id", "left"), remove_spans, schema
    )
    return cleaned_df.withColumn("text", cleaned_df["text"].cast("string"))


class _Suffixes:
    """All suffixes of at least ``depth`` words in a batch of passages, truncated to that length."""

    def __init__(self, batch: pa.RecordBatch, depth: int):
        self._depth = depth
        self._text = b" ".join(batch["passage"].to_pylist())
        self._hashes = word_hashes(self._text.split())
        word_counts = pc.count_substring(batch["passage"], " ").to_numpy() + 1
        word_offsets = np.cumsum(word_counts) - word_counts
        self._at = np.flatnonzero(
            ranges_to_mask(word_offsets, word_counts - depth + 1, len(self._hashes))
        )
        passage_idx = np.repeat(np.arange(len(word_counts)), word_counts - depth + 1)
        self._doc_ids = batch["doc_id"].to_numpy()[passage_idx]
        self._starts = (
            self._at + (batch["start"].to_numpy() - word_offsets)[passage_idx]
        ).astype(np.int32)

    def prefixes(self) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of all suffixes for each prefix length from one to ``depth`` words."""
        hashes = np.zeros(len(self._at), np.uint64)
        for depth in range(self._depth):
            hashes = chain(hashes, self._hashes[self._at + depth])
            yield hashes.view(np.int64)

    def table(self) -> pa.Table:
        """Return the suffixes as a table of ``doc_id, start, suffix``."""
        space_offsets = np.flatnonzero(
            np.frombuffer(b" " + self._text + b" ", np.uint8) == ord(" ")
        )
        bounds = zip(
            space_offsets[self._at].tolist(),
            (space_offsets[self._at + self._depth] - 1).tolist(),
        )
        texts = pa.array([self._text[start:end] for start, end in bounds], pa.binary())
        return pa.table(
            {"doc_id": self._doc_ids, "start": self._starts, "suffix": texts}
        )


def _find_hot_prefixes(
    passages: DataFrame, depth: int, max_suffixes: float
) -> np.ndarray:
    """Return the hashes of prefixes shared by more than ``max_suffixes`` suffixes.

    Like range partition bounds, they are estimated from a sample and only affect load balancing.
    """

    def explode_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for hashes in _Suffixes(batch, depth).prefixes():
                yield pa.record_batch({"prefix": hashes})

    fraction = min(1.0, _SAMPLES_PER_PREFIX / max_suffixes)
    counts_df = (
        passages.sample(fraction, seed=0)
        .mapInArrow(explode_prefixes, "prefix long")
        .groupBy("prefix")
        .count()
    )
    hot_prefixes_df = counts_df.where(
        counts_df["count"] > fraction * max_suffixes
    ).select("prefix")
    return hot_prefixes_df.limit(_MAX_EXTENDED_PREFIXES).toArrow()["prefix"].to_numpy()


def _partition_suffixes(
    passages: DataFrame, depth: int, hot_prefixes: np.ndarray, num_groups: int
) -> DataFrame:
    """Return ``doc_id, start, suffix, group``, partitioning each suffix by its shortest prefix that is not hot."""
    broadcast_prefixes = passages.sparkSession.sparkContext.broadcast(hot_prefixes)

    def assign_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_prefix_index = pd.Index(broadcast_prefixes.value)
        for batch in split_batches(batches):
            suffixes = _Suffixes(batch, depth)
            table = suffixes.table()
            partition_keys = np.zeros(len(table), np.int64)
            hot_rows = np.arange(len(table))
            for hashes in suffixes.prefixes():
                partition_keys[hot_rows] = hashes[hot_rows]
                hot_rows = hot_rows[
                    hot_prefix_index.get_indexer(partition_keys[hot_rows]) >= 0
                ]
            # No prefix can split the occurrences of a single hot window, so deduplicate them per batch before the shuffle.
            keep_mask = np.ones(len(table), bool)
            if len(hot_rows):
                keep_mask[hot_rows] = _is_first_occurrence(table.take(hot_rows))
            yield from table.append_column(
                "group", pa.array(partition_keys % num_groups)
            ).filter(keep_mask).to_batches()

    return passages.mapInArrow(
        assign_groups, "doc_id long, start int, suffix binary, group long"
    )


def _find_internal_nodes(suffixes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree of equal-length suffixes. Return the indices and node ids of those ending at an internal node."""
    words = (
        pc.list_flatten(pc.split_pattern(suffixes, " "))
        .combine_chunks()
        .dictionary_encode()
    )
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for labels in words.indices.to_numpy().reshape(len(suffixes), -1).T:
        nodes, _ = pd.factorize(nodes * len(words.dictionary) + labels[leaves])
        is_internal = np.bincount(nodes)[nodes] > 1
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]
    return leaves, nodes


def _is_first_occurrence(suffixes: pa.Table) -> np.ndarray:
    """Return a mask of the suffixes that do not also occur in a document with a smaller id."""
    leaves, nodes = _find_internal_nodes(suffixes["suffix"])
    doc_ids = pd.Series(suffixes["doc_id"].to_numpy()[leaves])
    is_first = np.ones(len(suffixes), bool)
    is_first[leaves] = doc_ids == doc_ids.groupby(nodes).transform("min")
    return is_first


def _find_first_occurrence_windows(group: pa.Table) -> pa.Table:
    originals = group.select(["doc_id", "start"]).filter(_is_first_occurrence(group))
    return originals.append_column(
        "windows", pa.array(np.ones(len(originals), np.int32))
    )
