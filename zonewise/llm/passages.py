"""Candidate selection and duplicate removal shared by the suffix-tree and suffix-array deduplicators.

A window is a fixed number of consecutive units (words or bytes). Its anchor is its minimizer, the minimum
hash of the shorter n-grams within it, so identical windows have identical anchors. Adjacent windows usually
share an anchor and form a run; a passage is the text a run covers. A run with a unique anchor cannot contain
a duplicate window, and identical passages are deduplicated to their first occurrence. Only a fraction of the
corpus then needs to be indexed, and no duplicates are missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from zonewise.llm.corpus import Corpus, flat_map_documents
from zonewise.llm.sharing import find_duplicate_items
from zonewise.llm.text import (
    chain,
    ranges_to_mask,
    run_start_mask,
    rolling_reduce,
    mask_to_ranges,
)

PASSAGE_SCHEMA = "anchor long, passage binary, doc_id long, start int"
WINDOW_RANGE_SCHEMA = "doc_id long, start int, windows int"
SPANS_TYPE = "array<struct<start: int, length: int>>"

_PERIODIC_RUN = 128


@dataclass(frozen=True)
class WindowConfig:
    """Window size (``width``), anchor n-gram size (``gram``), and the functions that split, join and hash units."""

    width: int
    gram: int
    unit_bytes: float
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    hashes: Callable[[Sequence], np.ndarray]

    def runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, first window index and window count of each run in a text."""
        ngram_hashes = rolling_reduce(self.hashes(self.split(text)), self.gram, chain)
        anchors = rolling_reduce(ngram_hashes, self.width - self.gram + 1, np.minimum)
        is_run_start = run_start_mask(anchors)
        # In periodic text, the anchor can stay the same after its n-gram leaves the window. Split such runs
        # at intervals, and at least once, to keep them short and so that the anchor is detected as a duplicate.
        recurrences = (
            np.flatnonzero(
                ~is_run_start[1:] & (ngram_hashes[: len(anchors)] == anchors)[:-1]
            )
            + 1
        )
        if len(recurrences):
            starts = np.flatnonzero(is_run_start)
            parent_starts = starts[np.searchsorted(starts, recurrences) - 1]
            is_run_start[
                recurrences[
                    run_start_mask(
                        parent_starts + (recurrences - parent_starts) // _PERIODIC_RUN
                    )
                ]
            ] = True
        starts = np.flatnonzero(is_run_start)
        return (
            anchors[starts].view(np.int64),
            starts,
            np.diff(starts, append=len(anchors)),
        )

    def passages(
        self, units: Sequence, starts: np.ndarray, window_counts: np.ndarray
    ) -> list[bytes]:
        """Return the text covered by each run."""
        ends = starts + window_counts + self.width - 1
        return [
            self.join(units[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def removal(
        self, duplicate_start_mask: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return the units covered by duplicate windows, as a mask and as spans, given a mask of the window starts."""
        starts, lengths = mask_to_ranges(duplicate_start_mask)
        removal_mask = ranges_to_mask(
            starts, lengths + self.width - 1, len(duplicate_start_mask)
        )
        return removal_mask, list(
            zip(*(values.tolist() for values in mask_to_ranges(removal_mask)))
        )


def find_candidate_runs(corpus: Corpus, config: WindowConfig) -> DataFrame:
    """Return ``doc_id, starts, windows, anchors``: each document's runs with a non-unique anchor, sorted by start."""
    run_bytes = config.unit_bytes * (config.width - config.gram + 2) / 2
    runs = find_duplicate_items(corpus, config.runs, run_bytes, ["start", "windows"])
    runs_by_doc = runs.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(start, windows, key))) AS runs")
    )
    return runs_by_doc.selectExpr(
        "doc_id",
        "runs.start AS starts",
        "runs.windows AS windows",
        "runs.key AS anchors",
    )


def extract_candidate_passages(
    corpus: Corpus, runs: DataFrame, config: WindowConfig
) -> DataFrame:
    """Return ``anchor, passage, doc_id, start`` for the first occurrence of each distinct passage in the runs."""

    def extract_passages(
        doc_id: int,
        text: bytes,
        starts: np.ndarray,
        window_counts: np.ndarray,
        anchors: np.ndarray,
    ) -> Iterator[tuple]:
        passages = config.passages(config.split(text), starts, window_counts)
        return zip(
            anchors.tolist(), passages, [doc_id] * len(passages), starts.tolist()
        )

    return deduplicate_passages(
        flat_map_documents(
            corpus.texts.join(runs, "doc_id"), extract_passages, PASSAGE_SCHEMA
        )
    )


def deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the lowest ``(doc_id, start)`` for each distinct passage, aggregating both before and after the shuffle."""
    first_occurrences = passages.groupBy("anchor", "passage").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    return first_occurrences.select("anchor", "passage", "first.*")


def with_original_ranges(runs: DataFrame, original_ranges: DataFrame) -> DataFrame:
    """Return ``doc_id, starts, windows, original_starts, original_windows`` for each document with candidate runs.

    ``original_ranges`` holds the window ranges that the index identified as first occurrences. Every other
    window in a candidate run is a duplicate of one of them.
    """
    ranges_by_doc = original_ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("ranges")
    )
    return runs.join(ranges_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "starts",
        "windows",
        "ranges.start AS original_starts",
        "ranges.windows AS original_windows",
    )
