"""Exact substring deduplication at the byte level, using difference-cover suffix arrays.

Spark partitions the text into shards by anchor, so that all occurrences of a string are co-located and
each shard fits in memory. Each shard's suffixes are sorted with the difference-cover algorithm. Equal
strings are then adjacent, so comparing the prefixes of adjacent suffixes finds every exact duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from zonewise.llm.corpus import (
    Corpus,
    compute_num_groups,
    flat_map_documents,
    to_utf8_bytes,
    values_of,
)
from zonewise.llm.difference_cover import suffix_array
from zonewise.llm.passages import (
    PASSAGE_SCHEMA,
    SPANS_TYPE,
    WINDOW_RANGE_SCHEMA,
    WindowConfig,
    deduplicate_passages,
    extract_candidate_passages,
    find_candidate_runs,
    with_original_ranges,
)
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.text import ranges_to_mask, mask_to_ranges, word_hashes
from zonewise.operators.joins import broadcast_if_small

_BYTE_HASHES = word_hashes([bytes([value]) for value in range(256)])
_COMPARISON_BATCH_SIZE = 2**14


def remove_repeated_bytes(documents: DataFrame, **options: int) -> DataFrame:
    """Remove repeated byte spans and return ``doc_id, n_bytes, n_removed, removed, kept, text`` per document.

    A byte is removed if it lies in a window of ``window_bytes`` bytes that also occurs earlier, either in a
    document with a smaller id or at a lower offset in the same one. Occurrences may overlap, never cross
    documents and are matched against the original input. ``removed`` lists the maximal removed spans as
    zero-based byte ranges. ``kept`` holds the remaining bytes, and ``text`` decodes them, dropping characters
    split by a span boundary. ``options`` are passed to :func:`find_repeated_spans`.

    Texts are never truncated, and a null text is treated as empty. Among identical texts, the smallest id is
    the first occurrence. Null and duplicate ids are handled as in :class:`Corpus`, other columns are ignored,
    and empty input returns no rows.
    """
    corpus = Corpus.of(documents)

    def remove_spans(
        doc_id: int, text: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        parts = _split_around_spans(text, starts, lengths)
        spans = list(zip(starts.tolist(), lengths.tolist()))
        yield doc_id, len(text), int(lengths.sum()), spans, b"".join(
            parts
        ), _decode_parts(parts)

    with_spans_df = corpus.texts.join(
        find_repeated_spans(corpus, **options), "doc_id", "left"
    )
    schema = f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary, text string"
    return flat_map_documents(with_spans_df, remove_spans, schema)


def strip_repeated_bytes(documents: DataFrame, **options: int) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeated_bytes`, preserving all other columns.

    Documents with no repeated spans are unchanged. Those reduced to empty or whitespace-only text are dropped.
    """
    corpus = Corpus.of(documents)

    def remove_spans(*columns: pa.Array) -> pa.Array:
        rows = zip(*map(values_of, columns))
        return pa.array(
            [
                _decode_parts(_split_around_spans(*row)) if len(row[1]) else None
                for row in rows
            ],
            pa.string(),
        )

    rows_df = corpus.rows.select("doc_id", struct("*").alias("row"))
    with_spans_df = rows_df.join(
        find_repeated_spans(corpus, **options), "doc_id", "left"
    )
    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for the filter.
    remove_spans_udf = arrow_udf(remove_spans, "string").asNondeterministic()
    stripped_df = with_spans_df.select(
        "row",
        remove_spans_udf(to_utf8_bytes("row.text"), "starts", "lengths").alias("rest"),
    )
    filtered_df = stripped_df.filter(col("rest").isNull() | col("rest").rlike(r"\S"))
    return filtered_df.select(
        col("row").withField("text", coalesce("rest", "row.text")).alias("row")
    ).select("row.*")


def find_repeated_spans(
    corpus: Corpus, *, window_bytes: int = 100, shard_bytes: int = 2**19
) -> DataFrame:
    """Return ``doc_id, starts, lengths`` of the maximal spans to remove, omitting documents with none.

    ``shard_bytes`` bounds memory use per task and does not affect the result.
    """
    if window_bytes < 2:
        raise ValueError("window_bytes must be at least 2")
    config = WindowConfig(
        window_bytes, min(32, window_bytes // 2), 1, bytes, bytes, _byte_hashes
    )

    def compute_spans(
        doc_id: int,
        starts: np.ndarray,
        counts: np.ndarray,
        *original_ranges: np.ndarray,
    ) -> Iterator[tuple]:
        size = starts[-1] + counts[-1] + window_bytes
        _, spans = config.removal(
            ranges_to_mask(starts, counts, size)
            & ~ranges_to_mask(*original_ranges, size)
        )
        if spans:
            yield doc_id, *zip(*spans)

    with ScratchTables(corpus.rows.sparkSession) as scratch:
        runs_df = scratch.table(find_candidate_runs(corpus, config))
        shards = _assign_shards(
            extract_candidate_passages(corpus, runs_df, config),
            config,
            shard_bytes,
            scratch,
        ).groupBy("shard")
        originals_df = shards.applyInArrow(
            lambda shard: _find_first_occurrence_windows(shard, window_bytes),
            WINDOW_RANGE_SCHEMA,
        )
        schema = "doc_id long, starts array<int>, lengths array<int>"
        return scratch.result(
            flat_map_documents(
                with_original_ranges(runs_df, originals_df), compute_spans, schema
            )
        )


def _byte_hashes(text: bytes) -> np.ndarray:
    return _BYTE_HASHES.take(np.frombuffer(text, np.uint8))


def _split_around_spans(
    text: bytes, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Return the parts of ``text`` before, between and after the given spans."""
    return [
        text[start:end]
        for start, end in zip(
            [0, *(starts + lengths).tolist()], [*starts.tolist(), len(text)]
        )
    ]


def _decode_parts(parts: list[bytes]) -> str:
    return "".join(part.decode(errors="ignore") for part in parts)


def _assign_shards(
    passages: DataFrame, config: WindowConfig, shard_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each passage a ``shard`` by hashing its anchor.

    A common phrase can be a hot anchor with more text than fits in a shard. Its windows are re-anchored on
    longer n-grams that include the surrounding context, and finally on the whole window, which is always distinct.
    """
    balanced_dfs, total_bytes = [], 0
    while True:
        passages, passage_bytes = scratch.measured(passages, "sum(length(passage))")
        total_bytes += passage_bytes
        anchor_sizes_df = passages.groupBy("anchor").agg(
            F.sum(length("passage")).alias("load")
        )
        hot_anchors_df, num_hot = scratch.measured(
            anchor_sizes_df.filter(f"load > {shard_bytes}").select("anchor"), "count(*)"
        )
        if not num_hot or config.gram == config.width:
            break
        hot_anchors_df = broadcast_if_small(hot_anchors_df, 64 * num_hot)
        balanced_dfs.append(passages.join(hot_anchors_df, "anchor", "anti"))
        config = replace(config, gram=config.width - (config.width - config.gram) // 3)
        passages = _reanchor_passages(
            passages.join(hot_anchors_df, "anchor", "semi"), config
        )
    shard = pmod(
        xxhash64("anchor"),
        lit(compute_num_groups(scratch.spark, total_bytes, shard_bytes)),
    )
    return (
        reduce(DataFrame.unionByName, balanced_dfs, passages)
        .withColumn("shard", shard)
        .drop("anchor")
    )


def _reanchor_passages(passages: DataFrame, config: WindowConfig) -> DataFrame:
    def split_passage(passage: bytes, doc_id: int, start: int) -> Iterator[tuple]:
        anchors, starts, counts = config.runs(passage)
        parts = config.passages(passage, starts, counts)
        return zip(
            anchors.tolist(), parts, [doc_id] * len(parts), (start + starts).tolist()
        )

    return deduplicate_passages(
        flat_map_documents(
            passages.select("passage", "doc_id", "start"), split_passage, PASSAGE_SCHEMA
        )
    )


def _find_first_occurrence_windows(shard: pa.Table, width: int) -> pa.Table:
    """Return ``doc_id, start, windows`` ranges covering the first occurrence of each distinct window in a shard."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text = np.frombuffer(b"".join(shard["passage"].to_pylist()), np.uint8)
    lengths = pc.binary_length(shard["passage"]).to_numpy()
    offsets = np.cumsum(lengths) - lengths

    suffixes = suffix_array(text.astype(np.int16) + 1)
    suffixes = suffixes[
        ranges_to_mask(offsets, lengths - width + 1, len(text))[suffixes]
    ]
    prefixes = sliding_window_view(text, width)
    is_group_start = np.ones(len(suffixes), bool)
    for i in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        block = prefixes[suffixes[i - 1 : i + _COMPARISON_BATCH_SIZE]]
        is_group_start[i : i + _COMPARISON_BATCH_SIZE] = (block[1:] != block[:-1]).any(
            axis=1
        )

    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = True
    starts, counts = mask_to_ranges(is_first)
    passage_idx = np.searchsorted(offsets, starts, side="right") - 1
    starts = starts - offsets[passage_idx] + shard["start"].to_numpy()[passage_idx]
    columns = [
        shard["doc_id"].take(passage_idx),
        starts.astype(np.int32),
        counts.astype(np.int32),
    ]
    return pa.table(columns, names=["doc_id", "start", "windows"])
