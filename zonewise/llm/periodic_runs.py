"""Detect and collapse periodic runs, i.e. consecutive repetitions of a word sequence within a text.

A run never spans documents, so each document is processed in its input partition without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame

from zonewise.llm.corpus import select_id_and_text, flat_map_documents
from zonewise.llm.maximal_pairs import Run, find_runs
from zonewise.llm.text import chain, ranges_to_mask, run_start_mask, rolling_reduce

_COLLAPSED_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text binary"


def collapse_runs(documents: DataFrame, *, min_words: int = 12) -> DataFrame:
    """Return ``doc_id, n_words, runs, text`` for each row: its periodic runs and its text with the repeats removed.

    A run covers ``length`` words from the zero-based word offset ``start``, and ``period`` is its smallest period.
    It spans at least two periods and ``min_words`` words, and cannot be extended in either direction. Words are
    compared exactly. ``runs`` lists all runs, including nested and overlapping ones, sorted by start and then
    period. ``text`` drops every word that falls after the first period of a run and joins the rest with single spaces.

    Rows are processed independently, including duplicates and rows with a null id. Texts are never truncated. A null
    or blank text has no runs and produces an empty string. Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    def collapse_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        retained_words = words = text.split()
        if runs := _find_word_runs(words, min_words):
            starts, lengths, periods = np.array(runs).T
            retained_words = compress(
                words,
                (
                    ~ranges_to_mask(starts + periods, lengths - periods, len(words))
                ).tolist(),
            )
        yield doc_id, len(words), runs, b" ".join(retained_words)

    collapsed_df = flat_map_documents(
        select_id_and_text(documents), collapse_document, _COLLAPSED_SCHEMA
    )
    return collapsed_df.withColumn("text", collapsed_df["text"].cast("string"))


def summarize_runs(collapsed_df: DataFrame) -> DataFrame:
    """Summarize each row of :func:`collapse_runs` with its run count, longest run, and digests for comparing results.

    Ties for the longest run go to the first one, and its columns are null if the text has no runs. ``exponent_milli``
    is its number of periods times 1,000. ``runs_sha256`` hashes one ``start,length,period`` line per run.
    """
    run_lines_expr = r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    longest_run_expr = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    return collapsed_df.selectExpr("*", longest_run_expr).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2({run_lines_expr}, 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def _find_word_runs(words: list[bytes], min_words: int) -> list[Run]:
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    # Every run contains a repeated n-gram of half of ``min_words``. If there is none, no suffix tree node
    # is that deep, so skip building the tree.
    ngram_hashes = rolling_reduce(word_ids.view(np.uint64), (min_words + 1) // 2, chain)
    return (
        []
        if run_start_mask(np.sort(ngram_hashes)).all()
        else find_runs(word_ids, min_words)
    )
