"""An exact edit-distance join that avoids a cross join.

If a string is split into ``max_edits + 1`` segments, at least one segment is unchanged by ``max_edits``
edits and stays near its original position. Segments therefore serve as join keys. See Li, Deng, Wang and
Feng, "Pass-Join: a partition-based method for similarity joins", PVLDB 5(3), 2011.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def fuzzy_join(
    query_df: DataFrame,
    query_col: str,
    lookup_df: DataFrame,
    lookup_col: str,
    max_edits: int,
) -> DataFrame:
    """Left-join ``query_df`` to the ``lookup_df`` rows whose ``lookup_col`` is within ``max_edits`` of ``query_col``.

    Adds ``edits``, which is null on non-matching rows. The result may contain duplicate pairs.
    """
    num_segments = max_edits + 1
    start_sql, end_sql = (
        f"int(word_length * ({index}) DIV {num_segments})"
        for index in ("segment", "segment + 1")
    )

    def signature_sql(source_col: str, shift: str) -> str:
        return f"xxhash64(word_length, segment, substr({source_col}, {start_sql} + {shift} + 1, {end_sql} - {start_sql})) AS signature"

    # For at least one unchanged segment, the edits on each side do not outnumber the segments on that side.
    alignments_sql = ", ".join(
        f"({length_diff}, {segment}, {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    probes_df = (
        query_df.selectExpr(
            "*", f"inline(array({alignments_sql})) AS (extra, segment, shift)"
        )
        .selectExpr("*", f"length({query_col}) - extra AS word_length")
        .selectExpr(*query_df.columns, signature_sql(query_col, "shift"))
    )
    index_df = lookup_df.selectExpr(
        "*",
        f"length({lookup_col}) AS word_length",
        f"explode(sequence(0, {max_edits})) AS segment",
    ).selectExpr(*lookup_df.columns, signature_sql(lookup_col, "0"))
    distance_sql = f"levenshtein({query_col}, {lookup_col})"
    return probes_df.join(index_df, "signature", "left").selectExpr(
        "* EXCEPT (signature)",
        f"IF({distance_sql} <= {max_edits}, {distance_sql}, NULL) AS edits",
    )
