"""Compress vectors into short codes with product quantization (Jegou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
codebook. All arithmetic uses integers, so the result does not depend on how the rows are partitioned. In each
training iteration, a task emits one partial sum per centroid component, so vectors are never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col

from zonewise.llm.corpus import SharedBroadcast
from zonewise.llm.grid_cells import CellSearch
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.vectors import IS_FINITE, to_list_array, to_matrix

_COMPONENTS_PER_BATCH = 2**19


@dataclass(frozen=True)
class ProductQuantizer:
    """Product quantizer whose centroids ``codebooks[part, entry]`` store each component ``x`` as ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are skipped. Short and empty vectors are
    zero-padded. Components are clipped so that a vector's error cannot overflow a long; with 64 dimensions and
    the default scale, the limit on ``x`` is 46,340. Duplicate rows and rows with a null id each count separately.
    """

    codebooks: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        *,
        parts: int = 8,
        entries: int = 16,
        rounds: int = 6,
        scale: int = 4096,
    ) -> ProductQuantizer:
        """Train the codebooks with k-means on all rows of ``vec_id, embedding``. Other columns are ignored.

        Centroids are initialized from the ``entries`` vectors with the smallest ids, or from all vectors if there are
        fewer. Each round assigns every subvector to its nearest centroid, breaking ties by lowest index, and updates
        each non-empty cluster's centroid to the floor of its mean. Empty input produces empty codebooks.
        """
        if parts < 1 or not 1 <= entries <= 256 or rounds < 0 or scale < 1:
            raise ValueError(
                "parts and scale must be positive, rounds not negative, and entries lie in 1..256"
            )
        with ScratchTables(embeddings.sparkSession) as scratch:
            valid_df = embeddings.select("vec_id", "embedding").filter(IS_FINITE)
            vectors_df, max_dim = scratch.measured(valid_df, "max(size(embedding))")
            seeds = (
                vectors_df.orderBy(asc_nulls_last("vec_id"), "embedding")
                .limit(entries)
                .toArrow()["embedding"]
            )
            quantizer = cls(
                np.zeros((parts, 0, max(1, math.ceil(max_dim / parts))), np.int64),
                scale,
            )
            quantizer = replace(quantizer, codebooks=quantizer._cut(seeds))
            for _ in range(rounds if len(seeds) else 0):
                quantizer = quantizer._improved(vectors_df.select("embedding"))
        return quantizer

    def encode(
        self, embeddings: DataFrame, keep_columns: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode each valid ``embedding`` and return ``keep_columns`` followed by ``code`` and ``error``.

        ``code`` has one byte per subvector, and ``error`` is the sum of squared distances from the subvectors to
        their centroids. Components beyond the fitted dimension are ignored. Returns no rows if the codebooks or
        the input are empty.
        """
        valid_df = embeddings.filter(
            IS_FINITE if self.codebooks.size else "false"
        ).select(*keep_columns, "embedding")
        broadcast_quantizer = SharedBroadcast(valid_df.sparkSession, self)

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, _, centroid_ids, errors in broadcast_quantizer.load()._assign(
                batches
            ):
                codes = pa.array(
                    map(bytes, centroid_ids.T.astype(np.uint8)), pa.binary()
                )
                passthrough = batch.remove_column(len(keep_columns))
                yield passthrough.append_column("code", codes).append_column(
                    "error", pa.array(errors.sum(axis=0))
                )

        return valid_df.mapInArrow(
            encode_batches,
            f"{embeddings.select(*keep_columns).schema.toDDL()}, code binary, error long",
        )

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add an ``embedding`` column reconstructed from ``code``, which must not be null."""
        broadcast_codebooks = SharedBroadcast(
            codes.sparkSession, ((self.codebooks + 0.5) / self.scale).astype(np.float32)
        )

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codebooks = broadcast_codebooks.load()
            for batch in batches:
                centroid_ids = np.frombuffer(
                    b"".join(batch.to_pylist()), np.uint8
                ).reshape(-1, len(codebooks))
                yield to_list_array(
                    np.hstack(
                        [
                            codebook[ids]
                            for codebook, ids in zip(codebooks, centroid_ids.T)
                        ]
                    )
                )

        return codes.withColumn(
            "embedding", arrow_udf(decode_batches, "array<float>")("code")
        )

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal codebook values. Codes are comparable only if digests match."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def _cut(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Scale vectors to integers and split them into subvectors, indexed by ``[part, vector, component]``."""
        num_parts, _, sub_dim = self.codebooks.shape
        limit = math.isqrt(np.iinfo(np.int64).max // (4 * max(num_parts, 4) * sub_dim))
        scaled = (
            np.floor(self.scale * to_matrix(vectors, num_parts * sub_dim))
            .clip(-limit, limit)
            .astype(np.int64)
        )
        return np.ascontiguousarray(
            scaled.reshape(len(vectors), num_parts, sub_dim).swapaxes(0, 1)
        )

    def _assign(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(rows, subvectors, nearest centroid ids, squared distances)``. The vector must be the last column."""
        searches = [
            CellSearch(codebook) for codebook in self.codebooks if len(codebook)
        ]
        chunk_size = max(
            1, _COMPONENTS_PER_BATCH // (len(self.codebooks) * self.codebooks.shape[2])
        )
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                subvectors = self._cut(chunk.columns[-1])
                centroid_ids, errors = zip(
                    *(
                        search.nearest(points)
                        for search, points in zip(searches, subvectors)
                    )
                )
                yield chunk, subvectors, np.array(centroid_ids), np.array(errors)

    def _improved(self, vectors_df: DataFrame) -> ProductQuantizer:
        broadcast_quantizer = SharedBroadcast(vectors_df.sparkSession, self)

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            quantizer = broadcast_quantizer.load()
            sums = np.zeros(quantizer.codebooks.shape, np.int64)
            counts = np.zeros(quantizer.codebooks.shape, np.int64)
            flat_indices = np.arange(sums.size).reshape(sums.shape)
            for _, subvectors, centroid_ids, _ in quantizer._assign(batches):
                assigned_indices = flat_indices[
                    np.arange(len(subvectors))[:, None], centroid_ids
                ].ravel()
                np.add.at(sums.ravel(), assigned_indices, subvectors.ravel())
                np.add.at(counts.ravel(), assigned_indices, 1)
            non_empty = counts > 0
            yield pa.record_batch(
                {
                    "place": flat_indices[non_empty],
                    "total": sums[non_empty],
                    "parts": counts[non_empty],
                }
            )

        partial_sums_df = vectors_df.mapInArrow(
            compute_partial_sums, "place long, total long, parts long"
        )
        totals_df = partial_sums_df.groupBy("place").agg(
            F.sum(col("total").cast("decimal(28)")), F.sum("parts")
        )
        codebooks = self.codebooks.copy()
        for flat_index, total, count in totals_df.collect():
            codebooks.flat[flat_index] = int(total) // count
        return replace(self, codebooks=codebooks)
