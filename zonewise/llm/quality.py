"""Classify document quality with a small calibrated MLP over pooled random-indexing vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from zonewise.llm.corpus import select_id_and_text, flat_map_documents, to_utf8_bytes
from zonewise.llm.network import CalibratedMLP
from zonewise.llm.random_indexing import (
    NUM_FEATURES,
    learn_word_vectors,
    pool_text_features,
)
from zonewise.operators.joins import broadcast_if_small

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document would be labelled high quality, using only its text.

    Rows are scored independently, including duplicates and rows with a null id, and identical texts get the same
    score. Texts are never truncated, and a null text is scored as an empty string. Empty input returns no rows.
    """

    vectors: np.ndarray
    network: CalibratedMLP

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
    ) -> QualityClassifier:
        """Learn word vectors from all ``documents`` and train the network on ``labels`` (``doc_id, quality``).

        The network is trained on a deterministic random sample of at most ``max_examples`` labelled ids. Labels
        other than 0 and 1, or with no matching document, are ignored, and multiple labels for one id are averaged.
        Unless both classes are present, every text is scored with the smoothed label mean.
        """
        vectors = learn_word_vectors(documents)
        vectors_bc = documents.sparkSession.sparkContext.broadcast(vectors)
        valid_labels = labels.filter("quality IN (0, 1)").select(
            col("doc_id").cast("long"), "quality"
        )
        averaged_labels = valid_labels.groupBy("doc_id").agg(
            avg("quality").alias("quality")
        )
        matched_labels = averaged_labels.join(
            documents.select("doc_id"), "doc_id", "semi"
        )
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        features_df = flat_map_documents(
            select_id_and_text(documents).join(
                broadcast_if_small(sampled_labels, 64 * max_examples), "doc_id"
            ),
            lambda doc_id, text, quality: [
                (
                    doc_id,
                    quality,
                    pool_text_features(text, vectors_bc.value).astype(np.float32),
                )
            ],
            "doc_id long, quality double, features array<float>",
        )
        deduplicated_df = features_df.groupBy("doc_id", "quality").agg(
            F.max("features").alias("features")
        )
        examples = deduplicated_df.toArrow().sort_by("doc_id")
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        return cls(vectors, CalibratedMLP(features, examples["quality"].to_numpy()))

    def score(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id, score, predicted`` for each row. ``predicted`` is 1 if ``score >= threshold``."""
        scored_df = documents.select(
            col("doc_id").cast("long"),
            self._score(documents.sparkSession).alias("score"),
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.filter(self._score(documents.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        vectors_bc = spark.sparkContext.broadcast(self.vectors)
        network = self.network

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    network.probabilities(
                        pool_text_features(text.as_py(), vectors_bc.value)
                    )
                    for text in texts
                ],
                pa.float64(),
            )

        return arrow_udf(score, "double")(to_utf8_bytes("text"))
