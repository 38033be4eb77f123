"""Score documents with a log-bilinear language model trained on the corpus.

Each word is predicted from the previous two. Words are grouped into classes by suffix and frequency, which keeps every
softmax small enough to normalise exactly. Words too rare to learn an embedding share one per suffix bucket, and
split its probability according to their exact counts, so every word in the corpus has its own probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod

from zonewise.llm.corpus import Corpus, SharedBroadcast, split_batches
from zonewise.llm.log_bilinear import LogBilinear
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.text import run_start_mask, hash_word_endings, word_hashes
from zonewise.operators.joins import skew_safe_join

_SMOOTHING = 0.1
_NUM_SUFFIXES = 64
_END_TOKEN = 0
_CACHED_BYTES = 2**17
# A word with at least this share of all tokens gets its own class. The rest are binned into about this many classes.
_OWN_CLASS_SHARE, _BANDS = 0.003, 160
# Model updates are shuffled in blocks of this many rows, and one task averages at most this many copies of a block.
_BLOCK_ROWS, _FAN_IN = 2048, 128


def score_documents(
    documents: DataFrame,
    held_out: Column,
    *,
    dimensions: int = 16,
    vector_words: int = 2**16,
    merges: int = 4,
    shard_tokens: int = 2**20,
    broadcast_words: int = 2**21,
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    Tokens are the lower-cased words, identified by hash, plus one end token. Training uses all
    documents except those for which ``held_out``, an expression of ``doc_id``, is true. ``n_known`` counts
    the tokens seen in training. ``score`` is the model's log10 probability of the text, and ``base_score``
    is that of a unigram baseline with add-0.1 smoothing.

    The training texts are hash-partitioned by id into ``merges`` rounds, each with shards of about ``shard_tokens``.
    A round's shards train in parallel from the same model, and their updates are then averaged. The result does not
    depend on the input partitioning. The counts of at most ``broadcast_words`` frequent words are
    broadcast; all others are joined, and none of those is frequent enough to skew the join. Of the frequent words
    seen at least twice, the top ``vector_words`` get their own embeddings, which bounds the model's size.

    Texts are never truncated. A null or blank text contains only the end token, and identical texts get the same
    score. With no training data, the end token and all suffix buckets are equally likely. Null and duplicate ids are
    handled as in :class:`Corpus`, other columns are ignored, and empty input produces an empty result.
    """
    texts = Corpus.of(documents).texts.withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    with ScratchTables(documents.sparkSession) as scratch:
        counts, total_occurrences = scratch.measured(
            _count_tokens(texts), "sum(occurrences)"
        )
        is_frequent = col("occurrences") > max(1, total_occurrences / broadcast_words)
        vocabulary = _Vocabulary(counts, is_frequent, vector_words)
        encoded = scratch.table(_encode(texts, vocabulary))

        model = LogBilinear(
            vocabulary.masses, vocabulary.classes, vocabulary.endings, dimensions
        )
        shards = max(1, math.ceil(vocabulary.tokens / merges / shard_tokens))
        sharded = encoded.where("NOT held_out").selectExpr(
            f"int(pmod(xxhash64(doc_id), {merges * shards})) AS shard",
            "doc_id",
            "words",
        )
        for round_index in range(merges):
            _train(
                model,
                sharded.where(f"shard DIV {shards} = {round_index}"),
                shards,
                scratch,
            )

        rare_counts = skew_safe_join(
            encoded.selectExpr("doc_id", "explode(rare) AS token"),
            counts.where(~is_frequent),
            "token",
            "inner",
        )
        rare_sums = rare_counts.groupBy("doc_id").agg(
            expr("count_if(count > 0) AS rare_known"),
            expr(f"sum(log10(count + {_SMOOTHING}D)) AS rare_logs"),
        )
        log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
        unigram_total = vocabulary.tokens + _SMOOTHING * (vocabulary.types + 1)
        model_scores = _with_model_score(encoded.drop("rare"), model)
        scores = model_scores.join(rare_sums, "doc_id", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            expr("n_known + coalesce(rare_known, 0) AS n_known"),
            lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * float(np.log10(unigram_total))).alias(
                "base_score"
            ),
            (log_counts - col("log_masses") + col("model_score")).alias("score"),
        )
        return scratch.result(scores)


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens and each text's start offset. A token is a word hash with its suffix bucket in the low bits."""
    token_chunks, lengths = [], []
    for chunk in split_batches([batch.select(["text"])], _CACHED_BYTES):
        texts = list(map(bytes.lower, chunk["text"].to_pylist()))
        hashes = [word_hashes(text.split()) for text in texts]
        token_chunks.append(
            np.concatenate(hashes) * _NUM_SUFFIXES
            + hash_word_endings(b" ".join(texts), _NUM_SUFFIXES)
        )
        lengths += map(len, hashes)
    ends = np.cumsum(lengths)
    return np.insert(
        np.concatenate(token_chunks).view(np.int64), ends, _END_TOKEN
    ), ends - lengths + np.arange(len(ends))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each ``token`` with its frequency in the training texts (``count``) and in all texts (``occurrences``)."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**23):
            tokens, starts = _tokenize(batch)
            is_training = np.repeat(
                ~batch["held_out"].to_numpy(False), np.diff(starts, append=len(tokens))
            )
            codes, unique_tokens = pd.factorize(tokens)
            counts = np.bincount(codes[is_training], minlength=len(unique_tokens))
            yield pa.record_batch(
                {
                    "token": unique_tokens,
                    "count": counts,
                    "occurrences": np.bincount(codes),
                }
            )

    partial_counts = texts.mapInArrow(
        count_batches, "token long, count long, occurrences long"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("count").alias("count"), F.sum("occurrences").alias("occurrences")
    )


class _Vocabulary:
    """Frequent-token counts and the model's words: one per token with an embedding, plus a fallback per suffix bucket.

    ``masses``, ``endings`` and ``classes`` hold each model word's sum of smoothed counts, suffix bucket and class.
    """

    def __init__(self, counts: DataFrame, is_frequent: Column, vector_words: int):
        frequent_counts = (
            counts.where(is_frequent | (col("token") == _END_TOKEN))
            .select("token", "count")
            .toArrow()
        )
        by_count = (
            frequent_counts.sort_by([("count", "descending"), ("token", "ascending")])
            .to_pandas()
            .set_index("token")
        )
        token_index = pd.Index([_END_TOKEN]).append(
            by_count.index.drop(_END_TOKEN, errors="ignore")
        )
        self._listed = token_index
        self._counts = by_count["count"].reindex(token_index, fill_value=0).to_numpy()
        self._with_vector = 1 + min(
            vector_words, np.count_nonzero(self._counts[1:] > 1)
        )
        embedded_counts = self._counts[: self._with_vector]
        embedded_suffixes = token_index[: self._with_vector].to_numpy() % _NUM_SUFFIXES

        by_suffix = counts.where("count > 0").groupBy(pmod("token", lit(_NUM_SUFFIXES)))
        token_counts, type_counts = np.zeros((2, _NUM_SUFFIXES), np.int64)
        for suffix, *totals in by_suffix.agg(F.sum("count"), count("*")).collect():
            token_counts[suffix], type_counts[suffix] = totals
        self.tokens = int(token_counts.sum())
        self.types = int(type_counts.sum())
        np.subtract.at(token_counts, embedded_suffixes, embedded_counts)
        np.subtract.at(type_counts, embedded_suffixes, embedded_counts > 0)
        # Each suffix bucket also reserves mass for one out-of-vocabulary word.
        masses = np.append(
            embedded_counts + _SMOOTHING, token_counts + _SMOOTHING * (type_counts + 1)
        )
        all_suffixes = np.append(embedded_suffixes, np.arange(_NUM_SUFFIXES))
        class_order, self.classes = _assign_word_classes(masses, all_suffixes)
        self.masses = masses[class_order]
        self.endings = all_suffixes[class_order]
        self._numbers = np.argsort(class_order)

    def read(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's model word id and training count. The count is -1 for infrequent tokens."""
        indices = self._listed.get_indexer(tokens)
        word_indices = np.where(
            (indices >= 0) & (indices < self._with_vector),
            indices,
            self._with_vector + tokens % _NUM_SUFFIXES,
        )
        return self._numbers[word_indices].astype(np.int32), np.where(
            indices >= 0, self._counts[indices], -1
        )


def _assign_word_classes(
    masses: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the words by class, and the class ids in that order.

    Each suffix bucket's words are split into bins with equal sums of square-root mass, which minimises the
    expected class size per token (Zweig and Makarychev, 2013).
    """
    groups = np.where(
        masses >= _OWN_CLASS_SHARE * masses.sum(),
        _NUM_SUFFIXES + np.arange(len(masses)),
        suffixes,
    )
    order = np.lexsort((-masses, groups))
    sqrt_masses = np.sqrt(masses[order])
    is_group_start = run_start_mask(groups[order])
    prefix_sums = np.cumsum(sqrt_masses) - sqrt_masses
    bins = (prefix_sums - np.maximum.accumulate(prefix_sums * is_group_start)) // (
        sqrt_masses.sum() / _BANDS
    )
    return order, np.cumsum(is_group_start | run_start_mask(bins)) - 1


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each document as word ids (``words``), sums over its broadcast counts, and ``rare`` tokens left to join."""
    broadcast_vocabulary = SharedBroadcast(texts.sparkSession, vocabulary)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = broadcast_vocabulary.load()
        log_masses = np.log10(local_vocabulary.masses)
        for batch in split_batches(batches, 2**20):
            tokens, starts = _tokenize(batch)
            word_ids, counts = local_vocabulary.read(tokens)
            is_rare = counts < 0
            rare_ends = np.cumsum(np.add.reduceat(is_rare, starts, dtype=np.int64))
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(starts, append=len(tokens)),
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "log_counts": np.add.reduceat(
                    np.log10(np.where(is_rare, 1, counts + _SMOOTHING)), starts
                ),
                "log_masses": np.add.reduceat(log_masses[word_ids], starts),
                "words": [text.tobytes() for text in np.split(word_ids, starts[1:])],
                "rare": pa.ListArray.from_arrays(
                    np.append(0, rare_ends), tokens[is_rare]
                ),
            }
            yield pa.record_batch(columns)

    sums_schema = "n_tokens long, n_known long, log_counts double, log_masses double"
    return texts.mapInArrow(
        encode_batches,
        f"doc_id long, held_out boolean, {sums_schema}, words binary, rare array<long>",
    )


def _build_trigrams(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one trigram per word of the encoded texts, left-padded with end tokens, and each text's start offset."""
    sequences = [np.frombuffer(text, np.int32) for text in texts.to_pylist()]
    lengths = np.array([len(sequence) for sequence in sequences])
    word_ids = np.concatenate(sequences)
    starts = np.cumsum(lengths) - lengths
    trigrams = np.stack([np.roll(word_ids, shift) for shift in (2, 1, 0)], axis=1)
    trigrams[starts, 0] = word_ids[-1]
    return trigrams, starts


def _train(
    model: LogBilinear, texts: DataFrame, shards: int, scratch: ScratchTables
) -> None:
    """Train a model replica on each shard, then apply the weighted mean of their updates to ``model`` in place.

    Each row's updates are weighted by the shards' squared gradients, so a word seen in one shard keeps its full update.
    """
    broadcast_model = SharedBroadcast(texts.sparkSession, model)
    schema = "block long, shard long, sums binary"

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        local_model = broadcast_model.load()
        initial_vectors = local_model.vectors.copy()
        initial_squares = local_model.squares.copy()
        local_model.train(
            _build_trigrams(shard.sort_by("doc_id")["words"])[0],
            np.random.default_rng(shard_id),
        )
        weights = (local_model.squares - initial_squares)[:, None]
        sums = np.hstack(
            [weights, weights**2, weights * (local_model.vectors - initial_vectors)]
        )
        block_starts = range(0, len(sums), _BLOCK_ROWS)
        blocks = [sums[start : start + _BLOCK_ROWS].tobytes() for start in block_starts]
        return pa.table(
            {
                "block": block_starts,
                "shard": [shard_id % shards] * len(block_starts),
                "sums": blocks,
            }
        )

    def average_updates(block_updates: pa.Table) -> pa.Table:
        blocks = [
            np.frombuffer(block, np.float32)
            for block in block_updates.sort_by("shard")["sums"].to_pylist()
        ]
        group_keys = {
            "block": block_updates["block"][:1],
            "shard": [block_updates["shard"][0].as_py() // _FAN_IN],
        }
        return pa.table(group_keys | {"sums": [np.mean(blocks, axis=0).tobytes()]})

    # Shards are small but compute-heavy, so repartition explicitly to stop Spark from coalescing them into one task.
    updates = (
        texts.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
    )
    remaining_shards = shards
    while remaining_shards > 1:
        updates = updates.groupBy("block", expr(f"shard DIV {_FAN_IN}")).applyInArrow(
            average_updates, schema
        )
        remaining_shards = math.ceil(remaining_shards / _FAN_IN)
    if merged := b"".join(
        scratch.table(updates).toArrow().sort_by("block")["sums"].to_pylist()
    ):
        sums = np.frombuffer(merged, np.float32).reshape(len(model.vectors), -1)
        means = sums[:, 1:] / np.maximum(sums[:, :1], np.finfo(np.float32).tiny)
        model.squares += means[:, 0]
        model.vectors += means[:, 1:]


def _with_model_score(encoded: DataFrame, model: LogBilinear) -> DataFrame:
    """Replace ``words`` with ``model_score``, their log10 probability under the model."""
    broadcast_model = SharedBroadcast(encoded.sparkSession, model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.load()
        for batch in split_batches(batches):
            trigrams, starts = _build_trigrams(batch["words"])
            scores = np.add.reduceat(
                local_model.log_probabilities(trigrams), starts
            ) / np.log(10)
            yield batch.drop_columns("words").append_column(
                "model_score", pa.array(scores)
            )

    return encoded.mapInArrow(
        score_batches, f"{encoded.drop('words').schema.toDDL()}, model_score double"
    )
