"""Jobs that run the corpus operators on a directory of Parquet tables with production settings.

Each job reports on a whole table. Texts and token ids are reduced to digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct, try_sum

from zonewise.llm.corpus import in_first_fold, read_table
from zonewise.llm.embedding_dedup import cluster_embeddings
from zonewise.llm.jaccard_join import cluster_near_duplicates
from zonewise.llm.language_model import score_documents
from zonewise.llm.main_text import extract_main_text
from zonewise.llm.mixing import plan_mix
from zonewise.llm.packing import pack_documents, get_tokenizer_path
from zonewise.llm.permutation_index import PermutationIndex
from zonewise.llm.quality import QualityClassifier
from zonewise.llm.suffix_arrays import remove_repeated_bytes
from zonewise.llm.suffix_trees import remove_repeated_words
from zonewise.llm.vector_codes import ProductQuantizer
from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.workspace import materialize

MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
_LANGUAGE_MODEL_FOLDS = 10
_QUALITY_FOLDS = 5
_QUERY_ID_MODULUS = 20


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document, and report counts and a digest per document."""
    cleaned_df = remove_repeated_words(read_table(spark, folder, "documents"))
    return cleaned_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 90% of the documents."""
    return score_documents(
        read_table(spark, folder, "documents"), in_first_fold(_LANGUAGE_MODEL_FOLDS)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each document chunk."""
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"), get_tokenizer_path()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that also start at an earlier offset, and report counts and a digest per document."""
    cleaned_df = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cleaned_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 5, 2, 1 and a budget of 150% of all words."""
    plan_df = plan_mix(
        read_table(spark, folder, "documents"), MIX_WEIGHTS, volume=MIX_VOLUME
    )
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def fit_quality_classifier(documents: DataFrame, folder: str) -> QualityClassifier:
    """Train a classifier for ``documents`` on the labels in ``folder``, holding out 20% of them."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return QualityClassifier.fit(
        documents, labels.filter(~in_first_fold(_QUALITY_FOLDS))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents")
    scores_df = fit_quality_classifier(documents, folder).score(documents)
    return scores_df.select(
        "doc_id", in_first_fold(_QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine threshold of 0.98."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(f"vec_id % {_QUERY_ID_MODULUS} = 0")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's product quantization code, its error, and the total error for its label.

    Codes use 8 subspaces with 16 centroids each. Null labels are totalled as one group.
    """
    embeddings = read_table(spark, folder, "embeddings")
    quantizer = ProductQuantizer.fit(embeddings)
    # Wrap the label in a struct to make the join null-safe.
    codes_df = materialize(
        quantizer.encode(embeddings, ("vec_id", "label"))
    ).withColumn("label", struct("label"))
    label_errors_df = codes_df.groupBy("label").agg(
        try_sum("error").alias("label_error")
    )
    return skew_safe_join(
        codes_df, label_errors_df, "label", "inner", find_hot_keys(codes_df, "label")
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{quantizer.digest()}' AS codebooks_sha256",
    )
