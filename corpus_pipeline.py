"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Every stage except the last preserves its input columns, regardless of how any extra columns are named.
Null text is treated as empty, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from zonewise.llm.corpus import read_table
from zonewise.llm.jaccard_join import drop_near_duplicates
from zonewise.llm.mixing import mix_sources
from zonewise.llm.packing import add_copy_numbers, pack_documents, get_tokenizer_path
from zonewise.llm.queries import MIX_VOLUME, MIX_WEIGHTS, fit_quality_classifier
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.suffix_arrays import strip_repeated_bytes

# By the last stage the executor heaps have reached their maximum size, leaving less memory for Python workers.
_TOKENIZER_BATCH_BYTES = 2**23


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Duplicate rows and rows with a null ID are scored as usual."""
    return fit_quality_classifier(docs, sf_dir).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Rows that share an ID are deduplicated to the one with the maximum text value. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, recompute ``n_chars``, and drop documents this leaves blank.

    Rows that share an ID are deduplicated to the one with the maximum text value. Rows with a null ID are dropped.
    """
    stripped_df = strip_repeated_bytes(docs)
    return (
        stripped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped_df
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row up to twice so that every source, including null, meets its target. Copies keep their ID."""
    return mix_sources(docs, MIX_WEIGHTS, volume=MIX_VOLUME)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates and null IDs, into pieces keyed by ``doc_id, copy, start``."""
    pieces_df = pack_documents(
        add_copy_numbers(docs),
        get_tokenizer_path(),
        copy="copy",
        batch_bytes=_TOKENIZER_BATCH_BYTES,
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))
