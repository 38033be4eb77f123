"""Helpers for reading source tables as file streams and writing their micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from zonewise.functions.calendar import Period
from zonewise.operators.columns import to_ddl
from zonewise.plans.current import IncrementalTable
from zonewise.session import rebind_to_session
from zonewise.sources.catalog import SCHEMAS, Sources
from zonewise.sources.files import escape_glob

FILES_PER_BATCH = 1000

# Late rows must not be dropped, so state is never evicted. Use RocksDB to keep it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_streaming_tables(
    sources: Sources, files_per_batch: int, *tables: str
) -> Sources:
    """Return ``sources`` with the given tables read as streams using their declared schemas."""

    def read_stream(table: str) -> DataFrame:
        reader = sources.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if catalog_name := sources.catalog_name(table):
            return reader.table(catalog_name)
        # Use a glob pattern, because the streaming file source otherwise rejects a path to a single file.
        pattern = f"{escape_glob(sources.location)}/{{{table}}}.parquet"
        return reader.schema(to_ddl(SCHEMAS[table])).parquet(pattern)

    return sources.replacing(**{table: read_stream(table) for table in tables})


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them before
    the shuffle, and the batch timestamp, which is stable across replays, distinguishes new rows from earlier ones.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        expr("min(_batch_time) = max(_batch_time) AS _new")
    )
    return flagged.filter("_new").drop("_new")


def catch_up(
    stream: DataFrame,
    output: str,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all data that has arrived since the last run to ``write_batch`` in micro-batches, then stop.

    Offsets and state are checkpointed under ``output``, alongside the output tables. After an interruption, the
    last batch is replayed with the same ID, which stored tables use to skip it. For a stateful stream,
    ``write_batch`` must consume the whole batch exactly once, even on replay, by materializing it first.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebind to the caller's session, because the stream's session has adaptive query execution disabled.
        write_batch(rebind_to_session(spark, batch_df), batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _temporary_conf_defaults(spark, _STATE_STORE_CONF):
        query = writer.start(
            checkpointLocation=f"{output}/_checkpoints/{checkpoint_name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_streaming_update(
    target: IncrementalTable, sources: Sources, period: Period, files_per_batch: int
) -> DataFrame:
    """Stream new facts into the target's fact log, advance it to ``period`` even if none arrived, and return its rows."""

    def write_batch(facts: DataFrame, batch_id: int) -> None:
        target.ledger.record(facts, batch_id)
        target.advance(period)

    streaming_sources = with_streaming_tables(
        sources, files_per_batch, *target.FACT_TABLES
    )
    catch_up(
        target.facts(streaming_sources),
        target.table.output,
        target.table.name,
        write_batch,
    )
    target.advance(period)
    return target.table.read()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
