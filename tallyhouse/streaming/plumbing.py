"""File sources and exactly-once sinks shared by the streaming jobs."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.files import Files
from tallyhouse.sources.schemas import Source
from tallyhouse.sources.store import Draft, Store

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BYTES_PER_BATCH = 64 * 2**30

# Number of its own store versions a job retains for readers still using an older snapshot.
RETAINED_VERSIONS = 5

# Compaction fan-in: this many segments, each covering the same number of batches, merge into one.
PIECES_PER_MERGE = 8

# Disable fallocate, or RocksDB preallocates about 70 MB of disk per state store per partition.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the source's schema."""
    reader = spark.readStream.schema(source.schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)


def writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that triggers every ``interval``, or uses ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Apply each micro-batch to a store exactly once using ``process_batch``.

    The batch id is committed atomically with the tables, which makes writes idempotent: an already
    committed batch that Spark replays after a restart leaves the store unchanged.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get("batch_id", -1):
            return _drain_batch(batch_df)
        with store.draft() as draft:
            process_batch(batch_df, draft)
            draft.notes["batch_id"] = batch_id
        store.discard_own_history(RETAINED_VERSIONS)

    sink = writer(stream, f"{store.root}/_checkpoint", interval)
    return sink.outputMode(output_mode).foreachBatch(commit_batch).start()


def stage_reduced_stream(
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    staging_dir: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, DataFrame]:
    """Apply ``reduce`` to each micro-batch and stage the results exactly once as a new stream.

    Spark allows only one update-mode aggregation per query; staging lets several be chained. Each
    result is written to a temporary directory and then renamed, so it appears atomically. Without
    an ``interval``, this blocks until the query finishes so that the new stream sees all the data.
    """
    files = Files(stream.sparkSession)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        if files.exists(batch_path := f"{staging_dir}/batch-{batch_id}"):
            return _drain_batch(batch_df)
        reduce(batch_df).write.parquet(
            temp_path := f"{staging_dir}/pending-{uuid.uuid4().hex}"
        )
        files.rename(temp_path, batch_path)

    sink = writer(stream, f"{staging_dir}/_checkpoint", interval)
    query = sink.outputMode("update").foreachBatch(stage_batch).start()
    if not interval:
        query.awaitTermination()
    reader = stream.sparkSession.readStream.schema(reduce(stream).schema)
    return query, reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(
        f"{staging_dir}/batch-*"
    )


def add_to_totals(
    draft: Draft,
    table: str,
    deltas_df: DataFrame,
    keys: Sequence[str],
    **agg_overrides: Column,
) -> DataFrame:
    """Merge batch metrics into stored totals by key; ``agg_overrides`` replace the default sum."""
    if table in draft.tables:
        deltas_df = deltas_df.unionByName(draft.read(table))
    aggs = {
        name: F.sum(name) for name in deltas_df.columns if name not in keys
    } | agg_overrides
    totals_df = deltas_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return draft.write(table, totals_df)


def append_compacted(
    draft: Draft, table: str, rows: DataFrame, reduce: Callable[[DataFrame], DataFrame]
) -> None:
    """Append a batch's rows and run tiered compaction, merging same-tier segments with ``reduce``.

    Rewrites per row and segments per read both grow logarithmically with the number of batches.
    """
    draft.append(table, rows)
    batch_count = draft.notes[f"{table}_batches"] = (
        draft.notes.get(f"{table}_batches", 0) + 1
    )
    while batch_count % PIECES_PER_MERGE == 0:
        draft.merge_last(table, PIECES_PER_MERGE, reduce)
        batch_count //= PIECES_PER_MERGE


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Default queries started in this block to off-heap RocksDB state; session settings win."""
    unset_keys = [
        name for name in _ROCKSDB_STATE_SETTINGS if not spark.conf.get(name, None)
    ]
    for name in unset_keys:
        spark.conf.set(name, _ROCKSDB_STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def _drain_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink; stateful operators commit only after it is read."""
    batch_df.write.format("noop").mode("append").save()
