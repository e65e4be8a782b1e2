"""Helpers for reading file streams and committing each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokewise.operators.reshape import union_by_name
from spokewise.sources import schemas
from spokewise.sources.files import HadoopFileSystem, escape_glob
from spokewise.sources.store import Store


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with the given ``schema``."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source needs a directory or a glob, so convert a single file to a glob that matches only that file.
        folder, separator, file_name = escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def build_store_writer(
    store: Store, process_batch: Callable[..., object], **streams: DataFrame
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(txn, **batches)`` per micro-batch, with new rows keyed by stream name.

    The batch ID is committed atomically with the table changes. If Spark replays a batch after a restart,
    it is either skipped as already committed or applied to the unchanged tables. The checkpoint is kept
    in the store, so the store must not be shared with another job.
    """
    tagged_stream = union_by_name(
        *[df.select(F.struct("*").alias(name)) for name, df in streams.items()]
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = [
            store.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if store.current().notes.get("stream_batch") == idempotency_key:
            return
        with store.commit() as txn:
            process_batch(
                txn,
                **{
                    name: batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
                    for name in streams
                },
            )
            txn.notes["stream_batch"] = idempotency_key

    return tagged_stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_stream"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available files, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
