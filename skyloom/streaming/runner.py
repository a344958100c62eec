"""Read input tables as streams and commit each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyloom.runtime import staged
from skyloom.schemas import SCHEMAS
from skyloom.sources import files
from skyloom.sources.store import Draft, Release, open_release
from skyloom.sources.tables import READ_OPTIONS, find_table


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval.

    Without an `interval`, such as `30 seconds`, the job processes all available files and stops.
    """

    bytes_per_batch: int = 8 * 2**30
    interval: str | None = None


def read_table_stream(
    spark: SparkSession, folder: str, name: str, config: Pace
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path, file_format = find_table(spark, folder, name)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob; this glob matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.options(**READ_OPTIONS[file_format])
    return reader.load(
        path, file_format, SCHEMAS[name], maxBytesPerTrigger=config.bytes_per_batch
    )


def run_stream_to_store(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[Draft, DataFrame], None],
    config: Pace,
) -> Release:
    """Publish one release to `output_dir` per micro-batch using `write_batch`; return the latest.

    Each release records its batch ID, which makes retries idempotent: an interrupted batch is
    reprocessed from the previous release, and an already published batch is not applied twice.
    """
    spark = stream_df.sparkSession
    release = open_release(spark, output_dir)

    def publish_batch(df: DataFrame, **meta) -> None:
        nonlocal release
        draft = release.next()
        write_batch(draft, df)
        release = draft.publish(**meta)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only after a batch is fully consumed, so read replayed batches too.
        # Staging gives the batch a known size and allows AQE, which is off in the stream's session.
        with staged(batch_df, spark) as staged_df:
            if batch_id > release.meta.get("batch_id", -1):
                publish_batch(staged_df, batch_id=batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if release.number == 0:
        # No data has arrived yet; publish empty tables so readers can still query them.
        publish_batch(spark.createDataFrame([], stream_df.schema))
    return release
