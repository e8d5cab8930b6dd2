"""Read tables as streams, and write streams to their sinks with durable checkpoints."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from eventgraph.session import configured, is_local
from eventgraph.sources import files
from eventgraph.sources.logs import LogSpec, table_path
from eventgraph.streaming.tables import LiveTable

BATCH_SETTING = "spark.eventgraph.bytesPerBatch"
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
EXPIRY_COLUMN = "_expiry"
# Watermarks start at the Unix epoch, so without an offset, event times near zero would be late.
EXPIRY_OFFSET_SECONDS = 2**32

# Keep state on disk, off the heap, with changelog checkpointing. Session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that size micro-batches to the cluster and never skip old files."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(BATCH_SETTING, str(default_bytes))
    return {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession, folder: str, table: str, schema: str
) -> DataFrame:
    """Stream a table's existing and newly arriving Parquet files."""
    if not files.exists(spark, table_path(folder, table)):
        raise FileNotFoundError(
            f"There is no table to stream at {table_path(folder, table)}."
        )
    # A glob pattern allows the path to be either a single file or a folder of part files.
    pattern = f"{folder}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(spark))
        .parquet(pattern)
    )


def stream_log(spark: SparkSession, folder: str, log: LogSpec) -> DataFrame:
    """Stream a log's typed table."""
    return stream_table(spark, folder, log.table, log.schema)


def with_expiry_watermark(
    stream: DataFrame, time_col: Column, lateness: int | None, slack: int = 0
) -> DataFrame:
    """Add :data:`EXPIRY_COLUMN`; state keyed on it is evicted once the watermark passes it.

    With ``lateness``, rows up to that many seconds behind the latest event are processed, and later
    ones may be dropped. Without it, all rows are processed and state is never evicted. ``slack`` is
    the maximum number of seconds by which ``time_col`` can precede the source row's event time.
    """
    if lateness is None:
        return stream.withColumn(EXPIRY_COLUMN, lit(0))
    with_expiry = stream.withColumn(
        EXPIRY_COLUMN, timestamp_seconds(time_col + EXPIRY_OFFSET_SECONDS)
    )
    return with_expiry.withWatermark(EXPIRY_COLUMN, f"{lateness + slack + 1} seconds")


def _state_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Each partition opens its own state stores, and Spark cannot coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` sink, and a reader for the stored result.

    Tables and the checkpoint are stored under ``folder``. A job recreated with the same folder
    resumes from the checkpoint.
    """

    stream: DataFrame
    folder: str
    sink: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with any trigger that Spark supports."""
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.outputMode(self.mode).foreachBatch(self.sink)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with configured(spark, _state_settings(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_upsert_job(
    aggregated: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation into a table."""
    updates = aggregated.drop(EXPIRY_COLUMN)
    table = LiveTable(updates.sparkSession, f"{folder}/table", updates.schema, keys)
    return StreamJob(updates, folder, table.upsert, table.read, mode="update")
