"""A time-partitioned Parquet table with partition pruning for range reads."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eventgraph.functions.times import HOUR, period_index
from eventgraph.sources import files

LAYOUT_FILE = "layout.json"


def write_time_store(
    events: DataFrame,
    folder: str,
    period_seconds: int = HOUR,
    time_col: str = "event_time",
) -> None:
    """Write events partitioned by period and sorted by time within each partition.

    Rebalancing writes a small period to a single file and splits a large one across many tasks.
    """
    with_period = events.withColumn("period", period_index(time_col, period_seconds))
    sorted_events = with_period.hint("rebalance", "period").sortWithinPartitions(
        "period", time_col
    )
    sorted_events.write.partitionBy("period").parquet(
        f"{folder}/events", mode="overwrite"
    )
    layout = {
        "time": time_col,
        "period_seconds": period_seconds,
        "schema": with_period.schema.jsonValue(),
    }
    files.write_text(events.sparkSession, f"{folder}/{LAYOUT_FILE}", json.dumps(layout))


def read_time_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the stored events from time ``start`` (inclusive) to ``stop`` (exclusive)."""
    layout = json.loads(files.read_text(spark, f"{folder}/{LAYOUT_FILE}"))
    period_seconds = layout["period_seconds"]
    events = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(
        f"{folder}/events"
    )
    partition_filter = col("period").between(
        start // period_seconds, (stop - 1) // period_seconds
    )
    return events.where(
        partition_filter & col(layout["time"]).between(start, stop - 1)
    ).drop("period")
