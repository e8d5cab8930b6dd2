"""Build mergeable sketches without sending every input partition's sketch to one task."""

from collections.abc import Callable, Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from eventgraph.session import get_shuffle_partitions


def aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketches: Mapping[str, Column],
    merge_func: Callable[[str], Column],
) -> DataFrame:
    """Compute the ``sketches`` and the exact ``row_count`` per key.

    A key present in every input partition produces one partial sketch per partition. To avoid
    skew, these are merged in two stages: first within buckets of partitions, then across buckets.
    """
    num_buckets = 4 * isqrt(get_shuffle_partitions(df.sparkSession))
    bucketed = df.withColumn("_lane", spark_partition_id() % num_buckets).groupBy(
        *keys, "_lane"
    )
    sketch_aggs = [sketch.alias(name) for name, sketch in sketches.items()]
    merged = [merge_func(name).alias(name) for name in sketches]
    partial = bucketed.agg(count("*").alias("row_count"), *sketch_aggs)
    return partial.groupBy(*keys).agg(
        zeroifnull(F.sum("row_count")).alias("row_count"), *merged
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Spark's hashes skip nulls, so null positions are hashed too."""
    return xxhash64(*columns, *[isnull(column) for column in columns])
