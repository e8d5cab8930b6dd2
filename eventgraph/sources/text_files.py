"""Read lines from plain and compressed text files while avoiding task skew.

Spark splits plain files automatically, but a gzip file is decompressed by a single task. Lines from
large compressed files are therefore repartitioned before parsing; other files are not shuffled.
"""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    monotonically_increasing_id,
    when,
    xxhash64,
)

UNSPLITTABLE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst)$"
# Approximate ratio of uncompressed to compressed size for logs and RDF.
COMPRESSION_RATIO = 8
MIN_TASK_BYTES = 4 * 1024 * 1024
MAX_TASK_BYTES = 128 * 1024 * 1024
# Shuffling costs about as much as parsing, so it only pays off for files that span several tasks.
SHUFFLE_TASK_THRESHOLD = 3
LINES_PER_CHUNK = 512


def read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``line_text`` and ``file_id`` for every line in the given files, folders or globs."""
    is_compressed = col("_metadata.file_name").rlike(UNSPLITTABLE_PATTERN)
    text_bytes = col("_metadata.file_size") * when(
        is_compressed, COMPRESSION_RATIO
    ).otherwise(1)
    listing = _read_file_listing(spark, paths)
    scan = spark.read.text(list(paths))
    columns = (col("value").alias("line_text"), _file_id())
    total_bytes, largest_bytes = listing.agg(
        F.sum(text_bytes), F.max(when(is_compressed, text_bytes))
    ).first()
    bytes_per_core = (total_bytes or 0) // spark.sparkContext.defaultParallelism
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    # Large files need no shuffle if there are enough of them to keep every core busy.
    shuffle_threshold = SHUFFLE_TASK_THRESHOLD * max(task_bytes, bytes_per_core)
    if (largest_bytes or 0) <= shuffle_threshold:
        return scan.select(*columns)
    is_oversized = is_compressed & (text_bytes > shuffle_threshold)
    num_partitions = ceil(
        listing.where(is_oversized).agg(F.sum(text_bytes)).first()[0] / task_bytes
    )
    # Partition by chunk so adjacent lines stay together and duplicate lines don't cause skew. Read
    # order is deterministic, so a retried task sends each line to the same partition.
    chunk_id = floor(monotonically_increasing_id() / LINES_PER_CHUNK)
    repartitioned = (
        scan.where(is_oversized).select(*columns).repartition(num_partitions, chunk_id)
    )
    return scan.where(~is_oversized).select(*columns).unionByName(repartitioned)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``file_id`` of the files that :func:`read_text` would read."""
    return _read_file_listing(spark, paths).select("path", _file_id())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _read_file_listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(list(paths))


def _file_id() -> Column:
    return xxhash64("_metadata.file_name", "_metadata.file_size").alias("file_id")
