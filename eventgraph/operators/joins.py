"""Equi-joins that handle skewed join keys."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from eventgraph.operators.reshape import unique_column_name
from eventgraph.scratch import SizedFrame, store
from eventgraph.session import hashable_columns, get_shuffle_partitions

BROADCAST_SETTING = "spark.eventgraph.broadcastBytes"
HOT_KEY_SETTING = "spark.eventgraph.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
PARTS_PER_TASK = 4
FULL_HASH_MASK = -1
SHORT_HASH_MASK = 2**21 - 1
SALT = "_salt"

type KeySource = DataFrame | SizedFrame | HotKeys | None

logger = logging.getLogger(__name__)


def fits_broadcast(table: SizedFrame) -> bool:
    """Return whether the table's measured size is within the broadcast limit."""
    return table.size <= _memory_limit(table)


def fits_in_one_task(table: SizedFrame) -> bool:
    """Return whether the table's total row count is within the hot key threshold."""
    return table.rows <= _hot_key_threshold(table.frame.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _memory_limit(table: SizedFrame) -> int:
    return broadcast_limit(table.frame.sparkSession)


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets for each.

    ``table`` maps a key's hash (``digest``) to its bucket count (``parts``), and is None if no key
    is hot. If it is too large to broadcast, the hashes are truncated to a fixed number of bits.
    This retains every hot key, although ordinary keys that collide with one are also salted.
    Salting affects only load balancing, never the join result.
    """

    keys: Sequence[str]
    table: DataFrame | None = None
    mask: int = FULL_HASH_MASK

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], key_source: KeySource = None
    ) -> Self:
        """Estimate the hot keys of ``rows`` by sampling the key columns in one pass.

        ``key_source`` may be a cheaper DataFrame with the same keys, or precomputed hot keys.
        """
        if isinstance(key_source, cls):
            return replace(key_source, keys=keys)
        spark = rows.sparkSession
        if isinstance(key_source, SizedFrame):
            return (
                cls(keys)
                if fits_in_one_task(key_source)
                else cls.of(key_source.frame, keys)
            )
        rate = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / _hot_key_threshold(spark))
        sample = (
            (rows if key_source is None else key_source)
            .select(*keys)
            .sample(fraction=rate, seed=0)
        )
        key_counts = sample.groupBy(*keys).agg(count("*").alias("_seen"))
        num_partitions = ceil(rate * get_shuffle_partitions(spark))
        return cls.counted(
            key_counts.coalesce(num_partitions), keys, col("_seen") / rate
        )

    @classmethod
    def counted(cls, counts: DataFrame, keys: Sequence[str], rows: Column) -> Self:
        """Find hot keys from precomputed counts, where ``rows`` is each key's row count."""
        spark = counts.sparkSession
        cap = lit(PARTS_PER_TASK * get_shuffle_partitions(spark))
        buckets = (
            least(F.ceil(rows / _hot_key_threshold(spark)), cap)
            .cast("int")
            .alias("parts")
        )
        hot = store(
            counts.select(xxhash64(*keys).alias("digest"), buckets).where("parts > 1")
        )
        logger.info("Found %d hot keys of %s", hot.rows, keys)
        if not hot.rows:
            hot.discard()
            return cls(keys)
        if fits_broadcast(hot):
            return cls(keys, hot.frame)
        truncated = hot.frame.groupBy(
            col("digest").bitwiseAND(SHORT_HASH_MASK).alias("digest")
        )
        return cls(keys, truncated.agg(F.max("parts").alias("parts")), SHORT_HASH_MASK)

    def with_parts(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the salt bucket count for each row's key, or a constant 1 if no key is hot."""
        if self.table is None:
            return rows.withColumn(output_col, lit(1))
        hash_col = unique_column_name(rows, "_digest")
        condition = xxhash64(*self.keys).bitwiseAND(self.mask) == col(hash_col)
        joined = rows.join(
            broadcast(self.table.toDF(hash_col, output_col)), condition, "left"
        )
        return joined.drop(hash_col).withColumn(
            output_col, coalesce(output_col, lit(1))
        )

    def scatter(self, rows: DataFrame, salt_col: str = SALT) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the row's hash and input partition, so duplicate rows are spread
        across buckets and a retried task produces the same salts.
        """
        if self.table is None:
            return rows.withColumn(salt_col, lit(0))
        hashed = F.hash(*hashable_columns(rows)).cast("bigint") + spark_partition_id()
        return self.with_parts(rows, salt_col).withColumn(
            salt_col, pmod(hashed, col(salt_col))
        )

    def replicate(self, rows: DataFrame, salt_col: str = SALT) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if self.table is None:
            return rows.withColumn(salt_col, lit(0))
        all_salts = explode(sequence(lit(0), col(salt_col) - 1))
        return self.with_parts(rows, salt_col).withColumn(salt_col, all_salts)


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: KeySource = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key (inner, left, semi or anti).

    The table is broadcast if its measured size allows; otherwise :func:`shuffled_lookup` is used.
    For semi and anti joins, the table may contain any number of duplicate keys.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table.frame), list(keys), how)
    return shuffled_lookup(rows, table, keys, how, key_source)


def shuffled_lookup(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: KeySource = None,
) -> DataFrame:
    """Run a :func:`lookup` as a shuffle join, salting the hot keys of ``rows``.

    ``key_source`` may be precomputed hot keys, or a cheaper DataFrame with the same keys to detect
    them from, such as the scan upstream of a chain of lookups.
    """
    hot_keys = HotKeys.of(rows, keys, key_source)
    salt = unique_column_name(rows, SALT)
    if how in ("semi", "anti"):
        table = table.select(*keys).distinct()
    return (
        hot_keys.scatter(rows, salt)
        .join(_prepare_salted_join_side(table, hot_keys, salt), [*keys, salt], how)
        .drop(salt)
    )


def _prepare_salted_join_side(
    table: SizedFrame, hot_keys: HotKeys, salt: str = SALT
) -> DataFrame:
    """Prepare the table as the replicated side of a salted join.

    A shuffle hash join avoids sorting when each partition of the table fits in memory. Either hint
    also stops Spark from broadcasting a large table because its compressed files look small.
    """
    partition_bytes = table.size / get_shuffle_partitions(table.frame.sparkSession)
    strategy = "shuffle_hash" if partition_bytes <= _memory_limit(table) else "merge"
    return hot_keys.replicate(table.frame, salt).hint(strategy)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], key_source: KeySource = None, **aggs: Column
) -> DataFrame:
    """Add per-key aggregates to each row, shuffling the rows only once.

    Ordinary keys use a window. Hot keys use partial aggregation and are joined back to avoid
    skewed tasks. Keys must be non-null, and ``rows`` should be cheap to read again.
    """
    hot_keys = HotKeys.of(rows, keys, key_source)
    buckets_col = unique_column_name(rows, "_parts")
    with_buckets = hot_keys.with_parts(rows, buckets_col)
    is_hot = col(buckets_col) > 1
    window_aggs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggs.items()
    }
    ordinary_df = with_buckets.where(~is_hot).drop(buckets_col).withColumns(window_aggs)
    if hot_keys.table is None:
        return ordinary_df
    hot_df = with_buckets.where(is_hot).drop(buckets_col)
    hot_aggs = store(
        hot_df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])
    )
    return ordinary_df.unionByName(lookup(hot_df, hot_aggs, keys, key_source=hot_keys))


def left_join_children(
    parents: SizedFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join parents to their children, allowing any number of children per parent.

    Spark cannot split skewed partitions on the nullable side of an outer join, so the children are
    inner-joined to their parents and unioned with the unmatched parents.
    """
    unmatched = parents.frame.join(
        children.select(*keys).distinct(), list(keys), "anti"
    )
    return unmatched.unionByName(
        lookup(children, parents, keys), allowMissingColumns=True
    )


class IterativeLookup:
    """A repeated :func:`lookup` of the same rows against a different table in each iteration.

    Every broadcast passes through the driver, so all tables share a single broadcast limit. Within
    that budget, the rows are never shuffled. Beyond it they are salted, repartitioned and cached
    once, and only the lookup tables are shuffled.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._sent = 0
        self._hot: HotKeys | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, table: SizedFrame) -> DataFrame:
        """Inner-join the rows to ``table``."""
        if self._sent + table.size <= _memory_limit(table):
            self._sent += table.size
            return self._rows.join(broadcast(table.frame), self._keys)
        join_keys = [*self._keys, SALT]
        if self._placed is None:
            self._hot = HotKeys.of(self._rows, self._keys)
            num_partitions = get_shuffle_partitions(self._rows.sparkSession)
            partitioned = self._hot.scatter(self._rows).repartition(
                num_partitions, *join_keys
            )
            self._placed = partitioned.sortWithinPartitions(*join_keys).persist()
        return self._placed.join(
            _prepare_salted_join_side(table, self._hot), join_keys
        ).drop(SALT)
