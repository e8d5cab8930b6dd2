"""Assign row ids without moving all rows to a single partition."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from eventgraph.scratch import Stored, store

# monotonically_increasing_id() keeps the row number in the low bits, the partition id above them.
ROW_BITS = 33


def add_dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "node_id",
    first: int = 1,
    compact: bool = False,
) -> Stored:
    """Assign consecutive ids starting at ``first`` in ascending order, nulls first.

    The rows are range-partitioned, sorted and materialized with their row number in the partition.
    Adding the sizes of the preceding partitions gives the id. Ties are broken by input partition,
    so a large group of equal rows is spread across many partitions.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return add_consecutive_ids(sorted_df.select(*df.columns), name, first, compact)


def add_consecutive_ids(
    df: DataFrame, name: str = "node_id", first: int = 1, compact: bool = False
) -> Stored:
    """Materialize rows with consecutive ids from ``first``, in input order, without a shuffle."""
    stored = store(
        df.select(monotonically_increasing_id().alias(name), "*"),
        compact=compact,
        ranges=shiftright(F.max(name), ROW_BITS) + 1,
    )
    row_index = col(name)
    num_partitions = stored.metrics["ranges"] or 1
    if num_partitions > 1:
        partition_id = shiftright(row_index, ROW_BITS).cast("int")
        sizes = dict(stored.frame.groupBy(partition_id).count().collect())
        starts = accumulate(
            (sizes.get(index, 0) for index in range(num_partitions - 1)), initial=0
        )
        offsets = expr(f"array({', '.join(f'{start}L' for start in starts)})")
        row_index = offsets[partition_id] + row_index.bitwiseAND((1 << ROW_BITS) - 1)
    return replace(stored, frame=stored.frame.withColumn(name, row_index + first))


def add_unique_ids(df: DataFrame, name: str = "node_id", first: int = 0) -> DataFrame:
    """Assign each row a unique id of at least ``first``, with gaps and without a shuffle.

    The ids are nondeterministic: materialize the result before using them more than once.
    """
    return df.select((monotonically_increasing_id() + first).alias(name), "*")
