"""Deduplicate or retain rows that are identical in every column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, nullif

OCCURRENCES = "occurrences"


def collapse(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add an ``occurrences`` count, which is null for rows that occur once.

    Partial aggregation combines duplicates before the shuffle, so even a heavily repeated row is
    shuffled at most once per input partition.
    """
    return df.groupBy(*df.columns).agg(nullif(count("*"), lit(1)).alias(OCCURRENCES))


def keep_duplicates(df: DataFrame) -> DataFrame:
    """Add a null ``occurrences`` column to match the :func:`collapse` schema without a shuffle."""
    return df.withColumn(OCCURRENCES, lit(None).cast("bigint"))
