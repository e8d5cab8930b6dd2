"""Overflow-safe sums of bigint columns, so one corrupt row cannot fail an aggregation.

Values are summed exactly as wide decimals, and only the final total is cast back to bigint.
Every total that fits in 64 bits is therefore exact, regardless of row order or other groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

WIDE_DECIMAL_TYPE = "decimal(38, 0)"
LEAST, GREATEST = -(2**63), 2**63 - 1


def widened(rows: DataFrame, *amounts: str) -> DataFrame:
    """Cast the given integer columns to wide decimals so they can be summed without overflow."""
    return rows.withColumns(
        {name: col(name).cast(WIDE_DECIMAL_TYPE) for name in amounts}
    )


def narrowed(rows: DataFrame, *totals: str) -> DataFrame:
    """Cast totals back to bigint, clamping out-of-range values and preserving nulls."""
    return rows.withColumns({name: _clamp_to_bigint(col(name)) for name in totals})


def _clamp_to_bigint(total: Column) -> Column:
    clamped = when(total > GREATEST, GREATEST).when(total < LEAST, LEAST)
    return clamped.otherwise(total.cast("bigint"))
