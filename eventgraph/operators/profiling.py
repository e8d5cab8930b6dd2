"""Profile a table's column values and duplicate rows."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from eventgraph.operators.reshape import stack

type Condition = Callable[[Column], Column]


def profile_columns(
    df: DataFrame,
    conditions: Mapping[str, Condition],
    string_conditions: Mapping[str, Condition] | None = None,
) -> DataFrame:
    """Compute ``row_count`` and each condition's match count per ``column_name``, in one pass.

    ``string_conditions`` apply only to string columns and report 0 for other types.
    """
    string_conditions = string_conditions or {}
    column_profiles = []
    for field in df.schema:
        value, is_string = col(f"`{field.name}`"), isinstance(
            field.dataType, StringType
        )
        counts = {
            name: count_if(condition(value)) for name, condition in conditions.items()
        }
        for name, condition in string_conditions.items():
            counts[name] = (
                count_if(condition(value)) if is_string else lit(0).cast("bigint")
            )
        columns = {"column_name": lit(field.name), "row_count": F.count("*"), **counts}
        column_profiles.append(
            struct(*[column.alias(name) for name, column in columns.items()])
        )
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def is_unexpected_value(column: str, allowed_values: Collection[str]) -> Column:
    """Return whether a value is not in ``allowed_values``. Nulls do not count as unexpected."""
    return ~col(column).isin(list(allowed_values))


def permille(numerator: Column, denominator: Column) -> Column:
    """Return the ratio in thousandths, rounded down, or null if the denominator is zero."""
    return call_function("div", numerator * 1000, nullif(denominator, lit(0)))


def profile_duplicates(
    df: DataFrame, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row of duplicate counts: total ``rows``, ``repeated_groups`` and ``surplus_rows``.

    ``conditions`` adds the number of rows that match each condition, without another scan.
    """
    count = col("_copies")
    metrics = {
        "rows": count,
        "repeated_groups": when(count > 1, 1),
        "surplus_rows": count - 1,
    }
    metrics |= {
        name: when(condition, count) for name, condition in (conditions or {}).items()
    }
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return groups.agg(
        *[zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()]
    )


def add_deduplication_advice(profile: DataFrame, dedup_enabled: bool) -> DataFrame:
    """Flag missing or unnecessary deduplication in a :func:`profile_duplicates` result."""
    has_duplicates = col("repeated_groups") > 0
    return profile.withColumns(
        {
            "collapse_missing": has_duplicates & lit(not dedup_enabled),
            "collapse_needless": ~has_duplicates & lit(dedup_enabled),
        }
    )


def value_counts(
    df: DataFrame, columns: Collection[str], *aggregates: Column
) -> DataFrame:
    """Compute ``row_count`` and aggregates per ``column_name`` and ``value``, including nulls."""
    projections = [{"column_name": lit(name), "value": col(name)} for name in columns]
    grouped = stack(df, projections, keep=["*"]).groupBy("column_name", "value")
    return grouped.agg(F.count("*").alias("row_count"), *aggregates)
