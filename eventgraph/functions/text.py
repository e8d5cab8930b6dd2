"""Column expressions for splitting user names and for parsing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, get, size, split, when

DEFAULT_SEPARATOR = "@"


def split_user_name(
    name: Column | str, separator: str = DEFAULT_SEPARATOR
) -> dict[str, Column]:
    """Split a name into login and domain at the first regex match; both are null if no match."""
    parts = split(name, separator, 2)
    return {"login": when(size(parts) == 2, get(parts, 0)), "domain": get(parts, 1)}


def parse_strict_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``; null if invalid or out of range.

    A cast alone would also accept surrounding whitespace.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(sql_type))


def format_decimal(number: Column, scale: int) -> Column:
    """Format to ``scale`` decimal places, rounding half away from zero; null if not finite."""
    exact = number.try_cast(f"decimal(38, {scale})").cast("string")
    overflow_fallback = format_string(f"%.{scale}f", number.cast("double"))
    return when(F.abs(number) < float("inf"), coalesce(exact, overflow_fallback))
