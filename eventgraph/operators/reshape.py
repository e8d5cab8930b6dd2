"""Unpivot columns into rows and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.range(0).limit(0).selectExpr(*nulls)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_all`, prepending a ``label_col`` column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def stack(
    df: DataFrame,
    projections: Sequence[Mapping[str, Column]],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Emit each row once per projection, in a single scan.

    A projection maps output column names to expressions. Columns that it omits are null.
    """
    names = dict.fromkeys(name for exprs in projections for name in exprs)
    null = lit(None)
    fields = [
        [exprs.get(name, null).alias(name) for name in names] for exprs in projections
    ]
    if len(fields) == 1:
        return df.select(*keep, *fields[0])
    return df.select(*keep, inline(array(*[struct(*columns) for columns in fields])))


def expand_struct(struct_col: Column) -> Column:
    """Select the fields of a struct that is expensive to compute, such as a parsed line.

    Spark pushes filters through a plain projection, which would repeat the parsing for every field
    they reference. Using a generator blocks this predicate pushdown.
    """
    return inline(array(struct_col))


def explode_findings(df: DataFrame, name: str, *findings: Column) -> DataFrame:
    """Emit each row once per non-null finding, with the finding in the column ``name``."""
    return df.withColumn(name, explode(array(*findings))).where(col(name).isNotNull())
