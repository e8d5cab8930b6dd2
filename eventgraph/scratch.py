"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table there truncates its lineage and protects it from executor loss. Its size is
measured during the write, and later determines whether it can be broadcast.
"""

import tempfile
from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any, Self
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from eventgraph.session import is_local, quoted
from eventgraph.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 8
DECIMAL_BYTES = 16
VARIABLE_WIDTH_TYPES = (
    StringType | BinaryType | DecimalType | ArrayType | MapType | StructType
)
# Parquet v2 delta-encodes adjacent labels and timestamps.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list["Stored"]] = ContextVar("tables_of_call")


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with measured upper bounds on its row count and in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    def select(self, *columns: Column | str, **renames: str) -> Self:
        """Select or rename columns (``new="old"``), reducing the size bound for dropped ones."""
        aliases = [col(old).alias(new) for new, old in renames.items()]
        num_dropped = max(0, len(self.frame.columns) - len(columns) - len(aliases))
        size = self.size - self.rows * num_dropped * FIELD_BYTES
        return replace(self, frame=self.frame.select(*columns, *aliases), size=size)

    def where(self, condition: Column | str) -> Self:
        """Filter rows, keeping the existing upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def distinct(self) -> Self:
        """Deduplicate rows, keeping the existing upper bounds."""
        return replace(self, frame=self.frame.distinct())

    def summed(self, key: str, **totals: Column) -> Self:
        """Group by ``key`` and compute numeric aggregates, adding their width to the size bound."""
        aggregates = [total.alias(name) for name, total in totals.items()]
        frame = self.frame.groupBy(key).agg(*aggregates)
        return replace(
            self, frame=frame, size=self.size + self.rows * FIELD_BYTES * len(totals)
        )


@dataclass(frozen=True)
class Stored(SizedFrame):
    """A scratch table created by :func:`store`, with the metrics observed during the write."""

    metrics: Mapping[str, Any]
    frontier: SizedFrame | None
    _folder: str

    def discard(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        fs, hadoop_path = files.locate(self.frame.sparkSession, self._folder)
        fs.delete(hadoop_path, True)

    def replaced_by(
        self, next_state: DataFrame, frontier: str = "", **metrics: Column
    ) -> "Stored":
        """Materialize the next iteration's state, then delete this table."""
        stored = store(next_state, frontier, **metrics)
        self.discard()
        return stored


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="eventgraph-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's shared scratch folder, which is deleted on exit."""
    context = spark.sparkContext
    if context not in _run_folders:
        folder = f"{get_shared_folder(spark).rstrip('/')}/eventgraph-{uuid4().hex}"
        fs, hadoop_path = files.locate(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_folders[context] = folder
    return f"{_run_folders[context]}/{prefix}-{uuid4().hex}"


def store(
    frame: DataFrame,
    frontier: str = "",
    partition_by: Sequence[str] = (),
    compact: bool = False,
    **metrics: Column,
) -> Stored:
    """Write a scratch table and read it back, computing ``metrics`` in the same pass.

    Rows matching the ``frontier`` condition are also measured separately, so that an iterative
    algorithm can broadcast the small active subset of a large state. ``partition_by`` enables
    partition pruning on the given columns. ``compact`` trades a slightly slower write for much
    smaller files.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark, "table")
    metrics["_all"] = _size_aggregate(frame.schema)
    if frontier:
        metrics["_frontier"] = _size_aggregate(frame.schema, frontier)
    observation = Observation()
    observed = frame.observe(
        observation, *[value.alias(name) for name, value in metrics.items()]
    )
    writer = observed.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    if compact:
        writer = writer.options(**COMPACT_PARQUET)
    writer.parquet(folder, partitionBy=list(partition_by))
    stats = dict(observation.get)
    table = spark.read.schema(frame.schema).parquet(folder)
    active = (
        SizedFrame(table.where(frontier), *stats.pop("_frontier")) if frontier else None
    )
    stored = Stored(table, *stats.pop("_all"), stats, active, folder)
    _scoped_tables.get([]).append(stored)
    return stored


def tidy[**P, R: Stored | Sequence[Stored] | None](
    function: Callable[P, R],
) -> Callable[P, R]:
    """Decorate a function to delete the scratch tables it creates, except those it returns."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        created_tables: list[Stored] = []
        token = _scoped_tables.set(created_tables)
        try:
            result = function(*args, **kwargs)
        finally:
            _scoped_tables.reset(token)
        returned_tables = [result] if isinstance(result, Stored) else result or []
        for table in created_tables:
            if any(table._folder == returned._folder for returned in returned_tables):
                _scoped_tables.get([]).append(table)
            else:
                table.discard()
        return result

    return wrapper


def read_scratch_tables(tables: Sequence[Stored]) -> SizedFrame:
    """Read multiple scratch tables with the same schema in a single scan."""
    first = tables[0].frame
    frame = first.sparkSession.read.schema(first.schema).parquet(
        *[t._folder for t in tables]
    )
    return SizedFrame(frame, sum(t.rows for t in tables), sum(t.size for t in tables))


def measure(frame: DataFrame) -> SizedFrame:
    """Measure a DataFrame without materializing it. Use when it is cheap to recompute."""
    return SizedFrame(frame, *frame.agg(_size_aggregate(frame.schema)).first()[0])


def _size_aggregate(schema: StructType, condition: str = "") -> Column:
    """Build an aggregate expression for the row count and in-memory size in bytes."""
    size = f"{ROW_OVERHEAD_BYTES} + {_struct_size_sql(schema)}"
    if condition:
        return expr(
            f"array(count_if({condition}), coalesce(sum(if({condition}, {size}, 0)), 0))"
        )
    return expr(f"array(count(*), coalesce(sum({size}), 0))")


def _struct_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL for an upper bound on the byte size of a row, or of the struct at ``prefix``."""
    variable_fields = [
        field for field in schema if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
    ]
    sizes = [
        _value_size_sql(prefix + quoted(field.name), field.dataType)
        for field in variable_fields
    ]
    return " + ".join([f"{FIELD_BYTES * len(schema)}L", *sizes])


def _value_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        size_sql = _struct_size_sql(data_type, f"{value}.")
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size_sql = _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
    elif isinstance(data_type, ArrayType):
        size_sql = f"(array_size({value}) + 1L) * {FIELD_BYTES + 1}"
        if isinstance(data_type.elementType, VARIABLE_WIDTH_TYPES):
            element_size = _value_size_sql("_item", data_type.elementType)
            size_sql += (
                f" + aggregate({value}, 0L, (_total, _item) -> _total + {element_size})"
            )
    elif isinstance(data_type, DecimalType):
        size_sql = str(DECIMAL_BYTES)
    else:
        size_sql = f"octet_length({value})"
    return f"coalesce({size_sql} + {FIELD_BYTES}, 0)"
