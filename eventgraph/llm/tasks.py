"""Helpers for running NumPy code in Spark tasks on size-bounded blocks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import eventgraph
from eventgraph.llm.arrays import lengths_to_offsets
from eventgraph.scratch import new_scratch_path
from eventgraph.sources import files

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
BLOCK_BYTES = 500_000

type Batches = Iterator[pa.RecordBatch]

_initialised_contexts: WeakSet[SparkContext] = WeakSet()


def to_valid_text(column: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def text_digest(column: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest that identifies a text by its content."""
    return unhex(sha2(to_valid_text(column), 256))


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of a string or list array with at most ``block_size`` bytes or elements each.

    A value that exceeds the limit gets its own block and is never split.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def map_batches(
    func: Callable[..., pa.Array], return_type: str | pa.DataType, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. It must have Arrow array type hints.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each reference.
    """
    _prepare_session(SparkSession.active())
    spark_type = (
        return_type if isinstance(return_type, str) else from_arrow_type(return_type)
    )
    return arrow_udf(func, spark_type).asNondeterministic()(*columns)


def map_blocks(
    func: Callable[..., pa.Array],
    values: Column,
    return_type: str | pa.DataType,
    block_size: int = BLOCK_BYTES,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` to size-bounded blocks of a string or list column.

    Columns in ``beside`` are sliced to the same rows and passed as additional arguments.
    """

    def apply_to_blocks(*batch: pa.Array) -> pa.Array:
        blocks = (
            [column[block] for column in batch]
            for block in iter_block_slices(batch[0], block_size)
        )
        return pa.concat_arrays([func(*columns) for columns in blocks])

    return map_batches(apply_to_blocks, return_type, values, *beside)


def map_partitions(
    func: Callable[[Batches], Batches], df: DataFrame, schema: str | pa.Schema
) -> DataFrame:
    """Apply ``func`` to the iterator of Arrow record batches in each partition."""
    _prepare_session(df.sparkSession)
    spark_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused and would otherwise hold this task's peak memory in all later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, spark_schema)


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit if it is unset, and ship this package to the executors."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    if spark.sparkContext in _initialised_contexts:
        return
    package_dir = Path(eventgraph.__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'code')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _initialised_contexts.add(spark.sparkContext)
