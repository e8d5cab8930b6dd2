"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 12
FEW_SPLITS_THRESHOLD = 8


def get_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with defaults tuned for the jobs. The defaults do not affect results."""
    builder = SparkSession.builder.appName("eventgraph")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so small tables don't leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition a scan with few splits across all cores, by ``cols`` or all hashable columns.

    Spark already splits large tables, so those scans are returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > min(cores // 2, FEW_SPLITS_THRESHOLD):
        return df
    return df.repartition(cores, *(cols or hashable_columns(df)))


def hashable_columns(df: DataFrame) -> list[str]:
    """Return quoted column names, excluding columns containing maps, which Spark cannot hash."""
    return [quoted(name) for name, sql_type in df.dtypes if "map<" not in sql_type]


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return f"`{name.replace('`', '``')}`"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
