"""Project logon events onto the much smaller graphs used by the graph algorithms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, expr, inline, length

from eventgraph.scratch import store


def build_computer_graph(logons: DataFrame) -> DataFrame:
    """Materialize edges between computers ``src`` and ``dst``, with logon counts as ``weight``."""
    edges = logons.selectExpr("src_computer AS src", "dst_computer AS dst")
    return store(edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))).frame


def build_usage_graph(logons: DataFrame) -> DataFrame:
    """Materialize edges from each user (``src``) to the computers involved in their logons.

    The source user links to both computers, and the destination user to the destination computer.
    """
    column_pairs = (
        ("src_user", "src_computer"),
        ("src_user", "dst_computer"),
        ("dst_user", "dst_computer"),
    )
    structs = [
        expr(f"struct({user} AS src, {computer} AS dst)")
        for user, computer in column_pairs
    ]
    edges = logons.select(inline(array_distinct(array(*structs)))).dropna()
    edge_counts = edges.groupBy("src", "dst").agg(F.count("*").alias("logons"))
    return store(
        edge_counts.withColumn("weight", log_scaled_weight(col("logons")))
    ).frame


def log_scaled_weight(count: Column) -> Column:
    """Return an integer weight that increases by one each time the count doubles."""
    return length(F.bin(count)).cast("bigint")
