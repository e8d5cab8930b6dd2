"""Directed reachability: shortest paths, earliest arrival times and neighbourhood sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    xxhash64,
)

from eventgraph.algorithms.edges import add_reverse_edges
from eventgraph.operators.joins import IterativeLookup, lookup
from eventgraph.operators.reshape import union_all
from eventgraph.scratch import store, read_scratch_tables
from eventgraph.session import repartition_small_scan

# Compact the per-level tables into one when a long path produces more than this many.
MAX_UNCOMPACTED_LEVELS = 16


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops``, ``previous`` and ``path`` for each ``vertex`` reachable from ``sources``.

    Ties are broken by the smallest predecessor. Each BFS level writes only the newly visited
    vertices.
    """
    distinct_sources = sources.select("vertex").distinct()
    columns = (
        "0 AS hops",
        "nullif(vertex, vertex) AS previous",
        "array(vertex) AS path",
    )
    levels = [store(distinct_sources.selectExpr("vertex", *columns))]
    with IterativeLookup(edges, ["src"]) as outgoing:
        while (frontier := levels[-1]).rows:
            if len(levels) > MAX_UNCOMPACTED_LEVELS:
                levels = [store(read_scratch_tables(levels).frame.hint("rebalance"))]
            discovered = (
                outgoing.join(frontier.select(src="vertex"))
                .groupBy(expr("dst AS vertex"))
                .agg(F.min("src").alias("previous"))
                .join(
                    read_scratch_tables(levels).frame.select("vertex"), "vertex", "anti"
                )
            )
            parent_paths = frontier.select("hops", "path", previous="vertex")
            with_paths = lookup(discovered, parent_paths, ["previous"])
            columns = (
                "hops + 1 AS hops",
                "previous",
                "array_append(path, vertex) AS path",
            )
            levels.append(store(with_paths.selectExpr("vertex", *columns)))
    return read_scratch_tables(levels).frame


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest arrival ``time`` per reachable ``vertex``; ``seed`` flags seed times.

    ``seeds`` has ``vertex`` and ``time`` columns. An edge can be traversed only if its source was
    reached strictly before the edge's ``time``. Only vertices whose time just improved send
    messages. Edges too late to improve their destination are pruned at steps 2, 4, 8 and so on.
    """
    seed_times = seeds.groupBy("vertex").agg(F.min("time").alias("time"))
    initial_state = seed_times.selectExpr("*", "time AS seed_time", "true AS changed")
    state = store(initial_state, frontier="changed")
    step = 0
    while state.frontier.rows:
        if step > 1 and step.bit_count() == 1:
            with_arrivals = lookup(
                edges, state.select(dst="vertex", best="time"), ["dst"], "left"
            )
            edges = store(
                with_arrivals.where("best IS NULL OR time < best")
                .drop("best")
                .distinct()
            ).frame
        frontier_edges = lookup(
            edges, state.frontier.select(src="vertex", since="time"), ["src"]
        )
        messages = frontier_edges.where("time > since").selectExpr(
            "dst AS vertex", "time"
        )
        current_state = state.frame.withColumn("held", col("time"))
        next_state = (
            union_all([current_state, messages])
            .groupBy("vertex")
            .agg(
                F.min("time").alias("time"),
                F.min("seed_time").alias("seed_time"),
                expr("NOT min(time) <=> min(held) AS changed"),
            )
        )
        state = state.replaced_by(next_state, frontier="changed")
        step += 1
    return state.frame.selectExpr("vertex", "time", "time <=> seed_time AS seed")


def estimate_reach_sizes(
    edges: DataFrame, max_hops: int, precision: int = 11
) -> DataFrame:
    """Return an ``estimate`` of the vertices within ``hops`` of each ``vertex``, including itself.

    Each vertex keeps a HyperLogLog sketch of ``2 ** precision`` bytes and merges in its successors'
    sketches once per hop (Boldi, Rosa and Vigna, 2011). The default relative error is about 2.3%.
    """
    member = explode(expr("if(backward, array(src), array(src, dst))")).alias("member")
    neighbours = add_reverse_edges(edges).select(expr("src AS vertex"), member)
    initial_sketches = neighbours.groupBy("vertex").agg(
        hll_sketch_agg(xxhash64("member"), precision).alias("sketch")
    )
    cardinality = hll_sketch_estimate("sketch")
    state = store(initial_sketches.withColumn("within_1", cardinality))
    with IterativeLookup(
        repartition_small_scan(edges.select("src", "dst")), ["dst"]
    ) as incoming:
        for hops in range(2, max_hops + 1):
            messages = incoming.join(state.select("sketch", dst="vertex"))
            next_state = (
                union_all([state.frame, messages.selectExpr("src AS vertex", "sketch")])
                .groupBy("vertex")
                .agg(
                    hll_union_agg("sketch").alias("sketch"),
                    *[expr(f"max(within_{n}) AS within_{n}") for n in range(1, hops)],
                )
                .withColumn(
                    f"within_{hops}", greatest(cardinality, f"within_{hops - 1}")
                )
            )
            state = state.replaced_by(next_state)
    estimates = array(*[f"within_{hops}" for hops in range(1, max_hops + 1)])
    exploded = state.frame.select("vertex", posexplode(estimates))
    return exploded.selectExpr("vertex", "pos + 1 AS hops", "col AS estimate")
