"""Vertex embeddings using fast random projection (FastRP; Chen et al., 2019)."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, struct

from eventgraph.algorithms.edges import add_reverse_edges
from eventgraph.operators.joins import lookup
from eventgraph.scratch import store
from eventgraph.session import get_shuffle_partitions

# Vertices with more outgoing arcs than this are treated as hubs.
HUB_DEGREE_THRESHOLD = 64


def compute_embeddings(
    vertices: DataFrame,
    edges: DataFrame,
    dimensions: int = 32,
    steps: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a unit ``embedding`` per ``vertex``; similar neighbourhoods give similar vectors.

    ``edges`` must have a positive ``weight`` and are treated as undirected. Vectors start as random
    signs hashed from the vertex name. Each step replaces a vector with the weighted sum over the
    vertex and its neighbours, down-weighting high degrees. The outputs of all steps are summed.

    Vectors are far larger than arcs, so they are co-partitioned with their outgoing arcs to avoid
    a shuffle. Arcs from hubs are partitioned by destination instead and look up the hub vectors.
    """
    vector_cols = [f"x{dim}" for dim in range(dimensions)]
    self_loops = vertices.selectExpr("vertex AS src", "vertex AS dst", "1 AS weight")
    undirected_edges = add_reverse_edges(edges).select("src", "dst", "weight")
    arcs = store(undirected_edges.unionByName(self_loops), compact=True).frame
    sign_exprs = [
        f"if(xxhash64({seed}, '{name}', vertex) < 0, -1D, 1D) AS {name}"
        for name in vector_cols
    ]
    n_partitions = get_shuffle_partitions(arcs.sparkSession)
    degree_aggs = [
        F.sum("weight").alias("degree"),
        (count("*") > HUB_DEGREE_THRESHOLD).alias("is_hub"),
    ]
    vector_aggs = [expr(f"sum(share * {name}) AS {name}") for name in vector_cols]
    with ExitStack() as cleanup:

        def persist_with_cleanup(df: DataFrame) -> DataFrame:
            cleanup.callback(df.persist().unpersist)
            return df

        degrees = persist_with_cleanup(
            arcs.groupBy(expr("src AS vertex")).agg(*degree_aggs)
        )
        hubs = store(degrees.where("is_hub").selectExpr("vertex AS src"))
        hub_arcs = persist_with_cleanup(
            lookup(arcs, hubs, ["src"], "semi").repartition(n_partitions, "dst")
        )
        non_hub_arcs = persist_with_cleanup(
            lookup(arcs, hubs, ["src"], "anti").repartition(n_partitions, "src")
        )
        state, layers = degrees.selectExpr("*", *sign_exprs), []
        for step in range(steps):
            src_vectors = state.withColumnRenamed("vertex", "src")
            hub_messages = lookup(hub_arcs, store(src_vectors.where("is_hub")), ["src"])
            aggregated = (
                hub_messages.unionByName(
                    non_hub_arcs.join(src_vectors.hint("merge"), "src")
                )
                .withColumn("share", expr("weight / sqrt(degree)"))
                .groupBy(expr("dst AS vertex"))
                .agg(*degree_aggs, *vector_aggs)
            )
            state = persist_with_cleanup(_l2_normalize(aggregated, vector_cols))
            layers.append(
                state.select("vertex", struct(*vector_cols).alias(f"step{step}"))
            )
        joined = reduce(
            lambda left, right: left.join(right.hint("merge"), "vertex"), layers
        )
        sum_exprs = [
            " + ".join(f"step{n}.{name}" for n in range(steps)) for name in vector_cols
        ]
        layer_sums = joined.selectExpr("vertex", *sum_exprs).toDF(
            "vertex", *vector_cols
        )
        vector = array(*vector_cols).cast("array<float>")
        return store(
            _l2_normalize(layer_sums, vector_cols).select(
                "vertex", vector.alias("embedding")
            )
        ).frame


def _l2_normalize(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    squared_norm = " + ".join(f"{name} * {name}" for name in vector_cols)
    scale = expr(f"coalesce(try_divide(1, sqrt({squared_norm})), 0)")
    other_cols = [name for name in vectors.columns if name not in vector_cols]
    scaled_exprs = [f"{name} * scale AS {name}" for name in vector_cols]
    return vectors.withColumn("scale", scale).selectExpr(*other_cols, *scaled_exprs)
