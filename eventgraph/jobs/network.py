"""Jobs on the logon graph, whose directed edges link each logon's source and target computers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from eventgraph.algorithms.betweenness import betweenness
from eventgraph.algorithms.communities import bipartite_communities
from eventgraph.algorithms.components import connected_components, strong_components
from eventgraph.algorithms.pagerank import pagerank
from eventgraph.algorithms.paths import (
    earliest_arrivals,
    estimate_reach_sizes,
    shortest_paths,
)
from eventgraph.algorithms.similarity import find_similar_sets
from eventgraph.model.security import remote_logons, successful_logons
from eventgraph.operators.joins import lookup
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.reshape import stack
from eventgraph.plans.projections import build_computer_graph, build_usage_graph
from eventgraph.scratch import store
from eventgraph.sources.logs import AUTH, REDTEAM, read_log


def _logon_graph(spark: SparkSession, folder: str) -> DataFrame:
    return build_computer_graph(remote_logons(read_log(spark, folder, AUTH)))


def logon_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find weakly connected components, each labelled with its minimum computer name."""
    return connected_components(_logon_graph(spark, folder)).withColumnRenamed(
        "vertex", "computer"
    )


def logon_strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find strongly connected components, in which one breached computer can reach all others."""
    return strong_components(_logon_graph(spark, folder)).withColumnRenamed(
        "vertex", "computer"
    )


def computer_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each computer's PageRank in the logon graph to within 0.1%.

    Edges are weighted by logon count. The reported degrees are unweighted.
    """
    return pagerank(_logon_graph(spark, folder)).withColumnRenamed("vertex", "computer")


def attack_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find a shortest logon path to each computer from any attack origin.

    The origins are the source computers of known compromises. Event times are ignored, and
    unreachable computers are omitted.
    """
    origins = (
        read_log(spark, folder, REDTEAM).selectExpr("src_computer AS vertex").dropna()
    )
    paths = shortest_paths(_logon_graph(spark, folder), origins)
    return paths.withColumnsRenamed(
        {"vertex": "computer", "previous": "previous_computer"}
    )


def temporal_compromise_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find each computer's earliest exposure to known compromises along time-ordered logon paths.

    A logon propagates exposure if its source was exposed strictly earlier. ``direct`` is true when
    the computer was itself a known target at its ``exposed_time``.
    """
    logons = remote_logons(read_log(spark, folder, AUTH))
    temporal_edges = logons.selectExpr(
        "src_computer AS src", "dst_computer AS dst", "event_time AS time"
    )
    redteam = read_log(spark, folder, REDTEAM)
    seeds = redteam.selectExpr("dst_computer AS vertex", "event_time AS time")
    arrivals = earliest_arrivals(temporal_edges.dropna(), seeds.dropna())
    return arrivals.toDF("computer", "exposed_time", "direct")


def logon_chokepoints(
    spark: SparkSession, folder: str, error: float = 0.04
) -> DataFrame:
    """Estimate betweenness centrality in the logon graph to identify computers to harden.

    ``error`` is the target absolute error in the fraction of shortest paths through a computer.
    The estimate is 0 wherever the exact value is 0.
    """
    return betweenness(_logon_graph(spark, folder), error).withColumnRenamed(
        "vertex", "computer"
    )


def approx_reach_sizes(
    spark: SparkSession, folder: str, max_hops: int = 4
) -> DataFrame:
    """Estimate each computer's blast radius: the number reachable in up to ``max_hops`` logons."""
    sizes = estimate_reach_sizes(_logon_graph(spark, folder), max_hops)
    return sizes.toDF("computer", "hops", "reach_estimate")


def approx_similar_users(
    spark: SparkSession,
    folder: str,
    threshold: float = 0.5,
    max_users_per_computer: int = 50,
    min_computers: int = 3,
) -> DataFrame:
    """Find pairs of accounts whose sets of target computers have high Jaccard similarity.

    Matches may be peers or two accounts of the same person. Computers with more than
    ``max_users_per_computer`` users are uninformative and excluded from the comparison.
    """
    logons = remote_logons(read_log(spark, folder, AUTH))
    user_computers = store(
        logons.selectExpr("src_user AS owner", "dst_computer AS item")
        .dropna()
        .distinct()
    )
    user_counts = user_computers.summed("item", holders=count("*"))
    eligible_computers = user_counts.where(col("holders") <= max_users_per_computer)
    members = lookup(user_computers.frame, eligible_computers, ["item"])
    pairs = find_similar_sets(members, threshold, min_computers)
    return pairs.toDF("user_a", "user_b", "shared_computers", "similarity")


def logon_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the bipartite user-computer logon graph.

    Returns one row per user or computer. Communities are numbered from 1, largest first.
    ``logons`` counts a logon once for each user-computer pair it involves, and ``crossing_logons``
    counts those where the user and computer belong to different communities.
    """
    edges = build_usage_graph(successful_logons(read_log(spark, folder, AUTH)))
    users, computers = bipartite_communities(edges)
    labelled_edges = lookup(edges, users.select("src", src_label="community"), ["src"])
    dst_labels = computers.select("dst", dst_label="community")
    labelled_edges = lookup(labelled_edges, dst_labels, ["dst"], key_source=edges)
    endpoints = [
        {
            "node_type": lit(node_type),
            "name": col(endpoint),
            "label": col(f"{endpoint}_label"),
        }
        for node_type, endpoint in (("User", "src"), ("Computer", "dst"))
    ]
    crossing_logons = expr("if(src_label = dst_label, 0, logons) AS crossing_logons")
    count_columns = ("logons", "crossing_logons")
    members = store(
        stack(labelled_edges, endpoints, keep=["logons", crossing_logons])
        .groupBy("node_type", "name", "label")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    sizes = members.summed("label", community_size=count("*"), order=-count("*"))
    communities = add_dense_ids(sizes.frame, ["order", "label"], name="community")
    columns = ("node_type", "name", "community", "community_size", *count_columns)
    return lookup(members.frame, communities, ["label"]).select(*columns)
