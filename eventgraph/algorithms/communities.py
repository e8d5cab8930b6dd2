"""Community detection in bipartite graphs by modularity maximization (Barber, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, xxhash64

from eventgraph.algorithms.edges import add_reverse_edges, join_vertex_attributes
from eventgraph.operators.joins import IterativeLookup, lookup
from eventgraph.operators.reshape import union_all
from eventgraph.scratch import SizedFrame, Stored, store, tidy
from eventgraph.session import run_concurrently


@tidy
def bipartite_communities(
    edges: DataFrame, min_gain: float = 0.01
) -> tuple[Stored, Stored]:
    """Return two tables of ``community`` assignments, one for ``src`` and one for ``dst``.

    ``edges`` must be distinct with a positive integer ``weight``, which keeps sums exact and the
    result deterministic. The two sides alternate in reassigning each vertex to its best community.
    Gains are independent within a side, so all its vertices can be updated in parallel. Communities
    are then merged, and this repeats until an iteration improves modularity by at most ``min_gain``.
    """
    src_degrees = store(edges.groupBy("src").agg(F.sum("weight").alias("src_degree")))
    dst_degrees = edges.groupBy("dst").agg(F.sum("weight").alias("degree"))
    right = store(
        dst_degrees.withColumn("community", xxhash64("dst")), total=F.sum("degree")
    )
    total = float(right.metrics["total"] or 1)
    enriched = lookup(edges, src_degrees, ["src"])
    enriched = lookup(
        enriched, right.select("dst", dst_degree="degree"), ["dst"], key_source=edges
    )
    links = store(enriched).frame
    best_assignments = ()
    best_modularity = float("-inf")
    with IterativeLookup(links, ["dst"]) as by_dst, IterativeLookup(
        links, ["src"]
    ) as by_src:
        while True:
            left = _reassign_vertices(
                by_dst, "src", right.select("dst", "community", "degree"), total
            )
            right.discard()
            right = _reassign_vertices(
                by_src, "dst", left.select("src", "community", "degree"), total
            )
            modularity = round((right.metrics["gain"] or 0) / total, 9)
            gain = modularity - best_modularity
            if gain > 0:
                for table in best_assignments:
                    table.discard()
                best_assignments = left.select("src", "community"), right.select(
                    "dst", "community"
                )
                best_modularity = modularity
            if gain <= min_gain:
                return best_assignments
            with_src_community = by_src.join(left.select("src", home="community"))
            right = _merge_communities(with_src_community, links, left, right, total)


@tidy
def _merge_communities(
    homed: DataFrame, links: DataFrame, left: Stored, right: Stored, total: float
) -> Stored:
    """Merge communities and return the updated ``right`` assignments.

    ``homed`` is ``links`` with the community of each source vertex in a ``home`` column.
    """
    labelled_edges = lookup(
        homed, right.select("dst", "community"), ["dst"], key_source=links
    )
    community_edges = labelled_edges.selectExpr(
        "home AS src", "community AS dst", "weight"
    )
    merge_map = _resolve_merges(
        _find_best_merge_candidates(
            community_edges.where("src <> dst"), left, right, total
        )
    )
    merged = lookup(right.frame, merge_map, ["community"], "left")
    return store(
        merged.selectExpr("dst", "degree", "nvl(merged, community) AS community")
    )


def _reassign_vertices(
    edges: IterativeLookup, side: str, other_side: SizedFrame, total: float
) -> Stored:
    """Assign each vertex on ``side`` to the adjacent community with the highest modularity gain."""
    volumes = other_side.summed("community", volume=F.sum("degree"))
    with_volume = lookup(other_side.frame, volumes, ["community"]).drop("degree")
    candidates = SizedFrame(with_volume, other_side.rows, other_side.size)
    gain = col("links") - col("degree") / total * col("volume")
    assignments = (
        edges.join(candidates)
        .groupBy(side, col(f"{side}_degree").alias("degree"), "community", "volume")
        .agg(F.sum("weight").alias("links"))
        .groupBy(side, "degree")
        .agg(
            max_by("community", struct(gain, "community")).alias("community"),
            F.max(gain).alias("gain"),
        )
    )
    return store(assignments, gain=F.sum("gain"))


def _find_best_merge_candidates(
    cross_edges: DataFrame, left: Stored, right: Stored, total: float
) -> Stored:
    """Return each community's ``choice``: the neighbour with the highest merge gain, if positive."""
    side_degrees = [
        left.frame.selectExpr("community", "degree AS sent", "0L AS received"),
        right.frame.selectExpr("community", "0L AS sent", "degree AS received"),
    ]
    aggs = [F.sum(name).alias(name) for name in ("sent", "received")]
    volumes, pair_weights = run_concurrently(
        cross_edges.sparkSession,
        store,
        [
            union_all(side_degrees).groupBy("community").agg(*aggs),
            add_reverse_edges(cross_edges)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("links")),
        ],
    )
    expected_weight = (
        f"src_sent / {total}D * dst_received + dst_sent / {total}D * src_received"
    )
    return store(
        join_vertex_attributes(pair_weights.frame, volumes, "community")
        .selectExpr("src AS community", "dst", f"links - ({expected_weight}) AS gain")
        .where("gain > 0")
        .groupBy("community")
        .agg(expr("max_by(dst, struct(gain, dst)) AS choice"))
    )


def _resolve_merges(candidates: Stored) -> SizedFrame:
    """Map each ``community`` in ``candidates`` to its ``merged`` label.

    Mutual best matches merge, and a community that no other selected merges into its ``choice``.
    All others keep their label, which prevents a whole chain from collapsing in one iteration.
    """
    in_degrees = candidates.summed("choice", suitors=count("*")).select(
        "suitors", community="choice"
    )
    chains = lookup(candidates.frame, in_degrees, ["community"], "left")
    for from_col, to_col in (("choice", "reply"), ("reply", "answer")):
        next_hop = candidates.select(**{from_col: "community", to_col: "choice"})
        chains = lookup(chains, next_hop, [from_col], "left")
    merged_expr = """
        CASE WHEN reply = community THEN least(community, choice)
             WHEN suitors > 0 THEN community
             WHEN answer = choice THEN least(choice, reply)
             ELSE choice END AS merged"""
    return SizedFrame(
        chains.selectExpr("community", merged_expr), candidates.rows, candidates.size
    )
