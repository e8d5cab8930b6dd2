"""Cluster similar items from their LSH buckets, however skewed the bucket sizes are.

Buckets are never capped, and only small ones are expanded into all pairs. Each member of a large
bucket is first verified against a single hub, which clusters a group of near duplicates in linear
work. Items that still share a large bucket with another cluster go through an exact prefix
filter, so a passage common to many unrelated texts generates no candidate pairs.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    row_number,
    struct,
)

from eventgraph.llm.classes import classes_of
from eventgraph.llm.signatures import similarities
from eventgraph.llm.tasks import map_batches
from eventgraph.operators.joins import lookup, shuffled_lookup, with_group_aggregates
from eventgraph.scratch import SizedFrame, Stored, store, tidy, read_scratch_tables

DIGEST = ["digest_high", "digest_low"]
MAX_SMALL_BUCKET_SIZE = 6
SMALL_CLUSTER_SIZE = 100
ROUNDING_TOLERANCE = 1e-9


def with_canonical_ids(items: DataFrame) -> DataFrame:
    """Add an ``original`` column: the minimum ``id`` among items with the same digest."""
    id_ranges = items.groupBy(*DIGEST).agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicates = store(id_ranges.where("original < last").drop("last"))
    joined = lookup(items, duplicates, DIGEST, "left")
    return joined.withColumn("original", coalesce("original", "id"))


@tidy
def similar_classes(
    items: DataFrame, sets_of: Callable[[SizedFrame], DataFrame], threshold: float
) -> Stored:
    """Return the ``id`` and connected component ``label`` of each item that has an edge.

    ``items`` must have a unique ``id`` and a ``buckets`` column. ``sets_of`` maps the ids of
    colliding items, which may contain duplicates, to rows of ``id`` and shingle ``set``.
    An edge connects two items that share a bucket and whose exact similarity is at least
    ``threshold``.
    """
    exploded = items.select("id", explode("buckets").alias("bucket"))
    members = store(
        with_group_aggregates(exploded, ["bucket"], crowd=count("*")).where(
            "crowd > 1"
        ),
        frontier=f"crowd > {MAX_SMALL_BUCKET_SIZE}",
    )
    sets = store(sets_of(members.select("id")))
    candidates = _find_small_bucket_pairs(members.frame)
    edges = []
    if members.frontier.rows:
        edges = _link_to_hubs(members.frontier, sets, threshold)
        clusters = classes_of(read_scratch_tables(edges))
        candidates = _find_remaining_candidates(
            candidates, members.frontier, clusters, sets.frame, threshold
        )
    return classes_of(
        read_scratch_tables([*edges, _verify_candidates(candidates, sets, threshold)])
    )


def _find_small_bucket_pairs(members: DataFrame) -> DataFrame:
    small_buckets = members.where(col("crowd") <= MAX_SMALL_BUCKET_SIZE)
    sides = [
        small_buckets.select("bucket", col("id").alias(side)) for side in ("src", "dst")
    ]
    return (
        sides[0]
        .join(sides[1], "bucket")
        .where("src < dst")
        .select("src", "dst")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: SizedFrame, threshold: float
) -> Stored:
    """Return the (``src``, ``dst``) pairs whose exact similarity is at least ``threshold``."""
    pairs = store(candidates)
    if not pairs.rows:
        return pairs
    joined = pairs.frame
    for side in ("dst", "src"):
        side_sets = sets.select(**{side: "id", f"{side}_set": "set"})
        pruned = lookup(side_sets.frame, pairs.select(side), [side], "semi")
        joined = shuffled_lookup(
            joined, replace(side_sets, frame=pruned), [side], key_source=pairs
        )
    similarity = map_batches(similarities, "double", col("src_set"), col("dst_set"))
    return pairs.replaced_by(
        joined.where(similarity >= threshold - ROUNDING_TOLERANCE).select("src", "dst")
    )


def _link_to_hubs(
    large_buckets: SizedFrame, sets: SizedFrame, threshold: float
) -> list[Stored]:
    """Verify each item against its hub, the most central item that shares a bucket with it.

    Centrality is the total size of an item's buckets. One cluster's hub can mask another cluster,
    so new hubs are selected from the unlinked items until no more large clusters are found.
    """
    centrality = F.sum("crowd").over(Window.partitionBy("id")).alias("centrality")
    eligible = ranked = store(large_buckets.frame.select("bucket", "id", centrality))
    edges = []
    while True:
        hubs = eligible.summed("bucket", leader=F.max(struct("centrality", "id")))
        hubs_by_item = lookup(ranked.frame, hubs, ["bucket"]).groupBy(
            col("id").alias("src")
        )
        hub_pairs = hubs_by_item.agg(F.max("leader")["id"].alias("dst"))
        edges.append(_verify_candidates(hub_pairs.where("src <> dst"), sets, threshold))
        if edges[-1].rows <= SMALL_CLUSTER_SIZE:
            return edges
        new_edges = lookup(edges[-1].frame, eligible.select(src="id"), ["src"], "semi")
        (max_cluster_size,) = (
            new_edges.groupBy("dst").count().agg(F.max("count")).first()
        )
        if (max_cluster_size or 0) <= SMALL_CLUSTER_SIZE:
            return edges
        unlinked = lookup(eligible.frame, edges[-1].select(id="src"), ["id"], "anti")
        eligible = store(lookup(unlinked, hubs.select(id="leader.id"), ["id"], "anti"))


def _find_remaining_candidates(
    small_bucket_pairs: DataFrame,
    large_buckets: SizedFrame,
    clusters: SizedFrame,
    sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return all candidate pairs that could still merge two clusters after hub linking."""

    def with_labels(table: SizedFrame) -> DataFrame:
        singleton_defaults = {
            "label": expr("nvl(label, id)"),
            "kin": expr("nvl(kin, 1)"),
        }
        return lookup(table.frame, clusters, ["id"], "left", table).withColumns(
            singleton_defaults
        )

    label_bounds = {"least": F.min("label"), "greatest": F.max("label")}
    buckets = replace(large_buckets, frame=with_labels(large_buckets)).summed(
        "bucket", **label_bounds
    )
    mixed_buckets = lookup(
        large_buckets.frame,
        buckets.where("least < greatest"),
        ["bucket"],
        "semi",
        large_buckets,
    )
    unresolved_ids = store(mixed_buckets.select("id").distinct())
    prefixes = store(
        _build_prefixes(lookup(sets, unresolved_ids, ["id"], "semi"), threshold)
    )
    prefix_pairs = _find_prefix_pairs(
        replace(prefixes, frame=with_labels(prefixes)), threshold
    )

    pairs = small_bucket_pairs
    for side in ("src", "dst"):
        labels = clusters.select(**{side: "id", f"{side}_label": "label"})
        covered = unresolved_ids.select(**{side: "id", f"{side}_covered": "id"})
        for table in (labels, covered):
            pairs = lookup(pairs, table, [side], "left", key_source=small_bucket_pairs)
    cross_cluster_pairs = pairs.where("nvl(src_label, src) <> nvl(dst_label, dst)")
    uncovered_pairs = cross_cluster_pairs.where(
        "src_covered IS NULL OR dst_covered IS NULL"
    )
    return uncovered_pairs.select("src", "dst").union(prefix_pairs)


def _build_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: its rarest shingles, including the rarest shared with any match.

    Each row has the number of shingles from this one onward (``left``), the set's total number of
    shingles (``size``), and its weight above 1 per shingle (``excess``). Shingles unique to one
    set are counted but not returned.
    """
    exploded = sets.select("id", inline(arrays_zip("set.shingles", "set.weights")))
    shingles = exploded.toDF("id", "shingle", "weight")
    with_counts = with_group_aggregates(shingles, ["shingle"], holders=count("*"))
    set_window = Window.partitionBy("id")
    frequency_window = set_window.orderBy(desc("holders"), "shingle")
    cumulative_window = frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    ranked = with_counts.select(
        "id",
        "shingle",
        "holders",
        row_number().over(frequency_window).alias("left"),
        count("*").over(set_window).alias("size"),
        F.sum(col("weight") - 1).over(set_window).alias("excess"),
        F.sum("weight").over(cumulative_window).alias("weight_left"),
    )
    in_prefix = col("weight_left") >= (threshold - ROUNDING_TOLERANCE) * expr(
        "size + excess"
    )
    return ranked.where(in_prefix & (col("holders") > 1)).drop("holders", "weight_left")


def _find_prefix_pairs(prefixes: SizedFrame, threshold: float) -> DataFrame:
    """Return cross-cluster pairs that pass prefix and positional filtering (Xiao et al., 2008).

    For each shingle, members of the largest cluster are never compared with each other. Sets that
    cannot reach the threshold even against the shingle's best-case set are pruned.
    """
    with_stats = with_group_aggregates(
        prefixes.frame,
        ["shingle"],
        prefixes,
        main=F.max(struct("kin", "label")),
        least_size=F.min("size"),
        most_excess=F.max("excess"),
    )
    can_match = _can_reach_threshold(
        threshold, "left", ("size", "excess"), ("least_size", "most_excess")
    )
    probe = struct("id", "label", "left", "size", "excess", "main").alias("own")
    probes = store(
        with_stats.where("label <> main.label")
        .where(can_match)
        .select("shingle", probe)
    )
    is_canonical_order = expr("label = own.main.label OR own.label < label")
    sides = ("own.size", "own.excess"), ("size", "excess")
    joined = lookup(prefixes.frame, probes, ["shingle"], key_source=prefixes)
    pairs = joined.where(
        is_canonical_order
        & _can_reach_threshold(threshold, "least(own.left, left)", *sides)
    )
    return pairs.selectExpr(
        "least(own.id, id) AS src", "greatest(own.id, id) AS dst"
    ).distinct()


def _can_reach_threshold(
    threshold: float, overlap: str, *sides: tuple[str, str]
) -> Column:
    """Check whether two sets that share ``overlap`` shingles can reach the threshold.

    Each side gives a set's size and excess weight. If u and v are the sets' ratios of unshared to
    shared weight, their similarity is at most 1 / (1 + u + v).
    """
    ratios = [
        f"greatest({size} - {overlap}, 0) / ({overlap} + {excess})"
        for size, excess in sides
    ]
    return expr(" + ".join(["1", *ratios])) * (threshold - 2 * ROUNDING_TOLERANCE) <= 1
