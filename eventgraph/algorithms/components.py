"""Find connected and strongly connected components by contracting the graph until no edges remain.

Each contraction maps every ``id`` to the vertex it is merged ``into`` and rehashes the IDs to
randomize their order for the next round. The number of rounds is therefore logarithmic in the
length of a chain (Bögeholz, Brand and Todor, 2020).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, xxhash64

from eventgraph.algorithms.edges import (
    add_reverse_edges,
    assign_vertex_ids,
    distinct_vertices,
    join_vertex_attributes,
)
from eventgraph.operators.joins import IterativeLookup, fits_broadcast, lookup
from eventgraph.operators.reshape import union_all
from eventgraph.scratch import Stored, store, tidy

INITIAL_PROPAGATION_STEPS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``component_size`` of each ``vertex``, ignoring edge direction.

    Each component is labelled with its smallest vertex.
    """
    return label_components(_contract_components(edges))


@tidy
def _contract_components(edges: DataFrame) -> Stored:
    if dict(edges.dtypes)["src"] == dict(edges.dtypes)["dst"] == "bigint":
        members = distinct_vertices(edges).withColumn("id", col("vertex"))
        indexed_edges = edges
    else:
        ids, indexed_edges = assign_vertex_ids(edges)
        members = ids.frame
    remaining_edges = store(indexed_edges.select("src", "dst"))
    merge_maps = []
    while remaining_edges.rows:
        merge_map, remaining_edges = contract_once(remaining_edges)
        merge_maps.append(merge_map)
    return store(resolve_merged_ids(members, merge_maps))


def contract_once(edges: Stored) -> tuple[Stored, Stored]:
    """Run one contraction round and return the merge mapping and the remaining edges.

    Each integer vertex maps to the minimum hashed ID among itself and its neighbours.
    """
    min_hashed_id = F.min(least(_hash_vertex_id("src"), _hash_vertex_id("dst"))).alias(
        "into"
    )
    merge_map = store(
        add_reverse_edges(edges.frame).groupBy(expr("src AS id")).agg(min_hashed_id)
    )
    cross_edges = join_vertex_attributes(edges.frame, merge_map, "id").where(
        "src_into <> dst_into"
    )
    endpoint_exprs = (
        "least(src_into, dst_into) AS src",
        "greatest(src_into, dst_into) AS dst",
    )
    return merge_map, edges.replaced_by(
        cross_edges.selectExpr(*endpoint_exprs).distinct()
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Return strongly connected components, with the same schema as :func:`connected_components`.

    Each vertex is labelled with the minimum ID among its ancestors and among its descendants. If
    the two match, it shares a cycle with that vertex and is merged into it. Once labels converge,
    edges between vertices with different labels cannot be on a cycle and are dropped.
    """
    return label_components(_contract_cycles(edges))


@tidy
def _contract_cycles(edges: DataFrame) -> Stored:
    ids, indexed_edges = assign_vertex_ids(edges)
    remaining_edges = store(
        indexed_edges.select(
            *[_hash_vertex_id(name).alias(name) for name in ("src", "dst")]
        )
    )
    merge_maps = []
    max_steps = INITIAL_PROPAGATION_STEPS
    while remaining_edges.rows:
        labels, converged = _propagate_min_labels(remaining_edges.frame, max_steps)
        merge_maps.append(labels.select("id", "into"))
        cross_edges = join_vertex_attributes(remaining_edges.frame, labels, "id").where(
            "src_into <> dst_into"
        )
        if converged:
            cross_edges = cross_edges.where(
                "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
            )
        else:
            max_steps *= 2
        endpoint_exprs = ("src_into AS src", "dst_into AS dst")
        remaining_edges = remaining_edges.replaced_by(
            cross_edges.selectExpr(*endpoint_exprs).distinct()
        )
    return store(
        resolve_merged_ids(
            ids.frame.withColumn("id", _hash_vertex_id("id")), merge_maps
        )
    )


def _hash_vertex_id(vertex_id: Column | str) -> Column:
    """Permute IDs by hashing. xxhash64 is bijective on a single 64-bit value, so none collide."""
    return xxhash64(vertex_id)


def _propagate_min_labels(edges: DataFrame, max_steps: int) -> tuple[Stored, bool]:
    """Propagate minimum IDs in both directions; return the labels and whether they converged.

    Runs for at most ``max_steps``. Each vertex also adopts the label of its label (pointer
    jumping), which speeds up convergence on long paths.
    """
    arcs = add_reverse_edges(edges)
    self_labels = arcs.selectExpr(
        "backward", "src AS id", "src AS label", "bigint(NULL) AS held"
    )
    initial_messages = arcs.selectExpr(
        "backward", "dst AS id", "least(src, dst) AS label"
    )

    def aggregate_min_labels(*candidates: DataFrame) -> DataFrame:
        grouped = union_all(candidates).groupBy("backward", "id")
        changed_expr = "NOT min(label) <=> min(held) AS changed"
        return grouped.agg(F.min("label").alias("label"), expr(changed_expr))

    state = store(
        aggregate_min_labels(self_labels, initial_messages), frontier="changed"
    )
    with IterativeLookup(arcs, ["backward", "src"]) as outgoing:
        for _ in range(max_steps):
            messages = outgoing.join(
                state.frontier.select("backward", "label", src="id")
            )
            parent_labels = state.select("backward", label="id", further="label")
            pointer_jumps = lookup(state.frame, parent_labels, ["backward", "label"])
            next_state = aggregate_min_labels(
                state.frame.selectExpr("backward", "id", "label", "label AS held"),
                messages.selectExpr("backward", "dst AS id", "label"),
                pointer_jumps.selectExpr("backward", "id", "further AS label"),
            )
            state = state.replaced_by(next_state, frontier="changed")
            if not state.frontier.rows:
                break
    labels = state.frame.groupBy("id").agg(
        expr("min(if(backward, NULL, label)) AS ancestor"),
        expr("min(if(backward, label, NULL)) AS descendant"),
    )
    merged_id = _hash_vertex_id(expr("if(ancestor = descendant, ancestor, id)"))
    return (
        state.replaced_by(labels.withColumn("into", merged_id)),
        not state.frontier.rows,
    )


def resolve_merged_ids(members: DataFrame, merge_maps: Sequence[Stored]) -> DataFrame:
    """Apply the merge mappings in order to resolve the final ``id`` of each ``vertex``."""
    for merge_map in merge_maps:
        joined = lookup(members, merge_map, ["id"], "left")
        members = joined.select(
            "vertex", coalesce("into", _hash_vertex_id("id")).alias("id")
        )
        if not fits_broadcast(merge_map):
            members = store(members).frame
    return members


def label_components(contracted: Stored) -> DataFrame:
    """Label each vertex with the smallest vertex in its component and the component's size."""
    members = contracted.frame
    summary = members.groupBy("id").agg(
        F.min("vertex").alias("component"), count("*").alias("component_size")
    )
    return lookup(members, store(summary), ["id"]).drop("id")
