"""Approximate betweenness centrality using shortest paths from randomly sampled sources."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64, zeroifnull

from eventgraph.algorithms.edges import distinct_vertices, join_vertex_attributes
from eventgraph.operators.joins import HotKeys, fits_broadcast, lookup
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.reshape import empty_dataframe, union_all
from eventgraph.scratch import SizedFrame, Stored, store, tidy, read_scratch_tables
from eventgraph.session import repartition_small_scan

# The error bound must be at least this many standard errors of the highest-variance estimate.
CONFIDENCE_Z_SCORE = 4
# Searches are batched with one column per source, so each edge is traversed once per batch.
SOURCES_PER_ROW = 16
_SLOTS = range(SOURCES_PER_ROW)
_PATH_COUNT_COLUMNS = [f"paths_{slot}" for slot in _SLOTS]


def betweenness(edges: DataFrame, error: float = 0.04, seed: int = 0) -> DataFrame:
    """Estimate the mean fraction of other pairs' shortest paths that pass through each ``vertex``.

    ``edges`` must be distinct, directed and unweighted. Breadth-first searches from the sampled
    sources run together over the whole graph (Brandes and Pich, 2007). The sample grows until its
    variance satisfies the ``error`` bound; the size needed does not scale with the graph. For a
    small graph, or an ``error`` of 0, every vertex is a source and the result is exact.
    """
    randomized = distinct_vertices(edges).withColumn(
        "draw", xxhash64(lit(seed), "vertex")
    )
    ids = add_dense_ids(randomized, ["draw", "vertex"], name="id").select(
        "id", "vertex"
    )
    n_vertices = ids.rows
    zero_scores = ids.frame.select("vertex", lit(0.0).alias("betweenness"))
    if n_vertices < 3:
        return zero_scores
    arcs = store(
        join_vertex_attributes(edges, ids, "vertex").selectExpr(
            "src_id AS src", "dst_id AS dst"
        )
    )

    # Sample enough to detect a vertex that only a fraction ``error`` of all sources depend on.
    n_required = (
        min(n_vertices, ceil(CONFIDENCE_Z_SCORE**2 / error)) if error else n_vertices
    )
    n_sampled, dependencies = 0, []
    while n_sampled < n_required:
        sources = ids.frame.where(col("id").between(n_sampled + 1, n_required))
        dependencies += _accumulate_dependencies(
            arcs, _count_paths_by_level(arcs, sources)
        )
        n_sampled = n_required
        n_targets = float(n_vertices - 2)
        if not dependencies:
            return zero_scores
        moments = (
            read_scratch_tables(dependencies)
            .frame.groupBy("id")
            .agg(
                (F.sum("credit") / (n_sampled * n_targets)).alias("mean"),
                (F.sum("credit_squares") / (n_sampled * n_targets**2)).alias("square"),
            )
        )
        stats = store(
            moments, variance=F.expr("coalesce(max(square - mean * mean), 0)")
        )
        n_required = _required_sample_size(
            stats.metrics["variance"], error, n_sampled, n_vertices
        )
    for table in (arcs, *dependencies):
        table.discard()
    estimate = least(zeroifnull("mean") * n_vertices / (n_vertices - 1), lit(1.0))
    # Round so that floating-point summation order does not change the result between runs.
    estimate = F.round(estimate, 11)
    vertex_stats = ids.frame.join(stats.frame, "id", "left")
    return vertex_stats.select("vertex", estimate.alias("betweenness"))


def _required_sample_size(
    variance: float, error: float, n_sampled: int, n_vertices: int
) -> int:
    """Return the number of sources needed. Any increase is at least 1.5x, up to ``n_vertices``."""
    if n_sampled == n_vertices:
        return n_vertices
    n_uncorrected = (CONFIDENCE_Z_SCORE / error) ** 2 * variance
    n_required = ceil(n_uncorrected / (1 + n_uncorrected / n_vertices))
    return (
        min(n_vertices, max(n_required, n_sampled * 3 // 2))
        if n_required > n_sampled
        else n_sampled
    )


def _count_paths_by_level(arcs: Stored, sources: DataFrame) -> list[Stored]:
    """Return one table per BFS level with the number of shortest paths to each ``id``.

    Each source has a slot in a ``block`` of searches. ``paths_<slot>`` is 0 unless that search
    first reaches the vertex at this level. ``fresh`` is a bitmask of those searches, and ``seen``
    is a bitmask of all searches that have visited the vertex so far.
    """
    slot_expr = f"id % {SOURCES_PER_ROW}"
    path_counts = sources.selectExpr(
        f"id div {SOURCES_PER_ROW} AS block",
        "id",
        "0L AS seen",
        *[f"if({slot_expr} = {n}, 1D, 0D) AS paths_{n}" for n in _SLOTS],
    )
    frontier_mask = F.expr(
        " | ".join(f"if(paths_{n} > 0, {1 << n}L, 0L)" for n in _SLOTS)
    )
    aggs = [
        F.expr("coalesce(max(seen), 0) AS seen"),
        *[F.sum(name).alias(name) for name in _PATH_COUNT_COLUMNS],
    ]
    unvisited_exprs = [
        f"if(getbit(seen, {n}) = 0, nvl(paths_{n}, 0), 0) AS paths_{n}" for n in _SLOTS
    ]
    levels = []
    while True:
        with_masks = path_counts.withColumn("fresh", frontier_mask).withColumn(
            "seen", F.expr("seen | fresh")
        )
        level = store(with_masks, frontier="fresh <> 0", compact=True)
        if not level.frontier.rows:
            level.discard()
            return levels
        levels.append(level)
        messages = [
            _propagate_along_arcs(
                arcs, level.frontier, _PATH_COUNT_COLUMNS, "src", "dst"
            ),
            level.frame.drop(*_PATH_COUNT_COLUMNS),
        ]
        aggregated = union_all(messages).groupBy("block", "id").agg(*aggs)
        path_counts = aggregated.selectExpr("block", "id", "seen", *unvisited_exprs)


@tidy
def _accumulate_dependencies(arcs: Stored, levels: list[Stored]) -> list[Stored]:
    """Accumulate the Brandes dependency of each ``id``, visiting the BFS levels in reverse.

    ``worth_<slot>`` is the contribution of one shortest path to a vertex: the reciprocal of the
    vertex's path count plus the contributions of its shortest-path successors.
    """
    contrib_cols = [f"worth_{n}" for n in _SLOTS]
    aggs = [
        F.sum(name).alias(name)
        for name in ("fresh", *contrib_cols, *_PATH_COUNT_COLUMNS)
    ]
    dependency_exprs = [f"coalesce(paths_{n} * worth_{n}, 0)" for n in _SLOTS]
    output_exprs = [
        *[
            f"if(paths_{n} > 0, 1 / paths_{n} + nvl(worth_{n}, 0), 0) AS worth_{n}"
            for n in _SLOTS
        ],
        f"{' + '.join(dependency_exprs)} AS credit",
        f"{' + '.join(f'{expr} * {expr}' for expr in dependency_exprs)} AS credit_squares",
    ]
    messages = empty_dataframe(
        arcs.frame.sparkSession, ", ".join(f"{name} double" for name in contrib_cols)
    )
    join_keys = () if fits_broadcast(arcs) else ("src", "dst")
    dependencies = []
    hot_keys = {key: HotKeys.of(arcs.frame, [key]) for key in join_keys}
    for level in reversed(levels[1:]):
        if dependencies and fits_broadcast(arcs):
            messages = _propagate_along_arcs(
                arcs, dependencies[-1], contrib_cols, "dst", "src"
            )
        elif dependencies:
            messages = _propagate_to_predecessors(
                level.frontier, arcs, dependencies[-1], contrib_cols, hot_keys
            )
        aggregated = (
            union_all([level.frontier.frame, messages])
            .groupBy("block", "id")
            .agg(*aggs)
        )
        scores = aggregated.where("fresh <> 0").selectExpr(
            "block", "id", "fresh", *output_exprs
        )
        dependencies.append(store(scores, compact=True))
        level.discard()
    levels[0].discard()
    return dependencies


def _propagate_to_predecessors(
    prev_level: SizedFrame,
    arcs: Stored,
    states: SizedFrame,
    value_cols: list[str],
    hot_keys: dict[str, HotKeys],
) -> DataFrame:
    """Propagate ``value_cols`` from ``states`` back to ``prev_level`` along shortest paths only.

    Most incoming arcs are not on a shortest path. Each arc is first joined to the ``waiting``
    bitmasks of the searches active at its source, so unneeded rows are filtered before the shuffle.
    """
    masks_by_block = F.expr(
        "map_from_entries(collect_list(struct(int(block), int(fresh)))) AS waiting"
    )
    src_masks = store(
        prev_level.frame.groupBy(col("id").alias("src")).agg(masks_by_block),
        compact=True,
    )
    active_arcs = lookup(arcs.frame, src_masks, ["src"], key_source=hot_keys["src"])
    dst_states = states.select("block", "fresh", *value_cols, dst="id")
    joined = lookup(active_arcs, dst_states, ["dst"], key_source=hot_keys["dst"])
    shortest_path_arcs = joined.where(
        "(try_element_at(waiting, int(block)) & fresh) <> 0"
    )
    return shortest_path_arcs.selectExpr("block", "src AS id", *value_cols)


def _propagate_along_arcs(
    arcs: Stored, states: SizedFrame, value_cols: list[str], from_col: str, to_col: str
) -> DataFrame:
    """Propagate ``value_cols`` along each arc from its ``from_col`` to its ``to_col`` endpoint."""
    keyed_states = states.select("block", *value_cols, **{from_col: "id"})
    if fits_broadcast(arcs):
        joined = lookup(
            repartition_small_scan(keyed_states.frame, "block"), arcs, [from_col]
        )
    else:
        joined = lookup(arcs.frame, keyed_states, [from_col])
    return joined.selectExpr("block", f"{to_col} AS id", *value_cols)
