"""Connected components of an edge list over integer ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from eventgraph.algorithms.components import (
    contract_once,
    resolve_merged_ids,
    label_components,
)
from eventgraph.algorithms.edges import distinct_vertices
from eventgraph.llm.tasks import Batches, map_partitions
from eventgraph.operators.joins import fits_in_one_task, lookup
from eventgraph.scratch import SizedFrame, Stored, store, tidy


@tidy
def classes_of(links: SizedFrame) -> Stored:
    """Return each linked ``id`` with its component's minimum id (``label``) and size (``kin``).

    Each round of distributed contraction shrinks the graph by a constant factor. Once its
    measured size fits in a single task, that task computes the remaining components.
    """
    edges, merges = links, []
    while not fits_in_one_task(edges):
        merged, edges = contract_once(edges if merges else store(edges.frame))
        merges.append(merged)
    schema = "id bigint, label bigint, kin bigint"
    components = store(map_partitions(_union_find, edges.frame.coalesce(1), schema))
    if not merges:
        return components
    members = resolve_merged_ids(
        distinct_vertices(links.frame).withColumn("id", col("vertex")), merges
    )
    assignments = lookup(members, components, ["id"], "left").selectExpr(
        "vertex", "nvl(label, id) AS id"
    )
    return store(label_components(store(assignments)).toDF("id", "label", "kin"))


def _union_find(batches: Batches) -> Batches:
    """Union each root with its smallest adjacent root and compress paths until convergence."""
    edges = [np.column_stack([batch["src"], batch["dst"]]) for batch in batches]
    ids, endpoints = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *edges]), return_inverse=True
    )
    roots = np.arange(len(ids))
    while np.diff(edge_roots := roots[endpoints]).any():
        np.minimum.at(roots, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch(
        {"id": ids, "label": ids[roots], "kin": np.bincount(roots)[roots]}
    )
