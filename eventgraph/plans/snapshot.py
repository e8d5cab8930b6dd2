"""Extract a self-contained subgraph, preserving the full graph's entity ids."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventgraph.model.mapping import Graph, GraphMapping
from eventgraph.operators.reshape import union_all
from eventgraph.operators.traversal import edges_of
from eventgraph.plans.build import (
    Sources,
    build_entity_ids,
    build_entity_nodes,
    build_event_nodes,
)
from eventgraph.scratch import store


def build_subgraph(mapping: GraphMapping, sources: Sources, subset: Sources) -> Graph:
    """Build a subgraph of the events in ``subset`` and all entities reachable from them.

    Entity tables gain an ``incoming_edges`` column with their in-degree within the subgraph.
    """
    ids = build_entity_ids(mapping, sources, mapping.entities)
    tables = {
        event.name: build_event_nodes(event, subset[event.source], ids)
        for event in mapping.events
    }
    graph = Graph.of(mapping, tables)
    unit_count = lit(1).alias("incoming_edges")
    in_degree = F.sum("incoming_edges").alias("incoming_edges")
    event_edges = union_all(
        edges_of(graph, e.name, [unit_count]) for e in mapping.events if e.edges
    )
    edge_counts = [
        store(event_edges.groupBy("node_type", "node_id").agg(in_degree)).frame
    ]
    for entity in reversed(mapping.entities):
        incoming = union_all(edge_counts).where(col("node_type") == entity.name)
        reachable = store(
            ids[entity.name].frame.join(
                incoming.groupBy("node_id").agg(in_degree), "node_id"
            )
        )
        tables[entity.name] = build_entity_nodes(entity, reachable.frame, ids)
        if entity.edges:
            edge_counts.append(edges_of(graph, entity.name, [unit_count]))
    return graph
