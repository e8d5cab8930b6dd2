"""Build a graph's node tables from its sources, according to its mapping.

Each source is scanned twice: once, reading only the key columns, to assign entity ids, and once to
build the events. Only the entity ids are materialized; event tables stay lazy.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from eventgraph.model.mapping import (
    EntityType,
    EventType,
    Graph,
    GraphMapping,
    NodeType,
)
from eventgraph.operators.duplicates import collapse, keep_duplicates
from eventgraph.operators.entities import (
    distinct_entities,
    extract_mentions,
    assign_entity_ids,
    prepare_ids,
    resolve_edges,
)
from eventgraph.operators.numbering import add_unique_ids
from eventgraph.operators.pairs import PackedPairs
from eventgraph.operators.reshape import union_with_source_label, stack, union_all
from eventgraph.scratch import SizedFrame, store
from eventgraph.session import run_concurrently, repartition_small_scan

type Sources = Mapping[str, DataFrame]

logger = logging.getLogger(__name__)


def build_graph(
    mapping: GraphMapping,
    sources: Sources,
    type_names: Iterable[str] | None = None,
    for_export: bool = False,
    one_query: bool = False,
) -> Graph:
    """Build the tables for the given node types, or for all types by default.

    ``for_export`` repartitions sources with few splits across all cores, because formatting and
    compressing their rows costs far more than reading them. Set ``one_query`` when the tables
    will be read in a single query, so that they can share one broadcast of packed pairs.
    """
    node_types = (
        [mapping[name] for name in type_names] if type_names else mapping.node_types
    )
    required = {node_type.name for node_type in node_types}
    required |= {edge.target for node_type in node_types for edge in node_type.edges}
    ids = build_entity_ids(
        mapping, sources, [e for e in mapping.entities if e.name in required]
    )
    if one_query:
        ids |= {
            n: replace(t, least_edges=1)
            for n, t in ids.items()
            if isinstance(t, PackedPairs)
        }
    if for_export:
        source_names = {t.source for t in node_types if not isinstance(t, EntityType)}
        sources = {name: repartition_small_scan(sources[name]) for name in source_names}
    return Graph.of(
        mapping, {t.name: build_node_table(t, sources, ids) for t in node_types}
    )


def extract_entity_mentions(
    mapping: GraphMapping, sources: Sources, entities: Sequence[EntityType]
) -> DataFrame:
    """Return the distinct mentions for the given entity types, with counts in ``_mentions``.

    Multiple entity types share one scan of the sources.
    """
    single_type = len(entities) == 1
    mentions = extract_mentions(
        sources, mapping.mentions, entities[0].keys if single_type else None
    )
    mention_counts = mentions.groupBy(*mentions.columns).agg(
        count("*").alias("_mentions")
    )
    return mention_counts if single_type else store(mention_counts, compact=True).frame


def build_entity_ids(
    mapping: GraphMapping, sources: Sources, entities: Sequence[EntityType]
) -> dict[str, SizedFrame]:
    """Build a key-to-id lookup table for each entity type, for resolving edges."""
    if not entities:
        return {}
    mentions = extract_entity_mentions(mapping, sources, entities)

    def assign_ids(entity: EntityType) -> tuple[str, SizedFrame]:
        with_ids = assign_entity_ids(mentions, entity.keys, counted=True)
        ids = with_ids.select("node_id", *entity.keys)
        logger.info("Numbered %d %s nodes", ids.rows, entity.name)
        return entity.name, prepare_ids(ids, with_ids.frame)

    return dict(run_concurrently(mentions.sparkSession, assign_ids, entities))


def build_node_table(
    node_type: NodeType, sources: Sources, ids: Mapping[str, SizedFrame]
) -> DataFrame:
    """Build one node type's table, using the entity ids for that type and its edge targets."""
    if isinstance(node_type, EntityType):
        return build_entity_nodes(node_type, ids[node_type.name].frame, ids)
    if isinstance(node_type, EventType):
        return build_event_nodes(node_type, sources[node_type.source], ids)
    records = sources[node_type.source].where(col(node_type.id_column).isNotNull())
    return records.select(
        *dict.fromkeys([node_type.id_column, *node_type.columns.values()])
    )


def build_entity_nodes(
    entity: EntityType, entity_df: DataFrame, ids: Mapping[str, SizedFrame]
) -> DataFrame:
    """Add edge and property columns to entities that already have ids."""
    nodes = entity.derive(resolve_edges(entity_df, entity.edges, ids))
    return nodes.select(*dict.fromkeys([*entity_df.columns, *entity.columns.values()]))


def prepare_event_rows(event: EventType, source: DataFrame) -> DataFrame:
    """Drop rows with nulls in required columns and derive the event's columns."""
    return event.derive(source.dropna(subset=event.required))


def build_event_nodes(
    event: EventType,
    source: DataFrame,
    ids: Mapping[str, SizedFrame],
    first_id: int = 0,
) -> DataFrame:
    """Build event nodes from the source rows that have all required values.

    Natural keys are resolved to ids before deduplication, which keeps the shuffled rows narrow.
    """
    resolved = resolve_edges(
        prepare_event_rows(event, source), event.edges, ids, key_source=source
    )
    return add_unique_ids(
        _count_occurrences(event, resolved), event.id_column, first_id
    )


def _count_occurrences(event: EventType, df: DataFrame) -> DataFrame:
    columns = list(event.columns.values())
    rows = df.drop(
        *[key for edge in event.edges for key in edge.keys if key not in columns]
    )
    return (collapse(rows) if event.collapse else keep_duplicates(rows)).select(
        *columns
    )


def compute_graph_sizes(mapping: GraphMapping, sources: Sources) -> DataFrame:
    """Count source rows, declared properties and edges, nodes and triples per node type.

    Counting needs neither ids nor triples, so edges keep their natural keys and nothing is joined
    or exploded.
    """
    mentions = (
        extract_entity_mentions(mapping, sources, mapping.entities)
        if mapping.entities
        else None
    )
    counts = []
    for node_type in mapping.node_types:
        type_col = lit(node_type.name).alias("node_type")
        if not isinstance(node_type, EntityType):
            counts.append(
                sources[node_type.source].agg(type_col, count("*").alias("source_rows"))
            )
        value_counts_sql = "".join(
            f" + count(`{column}`)" for column in node_type.columns.values()
        )
        counts.append(
            _build_nodes_without_ids(node_type, sources, mentions).agg(
                type_col,
                lit(len(node_type.properties)).alias("properties"),
                lit(len(node_type.edges)).alias("edges"),
                count("*").alias("nodes"),
                expr(f"count(*){value_counts_sql} AS triples"),
            )
        )
    metrics = ("source_rows", "properties", "edges", "nodes", "triples")
    sizes = (
        union_all(counts).rollup("node_type").agg(*[F.sum(m).alias(m) for m in metrics])
    )
    return sizes.fillna({"node_type": "Total"})


def incoming_edges(
    mapping: GraphMapping, sources: Sources, mentions: DataFrame
) -> DataFrame:
    """Return the count (``children``) and time range of each entity's incoming edges.

    Rows are grouped by the entity's ``node_type`` and natural keys, ``edge`` and ``child_type``,
    so no id assignment or join is needed.
    """
    edges_by_type, keys = {}, {}
    for node_type in mapping.node_types:
        variants = []
        for edge in (edge for edge in node_type.edges if edge.keys):
            key_pairs = zip(mapping[edge.target].keys, edge.keys, strict=True)
            key_cols = {key: col(edge.column)[field] for key, field in key_pairs}
            label_cols = {"node_type": lit(edge.target), "edge": lit(edge.predicate)}
            variants.append(label_cols | key_cols)
            keys |= key_cols
        if variants:
            time_cols = [
                prop.column for prop in node_type.properties if prop.datatype == "time"
            ]
            time = col(time_cols[0]) if time_cols else lit(None).cast("bigint")
            children = _build_nodes_without_ids(node_type, sources, mentions)
            edges_by_type[node_type.name] = stack(
                children, variants, [time.alias("_time")]
            )
    return (
        union_with_source_label(edges_by_type, "child_type")
        .groupBy("node_type", *keys, "edge", "child_type")
        .agg(
            count("*").alias("children"),
            F.min("_time").alias("first_time"),
            F.max("_time").alias("last_time"),
        )
    )


def _build_nodes_without_ids(
    node_type: NodeType, sources: Sources, mentions: DataFrame
) -> DataFrame:
    edge_keys = {
        edge.column: struct(*edge.keys) for edge in node_type.edges if edge.keys
    }
    if isinstance(node_type, EntityType):
        return node_type.derive(
            distinct_entities(mentions, node_type.keys)
        ).withColumns(edge_keys)
    if isinstance(node_type, EventType):
        rows = prepare_event_rows(node_type, sources[node_type.source])
        return _count_occurrences(node_type, rows.withColumns(edge_keys))
    return build_node_table(node_type, sources, {})
