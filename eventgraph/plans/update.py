"""Update a stored graph incrementally, preserving existing node ids."""

import json
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from eventgraph.model.mapping import EntityType, Graph, GraphMapping
from eventgraph.model.schema import DEFAULT_STYLE, RdfStyle
from eventgraph.operators.duplicates import OCCURRENCES
from eventgraph.operators.entities import assign_entity_ids, prepare_ids
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import union_all
from eventgraph.operators.triples import format_count_updates
from eventgraph.plans.build import (
    Sources,
    extract_entity_mentions,
    build_entity_nodes,
    build_event_nodes,
)
from eventgraph.plans.export import write_graph
from eventgraph.scratch import COMPACT_PARQUET, SizedFrame, measure
from eventgraph.scratch import store as scratch_table
from eventgraph.session import run_concurrently, repartition_small_scan
from eventgraph.sources import files

RUN_COLUMN = "added_in_run"


def list_completed_runs(spark: SparkSession, store_path: str) -> list[int]:
    """Return the sorted numbers of the runs that have a completion marker."""
    markers = files.matching(spark, f"{store_path}/runs/*.done")
    return sorted(
        int(marker.rsplit("/", 1)[1].removesuffix(".done")) for marker in markers
    )


def read_stored_nodes(
    spark: SparkSession, store_path: str, type_name: str
) -> DataFrame:
    """Read one type's stored nodes with the run that added each, ignoring incomplete runs."""
    table_path = f"{store_path}/tables/{type_name}"
    runs = list_completed_runs(spark, store_path)
    if not runs:
        raise FileNotFoundError(f"No run into {store_path} has finished yet.")
    nodes = spark.read.option("basePath", table_path).parquet(
        *[f"{table_path}/{RUN_COLUMN}={run}" for run in runs]
    )
    nodes = nodes.withColumn(RUN_COLUMN, col(RUN_COLUMN).cast("int"))
    update_paths = [_count_updates_path(store_path, type_name, run) for run in runs]
    if existing_paths := [path for path in update_paths if files.exists(spark, path)]:
        latest_count = F.max(OCCURRENCES).alias("_latest")
        updates = (
            spark.read.parquet(*existing_paths).groupBy("node_id").agg(latest_count)
        )
        joined = nodes.join(updates, "node_id", "left")
        nodes = joined.withColumn(OCCURRENCES, coalesce("_latest", OCCURRENCES)).drop(
            "_latest"
        )
    return nodes


def apply_run(
    mapping: GraphMapping,
    sources: Sources,
    store_path: str,
    run: int,
    style: RdfStyle = DEFAULT_STYLE,
) -> bool:
    """Upsert the rows of ``sources`` into the store as run number ``run``.

    New entities continue their type's id sequence, events get ids above all existing ones, and
    only new nodes are exported to ``rdf/run-<run>``. For deduplicated event types, a duplicate of
    a stored event increments its count in the store and the export instead of creating a node.

    A run writes only to its own folders and is committed once its marker exists. An interrupted
    run is therefore safe to retry, and repeating a completed run is a no-op that returns False.
    """
    spark = next(iter(sources.values())).sparkSession
    completed_runs = list_completed_runs(spark, store_path)
    if run in completed_runs:
        return False
    max_ids = _read_max_ids(spark, store_path, completed_runs)
    mentions = extract_entity_mentions(mapping, sources, mapping.entities)

    def assign_ids(entity: EntityType) -> tuple[str, _ExtendedIds]:
        existing = (
            read_stored_nodes(spark, store_path, entity.name)
            if completed_runs
            else None
        )
        return entity.name, _extend_ids(
            mentions, entity, existing, max_ids[entity.name]
        )

    extended_ids = dict(run_concurrently(spark, assign_ids, mapping.entities))
    ids = {name: extended.everyone for name, extended in extended_ids.items()}
    inserts, updates = {}, {}
    for entity in mapping.entities:
        inserts[entity.name] = build_entity_nodes(
            entity, extended_ids[entity.name].added.frame, ids
        )
    for event in mapping.events:
        rows = repartition_small_scan(sources[event.source])
        inserts[event.name] = build_event_nodes(
            event, rows, ids, first_id=max_ids[event.name] + 1
        )
        if event.collapse and completed_runs:
            existing = read_stored_nodes(spark, store_path, event.name)
            inserts[event.name], updates[event.name] = _split_inserts_and_updates(
                inserts[event.name], existing
            )
            updates[event.name].write.parquet(
                _count_updates_path(store_path, event.name, run), "overwrite"
            )

    def write_partition(name: str) -> tuple[DataFrame, int]:
        return _write_nodes(
            inserts[name], f"{store_path}/tables/{name}/{RUN_COLUMN}={run}"
        )

    written_tables = {}
    for name, (table, max_id) in zip(
        inserts, run_concurrently(spark, write_partition, inserts), strict=True
    ):
        written_tables[name], max_ids[name] = table, max(max_id, max_ids[name])
    update_lines = [
        format_count_updates(Graph.of(mapping, updates), name, style)
        for name in updates
    ]
    corrections = union_all(update_lines) if update_lines else None
    write_graph(
        Graph.of(mapping, written_tables),
        f"{store_path}/rdf/run-{run}",
        style,
        corrections,
    )
    files.write_text(spark, f"{store_path}/runs/{run}.json", json.dumps(max_ids))
    files.write_text(spark, f"{store_path}/runs/{run}.done", "")
    return True


class _ExtendedIds(NamedTuple):
    """An entity type's newly assigned ids, and their union with the existing ids."""

    added: SizedFrame
    everyone: SizedFrame


def _extend_ids(
    mentions: DataFrame, entity: EntityType, existing: DataFrame | None, max_id: int
) -> _ExtendedIds:
    new_ids = assign_entity_ids(mentions, entity.keys, existing, first=max_id + 1)
    all_ids = new_ids
    if existing is not None:
        all_ids = measure(
            new_ids.frame.unionByName(existing.select(*new_ids.frame.columns))
        )
    return _ExtendedIds(new_ids, prepare_ids(all_ids, mentions))


def _count_updates_path(store_path: str, type_name: str, run: int) -> str:
    return f"{store_path}/recounts/{type_name}/run-{run}"


def _split_inserts_and_updates(
    nodes: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated nodes into new nodes and the ids and updated counts of existing ones."""
    join_key = struct(*nodes.drop("node_id", OCCURRENCES).columns).alias("_content")
    incoming = scratch_table(nodes)
    incoming_counts = incoming.select(join_key, _more=OCCURRENCES)
    matched = lookup(existing.select("*", join_key), incoming_counts, ["_content"])
    total = expr(f"nvl({OCCURRENCES}, 1) + nvl(_more, 1) AS {OCCURRENCES}")
    updates = scratch_table(matched.select("_content", "node_id", total))
    inserts = lookup(
        incoming.frame.select("*", join_key), updates, ["_content"], "anti"
    )
    return inserts.drop("_content"), updates.frame.drop("_content")


def _write_nodes(nodes: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write nodes to make their ids stable; return the written table and max id (0 if empty)."""
    observation = Observation()
    observed = nodes.observe(observation, F.max("node_id").alias("last"))
    observed.write.options(**COMPACT_PARQUET).parquet(path, mode="overwrite")
    return (
        nodes.sparkSession.read.schema(nodes.schema).parquet(path),
        observation.get["last"] or 0,
    )


def _read_max_ids(
    spark: SparkSession, store_path: str, runs: list[int]
) -> Counter[str]:
    """Return the maximum id assigned per node type across the given runs, defaulting to 0."""
    max_ids: Counter[str] = Counter()
    for run in runs:
        max_ids |= Counter(
            json.loads(files.read_text(spark, f"{store_path}/runs/{run}.json"))
        )
    return max_ids
