"""Export a graph as RDF for a bulk loader: one folder per node type, plus the schema files."""

import json
import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from eventgraph.functions.times import is_in_date_range
from eventgraph.model.mapping import Graph, GraphMapping
from eventgraph.model.schema import DEFAULT_STYLE, GraphSchema, RdfStyle
from eventgraph.operators.numbering import add_consecutive_ids
from eventgraph.operators.reshape import union_with_source_label
from eventgraph.operators.triples import to_text
from eventgraph.plans.build import Sources, build_graph, prepare_event_rows
from eventgraph.scratch import store, tidy
from eventgraph.session import run_concurrently
from eventgraph.sources import files
from eventgraph.sources.outputs import register_outputs
from eventgraph.sources.rdf import read_terms, write_lines

SCHEMA_TEXT = "graph.schema"
SCHEMA_JSON = "graph.schema.json"
MANIFEST = "manifest.json"
CORRECTIONS = "corrections.rdf"
UNDATED = "undated"

logger = logging.getLogger(__name__)


@tidy
def export_graph(
    mapping: GraphMapping,
    sources: Sources,
    output: str,
    style: RdfStyle = DEFAULT_STYLE,
) -> None:
    """Build the full graph from the sources and write it as RDF.

    When times are written as datetimes, values outside the years 1 to 9999 produce no triple. Any
    affected rows are reported in the ``undated`` table.
    """
    reports = (
        _build_undated_report(mapping, sources, style.epoch) if style.epoch else {}
    )
    graph = build_graph(mapping, sources, for_export=True)
    if mapping.events and not style.compress:
        graph = _renumber_events(graph, mapping)
    write_graph(graph, output, style, reports=reports)


def _renumber_events(graph: Graph, mapping: GraphMapping) -> Graph:
    """Assign consecutive event ids, since shorter ids reduce the size of uncompressed output."""

    def reassign_ids(name: str) -> tuple[str, DataFrame]:
        id_col = mapping[name].id_column
        return (
            name,
            add_consecutive_ids(
                graph.tables[name].drop(id_col), id_col, compact=True
            ).frame,
        )

    event_names = [event.name for event in mapping.events]
    events = run_concurrently(
        graph.tables[event_names[0]].sparkSession, reassign_ids, event_names
    )
    return Graph(graph.types, {**graph.tables, **dict(events)})


def write_graph(
    graph: Graph,
    output: str,
    style: RdfStyle = DEFAULT_STYLE,
    corrections: DataFrame | None = None,
    reports: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write each node table to its folder under ``output``, overwriting any previous export.

    ``corrections`` are RDF lines that update previously exported nodes, and ``reports`` are
    written as Parquet alongside the RDF. The manifest is truncated first and populated only after
    all folders are written, so an interrupted run is never mistaken for a complete export. A rerun
    rewrites everything and moves aside stale folders from earlier exports.
    """
    if not output:
        raise ValueError("An export needs an output folder.")
    spark, reports = next(iter(graph.tables.values())).sparkSession, reports or {}
    type_names = {node_type.folder: node_type.name for node_type, _ in graph}
    folders = list(type_names) if corrections is None else [*type_names, CORRECTIONS]

    def write_folder(folder: str) -> None:
        path = f"{output}/{folder}"
        if folder in reports:
            reports[folder].write.parquet(path, mode="overwrite")
        else:
            text = (
                to_text(graph, type_names[folder], style)
                if folder in type_names
                else corrections
            )
            write_lines(text, path, style.compress)
        logger.info("Wrote %s", path)

    files.write_text(spark, f"{output}/{MANIFEST}", "")
    register_outputs(spark, output, "export", [*folders, *reports])
    run_concurrently(spark, write_folder, [*folders, *reports])
    schema = GraphSchema.of(graph.types.values(), style)
    files.write_text(spark, f"{output}/{SCHEMA_TEXT}", schema.to_text())
    files.write_text(spark, f"{output}/{SCHEMA_JSON}", schema.to_json())
    files.write_text(spark, f"{output}/{MANIFEST}", json.dumps({"folders": folders}))


def _build_undated_report(
    mapping: GraphMapping, sources: Sources, epoch: datetime
) -> dict[str, DataFrame]:
    invalid_rows = {}
    for event in mapping.events:
        time_cols = [
            prop.column for prop in event.properties if prop.datatype == "time"
        ]
        if time_cols:
            is_invalid = reduce(
                or_, (~is_in_date_range(column, epoch) for column in time_cols)
            )
            if "end_time" in time_cols and "duration" in event.required:
                is_invalid |= col("end_time").isNull()
            rows = prepare_event_rows(event, sources[event.source]).where(is_invalid)
            invalid_rows[event.name] = rows.select(to_json(struct("*")).alias("row"))
    if not invalid_rows:
        return {}
    undated = store(union_with_source_label(invalid_rows, "node_type"))
    return {UNDATED: undated.frame} if undated.rows else {}


def is_export_complete(spark: SparkSession, output: str) -> bool:
    """Return whether the folder contains a completed export."""
    manifest_path = f"{output}/{MANIFEST}"
    return files.exists(spark, manifest_path) and bool(
        files.read_text(spark, manifest_path)
    )


def list_exported_folders(spark: SparkSession, output: str) -> list[str]:
    """Return the RDF folder paths of a completed export, in load order."""
    if not is_export_complete(spark, output):
        raise FileNotFoundError(f"There is no finished export in {output}.")
    manifest = json.loads(files.read_text(spark, f"{output}/{MANIFEST}"))
    return [f"{output}/{folder}" for folder in manifest["folders"]]


def read_exported_schema(spark: SparkSession, output: str) -> GraphSchema:
    """Read the graph schema saved with an export."""
    return GraphSchema.from_json(files.read_text(spark, f"{output}/{SCHEMA_JSON}"))


def read_exported_terms(spark: SparkSession, output: str) -> DataFrame:
    """Read each line of an export as its folder name and three serialized RDF terms."""
    paths = list_exported_folders(spark, output)
    return union_with_source_label(
        {basename(path): read_terms(spark, path) for path in paths}, "folder"
    )
