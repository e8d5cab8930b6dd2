"""Streaming jobs that assign stable IDs to entities when they first appear."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgraph.model.mapping import EventType, Graph, GraphMapping
from eventgraph.model.schema import DEFAULT_STYLE, RdfStyle
from eventgraph.model.security import MENTIONS
from eventgraph.operators.duplicates import OCCURRENCES
from eventgraph.operators.entities import (
    distinct_entities,
    extract_mentions,
    assign_entity_ids,
    prepare_ids,
)
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import (
    union_with_source_label,
    empty_dataframe,
    union_all,
)
from eventgraph.operators.triples import format_count_updates
from eventgraph.plans.build import Sources, build_entity_nodes, build_event_nodes
from eventgraph.plans.export import is_export_complete, write_graph
from eventgraph.scratch import SizedFrame, store, tidy
from eventgraph.session import run_concurrently, repartition_small_scan
from eventgraph.sources import files
from eventgraph.sources.rdf import parse_triples, read_lines
from eventgraph.streaming.runner import StreamJob

SOURCE_COLUMN = "_source"
LABEL_DIGITS = 32
