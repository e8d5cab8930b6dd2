"""Express node tables as triples: one for the type, and one per non-null edge or property."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import DataType, NumericType, TimestampType

from eventgraph.functions import terms
from eventgraph.functions.text import format_decimal
from eventgraph.functions.times import (
    format_iso_timestamp,
    to_utc_timestamp_ntz,
    format_log_time,
)
from eventgraph.model.mapping import Graph, Property
from eventgraph.model.schema import DEFAULT_STYLE, RdfStyle
from eventgraph.operators.duplicates import OCCURRENCES
from eventgraph.operators.reshape import stack


@dataclass(frozen=True)
class _Statement:
    """One predicate of a node type, with its value as plain text and as an RDF term."""

    predicate: str
    value: Column
    term: Column
    is_edge: bool = False
    datatype: str | None = None


def to_triples(
    graph: Graph, type_name: str, style: RdfStyle = DEFAULT_STYLE
) -> DataFrame:
    """A type's triples as plain values, to filter and join: no brackets, quotes or escapes."""
    variants = [
        {
            "predicate": lit(statement.predicate),
            "object": statement.value,
            "is_edge": lit(statement.is_edge),
            "datatype": lit(statement.datatype).cast("string"),
        }
        for statement in _build_statements(graph, type_name, style)
    ]
    return _unpivot_to_triples(graph, type_name, variants)


def to_terms(
    graph: Graph, type_name: str, style: RdfStyle = DEFAULT_STYLE
) -> DataFrame:
    """A type's triples with ``subject``, ``predicate`` and ``object`` as they are written."""
    variants = [
        {"predicate": lit(f"<{statement.predicate}>"), "object": statement.term}
        for statement in _build_statements(graph, type_name, style)
    ]
    return _unpivot_to_triples(graph, type_name, variants)


def to_text(graph: Graph, type_name: str, style: RdfStyle = DEFAULT_STYLE) -> DataFrame:
    """The RDF text of a type, with all lines of a node in one row.

    The writer then handles a seventh of the rows, and a node never straddles two files.
    """
    subject = col("_subject")
    full_stop = lit(" .")
    lines = [
        concat(subject, lit(f" <{statement.predicate}> "), statement.term, full_stop)
        for statement in _build_statements(graph, type_name, style)
    ]
    return _with_subject(graph, type_name).select(concat_ws("\n", *lines).alias("text"))


def format_count_updates(
    graph: Graph, type_name: str, style: RdfStyle = DEFAULT_STYLE
) -> DataFrame:
    """The lines that give nodes a new number of copies, from a table of only that and their ids."""
    node_type = graph.types[type_name]
    counters = tuple(
        field for field in node_type.properties if field.column == OCCURRENCES
    )
    narrowed = Graph(
        {type_name: replace(node_type, edges=(), properties=counters)}, graph.tables
    )
    triples = to_terms(narrowed, type_name, style)
    line = concat_ws(" ", "subject", "predicate", "object", lit("."))
    counts = triples.where(col("predicate") != f"<{style.type_predicate}>")
    return counts.select(line.alias("text"))


def _with_subject(graph: Graph, type_name: str) -> DataFrame:
    node_type = graph.types[type_name]
    subject = terms.label(node_type.prefix, node_type.id_column)
    return graph.tables[type_name].withColumn("_subject", subject)


def _unpivot_to_triples(
    graph: Graph, type_name: str, variants: list[dict[str, Column]]
) -> DataFrame:
    triples = stack(_with_subject(graph, type_name), variants, keep=["_subject"])
    return triples.withColumnRenamed("_subject", "subject").where("object IS NOT NULL")


def _build_statements(
    graph: Graph, type_name: str, style: RdfStyle
) -> list[_Statement]:
    node_type = graph.types[type_name]
    schema = graph.tables[type_name].schema
    name = lit(type_name)
    statements = [_Statement(style.type_predicate, name, terms.literal(name))]
    for edge in (edge for edge in node_type.edges if edge.target):
        target = terms.label(graph.types[edge.target].prefix, edge.column)
        statements.append(_Statement(edge.predicate, target, target, is_edge=True))
    for field in node_type.properties:
        stored_as = schema[field.column].dataType
        datatype = style.datatype(field)
        text = _format_field(field, stored_as, style)
        escaped = text if isinstance(stored_as, NumericType) else terms.escape(text)
        term = terms.literal(escaped, datatype if datatype in style.tags else None)
        statements.append(_Statement(field.predicate, text, term, datatype=datatype))
    return statements


def _format_field(field: Property, stored_as: DataType, style: RdfStyle) -> Column:
    value = col(field.column)
    if isinstance(stored_as, TimestampType):
        value = to_utc_timestamp_ntz(value)
    match field.datatype:
        case "time" if style.epoch:
            return format_log_time(value, style.epoch)
        case "dateTime":
            return format_iso_timestamp(value.cast("timestamp_ntz"))
        case "date":
            return value.cast("date").cast("string")
        case "double" if field.decimals is not None:
            return format_decimal(value, field.decimals)
        case _:
            return value.cast("string")
