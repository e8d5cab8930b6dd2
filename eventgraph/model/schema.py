"""The graph schema that accompanies RDF files: each predicate's value type and its node types."""

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from eventgraph.model.mapping import TYPE_PREDICATE, Edge, NodeType, Property

EDGE = "uid"
MAX_PREDICATES = 10_000

# The schema's value type for each XML Schema datatype.
VALUE_TYPES = {
    "string": "string",
    "integer": "int",
    "long": "int",
    "double": "float",
    "date": "dateTime",
    "dateTime": "dateTime",
}
# The property datatype of each value type after loading.
LOADED_DATATYPES = {
    "string": "string",
    "int": "long",
    "float": "double",
    "dateTime": "dateTime",
}
# The SQL type of each value type's column in a loaded table.
SQL_TYPES = {
    "string": "string",
    "int": "bigint",
    "float": "double",
    "dateTime": "timestamp_ntz",
    EDGE: "string",
}
# The graph database index directive for each value type.
INDEXES = {
    "string": "@index(exact)",
    "int": "@index(int)",
    "float": "@index(float)",
    "dateTime": "@index(hour)",
    EDGE: "@reverse",
}
# Column name overrides for predicates whose names are SQL reserved words.
COLUMN_NAMES = {"time": "event_time", "start": "start_time", "end": "end_time"}


@dataclass(frozen=True)
class RdfStyle:
    """RDF serialization options.

    ``tags`` lists the XML Schema datatypes to write as typed literals. If ``epoch`` is set, log
    times are treated as offsets from it and written as UTC timestamps. Otherwise they are written
    as integer seconds.
    """

    type_predicate: str = TYPE_PREDICATE
    tags: frozenset[str] = frozenset()
    epoch: datetime | None = None
    compress: bool = True

    def __post_init__(self) -> None:
        if unknown := set(self.tags) - set(VALUE_TYPES):
            raise ValueError(f"Unknown datatypes to tag: {', '.join(sorted(unknown))}")

    def datatype(self, field: Property) -> str:
        """Return the XML Schema datatype used to serialize a property."""
        if field.datatype == "time":
            return "dateTime" if self.epoch else "integer"
        return field.datatype


DEFAULT_STYLE = RdfStyle()


@dataclass(frozen=True)
class Predicate:
    """A declared predicate and the node types it applies to."""

    predicate_name: str
    value_type: str
    node_types: tuple[str, ...]

    @property
    def column(self) -> str:
        """The snake_case column name in loaded tables, with a ``_node`` suffix for edges."""
        snake_name = re.sub(
            r"(?<=[a-z0-9])(?=[A-Z])|\W", "_", self.predicate_name
        ).lower()
        return (
            f"{snake_name}_node"
            if self.value_type == EDGE
            else COLUMN_NAMES.get(snake_name, snake_name)
        )


@dataclass(frozen=True)
class GraphSchema:
    """The declared predicates of a graph, excluding the built-in node type predicate."""

    predicates: tuple[Predicate, ...]
    type_names: tuple[str, ...]
    type_predicate: str = TYPE_PREDICATE

    def __post_init__(self) -> None:
        columns = [
            "subject",
            "node_type",
            *(predicate.column for predicate in self.predicates),
        ]
        if len(set(columns)) < len(columns):
            raise ValueError(
                "Two predicates of the schema would be loaded into the same column."
            )
        if unknown := {predicate.value_type for predicate in self.predicates} - set(
            INDEXES
        ):
            raise ValueError(f"Unknown value types: {', '.join(sorted(unknown))}")

    @classmethod
    def of(
        cls, node_types: Iterable[NodeType], style: RdfStyle = DEFAULT_STYLE
    ) -> Self:
        """Build the export schema for the given node types."""
        node_types = list(node_types)
        types_by_predicate: dict[tuple[str, str], list[str]] = {}
        for node_type in node_types:
            for field in (*node_type.edges, *node_type.properties):
                value_type = (
                    EDGE
                    if isinstance(field, Edge)
                    else VALUE_TYPES[style.datatype(field)]
                )
                types_by_predicate.setdefault((field.predicate, value_type), []).append(
                    node_type.name
                )
        predicates = tuple(
            Predicate(*key, tuple(names)) for key, names in types_by_predicate.items()
        )
        return cls(
            predicates,
            tuple(node_type.name for node_type in node_types),
            style.type_predicate,
        )

    @classmethod
    def from_table(cls, table: DataFrame, type_predicate: str = TYPE_PREDICATE) -> Self:
        """Build a schema from a table of ``predicate_name``, ``value_type`` and ``node_types``."""
        rows = table.select("predicate_name", "value_type", "node_types").take(
            MAX_PREDICATES + 1
        )
        if len(rows) > MAX_PREDICATES:
            raise ValueError(
                f"A schema may declare at most {MAX_PREDICATES} predicates."
            )
        predicates = tuple(
            Predicate(name, value_type, tuple(node_types))
            for name, value_type, node_types in sorted(rows)
        )
        type_names = dict.fromkeys(
            name for predicate in predicates for name in predicate.node_types
        )
        return cls(predicates, tuple(type_names), type_predicate)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a schema written by :meth:`to_json`."""
        data = json.loads(text)
        predicates = tuple(
            Predicate(
                entry["predicate_name"], entry["value_type"], tuple(entry["node_types"])
            )
            for entry in data["predicates"]
        )
        return cls(predicates, tuple(data["type_names"]), data["type_predicate"])

    def to_json(self) -> str:
        """Serialize the schema as JSON for this library's loader."""
        return json.dumps(asdict(self), indent=2) + "\n"

    def to_text(self) -> str:
        """Serialize the schema as text for a graph database's bulk loader."""
        lines = [
            f"<{predicate.predicate_name}>: {predicate.value_type} {INDEXES[predicate.value_type]} ."
            for predicate in self.predicates
        ]
        for name in self.type_names:
            members = [
                f"  <{predicate.predicate_name}>" for predicate in self.carried_by(name)
            ]
            lines += ["", f"type {name} {{", *members, "}"]
        return "\n".join(lines) + "\n"

    def carried_by(self, type_name: str) -> list[Predicate]:
        """Return the predicates declared for a node type."""
        return [
            predicate
            for predicate in self.predicates
            if type_name in predicate.node_types
        ]

    def only(self, predicate_names: Iterable[str]) -> Self:
        """Return a schema that loads only the given predicates, keeping all node types."""
        selected_names = set(predicate_names)
        predicates = tuple(
            p for p in self.predicates if p.predicate_name in selected_names
        )
        return type(self)(predicates, self.type_names, self.type_predicate)

    def table_schema(self, type_name: str) -> str:
        """Return the DDL schema string for a node type's loaded table."""
        columns = [
            f"`{p.column}` {SQL_TYPES[p.value_type]}"
            for p in self.carried_by(type_name)
        ]
        return ", ".join(["subject string", *columns])

    def loaded_types(self) -> dict[str, NodeType]:
        """Return the node types of the tables loaded with this schema, keyed by name."""
        return {name: self._loaded_type(name) for name in self.type_names}

    def _loaded_type(self, name: str) -> NodeType:
        predicates = self.carried_by(name)
        edges = [
            Edge(p.predicate_name, p.column) for p in predicates if p.value_type == EDGE
        ]
        properties = [
            Property(p.predicate_name, p.column, LOADED_DATATYPES[p.value_type])
            for p in predicates
            if p.value_type != EDGE
        ]
        return NodeType(
            name=name,
            edges=tuple(edges),
            properties=tuple(properties),
            id_column="subject",
        )
