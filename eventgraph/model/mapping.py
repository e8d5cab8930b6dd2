"""The declarative mapping from tables to a property graph.

One mapping drives building, export, schema, statistics and traversal, which keeps them consistent.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

TYPE_PREDICATE = "node.type"

# XML Schema datatypes of properties. "time" is log time, written as an integer or a dateTime.
DATATYPES = ("string", "integer", "long", "double", "date", "dateTime", "time")


@dataclass(frozen=True)
class Property:
    """A literal node property stored in ``column``. ``decimals`` fixes a double's scale."""

    predicate: str
    column: str
    datatype: str = "string"
    decimals: int | None = None

    def __post_init__(self) -> None:
        if self.datatype not in DATATYPES:
            raise ValueError(
                f"{self.predicate}: datatype must be one of {', '.join(DATATYPES)}"
            )


@dataclass(frozen=True)
class Edge:
    """An edge to a single target node, whose id is stored in ``column``.

    ``keys`` are the source columns holding the target's natural key, used to look up its id.
    ``target`` is unknown in a graph loaded from RDF.
    """

    predicate: str
    column: str
    target: str | None = None
    keys: tuple[str, ...] = ()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, kw_only=True)
class NodeType:
    """A node type. Its labels start with ``prefix`` and its RDF is written to ``folder``."""

    name: str
    prefix: str = ""
    folder: str = ""
    edges: tuple[Edge, ...] = ()
    properties: tuple[Property, ...] = ()
    id_column: str = "node_id"

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from predicate to column name, with edges first."""
        return {
            field.predicate: field.column for field in (*self.edges, *self.properties)
        }


@dataclass(frozen=True, kw_only=True)
class EntityType(NodeType):
    """Entities extracted from mentions, with one node per distinct, fully non-null ``keys``.

    ``derive`` computes the properties from the keys.
    """

    keys: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame] = _identity


@dataclass(frozen=True, kw_only=True)
class EventType(NodeType):
    """Events, with one node per ``source`` row whose ``required`` columns are all non-null.

    ``derive`` transforms those rows before their edges are resolved. With ``collapse``, duplicate
    rows are merged into one node with an occurrence count.
    """

    source: str
    required: tuple[str, ...]
    collapse: bool = False
    derive: Callable[[DataFrame], DataFrame] = _identity


@dataclass(frozen=True, kw_only=True)
class RecordType(NodeType):
    """Rows of a relational table that already has primary and foreign keys."""

    source: str


@dataclass(frozen=True)
class Mention:
    """An entity reference in a source. ``columns`` maps each entity key to its source column."""

    source: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class GraphMapping:
    """Node types and entity mentions. Entity types must precede the types that reference them."""

    node_types: tuple[NodeType, ...]
    mentions: tuple[Mention, ...] = ()

    def __post_init__(self) -> None:
        for attribute in ("name", "prefix", "folder"):
            values = [getattr(node_type, attribute) for node_type in self.node_types]
            if len(set(values)) < len(values) or not all(values):
                raise ValueError(f"Every node type needs a {attribute} of its own.")
        declared_keys: dict[str, tuple[str, ...]] = {}
        for node_type in self.node_types:
            for edge in node_type.edges:
                target = self[edge.target]
                if edge.keys and len(edge.keys) != len(
                    declared_keys.get(target.name, ())
                ):
                    raise ValueError(
                        f"{node_type.name}.{edge.predicate} must give the keys of an entity type "
                        "that is declared before it."
                    )
            if isinstance(node_type, EntityType):
                declared_keys[node_type.name] = node_type.keys

    def __getitem__(self, name: str) -> NodeType:
        for node_type in self.node_types:
            if node_type.name == name:
                return node_type
        raise ValueError(f"The mapping has no node type {name!r}.")

    @property
    def entities(self) -> list[EntityType]:
        """The entity types, in declaration order."""
        return [
            node_type
            for node_type in self.node_types
            if isinstance(node_type, EntityType)
        ]

    @property
    def events(self) -> list[EventType]:
        """The event types, in declaration order."""
        return [
            node_type
            for node_type in self.node_types
            if isinstance(node_type, EventType)
        ]

    @property
    def source_names(self) -> list[str]:
        """The sorted names of the sources that the mapping reads."""
        non_entity_types = [
            node_type
            for node_type in self.node_types
            if not isinstance(node_type, EntityType)
        ]
        return sorted(
            {definition.source for definition in (*non_entity_types, *self.mentions)}
        )


@dataclass(frozen=True)
class Graph:
    """A property graph stored as one table per node type. Some types may have no table."""

    types: Mapping[str, NodeType]
    tables: Mapping[str, DataFrame]

    def __iter__(self) -> Iterator[tuple[NodeType, DataFrame]]:
        return ((self.types[name], table) for name, table in self.tables.items())

    @classmethod
    def of(cls, mapping: GraphMapping, tables: Mapping[str, DataFrame]) -> "Graph":
        """Create a graph from tables that conform to ``mapping``."""
        return cls(
            {node_type.name: node_type for node_type in mapping.node_types}, tables
        )
