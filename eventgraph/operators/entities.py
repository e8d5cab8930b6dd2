"""Extract entities from logs, assign surrogate ids, and resolve natural keys to those ids."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from eventgraph.model.mapping import Edge, Mention
from eventgraph.operators.joins import HotKeys, fits_broadcast, lookup
from eventgraph.operators.labels import LabelNumbers
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.pairs import PackedPairs, pack_pairs
from eventgraph.operators.reshape import stack, union_all
from eventgraph.scratch import SizedFrame, Stored


@dataclass(frozen=True)
class CountedIds(SizedFrame):
    """An entity id table with its hot keys, which occur too often for a single task."""

    hot: HotKeys


@dataclass(frozen=True)
class PackedNames(SizedFrame):
    """A name-to-id table made broadcastable by packing names with a common prefix into one row."""

    numbers: LabelNumbers

    def resolve(self, df: DataFrame, edges: Sequence[Edge]) -> DataFrame:
        """Add each edge's target id column, dropping unmatched rows as in an inner join."""
        for edge in edges:
            df = self.numbers.attach(df, {edge.keys[0]: edge.column}, None)
        return df.dropna(subset=[edge.column for edge in edges])


def extract_mentions(
    sources: Mapping[str, DataFrame],
    mentions: Iterable[Mention],
    keys: Sequence[str] | None = None,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per entity mention, including nulls, scanning each source once.

    If ``keys`` is given, use only mentions that define all of them and read only those columns.
    """
    projections_by_source: dict[str, list[dict[str, Column]]] = {}
    for mention in mentions:
        key_names = keys or list(mention.columns)
        if mention.source in sources and all(
            name in mention.columns for name in key_names
        ):
            projection = {name: col(mention.columns[name]) for name in key_names}
            projections_by_source.setdefault(mention.source, []).append(projection)
    return union_all(
        stack(sources[name], projections, keep)
        for name, projections in projections_by_source.items()
    )


def distinct_entities(mentioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys`` that contain no nulls."""
    return mentioned.select(*keys).dropna().distinct()


def _count_entity_mentions(mentioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_mentions = mentioned.select(*keys, "_mentions").dropna()
    if len(non_null_mentions.columns) == len(mentioned.columns):
        return non_null_mentions
    return non_null_mentions.groupBy(*keys).agg(F.sum("_mentions").alias("_mentions"))


def assign_entity_ids(
    mentioned: DataFrame,
    keys: Sequence[str],
    existing_entities: DataFrame | None = None,
    first: int = 1,
    counted: bool = False,
) -> Stored:
    """Return ``node_id`` and keys for entities not in ``existing_entities``, numbered in key order.

    Set ``counted`` if the mentions are already deduplicated and have a ``_mentions`` count column.
    The result then includes the total count for each entity.
    """
    entities = (_count_entity_mentions if counted else distinct_entities)(
        mentioned, keys
    )
    if existing_entities is not None:
        entities = entities.join(existing_entities, list(keys), "anti")
    return add_dense_ids(entities, keys, first=first, compact=True)


def prepare_ids(ids: SizedFrame, mentioned: DataFrame) -> SizedFrame:
    """Prepare an entity id table to minimize shuffling in :func:`resolve_edges`.

    Name and pair tables too large to broadcast are packed where possible. Hot keys are derived
    from the ``_mentions`` counts, which avoids a source scan for every resolved edge.
    """
    if fits_broadcast(ids):
        return ids
    keys = ids.frame.columns[1:]
    non_null_mentions = mentioned.select(*keys, "_mentions").dropna()
    if len(keys) == 1 and (packed := _pack_names(ids)):
        return packed
    if len(keys) == 2 and (packed := pack_pairs(ids, non_null_mentions)):
        return packed
    counts = non_null_mentions.groupBy(*keys).agg(F.sum("_mentions").alias("_mentions"))
    hot_keys = HotKeys.counted(counts, keys, col("_mentions"))
    return CountedIds(ids.frame, ids.rows, ids.size, hot_keys)


def _pack_names(ids: SizedFrame) -> PackedNames | None:
    """Pack names for a broadcast join. Return None if they are not strings or still do not fit."""
    (id_column, _), (key_column, key_type) = ids.frame.dtypes
    if key_type != "string":
        return None
    label_ids = LabelNumbers.of(ids.select(key_column, id_column))
    if label_ids.packed is None or not fits_broadcast(label_ids.packed.packed):
        return None
    broadcast_ids = replace(label_ids, packed=replace(label_ids.packed, least_edges=1))
    return PackedNames(ids.frame, ids.rows, ids.size, broadcast_ids)


def resolve_edges(
    df: DataFrame,
    edges: Iterable[Edge],
    id_tables: Mapping[str, SizedFrame],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add each edge's target id column by joining on the edge's keys.

    ``id_tables`` maps each entity type to a table of ``node_id`` followed by the type's keys.
    ``key_source`` is as in :func:`~eventgraph.operators.joins.lookup`, and is not read for id
    tables with precomputed hot keys.
    """
    key_source = df if key_source is None else key_source
    resolved = df
    for target, target_edges in groupby(edges, lambda edge: edge.target):
        table = id_tables[target]
        if isinstance(table, PackedNames | PackedPairs):
            resolved = table.resolve(resolved, list(target_edges))
            continue
        hot_key_source = table.hot if isinstance(table, CountedIds) else key_source
        for edge in target_edges:
            aliases = dict(
                zip((edge.column, *edge.keys), table.frame.columns, strict=True)
            )
            resolved = lookup(
                resolved, table.select(**aliases), edge.keys, key_source=hot_key_source
            )
    return resolved


def missing_columns(required: Sequence[str]) -> Column:
    """Build a column with the comma-separated names of the required columns that are null."""
    names = [when(col(name).isNull(), name) for name in required]
    return concat_ws(",", *names).alias("missing_columns")


def find_incomplete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    null_condition = " OR ".join(f"`{name}` IS NULL" for name in required)
    return df.where(null_condition).select(missing_columns(required), "*")
