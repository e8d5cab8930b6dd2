"""Helpers shared by the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from eventgraph.operators.joins import lookup
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.reshape import stack
from eventgraph.scratch import SizedFrame


def distinct_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``vertex`` column."""
    return edges.select(explode(array("src", "dst")).alias("vertex")).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge along with a reversed copy flagged as ``backward``."""
    src, dst = col("src"), col("dst")
    directions = [
        {"src": src, "dst": dst, "backward": lit(False)},
        {"src": dst, "dst": src, "backward": lit(True)},
    ]
    return stack(edges, directions, keep=edges.drop("src", "dst").columns)


def join_vertex_attributes(
    edges: DataFrame, attributes: SizedFrame, join_key: str
) -> DataFrame:
    """Join vertex attributes to both endpoints of each edge as ``src_*`` and ``dst_*`` columns."""
    joined = edges
    for endpoint in ("src", "dst"):
        aliases = {
            endpoint if name == join_key else f"{endpoint}_{name}": name
            for name in attributes.frame.columns
        }
        joined = lookup(
            joined, attributes.select(**aliases), [endpoint], key_source=edges
        )
    return joined


def assign_vertex_ids(edges: DataFrame) -> tuple[SizedFrame, DataFrame]:
    """Return a ``vertex`` to dense ``id`` mapping and the edges rewritten to use those IDs."""
    ids = add_dense_ids(distinct_vertices(edges), ["vertex"], name="id")
    indexed_edges = join_vertex_attributes(edges, ids, "vertex").drop("src", "dst")
    return ids, indexed_edges.withColumnsRenamed({"src_id": "src", "dst_id": "dst"})
