"""Look up ids of pairs, such as users on computers, that are too many to broadcast unpacked.

All members of an owner are packed into one row as four-byte dictionary codes, so several times as
many pairs fit in a broadcast. Above that size, a row whose pairs have the same owner resolves them
all in a single shuffle. If there are too many members to encode, they are stored by name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr
from pyspark.sql.types import DataType

from eventgraph.model.mapping import Edge
from eventgraph.operators.joins import (
    HotKeys,
    broadcast_limit,
    fits_broadcast,
    lookup,
    shuffled_lookup,
)
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.scratch import FIELD_BYTES, SizedFrame, store
from eventgraph.session import run_concurrently

# An owner with more members than this is split into one row per slice of this many codes.
MEMBERS_PER_ROW = 256
CODE_BYTES = 4
_PAIR_EDGE = Edge("pair", "id", keys=("owner", "member"))
_ROW_KEYS = ["owner", "_slice_id"]


@dataclass(frozen=True)
class _PackingLayout:
    """The dictionary ``code`` of each ``member``, and each ``owner`` with multiple ``slices``.

    If ``codes`` is None, members are stored unencoded and assigned to slices by hash.
    """

    codes: SizedFrame | None
    sliced: SizedFrame
    member_type: DataType

    def locate(self, df: DataFrame, edge: Edge, how: str = "inner") -> DataFrame:
        """Add the member code and slice index needed to look up an edge's pair."""
        (owner, member), code, index = (
            edge.keys,
            f"_code_{edge.column}",
            f"_slice_{edge.column}",
        )
        if self.codes is None:
            df = df.withColumn(code, col(member).cast(self.member_type))
            slice_expr = f"pmod(xxhash64(`{code}`), `{index}`)"
        else:
            codes = self.codes.select(**{member: "member", code: "code"})
            df = lookup(df, codes, [member], how).withColumn(
                code, col(code).cast("int")
            )
            slice_expr = f"`{code}` div {MEMBERS_PER_ROW}"
        df = lookup(
            df, self.sliced.select(**{owner: "owner", index: "slices"}), [owner], "left"
        )
        return df.withColumn(index, expr(f"if(`{index}` IS NULL, 0, {slice_expr})"))


@dataclass(frozen=True)
class PackedPairs(SizedFrame):
    """A table of pair ids, with a ``packed`` copy grouped by owner and slice.

    Each packed row lists its ``_codes`` in id order. The ids are consecutive from ``_first``,
    unless ``_ids`` lists them explicitly.
    """

    layout: _PackingLayout
    packed: SizedFrame
    hot: HotKeys | None
    least_edges: int = 2

    def resolve(
        self, df: DataFrame, edges: Sequence[Edge], how: str = "inner"
    ) -> DataFrame:
        """Add a pair id column for each edge, using an inner or left join.

        Every broadcast passes through the Spark driver, so the packed table is broadcast only for
        ``least_edges`` or more edges. With multiple edges, ``df`` may be read twice.
        """
        for edge in edges:
            df = self.layout.locate(df, edge, how)
        join_func = lookup if len(edges) >= self.least_edges else shuffled_lookup
        fetch = partial(
            self._fetch, join=partial(join_func, how=how, key_source=self.hot or df)
        )
        single_edges = [[edge] for edge in edges]
        if len(edges) == 1 or fits_broadcast(self.packed):
            result = reduce(fetch, single_edges, df)
        else:
            first, *others = (
                [col(key) for key in _packed_join_keys(edge)] for edge in edges
            )
            matches = [
                a.eqNullSafe(b)
                for keys in others
                for a, b in zip(first, keys, strict=True)
            ]
            same_join_keys = reduce(and_, matches)
            joined_per_edge = reduce(fetch, single_edges, df.where(~same_join_keys))
            result = fetch(df.where(same_join_keys), edges).unionByName(joined_per_edge)
        return (
            result.dropna(subset=[edge.column for edge in edges])
            if how == "inner"
            else result
        )

    def _fetch(self, df: DataFrame, edges: Sequence[Edge], join: Callable) -> DataFrame:
        """Resolve edges whose pairs are all in the same packed row, using a single join."""
        keys = _packed_join_keys(edges[0])
        payload_cols = ("_codes", "_first", "_ids")
        table = self.packed.select(
            *payload_cols, **dict(zip(keys, _ROW_KEYS, strict=True))
        )
        joined = join(df, table, keys)
        for edge in edges:
            code_col = f"_code_{edge.column}"
            slice_col = f"_slice_{edge.column}"
            offset = f"int(nullif(array_position(_codes, `{code_col}`), 0)) - 1"
            pair_id = expr(f"if(_ids IS NULL, _first + {offset}, _ids[{offset}])")
            joined = joined.withColumn(edge.column, pair_id).drop(code_col, slice_col)
        return joined.drop(*payload_cols)


def pack_pairs(
    pair_ids: SizedFrame, pair_counts: DataFrame | None = None
) -> PackedPairs | None:
    """Pack an (id, owner, member) table, or return None if the sliced owners cannot be broadcast.

    ``pair_counts`` optionally lists owner, member and the number of rows that will look up that
    pair. If it is omitted, hot keys are detected by sampling those rows.
    """
    if broadcast_limit(pair_ids.frame.sparkSession) < 0:
        return None
    pairs = pair_ids.frame.toDF("id", *_PAIR_EDGE.keys)
    per_owner = pairs.groupBy("owner").agg(
        ceil(count("*") / MEMBERS_PER_ROW).alias("slices")
    )
    builders = [
        lambda: add_dense_ids(
            pairs.select("member").distinct(), ["member"], name="code"
        ),
        lambda: store(per_owner.where("slices > 1")),
    ]
    codes, sliced_owners = run_concurrently(
        pairs.sparkSession, lambda build: build(), builders
    )
    if not fits_broadcast(sliced_owners):
        codes.discard()
        sliced_owners.discard()
        return None
    if not fits_broadcast(codes):
        codes.discard()
        codes = None
    layout = _PackingLayout(codes, sliced_owners, pairs.schema["member"].dataType)
    sorted_pairs = expr(
        "sort_array(collect_list(struct(id, _code_id AS code))) AS pairs"
    )
    grouped = layout.locate(pairs, _PAIR_EDGE).groupBy(*_ROW_KEYS).agg(sorted_pairs)
    is_consecutive = "array_max(pairs.id) - pairs[0].id + 1 = size(pairs)"
    is_consecutive += " AND size(array_distinct(pairs.id)) = size(pairs)"
    packed = store(
        grouped.selectExpr(
            *_ROW_KEYS,
            "pairs.code AS _codes",
            "pairs[0].id AS _first",
            f"if({is_consecutive}, NULL, pairs.id) AS _ids",
        ),
        compact=True,
    )
    if codes is not None:
        packed = replace(
            packed, size=packed.size - pair_ids.rows * (FIELD_BYTES - CODE_BYTES)
        )
    hot_keys = None
    if pair_counts is not None:
        with_slices = layout.locate(
            pair_counts.toDF(*_PAIR_EDGE.keys, "rows"), _PAIR_EDGE
        )
        key_counts = with_slices.groupBy(*_ROW_KEYS).agg(F.sum("rows").alias("rows"))
        hot_keys = HotKeys.counted(key_counts, _ROW_KEYS, col("rows"))
    return PackedPairs(
        pair_ids.frame, pair_ids.rows, pair_ids.size, layout, packed, hot_keys
    )


def _packed_join_keys(edge: Edge) -> list[str]:
    return [edge.keys[0], f"_slice_{edge.column}"]
