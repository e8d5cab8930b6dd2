"""Resolve edge labels against node tables that are too large to broadcast with one row per node.

Labels that differ only in their suffix are packed into one row, like pairs with the same owner.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    right,
    shiftleft,
    shiftright,
    zeroifnull,
)

from eventgraph.model.mapping import Edge
from eventgraph.operators.joins import (
    KeySource,
    broadcast_limit,
    fits_broadcast,
    lookup,
)
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.pairs import PackedPairs, pack_pairs
from eventgraph.scratch import SizedFrame
from eventgraph.session import run_concurrently

SUFFIX_LENGTH = 2
CODE_BITS = 32


@dataclass(frozen=True)
class LabelNumbers:
    """A lookup table from distinct labels to numbers, with a ``packed`` copy if it is large."""

    table: SizedFrame
    packed: PackedPairs | None

    @classmethod
    def of(cls, table: SizedFrame) -> "LabelNumbers":
        """Build the lookup from a table with a label column followed by a number column."""
        if fits_broadcast(table):
            return cls(table, None)
        label_col, number_col = table.frame.columns
        split_labels = table.frame.dropna().select(number_col, *_split_label(label_col))
        return cls(table, pack_pairs(replace(table, frame=split_labels)))

    def attach(
        self, df: DataFrame, col_map: Mapping[str, str], key_source: KeySource
    ) -> DataFrame:
        """Add the mapped number column for each label column in ``col_map``; null if unknown."""
        if self.packed is None:
            for columns in col_map.items():
                aliases = dict(zip(columns, self.table.frame.columns, strict=True))
                df = lookup(
                    df, self.table.select(**aliases), columns[:1], "left", key_source
                )
            return df
        edges = []
        for label, number in col_map.items():
            edges.append(
                Edge(label, number, keys=(f"_stem_{number}", f"_ending_{number}"))
            )
            df = df.withColumns(
                dict(zip(edges[-1].keys, _split_label(label), strict=True))
            )
        temp_cols = [key for edge in edges for key in edge.keys]
        return self.packed.resolve(df, edges, "left").drop(*temp_cols)


@dataclass(frozen=True)
class LabelNames:
    """A lookup table from distinct labels to their names.

    A large table with two low-cardinality name columns is dictionary-encoded: ``dictionaries``
    assign each name a code, and ``numbers`` holds both codes bit-packed into one integer.
    """

    table: SizedFrame
    numbers: LabelNumbers | None = None
    dictionaries: Sequence[SizedFrame] = ()

    @classmethod
    def of(cls, table: SizedFrame) -> "LabelNames":
        """Build the lookup from a table whose first column is the label."""
        (label_col, *name_cols), spark = table.frame.columns, table.frame.sparkSession
        if len(name_cols) != 2 or fits_broadcast(table) or broadcast_limit(spark) < 0:
            return cls(table)

        def build_dictionary(name: str) -> SizedFrame:
            return add_dense_ids(
                table.frame.select(name).dropna().distinct(), [name], f"_{name}"
            )

        dictionaries = run_concurrently(spark, build_dictionary, name_cols)
        encoded = table.frame
        if not all(map(fits_broadcast, dictionaries)):
            return cls(table)
        for name, dictionary in zip(name_cols, dictionaries, strict=True):
            encoded = lookup(encoded, dictionary, [name], "left")
        high, low = (zeroifnull(f"_{name}") for name in name_cols)
        bit_packed = encoded.select(
            label_col, (shiftleft(high, CODE_BITS) + low).alias("_codes")
        )
        return cls(
            table, LabelNumbers.of(replace(table, frame=bit_packed)), dictionaries
        )

    def attach(
        self, df: DataFrame, edges: Sequence[Edge], key_source: KeySource
    ) -> DataFrame:
        """Replace each edge's label with its key columns, which are null for unknown labels."""
        if self.numbers is None:
            for edge in edges:
                aliases = zip(
                    (edge.column, *edge.keys), self.table.frame.columns, strict=True
                )
                targets = self.table.select(**dict(aliases))
                df = lookup(df, targets, [edge.column], "left", key_source).drop(
                    edge.column
                )
            return df
        col_map = {edge.column: f"_{edge.column}" for edge in edges}
        df = self.numbers.attach(df, col_map, key_source)
        for edge in edges:
            bit_packed = col(col_map[edge.column])
            codes = shiftright(bit_packed, CODE_BITS), bit_packed.bitwiseAND(
                (1 << CODE_BITS) - 1
            )
            for key, code, dictionary in zip(
                edge.keys, codes, self.dictionaries, strict=True
            ):
                name_lookup = replace(
                    dictionary, frame=dictionary.frame.toDF("_code", key)
                )
                df = lookup(
                    df.withColumn("_code", code), name_lookup, ["_code"], "left"
                )
        return df.drop("_code", *col_map, *col_map.values())


def _split_label(label: str) -> tuple[Column, Column]:
    return left(label, length(label) - SUFFIX_LENGTH), right(label, lit(SUFFIX_LENGTH))
