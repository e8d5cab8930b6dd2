"""Composite join keys for documents whose ids may be null or duplicated."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    first,
    lit,
    struct,
    xxhash64,
)

from eventgraph.llm.tasks import to_valid_text
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import unique_column_name
from eventgraph.scratch import SizedFrame
from eventgraph.session import quoted

KEY = ["doc_id", "version"]
NULL_ID_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents identified by a composite ``KEY``: the id (nulls sort last) and a hash of the text.

    Rows with the same id and text are treated as one document, regardless of their other columns.
    """

    keyed: DataFrame
    names: tuple[str, ...]
    text: str

    @classmethod
    def of(cls, documents: DataFrame, doc_id: str, text: str) -> Self:
        """Add the key columns under names that do not collide with existing columns."""
        key_cols = tuple(unique_column_name(documents, f"_{name}") for name in KEY)
        non_null_id = coalesce(col(doc_id).cast("bigint"), lit(NULL_ID_SENTINEL))
        key_exprs = dict(
            zip(key_cols, (non_null_id, xxhash64(to_valid_text(text))), strict=True)
        )
        return cls(documents.withColumns(key_exprs), key_cols, text)

    @property
    def texts(self) -> DataFrame:
        """The key and ``text`` of every row."""
        return self.keyed.select(*self.names, to_valid_text(self.text)).toDF(
            *KEY, "text"
        )

    def with_texts(self, annotations: SizedFrame) -> DataFrame:
        """Return one row per annotated key, with its ``text`` and distinct annotations as ``notes``."""
        texts_df = lookup(
            self.texts, annotations.select(*KEY), KEY, "semi"
        ).dropDuplicates(KEY)
        notes_agg = collect_set(struct(*annotations.frame.drop(*KEY).columns)).alias(
            "notes"
        )
        return texts_df.join(annotations.frame.groupBy(*KEY).agg(notes_agg), KEY)

    def annotated(self, annotations: SizedFrame) -> DataFrame:
        """Left join the documents to ``annotations``, which must have at most one row per key."""
        value_cols = [name for name in annotations.frame.columns if name not in KEY]
        return self._joined(annotations, "left", *value_cols).drop(*self.names)

    def without(self, excluded_keys: SizedFrame) -> DataFrame:
        """Return the rows whose key is not in ``excluded_keys``."""
        return self._joined(excluded_keys, "anti").drop(*self.names)

    def once_each(self, keys: SizedFrame) -> DataFrame:
        """Return the rows matching ``keys``, deduplicated to one row per key."""
        matched_df = self._joined(keys, "semi")
        row_struct = struct(*map(quoted, matched_df.drop(*self.names).columns))
        return (
            matched_df.groupBy(*self.names)
            .agg(first(row_struct).alias("row"))
            .select("row.*")
        )

    def _joined(self, table: SizedFrame, how: str, *value_cols: str) -> DataFrame:
        renamed = table.select(*value_cols, **dict(zip(self.names, KEY, strict=True)))
        return lookup(self.keyed.drop(*value_cols), renamed, self.names, how)
