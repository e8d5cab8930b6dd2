"""Remove or replace character spans in text columns."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, when

from eventgraph.llm.tasks import map_batches, to_valid_text


def replace_spans(text: str, spans: str, replacement: str = "") -> Column:
    """Replace each span in the text with ``replacement``, merging overlapping spans.

    Spans have ``start`` and ``end`` offsets in code points. Texts with no spans, including null
    texts, are returned unchanged and are not sent to the Python worker.
    """

    def replace_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                row_text and _replace_text_spans(row_text, row_spans, replacement)
                for row_text, row_spans in rows
            ],
            pa.string(),
        )

    text_to_rewrite = when(array_size(spans) > 0, to_valid_text(text))
    return coalesce(
        map_batches(replace_batch, "string", text_to_rewrite, col(spans)), text
    )


def _replace_text_spans(text: str, spans: list[dict], replacement: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
