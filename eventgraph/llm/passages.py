"""Remove exact and near-duplicate paragraphs and passages, keeping the first occurrence.

Texts are split into two kinds of paragraph. ``written`` paragraphs are lines of at least
``min_words`` words; MinHash LSH finds candidate pairs, which are verified by exact Jaccard
similarity. This misses passages pasted into the middle of a line or wrapped over short lines.
Those are covered by ``run_in`` paragraphs: windows of ``window_words`` words selected by winnowing,
so that every passage of ``min_words`` words contains one (Schleimer, Wilkerson and Aiken, 2003).
Windows must match exactly, so one band is enough. Matches are then extended word by word to the
boundaries of the duplicate passage.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from eventgraph.llm.arrays import build_list_array, build_struct_array
from eventgraph.llm.banding import similar_classes, with_canonical_ids
from eventgraph.llm.near_duplicates import SimilarityConfig
from eventgraph.llm.rows import KEY, NULL_ID_SENTINEL, KeyedDocuments
from eventgraph.llm.signatures import SHINGLE_SET, ShingleSets
from eventgraph.llm.spans import replace_spans
from eventgraph.llm.tasks import map_blocks
from eventgraph.llm.words import Words
from eventgraph.operators.joins import lookup, shuffled_lookup, with_group_aggregates
from eventgraph.operators.reshape import union_all, explode_findings
from eventgraph.scratch import SizedFrame, Stored, store

PARAGRAPHS = """struct<
    written: array<struct<
        at: bigint, words: bigint, digest_high: bigint, digest_low: bigint, buckets: array<bigint>
    >>,
    run_in: array<struct<at: bigint, bucket: bigint>>
>"""
REPEAT = pa.struct({"start": pa.int64(), "end": pa.int64(), "kept_in": pa.int64()})
POSITION_KEY = [*KEY, "at"]
BACKWARD, FORWARD = -1, 1


@dataclass(frozen=True)
class RepetitionConfig:
    """Settings for passage deduplication. Passages shorter than ``window_words`` never match."""

    min_words: int = 50
    window_words: int = 36
    likeness: SimilarityConfig = SimilarityConfig(recall=0.999, signature_size=64)

    def __post_init__(self) -> None:
        if not 0 < self.window_words <= self.min_words:
            raise ValueError("The window must have from 1 up to min_words words.")

    @property
    def slack(self) -> int:
        """The maximum number of words in a passage before its first window or after its last."""
        return self.min_words - self.window_words


def remove_repeats(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    repetition: RepetitionConfig = RepetitionConfig(),
) -> DataFrame:
    """Add ``repeats`` (the duplicate spans in each text) and ``deduplicated`` (the text without them).

    Each span has ``start`` and ``end`` offsets in code points, and ``kept_in``, the id of a document
    with an earlier occurrence. Occurrences are ordered by integer id (nulls last) and then by
    position, so duplicates within one text are also removed. Only the earliest paragraph in each
    connected component of similar paragraphs is kept. Null and empty texts are unchanged. Rows with
    the same id and text are treated as one document and get the same result.
    """
    corpus = KeyedDocuments.of(documents, doc_id, text)
    extracted = map_blocks(
        lambda texts: _extract_paragraphs(texts, repetition), col("text"), PARAGRAPHS
    )
    paragraphs = store(
        corpus.texts.withColumn("found", extracted).select(*KEY, "found.*")
    )
    repeated_runs = _find_repeated_runs(
        paragraphs.frame.select(*KEY, inline("run_in")), corpus, repetition
    )
    lines_df = paragraphs.frame.select(*KEY, inline("written"))
    lines_with_ids = paragraphs.replaced_by(
        lines_df.withColumn("id", monotonically_increasing_id())
    )
    repeated_lines = lines_with_ids.replaced_by(
        _find_repeated_lines(lines_with_ids.frame, corpus, repetition.likeness)
    )

    cuts = corpus.with_texts(
        store(union_all([repeated_lines.frame, repeated_runs.frame]))
    )
    spans = map_blocks(
        _build_repeat_spans, col("text"), pa.list_(REPEAT), beside=[col("notes")]
    )
    repeats = store(cuts.select(*KEY, spans.alias("repeats")))
    for intermediate in (repeated_lines, repeated_runs):
        intermediate.discard()
    annotated_df = corpus.annotated(repeats).withColumn(
        "repeats", coalesce("repeats", array())
    )
    return annotated_df.withColumn("deduplicated", replace_spans(text, "repeats"))


def _extract_paragraphs(texts: pa.Array, repetition: RepetitionConfig) -> pa.Array:
    """Extract each text's long lines and winnowed windows; ``at`` is the starting word index."""
    words = Words.of(texts)
    bands = repetition.likeness.bands

    def group_by_text(starts: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
        text_indices = words.text_at(starts)
        records = build_struct_array(at=starts - words.offsets[text_indices], **fields)
        return build_list_array(
            np.bincount(text_indices, minlength=len(texts)), records
        )

    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.codes == ord("\n")))
    lengths = np.diff(line_ends, prepend=0)
    is_long = lengths >= repetition.min_words
    starts = (line_ends - lengths)[is_long]
    lengths = lengths[is_long]
    sets = _build_shingle_sets(words, starts, lengths, repetition.likeness)
    buckets = bands.buckets(sets.minhash(bands.size))
    window_starts, hashes = _winnow(words, repetition)
    return build_struct_array(
        written=group_by_text(starts, words=lengths, **sets.digests(), buckets=buckets),
        run_in=group_by_text(window_starts, bucket=hashes.view(np.int64)),
    )


def _build_shingle_sets(
    words: Words, starts: np.ndarray, lengths: np.ndarray, likeness: SimilarityConfig
) -> ShingleSets:
    return ShingleSets.of(
        *words.shingles(starts, lengths, likeness.shingle_words), weighted=False
    )


def _winnow(
    words: Words, repetition: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each window that has the minimum hash in some passage."""
    starts, hashes = words.ngrams(repetition.window_words)
    slack, num_windows = repetition.slack, len(starts)

    def rolling_reduce(ufunc: np.ufunc, padded: np.ndarray) -> np.ndarray:
        return reduce(
            ufunc, (padded[shift : shift + num_windows] for shift in range(slack + 1))
        )

    fits_in_text = (
        starts + repetition.min_words <= words.offsets[words.text_at(starts) + 1]
    )
    min_hashes = rolling_reduce(np.minimum, np.pad(hashes, (0, slack))) * fits_in_text
    is_selected = rolling_reduce(np.maximum, np.pad(min_hashes, (slack, 0))) == hashes
    return starts[is_selected], hashes[is_selected]


def _find_repeated_lines(
    lines_df: DataFrame, corpus: KeyedDocuments, likeness: SimilarityConfig
) -> DataFrame:
    """Return the position, ``words`` and ``kept_in`` of each line except the first in its class."""

    def build_line_shingle_sets(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        words = Words.of(texts)
        flat_candidates = candidates.flatten()
        starts = (
            words.offsets[pc.list_parent_indices(candidates)]
            + flat_candidates.field("at").to_numpy()
        )
        sets = _build_shingle_sets(
            words, starts, flat_candidates.field("words").to_numpy(), likeness
        ).to_arrow()
        return build_list_array(
            candidates.value_lengths().to_numpy(),
            build_struct_array(id=flat_candidates.field("id"), set=sets),
        )

    def get_shingle_sets(ids: SizedFrame) -> DataFrame:
        candidates = store(
            lookup(lines_df.select("id", *POSITION_KEY, "words"), ids, ["id"], "semi")
        )
        return_type = f"array<struct<id: bigint, set: {SHINGLE_SET}>>"
        sets = map_blocks(
            build_line_shingle_sets, col("text"), return_type, beside=[col("notes")]
        )
        return (
            corpus.with_texts(candidates)
            .select(sets.alias("sets"))
            .select(inline("sets"))
        )

    canonicalized_df = with_canonical_ids(lines_df)
    classes = similar_classes(
        canonicalized_df.where("id = original"), get_shingle_sets, likeness.threshold
    )
    joined_df = lookup(
        canonicalized_df, classes.select("label", original="id"), ["original"], "left"
    )
    labelled_df = joined_df.select(
        *POSITION_KEY, "words", expr("nvl(label, original) AS label")
    )
    return _filter_later_occurrences(labelled_df, "label").selectExpr(
        *POSITION_KEY, "words", "first.doc_id AS kept_in"
    )


def _filter_later_occurrences(df: DataFrame, group_col: str) -> DataFrame:
    """Add each group's earliest position as ``first`` and keep only the rows after it."""
    position = struct(*POSITION_KEY)
    return with_group_aggregates(df, [group_col], first=F.min(position)).where(
        col("first") != position
    )


def _find_repeated_runs(
    windows_df: DataFrame, corpus: KeyedDocuments, repetition: RepetitionConfig
) -> Stored:
    """Return two rows per run of repeated windows, one for each ``step`` (backward and forward).

    ``beyond`` holds the hashes of the context words in that direction, taken from the first
    occurrence of the window at that end of the run.
    """
    window_size = repetition.window_words
    position = col("at")
    position_spec = Window.partitionBy(*KEY).orderBy("at")
    is_run_start = coalesce(
        position - lag("at").over(position_spec) > window_size, lit(True)
    )
    is_run_end = coalesce(
        lead("at").over(position_spec) - position > window_size, lit(True)
    )
    repeated_df = (
        _filter_later_occurrences(windows_df, "bucket")
        .distinct()
        .withColumns({"opens": is_run_start, "closes": is_run_end})
    )
    directions = (when(col("opens"), BACKWARD), when(col("closes"), FORWARD))
    boundary_spec = position_spec.orderBy("at", "step")
    is_forward = col("step") == FORWARD
    other_end = when(is_forward, lag("at").over(boundary_spec)).otherwise(
        lead("at").over(boundary_spec)
    )
    run_boundaries = store(
        explode_findings(repeated_df, "step", *directions).select(
            *KEY,
            least(position, other_end).alias("run"),
            (F.abs(position - other_end) + window_size).alias("words"),
            "first",
            "step",
        )
    )

    def extract_contexts(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        words = Words.of(texts)
        flat_boundaries = boundaries.flatten()
        context_hashes = []
        for text_index, boundary in zip(
            pc.list_parent_indices(boundaries).to_pylist(), flat_boundaries.to_pylist()
        ):
            context = _get_context_words(
                words, text_index, boundary["at"], window_size, boundary["step"]
            )
            context_hashes.append(context[: repetition.slack].tolist())
        context = pa.array(context_hashes, pa.list_(pa.int64()))
        records = build_struct_array(
            at=flat_boundaries.field("at"),
            step=flat_boundaries.field("step"),
            beyond=context,
        )
        return build_list_array(boundaries.value_lengths().to_numpy(), records)

    return_type = "array<struct<at: bigint, step: int, beyond: array<bigint>>>"
    extracted = map_blocks(
        extract_contexts, col("text"), return_type, beside=[col("notes")]
    )
    contexts = store(
        corpus.with_texts(
            run_boundaries.select(*[f"first.{name}" for name in POSITION_KEY], "step")
        )
        .select(*KEY, extracted.alias("answers"))
        .select(*KEY, inline("answers"))
        .select(struct(*POSITION_KEY).alias("first"), "step", "beyond")
    )
    joined_df = shuffled_lookup(run_boundaries.frame, contexts, ["first", "step"])
    columns = ("run AS at", "words", "first.doc_id AS kept_in", "step", "beyond")
    runs = run_boundaries.replaced_by(joined_df.selectExpr(*KEY, *columns))
    contexts.discard()
    return runs


def _get_context_words(
    words: Words, text: int, start: int, length: int, direction: int
) -> np.ndarray:
    """Return the hashes of the words before or after a span of a text, nearest first."""
    hashes = words.hashes[words.offsets[text] : words.offsets[text + 1]].view(np.int64)
    return hashes[start + length :] if direction == FORWARD else hashes[:start][::-1]


def _build_repeat_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Extend each text's matches over equal context words and merge them into character spans."""
    words, spans = Words.of(texts), []
    for text, matches in enumerate(cuts.to_pylist()):
        merged: list[list[int]] = []
        for start, end, source_doc_id in sorted(
            _extend_match(words, text, match) for match in matches
        ):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append(
                    [
                        start,
                        end,
                        None if source_doc_id == NULL_ID_SENTINEL else source_doc_id,
                    ]
                )
        word_offset, char_offset = words.offsets[text], words.text_starts[text]
        spans.append(
            [
                (
                    words.starts[word_offset + start] - char_offset,
                    words.ends[word_offset + end - 1] - char_offset,
                    source_doc_id,
                )
                for start, end, source_doc_id in merged
            ]
        )
    return pa.array(spans, pa.list_(REPEAT))


def _extend_match(words: Words, text: int, match: dict) -> tuple[int, int, int]:
    start = match["at"]
    end = match["at"] + match["words"]
    source_context = match["beyond"] or []
    context = _get_context_words(words, text, start, match["words"], match["step"])[
        : len(source_context)
    ].tolist()
    num_matching = next(
        (i for i, word in enumerate(context) if word != source_context[i]), len(context)
    )
    bounds = (
        (start, end + num_matching)
        if match["step"] == FORWARD
        else (start - num_matching, end)
    )
    return *bounds, match["kept_in"]
