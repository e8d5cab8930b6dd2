"""Predefined corpus jobs. Each takes a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from eventgraph.llm import bpe
from eventgraph.llm.decontamination import find_leaks
from eventgraph.llm.language_model import score_texts
from eventgraph.llm.near_duplicates import duplicate_classes
from eventgraph.llm.passages import remove_repeats
from eventgraph.llm.secret_scan import BASE_RULES, scan_secrets
from eventgraph.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from eventgraph.llm.url_filter import ALLOW, BLOCK, RuleIndex, classify_urls
from eventgraph.llm.warc import read_records, write_warc
from eventgraph.operators.joins import lookup
from eventgraph.scratch import new_scratch_path, store
from eventgraph.session import repartition_small_scan
from eventgraph.sources.logs import read_table

TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it has few splits."""
    return repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``pages`` table, repartitioning across all cores if it has few splits."""
    return repartition_small_scan(read_table(spark, folder, "pages"), "page_id")


def secret_report(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Count each document's secrets by base kind and list all as ``kind:start:end`` in ``spans``.

    ``base_sha256`` hashes only the spans of the base kinds. Pass a persistent ``ledger`` folder to
    scan incrementally, skipping texts processed by earlier runs.
    """
    scan = scan_secrets(
        read_documents(spark, folder), ledger or new_scratch_path(spark, "ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    return scan.versions.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity ``score``, with ``predicted`` 1 at or above the threshold.

    A third of the documents are marked ``held_out``; their labels are reserved for evaluation.
    """
    documents = read_documents(spark, folder)
    return score_toxicity(documents, toxicity_model(documents, folder)).select(
        "doc_id",
        _is_held_out_label().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train on the labels that are not held out. Conflicting labels for an id resolve to toxic."""
    train_labels = read_table(documents.sparkSession, folder, "labels").where(
        ~_is_held_out_label()
    )
    labels = store(train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = fit_toxicity(lookup(documents.select("doc_id", "text"), labels, ["doc_id"]))
    labels.discard()
    return model


def url_verdicts(
    spark: SparkSession, folder: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Return each page's ``host``, ``path``, longest matching ``rule`` and ``verdict``.

    Pages that match no rule are allowed.
    """
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    index = RuleIndex.build(rules_df, new_scratch_path(spark, "url-index"))
    classified = classify_urls(read_table(spark, folder, "pages"), index)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, flagging all but each cluster's minimum id as duplicates."""
    clustered = duplicate_classes(read_documents(spark, folder))
    return clustered.selectExpr(
        "doc_id", "class_id", "class_size", "NOT doc_id <=> class_id AS is_duplicate"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leak count and best benchmark match."""
    with_leaks = find_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    best_match = get("leaks", 0)
    return with_leaks.select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        size("leaks").cast("bigint").alias("n_leaks"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        *[best_match[name].alias(name) for name in ("item_id", "start", "end")],
    )


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a unigram model and an attention model.

    Both models are trained on all documents except the 10% marked ``held_out``.
    """
    documents = read_documents(spark, folder).select("doc_id", "text", _in_fold(0, 10))
    scored = score_texts(documents, ~col("held_out"), bpe.load_vocabulary(tokenizer))
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored.select("doc_id", "held_out", *count_cols, "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's removal counts and remaining text.

    ``kept_in_doc_ids`` lists the documents that contain the earlier occurrences.
    """
    return remove_repeats(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "size(repeats) > 0 AS has_repeats",
        "bigint(size(repeats)) AS n_removed",
        "aggregate(repeats, 0L, (total, cut) -> total + cut.end - cut.start) AS removed_chars",
        "array_distinct(repeats.kept_in) AS kept_in_doc_ids",
        "deduplicated AS text",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(tokenizer)
    encoded = bpe.encode(read_documents(spark, folder), vocabulary)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        bpe.ids_sha256("token_ids").alias("ids_sha256"),
        sha2(bpe.decode_tokens("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back through the index and return record metadata."""
    index = write_warc(
        read_pages(spark, folder), output or new_scratch_path(spark, "warc")
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return read_records(index).select(*columns)


def _in_fold(fold: int, n_folds: int) -> Column:
    assigned_fold = crc32(col("doc_id").cast("string")) % n_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def _is_held_out_label() -> Column:
    return _in_fold(1, 3)
