"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Null
text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from eventgraph.llm.bpe import encode, load_vocabulary
from eventgraph.llm.decontamination import find_leaks
from eventgraph.llm.jobs import TOXICITY_THRESHOLD, read_documents, toxicity_model
from eventgraph.llm.near_duplicates import drop_near_duplicates
from eventgraph.llm.secret_scan import scan_secrets
from eventgraph.llm.spans import replace_spans
from eventgraph.llm.toxicity import score_toxicity
from eventgraph.scratch import new_scratch_path, store
from eventgraph.sources.logs import read_table

REDACTED = "[REDACTED]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic. Duplicate rows are all kept or all dropped."""
    scored = score_toxicity(_wrap_rows_in_struct(docs), toxicity_model(docs, sf_dir))
    return scored.where(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical, near-duplicate and blank texts, keeping the lowest ID per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows are all kept or all dropped."""
    with_leaks = find_leaks(
        _wrap_rows_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return with_leaks.where(size("leaks") == 0).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows without secrets pass through unchanged."""
    scanned = scan_secrets(
        _wrap_rows_in_struct(docs), new_scratch_path(spark, "ledger")
    ).versions
    redacted = scanned.withColumn("text", replace_spans("text", "secrets", REDACTED))
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField("n_chars", length("text"))
    row = when(size("secrets") > 0, redacted_row).otherwise(col("row"))
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids``. Null or empty text yields no tokens."""
    encoded = encode(docs.select("doc_id", "text"), load_vocabulary())
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage."""
    (_, first_stage), *remaining_stages = PIPELINE_STAGES
    output = store(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        output = output.replaced_by(stage(spark, output.frame, sf_dir))
    return output.frame


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct that keeps input columns from being overwritten."""
    return docs.select("text", struct("*").alias("row"))
