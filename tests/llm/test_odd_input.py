"""Test every operator on null, empty and very long text, duplicate rows, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from eventgraph.llm import bpe
from eventgraph.llm.decontamination import find_leaks
from eventgraph.llm.fingerprints import with_fingerprints
from eventgraph.llm.language_model import score_texts
from eventgraph.llm.near_duplicates import duplicate_classes
from eventgraph.llm.passages import remove_repeats
from eventgraph.llm.secret_scan import scan_secrets
from eventgraph.llm.toxicity import fit_toxicity, score_toxicity
from eventgraph.llm.url_filter import RuleIndex, classify_urls
from eventgraph.scratch import new_scratch_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
)


def _run_secret_scan(docs):
    return scan_secrets(docs, new_scratch_path(docs.sparkSession, "ledger")).versions


def _run_toxicity_scoring(docs):
    return score_toxicity(
        docs, fit_toxicity(docs.withColumn("toxic", col("doc_id") * 0))
    )


def _run_url_filter(docs):
    rules_df = docs.selectExpr("text AS host", "text AS path", "'block' AS verdict")
    return classify_urls(
        docs,
        RuleIndex.build(rules_df, new_scratch_path(docs.sparkSession, "index")),
        "text",
    )


def _run_text_scoring(docs):
    return score_texts(docs, col("doc_id") > 0, bpe.load_vocabulary())


# Output column -> (operator that adds it, expected value for null or empty text).
OPERATORS = {
    "secrets": (_run_secret_scan, []),
    "toxicity": (_run_toxicity_scoring, 0),
    "verdict": (_run_url_filter, "allow"),
    "fingerprint": (with_fingerprints, []),
    "class_id": (duplicate_classes, 1),
    "leaks": (
        lambda docs: find_leaks(docs, docs.where("doc_id <> 5"), item_id="doc_id"),
        [],
    ),
    "n_tokens": (_run_text_scoring, 1),
    "repeats": (remove_repeats, []),
    "token_ids": (lambda docs: bpe.encode(docs, bpe.load_vocabulary()), []),
}


@pytest.mark.parametrize("column", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, as_if_huge, column):
    operator, expected_for_empty = OPERATORS[column]
    rows = assert_columns_preserved(
        operator(with_clashing_columns(documents(spark, EDGE_CASE_ROWS), column))
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [row[column] for row in rows if row["doc_id"] in (1, 2)] == [
        expected_for_empty
    ] * 2
    assert len({repr(row) for row in rows}) == len(EDGE_CASE_ROWS) - 1


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_empty_output(spark, column):
    result_df = OPERATORS[column][0](documents(spark, []))
    assert column in result_df.columns and not result_df.collect()
