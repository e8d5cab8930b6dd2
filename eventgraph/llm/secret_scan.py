"""Incrementally scan every version of every file for credentials.

A ledger directory records which rules have been run on which blobs, along with their findings.
Blobs are keyed by their SHA-256 and rules by a hash of their definition, so later scans only process
new content or changed rules. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    mode,
    size,
    sort_array,
    struct,
    transform,
)

from eventgraph.llm.tasks import Batches, map_partitions, text_digest, to_valid_text
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import empty_dataframe, unique_column_name
from eventgraph.scratch import store
from eventgraph.sources import files

FINDING = "struct<rule: string, start: bigint, end: bigint>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings array<{FINDING}>"
COMMITTED = "_COMMITTED"
VERSION_DIGITS = 16


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a regex.

    A match is dropped if its ``group`` has fewer than ``min_length`` characters. The pattern must
    be valid both in RE2, which prefilters the texts, and in Python, which finds the offsets.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:VERSION_DIGITS]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each secret, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Match a PEM key through its END line, including any headers, quotes or escapes. For a truncated
# key, match the base64 lines that follow, separated by literal or escaped line breaks.
PEM_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY( BLOCK)?-----"
PEM_REST = rf"[^-]*(-[^-]+)*-----END {PEM_LABEL}"
PEM_LINES = r"((\s|\\[nr])+[A-Za-z0-9+/=]{4,})*"
# PEM private keys, JSON Web Tokens, bearer tokens, and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", f"-----BEGIN {PEM_LABEL}({PEM_REST}|{PEM_LINES})"),
    Rule("web_token", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: {0,4}bearer [\w.~+/=-]{16,}"),
    Rule("url_password", r"://[^\s/:@]{1,200}:[^\s/@]{3,200}@"),
)


@dataclass(frozen=True)
class ScanResult:
    """All versions with their ``secrets``, plus counts of newly scanned blobs and blob-rule pairs."""

    versions: DataFrame
    scanned_blobs: int
    scanned_pairs: int


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
) -> ScanResult:
    """Add a ``secrets`` array (kind, start, end) to every version, sorted by start and then rule.

    Each row is treated as one version of one path, regardless of its other columns. Rows with
    identical text share one ledger entry and its findings. Null and empty texts have no findings.
    Offsets are zero-based, end-exclusive and measured in code points. The ledger is append-only:
    each scan writes its own directory, which is only read once committed, so scans can safely be
    interrupted, rerun or run concurrently.
    """
    spark, rules = versions.sparkSession, list(dict.fromkeys(rules))
    blob_col = unique_column_name(versions, "blob")
    hashed_df = versions.withColumn(blob_col, text_digest(text))
    digests_df = store(hashed_df.select(blob_col)).frame
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")

    completed_rules = flatten(collect_list("rules")).alias("done")
    scanned_df = (
        read_ledger(spark, ledger_path)
        .groupBy(col("blob").alias(blob_col))
        .agg(completed_rules)
    )
    pending_rules = coalesce(array_except(rule_versions, "done"), rule_versions).alias(
        "rules"
    )
    blobs_df = (
        digests_df.distinct()
        .join(scanned_df, blob_col, "left")
        .select(blob_col, pending_rules)
    )
    scan_plan = store(blobs_df, frontier="size(rules) > 0", pairs=F.sum(size("rules")))
    if scan_plan.frontier.rows:
        texts_df = hashed_df.select(blob_col, to_valid_text(text).alias("text"))
        scan_dir = f"{ledger_path}/scan-{uuid4().hex}"
        _scan_pending_blobs(
            _with_pending_rules(texts_df, scan_plan.frame, digests_df), rules
        ).write.parquet(scan_dir)
        files.write_text(spark, f"{scan_dir}/{COMMITTED}", "")
    scan_plan.discard()

    blob_secrets = store(
        _secrets_by_blob(read_ledger(spark, ledger_path), rules).toDF(
            blob_col, "secrets"
        )
    )
    joined_df = lookup(
        hashed_df.drop("secrets"),
        blob_secrets,
        [blob_col],
        "left",
        key_source=digests_df,
    )
    result_df = joined_df.withColumn("secrets", coalesce("secrets", array())).drop(
        blob_col
    )
    return ScanResult(
        result_df, scan_plan.frontier.rows, scan_plan.metrics["pairs"] or 0
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read one row per committed scan and ``blob``, with the rule versions run and their findings."""
    markers = files.matching(spark, f"{ledger_path}/scan-*/{COMMITTED}")
    if not markers:
        return empty_dataframe(spark, LEDGER_SCHEMA)
    scan_dirs = [marker.removesuffix(COMMITTED) for marker in markers]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*scan_dirs)


def _with_pending_rules(
    texts_df: DataFrame, scan_plan_df: DataFrame, digests_df: DataFrame
) -> DataFrame:
    """Return the texts that still need scanning, with their pending ``rules``.

    Most blobs have the same pending rules: all of them on a first scan, the new rule after a change,
    and otherwise none. Joining only the exceptions usually avoids shuffling the texts.
    """
    most_common_rules = lit(scan_plan_df.agg(mode("rules")).first()[0]).cast(
        "array<string>"
    )
    exceptions = store(scan_plan_df.where(col("rules") != most_common_rules))
    joined_df = lookup(
        texts_df, exceptions, digests_df.columns, "left", key_source=digests_df
    )
    return joined_df.withColumn("rules", coalesce("rules", most_common_rules)).where(
        "size(rules) > 0"
    )


def _scan_pending_blobs(pending_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ledger rows for the pending blobs, scanning each blob at most once per partition."""
    finding_type = pa.struct(
        {"rule": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )

    def scan_partition(batches: Batches) -> Batches:
        seen: set[bytes] = set()
        for batch in batches:
            row_by_digest = {
                digest: i for i, digest in enumerate(batch.column(0).to_pylist())
            }
            new_blobs = batch.take(
                pa.array(
                    [
                        row_by_digest[digest]
                        for digest in row_by_digest
                        if digest not in seen
                    ],
                    pa.int64(),
                )
            )
            seen.update(row_by_digest)
            findings = pa.array(
                _match_rules(new_blobs["text"], new_blobs["rules"], rules),
                pa.list_(finding_type),
            )
            columns = {
                "blob": new_blobs.column(0),
                "rules": new_blobs["rules"],
                "findings": findings,
            }
            yield pa.record_batch(columns)

    return map_partitions(scan_partition, pending_df, LEDGER_SCHEMA).distinct()


def _match_rules(
    texts: pa.Array, pending_rules: pa.Array, rules: Sequence[Rule]
) -> list[list[tuple]]:
    findings = [[] for _ in range(len(texts))]
    for rule in rules:
        version = rule.version
        rows = pc.list_parent_indices(pending_rules).filter(
            pc.equal(pending_rules.flatten(), version)
        )
        candidate_rows = rows.filter(
            pc.match_substring_regex(texts.take(rows), rule.pattern)
        )
        for row in candidate_rows.to_pylist():
            findings[row] += [
                (version, *span) for span in rule.spans(texts[row].as_py())
            ]
    return findings


def _secrets_by_blob(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect each blob's findings for ``rules``, ignoring other rules and older rule versions."""
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    current_findings_df = (
        ledger_df.select("blob", inline("findings"))
        .withColumn("rule", array_position(rule_versions, col("rule")).cast("int") - 1)
        .where("rule >= 0")
    )
    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))

    def to_secret(finding: Column) -> Column:
        bounds = [finding[name].alias(name) for name in ("start", "end")]
        return struct(kinds[finding["rule"]].alias("kind"), *bounds)

    return current_findings_df.groupBy("blob").agg(
        transform(sorted_findings, to_secret)
    )
