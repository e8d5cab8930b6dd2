"""Classify URLs against allowlists and blocklists of any size without shuffling the pages.

Rules are stored as a sorted array of 64-bit xxhash digests alongside their full strings, in files
that tasks memory-map. All tasks on a machine share one copy, which is paged in on demand.

Each URL takes two lookup passes. The first fetches the path lengths of the host's rules, and the
second looks up only the path prefixes of those lengths, so the work per URL does not grow with the
size of the list.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    instr,
    left,
    lit,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from eventgraph.llm import storage
from eventgraph.llm.arrays import build_list_array, lengths_to_parent_indices, ranges
from eventgraph.llm.tasks import Batches, map_batches, map_partitions, to_valid_text
from eventgraph.operators.reshape import union_all, unique_column_name
from eventgraph.sources import files

ALLOW, BLOCK = "allow", "block"
MANIFEST = "index.json"
BATCHES_PER_SHARD = 64
MAX_COPIED_BYTES = 16 * 1024**3
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = r"://([^/?#]*)([^?#]*)"
FIELDS = {"lengths": pa.list_(pa.int32()), "verdict": pa.string()}


@dataclass(frozen=True)
class RuleIndex:
    """The shard files of a URL rule index and the distinct label counts of its hosts.

    Host entries are keyed by hostname, and rule entries by host and path joined with a slash.
    """

    shards: Sequence[dict]
    depths: Sequence[int]

    @classmethod
    def build(cls, rules: DataFrame, index_dir: str) -> Self:
        """Index a table of ``host``, ``path`` and ``verdict`` in a directory shared by executors.

        A null path is treated as empty and matches the whole host. Rules are dropped if the host is
        empty or contains a slash, or if the verdict is neither allow nor block. When duplicate rules
        conflict, block takes precedence. The new index takes effect only once it is complete, and
        readers of an earlier index are unaffected.
        """
        spark = rules.sparkSession
        index_dir = files.qualify_path(spark, index_dir)
        normalised_df = rules.withColumns(
            {"host": _lower_case(to_valid_text("host")), "path": to_valid_text("path")}
        )
        valid_df = normalised_df.where(
            col("host").rlike("^[^/]+$") & col("verdict").isin(ALLOW, BLOCK)
        )
        host_entries_df = valid_df.groupBy(col("host").alias("key")).agg(
            collect_set(F.length("path")).alias("lengths")
        )
        rule_entries_df = valid_df.groupBy(
            concat_ws("/", "host", "path").alias("key")
        ).agg(F.max("verdict").alias("verdict"))
        entries_df = (
            union_all([host_entries_df, rule_entries_df])
            .withColumn("digest", digest("key"))
            .sort("digest")
        )
        schema = "path string, first bigint, last bigint, bytes bigint"
        shards_df = map_partitions(
            lambda batches: _write_shards(batches, index_dir), entries_df, schema
        )
        depths = valid_df.agg(
            sort_array(collect_set(_count_host_labels(col("host"))))
        ).first()[0]
        index = cls([row.asDict() for row in shards_df.collect()], depths)
        files.write_text(spark, f"{index_dir}/{MANIFEST}", json.dumps(asdict(index)))
        return index

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> Self:
        """Load the most recently built index from ``index_dir``."""
        return cls(**json.loads(files.read_text(spark, f"{index_dir}/{MANIFEST}")))


def classify_urls(
    pages: DataFrame,
    index: RuleIndex,
    url_col: str = "url",
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A to Z lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest matching rule applies, with ties broken
    by the longer host. If no rule matches, the rule is null and the verdict is ``default_verdict``.
    """
    shards = _distribute_shards(pages.sparkSession, index.shards)
    host = _lower_case(regexp_extract(to_valid_text(url_col), URL_PARTS, 1))
    parsed_df = pages.withColumns(
        {"host": host, "path": regexp_extract(to_valid_text(url_col), URL_PARTS, 2)}
    )
    temp_cols = [
        unique_column_name(parsed_df, name)
        for name in ("domains", "lengths", "keys", "verdicts")
    ]
    domains_col, lengths_col, keys_col, verdicts_col = temp_cols
    probed_df = (
        parsed_df.withColumn(domains_col, _candidate_domains(index.depths))
        .withColumn(lengths_col, _lookup_field(shards, domains_col, "lengths"))
        .withColumn(keys_col, flatten(zip_with(domains_col, lengths_col, _rule_keys)))
        .withColumn(verdicts_col, _lookup_field(shards, keys_col, "verdict"))
        .withColumn(
            "rule", array_max(zip_with(keys_col, verdicts_col, _to_sortable_rule))
        )
    )
    output_columns = {
        "rule": array_join(split("rule.key", "/", 2), ""),
        "verdict": coalesce("rule.verdict", lit(default_verdict)),
    }
    return probed_df.withColumns(output_columns).drop(*temp_cols)


def digest(key: Column | str) -> Column:
    """Return the 64-bit hash used to look up a key in the index."""
    return xxhash64(key)


def _lower_case(text: Column) -> Column:
    return translate(text, CAPITALS, CAPITALS.lower())


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(replace(host, lit("."))) + 1


def _candidate_domains(depths: Sequence[int]) -> Column:
    """Return the distinct domain suffixes of the row's host for the label counts in ``depths``."""
    host = col("host")

    def get_domain_suffix(depth: Column) -> Column:
        return call_function("substring_index", host, lit("."), -depth)

    return array_distinct(
        transform(lit(list(depths)).cast("array<int>"), get_domain_suffix)
    )


def _rule_keys(domain: Column, lengths: Column) -> Column:
    """Build a candidate rule key from the row's path prefix at each of a domain's path lengths."""
    valid_lengths = F.filter(
        coalesce(lengths, array()), lambda length: length <= F.length("path")
    )
    return transform(
        valid_lengths, lambda length: concat_ws("/", domain, left("path", length))
    )


def _to_sortable_rule(key: Column, verdict: Column) -> Column:
    """Return a struct that sorts by rule length, then host length, or null for an unmatched key."""
    sort_keys = (F.length(key).alias("length"), instr(key, "/").alias("host_length"))
    return when(
        verdict.isNotNull(),
        struct(*sort_keys, key.alias("key"), verdict.alias("verdict")),
    )


def _write_shards(batches: Batches, index_dir: str) -> Batches:
    """Write sorted entries as single-batch Arrow files that can be memory-mapped directly."""
    for _, group in groupby(
        enumerate(batches), lambda pair: pair[0] // BATCHES_PER_SHARD
    ):
        entries = pa.concat_batches([batch for _, batch in group])
        uri = f"{index_dir}/shard-{uuid4().hex}.arrow"
        with storage.create(uri) as sink, pa.ipc.new_file(
            sink, entries.schema
        ) as writer:
            writer.write_batch(entries)
        min_digest = entries["digest"][:1]
        max_digest = entries["digest"][-1:]
        metadata = {
            "path": [uri],
            "first": min_digest,
            "last": max_digest,
            "bytes": [entries.nbytes],
        }
        yield pa.record_batch(metadata)


def _distribute_shards(spark: SparkSession, shards: Sequence[dict]) -> Sequence[dict]:
    """Copy shards that are not on a mounted file system to every node with ``addFile``."""
    remote_shards = [shard for shard in shards if not storage.is_mounted(shard["path"])]
    if sum(shard["bytes"] for shard in remote_shards) > MAX_COPIED_BYTES:
        raise ValueError(
            "The index is too large to copy; build it in a folder that all mount."
        )
    for shard in remote_shards:
        spark.sparkContext.addFile(shard["path"])
    return shards


def _memory_map_shard(uri: str) -> pa.RecordBatch:
    is_mounted = storage.is_mounted(uri)
    path = (
        storage.locate(uri)[1] if is_mounted else SparkFiles.get(uri.rpartition("/")[2])
    )
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def _lookup_field(shards: Sequence[dict], keys_col: str, field: str) -> Column:
    """Look up ``field`` for each key in an array column, returning null for missing keys."""

    def lookup_batch(key_lists: pa.Array, digests: pa.Array) -> pa.Array:
        keys = key_lists.flatten()
        values = [pa.nulls(1, FIELDS[field])]
        value_indices = np.zeros(len(keys), np.int64)
        for key_indices, entries in _probe(shards, keys, digests.flatten().to_numpy()):
            value_indices[key_indices] = sum(map(len, values)) + np.arange(
                len(key_indices)
            )
            values.append(entries[field].cast(FIELDS[field]))
        return build_list_array(
            key_lists.value_lengths().to_numpy(),
            pa.concat_arrays(values).take(value_indices),
        )

    return map_batches(
        lookup_batch,
        pa.list_(FIELDS[field]),
        col(keys_col),
        transform(keys_col, digest),
    )


def _probe(
    shards: Sequence[dict], keys: pa.Array, digests: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield the indices of the keys found in each shard, along with their entries.

    Every entry with a matching digest is compared by full key to rule out hash collisions.
    """
    order = np.argsort(digests)
    sorted_digests = digests[order]
    for shard in shards:
        start = np.searchsorted(sorted_digests, shard["first"])
        key_indices = order[
            start : np.searchsorted(sorted_digests, shard["last"], "right")
        ]
        entries = _memory_map_shard(shard["path"])
        shard_digests = entries["digest"].to_numpy()
        match_starts = np.searchsorted(shard_digests, digests[key_indices])
        match_counts = (
            np.searchsorted(shard_digests, digests[key_indices], "right") - match_starts
        )
        key_indices = key_indices[lengths_to_parent_indices(match_counts)]
        candidates = entries.take(ranges(match_starts, match_counts))
        is_match = pc.equal(candidates["key"], keys.take(key_indices)).to_numpy(
            zero_copy_only=False
        )
        yield key_indices[is_match], candidates.filter(is_match)
