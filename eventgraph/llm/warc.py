"""Write web pages to indexed WARC archives and read selected records using the index.

The index is a Parquet table with each record's file, offset, length, URL and digest. Query it
with ordinary filters and joins to fetch only the byte ranges of the selected records.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventgraph.llm import storage
from eventgraph.llm.http_bodies import decode_body
from eventgraph.llm.tasks import BATCH_BYTES, Batches, map_partitions, to_valid_text
from eventgraph.llm.warc_records import Record, escape_url, iter_records, sha1_base32
from eventgraph.operators.joins import HotKeys, lookup
from eventgraph.scratch import store
from eventgraph.session import get_shuffle_partitions
from eventgraph.sources import files

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
CURRENT_INDEX = "current-index.txt"
ARCHIVE_BYTES = 1024**3
REGION_BYTES = 4 * 1024 * 1024
GAP_BYTES = 64 * 1024
ROW_BYTES = 400

METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "record_id": pa.string(),
    "refers_to_record": pa.string(),
    "refers_to": pa.int64(),
}
LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX_SCHEMA = pa.schema(LOCATION_FIELDS | METADATA_FIELDS)
RECORD_SCHEMA = pa.schema(METADATA_FIELDS | {"payload": pa.binary()})
TEXT_SCHEMA = pa.schema({"record_id": pa.string(), "html": pa.string()})


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the rest as revisits of it. Rows tied for that id are all
    responses, and null ids sort lowest. Null html is written as an empty payload, and a null id or
    URL is omitted from the record.

    Each task attempt writes uniquely named archives, and the index lists only those from
    successful attempts. Rerunning into the same folder writes a new index, which becomes current
    once it is complete, and leaves earlier archives and indexes untouched.
    """
    spark = pages.sparkSession
    archive_folder = files.qualify_path(spark, f"{folder}/archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        to_valid_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates = store(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    hot_keys = HotKeys.counted(duplicates.frame, ["content"], col("copies"))
    pages_with_originals = lookup(
        hashed_pages, duplicates, ["content"], "left", key_source=hot_keys
    )

    def write_partition(batches: Batches) -> Batches:
        records = (_build_record(page, warc_date) for page in _rows(batches))
        return _to_record_batches(
            _write_archives(records, archive_folder, archive_bytes), INDEX_SCHEMA
        )

    index_name = f"index-{uuid4().hex}"
    map_partitions(write_partition, pages_with_originals, INDEX_SCHEMA).write.parquet(
        f"{folder}/{index_name}"
    )
    files.write_text(spark, f"{folder}/{CURRENT_INDEX}", index_name)
    duplicates.discard()
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete index that :func:`write_warc` wrote to ``folder``."""
    index_name = files.read_text(spark, f"{folder}/{CURRENT_INDEX}")
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{folder}/{index_name}"
    )


def index_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Index the response and revisit records in external archives, streaming each file."""

    def iter_index_entries(uri: str) -> Iterator[dict]:
        with storage.open_random_access(uri) as archive:
            for offset, length, record in iter_records(archive):
                if record.fields.get("warc-type") in (RESPONSE, REVISIT):
                    yield {
                        "file": uri,
                        "offset": offset,
                        "length": length,
                        **_extract_metadata(record),
                    }

    def index_partition(batches: Batches) -> Batches:
        return _to_record_batches(
            chain.from_iterable(
                iter_index_entries(row["file"]) for row in _rows(batches)
            ),
            INDEX_SCHEMA,
        )

    archives = spark.createDataFrame(zip(files.matching(spark, pattern)), "file string")
    return map_partitions(
        index_partition,
        archives.repartition(get_shuffle_partitions(spark), "file"),
        INDEX_SCHEMA,
    )


def read_records(selected: DataFrame, max_gap_bytes: int = GAP_BYTES) -> DataFrame:
    """Fetch the record for each selected index row and parse its metadata and payload.

    Reads are sorted, and records at most ``max_gap_bytes`` apart are coalesced into one request.
    Revisits have a null ``payload`` but report the original payload's size and digest. Duplicate
    rows produce duplicate records, and rows without a location are skipped. A corrupt record
    raises an error.
    """
    return _fetch_records(selected, _to_payload_row, RECORD_SCHEMA, max_gap_bytes)


def read_pages(
    selected: DataFrame, index: DataFrame, max_gap_bytes: int = GAP_BYTES
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the selected index rows, resolving revisits.

    A revisit is resolved by its referenced record id, or by payload digest if it has no reference.
    Each payload is fetched once and decoded by :func:`decode_body`. The html is null if decoding
    fails or the original response is missing from the index.
    """
    is_revisit = col("record_type") == REVISIT
    responses = index.where(col("record_type") == RESPONSE)
    unresolved_digests = selected.where(is_revisit & isnull("refers_to_record")).select(
        "payload_digest"
    )
    ids_by_digest = responses.groupBy("payload_digest").agg(
        F.min("record_id").alias("twin")
    )
    digest_matches = store(
        ids_by_digest.join(unresolved_digests.distinct(), "payload_digest", "semi")
    )
    response_id = coalesce(
        "refers_to_record", when(is_revisit, col("twin")), "record_id"
    )
    metadata = lookup(
        selected.select(*METADATA_FIELDS), digest_matches, ["payload_digest"], "left"
    )
    resolved_pages = metadata.select("page_id", "url", response_id.alias("record_id"))
    responses_to_fetch = responses.dropDuplicates(["record_id"]).join(
        resolved_pages.select("record_id").distinct(), "record_id", "semi"
    )
    texts = store(
        _fetch_records(responses_to_fetch, _to_text_row, TEXT_SCHEMA, max_gap_bytes)
    )
    return lookup(resolved_pages, texts, ["record_id"], "left").drop("record_id")


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int
) -> Iterator[list[dict]]:
    """Group index entries, sorted by file and offset, into range requests of bounded size."""
    request: list[dict] = []
    for entry in entries:
        if request and (
            entry["file"] != request[0]["file"]
            or entry["offset"]
            > request[-1]["offset"] + request[-1]["length"] + max_gap_bytes
            or entry["offset"] > request[0]["offset"] + REGION_BYTES
        ):
            yield request
            request = []
        request.append(entry)
    if request:
        yield request


def _fetch_records(
    selected: DataFrame,
    to_row: Callable[[Record], dict],
    schema: pa.Schema,
    max_gap_bytes: int,
) -> DataFrame:
    """Fetch each selected record as a row, partitioning the reads by file and region."""
    locations = selected.select(*LOCATION_FIELDS).dropna()
    region = floor(col("offset") / REGION_BYTES)
    partitioned = locations.repartition(
        get_shuffle_partitions(selected.sparkSession), "file", region
    )

    def fetch_partition(batches: Batches) -> Batches:
        requests = coalesce_ranges(_rows(batches), max_gap_bytes)
        return _to_record_batches(
            map(to_row, chain.from_iterable(map(_read_range, requests))), schema
        )

    return map_partitions(
        fetch_partition, partitioned.sortWithinPartitions("file", "offset"), schema
    )


def _read_range(entries: list[dict]) -> Iterator[Record]:
    start = entries[0]["offset"]
    end = entries[-1]["offset"] + entries[-1]["length"]
    with storage.open_random_access(entries[0]["file"]) as archive:
        data = archive.read_at(end - start, start)
    for entry in entries:
        relative_offset = entry["offset"] - start
        yield Record.from_member(
            data[relative_offset : relative_offset + entry["length"]]
        )


def _to_payload_row(record: Record) -> dict:
    metadata = _extract_metadata(record)
    return {
        **metadata,
        "payload": record.http()[1] if metadata["record_type"] == RESPONSE else None,
    }


def _to_text_row(record: Record) -> dict:
    return {
        "record_id": record.fields.get("warc-record-id"),
        "html": decode_body(*record.http()),
    }


def _build_record(page: dict, warc_date: str) -> Record:
    payload = page["payload"]
    original = page["original"]

    def make_record_id(target_page: dict) -> str:
        name = repr(
            (warc_date, target_page["page_id"], target_page["url"], page["content"])
        )
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and escape_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEAD.format(len(payload)).encode()
    if original is None or original["page_id"] == page["page_id"]:
        return Record.of(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"] and escape_url(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return Record.of(fields | revisit_fields, http_header)


def _extract_metadata(record: Record) -> dict:
    fields = {name.lower(): value for name, value in record.fields.items()}
    record_type, (http_headers, payload) = fields["warc-type"], record.http()
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": record_type,
        "payload_digest": digest
        or (None if record_type == REVISIT else sha1_base32(payload)),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length"))
            if record_type == REVISIT
            else len(payload)
        ),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _write_archives(
    records: Iterator[Record], folder: str, archive_bytes: int
) -> Iterator[dict]:
    """Write records and yield their index entries, rolling over to a new file at the size limit."""
    for first_record in records:
        uri, offset = f"{folder}/{uuid4().hex}.warc.gz", 0
        with storage.create(uri) as archive:
            for record in chain([first_record], records):
                length = archive.write(record.member())
                yield {
                    "file": uri,
                    "offset": offset,
                    "length": length,
                    **_extract_metadata(record),
                }
                offset += length
                if offset >= archive_bytes:
                    break


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += ROW_BYTES + len(row.get("payload") or row.get("html") or "")
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
