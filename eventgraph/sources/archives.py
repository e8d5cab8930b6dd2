"""Line archives: tables in which a collector stores text files, one row per line.

Unpacking writes the lines out unchanged, for jobs that take files as input.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from eventgraph.model.mapping import TYPE_PREDICATE
from eventgraph.model.schema import GraphSchema
from eventgraph.scratch import new_scratch_path
from eventgraph.session import run_concurrently, repartition_small_scan
from eventgraph.sources import files
from eventgraph.sources.logs import LOGS, LogSpec, read_table
from eventgraph.sources.rdf import prefilter_by_predicates, parse_triples, write_lines
from eventgraph.sources.text_files import LINES_PER_CHUNK

LOG_LINES = "log_lines"
LOG_LINES_SCHEMA = "line_id bigint, file_name string, delivery int, line_text string"
RDF_LINES = "rdf_lines"
RDF_LINES_SCHEMA = "line_id bigint, file_path string, line_text string"
PREDICATES = "graph_schema"
PREDICATES_SCHEMA = "predicate_name string, value_type string, node_types array<string>"


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of raw log files."""
    return read_table(spark, folder, LOG_LINES, LOG_LINES_SCHEMA)


def read_rdf_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of RDF files."""
    return read_table(spark, folder, RDF_LINES, RDF_LINES_SCHEMA)


def read_archived_triples(
    spark: SparkSession, folder: str, predicates: Collection[str] | None = None
) -> DataFrame:
    """Parse the well-formed triples in the RDF archive.

    ``predicates`` is only a prefilter, so the result may also include other predicates.
    """
    lines = read_rdf_lines(spark, folder)
    filtered = prefilter_by_predicates(lines, predicates) if predicates else lines
    return parse_triples(
        repartition_small_scan(filtered, floor(col("line_id") / LINES_PER_CHUNK))
    )


def read_declared_schema(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> GraphSchema:
    """Read the declared schema of the archived RDF."""
    schema_df = read_table(spark, folder, PREDICATES, PREDICATES_SCHEMA)
    return GraphSchema.from_table(schema_df, type_predicate)


def unpack_logs(lines: DataFrame, logs: Sequence[LogSpec] = LOGS) -> str:
    """Write an archive's text logs to a new scratch folder and return its path."""
    target = new_scratch_path(lines.sparkSession, "logs")

    def unpack(log: LogSpec) -> None:
        log_lines = lines.where(col("file_name") == log.file_name)
        log_lines.select("line_text").write.text(f"{target}/{log.file_name}")

    run_concurrently(lines.sparkSession, unpack, logs)
    return target


def unpack_delivery(lines: DataFrame, delivery: int, inbox: str) -> None:
    """Write one delivery's log files to the inbox, unless its ``_SUCCESS`` marker exists."""
    if files.exists(lines.sparkSession, f"{inbox}/{delivery}/_SUCCESS"):
        return
    is_known_log = col("file_name").isin([log.file_name for log in LOGS])
    log_lines = lines.where((col("delivery") == delivery) & is_known_log).select(
        "file_name", "line_text"
    )
    log_lines.write.mode("overwrite").partitionBy("file_name").text(
        f"{inbox}/{delivery}"
    )


def unpack_rdf(lines: DataFrame) -> list[str]:
    """Write archived RDF in its original format, gzip or plain, and return the glob patterns."""
    target = new_scratch_path(lines.sparkSession, "rdf")

    def unpack(compressed: bool) -> None:
        rdf_lines = lines.where(col("file_path").endswith(".gz") == compressed).select(
            "line_text"
        )
        write_lines(
            rdf_lines, f"{target}/{'gzip' if compressed else 'plain'}.rdf", compressed
        )

    run_concurrently(lines.sparkSession, unpack, (True, False))
    return [f"{target}/*.rdf/*.txt.gz", f"{target}/*.rdf/*.txt"]
