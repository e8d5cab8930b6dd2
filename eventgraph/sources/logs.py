"""Schemas and Parquet readers for the five security logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LogSpec:
    """A log's short name, table name, source file name, schema and required columns."""

    name: str
    table: str
    file_name: str
    schema: str
    required: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in file order."""
        return dict(field.split() for field in self.schema.split(","))


AUTH = LogSpec(
    name="auth",
    table="auth_log",
    file_name="auth.txt",
    schema="event_time bigint, src_user string, dst_user string, src_computer string, "
    "dst_computer string, auth_type string, logon_type string, auth_orientation string, "
    "outcome string",
    required=("event_time", "src_user", "dst_user", "src_computer", "dst_computer"),
)
PROC = LogSpec(
    name="proc",
    table="proc_log",
    file_name="proc.txt",
    schema="event_time bigint, user_name string, computer string, process_name string, "
    "event_type string",
    required=("event_time", "user_name", "computer"),
)
FLOWS = LogSpec(
    name="flows",
    table="flow_log",
    file_name="flows.txt",
    schema="event_time bigint, duration bigint, src_computer string, src_port int, "
    "dst_computer string, dst_port int, protocol string, packets bigint, bytes bigint",
    required=("event_time", "duration", "src_computer", "dst_computer"),
)
DNS = LogSpec(
    name="dns",
    table="dns_log",
    file_name="dns.txt",
    schema="event_time bigint, src_computer string, resolved_computer string",
    required=("event_time", "src_computer", "resolved_computer"),
)
REDTEAM = LogSpec(
    name="redteam",
    table="redteam_log",
    file_name="redteam.txt",
    schema="event_time bigint, user_name string, src_computer string, dst_computer string",
    required=("event_time", "user_name", "src_computer", "dst_computer"),
)
LOGS = (AUTH, PROC, FLOWS, DNS, REDTEAM)

# Standard column names used when combining rows from different logs.
PARTY_COLUMNS = ("src_user", "dst_user", "src_computer", "dst_computer")
PARTY_COLUMN_ALIASES = {
    "user_name": "src_user",
    "computer": "src_computer",
    "resolved_computer": "dst_computer",
}


def table_path(folder: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory of part files."""
    return f"{folder}/{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table. An explicit schema avoids opening files for schema inference."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, table))


def read_log(spark: SparkSession, folder: str, log: LogSpec) -> DataFrame:
    """Read a log's typed table with its declared schema."""
    return read_table(spark, folder, log.table, log.schema)


def read_logs(spark: SparkSession, folder: str, *logs: LogSpec) -> dict[str, DataFrame]:
    """Read the given logs (all five by default) into a dict keyed by log name."""
    return {log.name: read_log(spark, folder, log) for log in logs or LOGS}
