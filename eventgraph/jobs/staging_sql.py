"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.staging`."""

from eventgraph.sources.logs import AUTH, FLOWS, LOGS, PROC, LogSpec

SPLIT_LINES = """
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f IN ('', '?', '"?"') THEN NULL
                       WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"')
                       ELSE f END) AS fields
    FROM log_lines)"""


def _parse_field_sql(position: int, sql_type: str) -> str:
    field = f"fields[{position}]"
    if sql_type == "string":
        return field
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS {sql_type}), NULL)"


def parse_log_sql(log: LogSpec, *extra_columns: str) -> str:
    """Build the query that parses one log from ``split_lines`` into typed rows."""
    typed_columns = [
        f"{_parse_field_sql(n, dtype)} AS {name}"
        for n, (name, dtype) in enumerate(log.types.items(), 1)
    ]
    return f"""
        SELECT {", ".join([*extra_columns, *typed_columns])} FROM split_lines
        WHERE file_name = '{log.file_name}' AND trim(line_text, ' ') <> ''"""


def _malformed_lines_sql(log: LogSpec) -> str:
    def has_parse_error_sql(sql_type: str) -> str:
        positions = [
            n for n, dtype in enumerate(log.types.values(), 1) if dtype == sql_type
        ]
        conditions = [
            f"fields[{n}] IS NOT NULL AND ({_parse_field_sql(n, sql_type)}) IS NULL"
            for n in positions
        ]
        return " OR ".join(conditions) or "false"

    return f"""
        SELECT line_id, file_name,
               CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
                    WHEN len(fields) < {len(log.types)} THEN 'too_few_fields'
                    WHEN len(fields) > {len(log.types)} THEN 'too_many_fields'
                    WHEN {has_parse_error_sql("bigint")} THEN 'bad_number'
                    WHEN {has_parse_error_sql("int")} THEN 'masked_port' END AS problem
        FROM split_lines WHERE file_name = '{log.file_name}' AND problem IS NOT NULL"""


STAGE_LOGS = f"""
WITH {SPLIT_LINES}
SELECT file_name, event_time, src_user, dst_user, user_name, src_computer, dst_computer, computer,
       resolved_computer, auth_type, logon_type, auth_orientation, outcome, process_name,
       event_type, duration, src_port, dst_port, protocol, packets, bytes
FROM ({" UNION ALL BY NAME ".join(parse_log_sql(log, "file_name") for log in LOGS)})"""

TEXT_LOG = f"WITH {SPLIT_LINES} {parse_log_sql(FLOWS)}"
STAGED_LOG = f"WITH {SPLIT_LINES} {parse_log_sql(AUTH)}"
REOPENED_LOG = f"WITH {SPLIT_LINES} {parse_log_sql(PROC)}"
MALFORMED_LOG_LINES = (
    f"WITH {SPLIT_LINES} {' UNION ALL '.join(map(_malformed_lines_sql, LOGS))}"
)

LOG_CATALOG = " UNION ALL ".join(
    f"""SELECT '{log.name}' AS log_name, '{log.schema}' AS column_types, count(*) AS row_count,
               min(event_time) AS first_time, max(event_time) AS last_time FROM {log.table}"""
    for log in LOGS
)
