"""Compare a job's result with that of its reference SQL query."""

import math
import pkgutil
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

import eventgraph.jobs

OPEN_EVENT_LABELS = {
    "graph_export",
    "typed_triples",
    "datetime_triples",
    "event_triples",
    "auth_triples",
    "process_triples",
    "dns_triples",
    "compromise_triples",
    "flow_triples",
}
EVENT_LABEL = re.compile(r"(_:(?:auth|proc|dns|red|flow|pdur))[0-9]+")


def _find_jobs_with_sql() -> dict[str, tuple[Callable[..., DataFrame], str]]:
    jobs_with_sql = {}
    for module in pkgutil.iter_modules(eventgraph.jobs.__path__, "eventgraph.jobs."):
        if module.name.endswith("_sql"):
            job_module = import_module(module.name.removesuffix("_sql"))
            for constant, sql in vars(import_module(module.name)).items():
                job = getattr(job_module, constant.lower(), None)
                is_public = constant.isupper() and not constant.startswith("_")
                if (
                    is_public
                    and getattr(job, "__module__", None) == job_module.__name__
                ):
                    jobs_with_sql[job.__name__] = (job, sql)
    return jobs_with_sql


JOBS_WITH_SQL = _find_jobs_with_sql()


def query_duckdb(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            path = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert a DataFrame or Arrow table to a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual_counts = Counter(map(_hashable, actual))
    expected_counts = Counter(map(_hashable, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_floats_last)
    missing = sorted((expected_counts - actual_counts).elements(), key=_floats_last)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for row, other in zip(extra, missing, strict=True):
        assert all(map(_alike, row, other)), f"got {row}, expected {other}"


def group_triples_by_subject(triples: list[tuple]) -> list[tuple]:
    """Group triples into one row per subject, stripping the numeric suffix from event labels."""
    by_subject = defaultdict(list)
    for *group, subject, predicate, value in triples:
        by_subject[subject].append((*group, predicate, value))
    return [
        (
            match[1] if (match := EVENT_LABEL.fullmatch(subject)) else subject,
            tuple(sorted(statements)),
        )
        for subject, statements in by_subject.items()
    ]


def _without_node_ids(rows: list[tuple]) -> list[tuple]:
    ids = {row[0] for row in rows}
    assert len(ids) == len(rows) and all(node_id >= 0 for node_id in ids)
    return [row[1:] for row in rows]


def _without_subjects(nodes: list[tuple]) -> list[tuple]:
    assert len({row[1] for row in nodes}) == len(nodes)
    return [(row[0], *row[2:]) for row in nodes]


def _without_labels(lookups: list[tuple]) -> list[tuple]:
    endpoints = {(row[i], row[i + 2]) for row in lookups for i in (2, 3)}
    labels = [row[0] for row in lookups] + [label for label, _ in endpoints]
    assert len(set(labels)) == len(labels) and len(
        {name for _, name in endpoints}
    ) == len(endpoints)
    return [(row[1], *row[4:]) for row in lookups]


def _hashable(row: tuple) -> tuple:
    return tuple(
        repr(value) if isinstance(value, list | dict) else value for value in row
    )


def _floats_last(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _alike(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-7, abs_tol=1e-10)
    return value == other
