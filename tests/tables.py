"""Small test tables. All names, log rows and malformed lines are synthetic."""

import gzip
from dataclasses import astuple
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from eventgraph.functions.times import DAY, WEEK
from eventgraph.model.schema import GraphSchema
from eventgraph.model.security import security_mapping
from eventgraph.sources.archives import (
    LOG_LINES_SCHEMA,
    PREDICATES_SCHEMA,
    RDF_LINES_SCHEMA,
)
from eventgraph.sources.logs import LOGS

SCHEMAS = {
    **{log.table: log.schema for log in LOGS},
    "log_lines": LOG_LINES_SCHEMA,
    "rdf_lines": RDF_LINES_SCHEMA,
    "graph_schema": PREDICATES_SCHEMA,
    "nation": "n_nationkey int, n_name string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
    "c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp, o_orderpriority string",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
FULL_MAPPING = security_mapping(process_durations=True)
FULL_SCHEMA = GraphSchema.of(FULL_MAPPING.node_types)

# Sample logs small enough to verify the graph by hand: 27 nodes and 117 triples.
TEXT_LOGS = {
    "auth.txt": [
        "1,A1@X,A1@X,H1,H2,Kerberos,Network,LogOn,Success",
        "60,A1@X,ROOT@H10,H1,H10,?,?,TGS,Fail",
        "61,SVC,SVC,H2,H2,?,Service,LogOff,Success",
        "62,?,A1@X,H1,H2,NTLM,Network,LogOn,Success",
    ],
    "proc.txt": [
        "5,A1@X,H1,X1,End",
        "10,A1@X,H1,X1,Start",
        "25,A1@X,H1,X1,End",
        "30,A1@X,H1,X1,Start",
        "40,A2@X@Y,H2,X2,Crash",
    ],
    "flows.txt": [
        "7,3,H1,N99,H2,445,6,10,3000000000",
        "7,3,H1,?,H2,445,6,10,3000000000",
        "9,0,H2,445,H3,?,17,1,46",
    ],
    "dns.txt": ["2,H1,H4"],
    "redteam.txt": ["1,A1@X,H1,H5"] * 3,
}

USERS = [
    "A1@X",
    "a1@x",
    "A1@X ",
    "",
    "@",
    "a@b@c",
    "D\\n1",
    '"Q", j@Y',
    "Ａ@X",
    "𝐀@X",
    "H1$@X",
]
USERS += ["t\tl\n"]
COMPUTERS = ["H1", "H10", "H2", "h2", "H2 ", "", "Ｈ", "𝐇", "H\\", "H3", "H4", "_:x"]
PROGRAMS = ["X1", "X2", "X3", "", 'C:\\new\\t.exe "-q"\r\n']
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\\",
    "ends in \\",
    "\\n is not \n",
    '\\\\b \\b \\" "" \\\\\\n',
    '" .\n_:x <y> "z" .',
    '"^^<tag>',
    "\r\n\t\x00\x1f\x85\u2028\ufeff𝐀",
    'long "\\\n' * 30_000,
]
# Timestamps cluster around day and week boundaries, with offsets at the rule thresholds.
BASE_TIMES = [
    0,
    DAY,
    WEEK,
    9 * DAY + 5400,
    9 * DAY + 33300,
    2 * WEEK,
    3 * WEEK,
    25 * DAY,
]
TIME_OFFSETS = [
    0,
    0,
    0,
    1,
    2,
    60,
    61,
    299,
    300,
    301,
    1800,
    1801,
    3599,
    3600,
    3601,
    DAY,
    DAY + 1,
]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the schema for ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_gzip(path: Path, text: str) -> None:
    """Write a gzip-compressed text file."""
    path.write_bytes(gzip.compress(text.encode()))


def read_rdf(folder: Path) -> list[str]:
    """Return the sorted lines of all plain-text and gzip part files under ``folder``."""
    plain = [path.read_bytes() for path in folder.rglob("part-*.txt")]
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in folder.rglob("part-*.txt.gz")
    ]
    return sorted(
        line.decode() for text in plain + decompressed for line in text.splitlines()
    )


def write_text_logs(folder: Path) -> str:
    """Write :data:`TEXT_LOGS` to a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in TEXT_LOGS.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder)


def logon(
    time: int | None,
    source: str,
    target: str,
    user: str = "A1@X",
    outcome: str = "Success",
):
    """Build an authentication log row for a logon event."""
    return time, user, user, source, target, "Kerberos", "Network", "LogOn", outcome


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, unusual names, malformed lines and key skew."""
    rng = Random(seed)
    logs = _generate_edge_case_logs(rng)
    amounts = [
        0.0,
        -0.0,
        -0.001,
        0.005,
        1.005,
        -2.675,
        1e15,
        float("nan"),
        float("-inf"),
        None,
    ]
    dates = [datetime(2024, 3, 10, 2, 30), datetime(1999, 12, 31, 23, 59), None]
    return {
        **logs,
        "log_lines": _generate_edge_case_log_lines(rng, logs),
        "rdf_lines": _generate_edge_case_rdf_lines(rng),
        "graph_schema": [astuple(predicate) for predicate in FULL_SCHEMA.predicates],
        "nation": [(0, "North"), (1, None)],
        "customer": [
            (n, USERS[n], [0, 7, None][n % 3], x, None) for n, x in enumerate(amounts)
        ],
        "orders": [
            (n, n or None, "F", x, dates[n % 3], "") for n, x in enumerate(amounts)
        ],
        "documents": list(enumerate([None, *EDGE_CASE_TEXTS])),
        "pages": [(1, "<p>same</p>"), (2, "<p>same</p>"), (3, None)],
    }


def _generate_edge_case_logs(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def skewed_choice(values: list) -> object:
        return values[0] if rng.random() < 0.35 else choice(values)

    def random_time() -> int:
        return choice(BASE_TIMES) + choice([-1, 1]) * choice(TIME_OFFSETS)

    def random_user() -> str:
        return skewed_choice(USERS)

    def random_computer() -> str:
        return skewed_choice(COMPUTERS)

    def make_auth_row() -> tuple:
        user = random_user()
        auth_types = choice(["NTLM", "Kerberos", None]), choice(
            ["Network", "Network", "Batch", None]
        )
        result = choice(["LogOn"] * 3 + ["LogOff", "logon"]), choice(
            ["Success"] * 3 + ["Fail", "FAIL"]
        )
        return (
            random_time(),
            user,
            choice([user, user, random_user()]),
            random_computer(),
            random_computer(),
            *auth_types,
            *result,
        )

    def make_flow_row() -> tuple:
        duration = choice([0, 0, 1, 59, 240, 3600, -1] * 5 + [2 * DAY + 5])
        endpoints = (
            random_computer(),
            choice([80, None]),
            random_computer(),
            choice([80, 445, None]),
        )
        traffic = (
            skewed_choice(["6", "17", "tcp"]),
            choice([0, 2, 3]),
            choice([0, 7, 2**33]),
        )
        return random_time(), duration, *endpoints, *traffic

    def make_process_row() -> tuple:
        return (
            random_time(),
            random_user(),
            random_computer(),
            skewed_choice(PROGRAMS),
            choice(["Start", "End"] * 4 + ["start"]),
        )

    brute_force = [
        logon(DAY + n * 60, "H1", "H2", outcome="Fail") for n in range(-7, 3)
    ]
    brute_force += [logon(DAY + n, "H1", "H2") for n in (-60, 0, 120, 180, 181)]
    password_spray = [
        logon(WEEK + n * 600, "H3", "H1", USERS[n % 7], "Fail") for n in range(-9, 9)
    ]
    beacon_times = [n * 20_000 + choice([0, 0, 0, 2000]) for n in range(24)]
    beacon_flows = [(time, 0, "H3", 1, "H4", 53, "17", 1, 60) for time in beacon_times]
    scan_flows = [
        (DAY + n, 0, "H4", 1, COMPUTERS[n % 5], n % 3, "6", 1, 40)
        for n in range(-14, 12)
    ]
    auth_rows = [make_auth_row() for _ in range(700)] + brute_force + password_spray
    auth_rows += [logon(5, "L1", "L2"), logon(6, "L2", "L1"), logon(7, "L2", "L3")]
    auth_rows += [logon(1, None, None, "!")]
    logs = {
        "auth_log": auth_rows,
        "proc_log": [make_process_row() for _ in range(500)],
        "flow_log": [make_flow_row() for _ in range(400)] + beacon_flows + scan_flows,
        "dns_log": [
            (random_time(), random_computer(), random_computer()) for _ in range(200)
        ]
        + [(None, "only", None)],
        "redteam_log": [
            (row[0], row[1], row[3], row[4]) for row in rng.sample(auth_rows, 25)
        ],
    }
    for rows in logs.values():
        sampled_rows = rng.sample(rows, len(rows) // 6)
        rows += [
            tuple(None if rng.random() < 0.25 else v for v in row)
            for row in sampled_rows
        ]
        rows += (
            rng.choices(rows, k=len(rows) // 8)
            + [rows[0]] * 30
            + [(None,) * len(rows[0])]
        )
        rng.shuffle(rows)
    return logs


def _generate_edge_case_log_lines(
    rng: Random, logs: dict[str, list[tuple]]
) -> list[tuple]:
    def format_field(value: object) -> str:
        if value is None:
            return rng.choice(["?", '"?"', ""])
        if isinstance(value, int) and rng.random() < 0.08:
            return rng.choice(
                ["N77", " 80", "7.5", "+5", '""', "٣", str(2**31), str(2**63)]
            )
        text = str(value).translate(dict.fromkeys(map(ord, '"\r\n')))
        needs_quotes = (
            "," in text or not text or ("\\" not in text and rng.random() < 0.1)
        )
        return f'"{text}"' if needs_quotes else text

    lines = [("notes.txt", "1,a,b")]
    for log in LOGS:
        texts = [
            "",
            "   ",
            "\t",
            "# collector restarted",
            "7",
            ",",
            "1,a,b,c,d,e,f,g,h,i,j,",
        ]
        texts += [",".join(map(format_field, row)) for row in logs[log.table][:120]]
        lines += [(log.file_name, text) for text in texts]
    return [
        (3 * n, name, rng.choice([1, 2]), text) for n, (name, text) in enumerate(lines)
    ]


def _generate_edge_case_rdf_lines(rng: Random) -> list[tuple]:
    choice = rng.choice
    texts = ["K7", "k7", "BACKUPSVC", "GUEST ACCESS", "NTLM", "Fail", "X3", ""]
    texts += [r"a\\n\n\"\\", "𝐀", "Ａ"]
    numbers = [
        "1",
        "+1",
        "-3",
        "003",
        "445",
        "604800",
        "691199",
        "691200",
        "100000",
        "99",
    ]
    invalid_objects = [
        '"tcp"',
        '" 7"',
        f'"{2**63}"',
        '"_:cu1"',
        "_:cu1",
        "_:nowhere",
        '"9"^^<xs:"int>',
    ]
    lines = ["", "  ", "# resumed", " # no comment", '_:a <b> "c"', '_:a <b> "c" . ']
    lines += [
        '_:a <b> "\\b" .',
        '_:a <b> "x"y" .',
        "_:a <b> _:c^^<t> .",
        '_:é <b> "c" .',
    ]
    lines += ['_:a <> "c" .', '_:a <b> "" .\x85']
    for node_type in FULL_MAPPING.node_types:
        for node_index in range(14):
            statements = [("node.type", f'"{node_type.name}"')]
            for _ in range(choice([1, 1, 2])):
                for edge in node_type.edges:
                    target_prefix = FULL_MAPPING[edge.target].prefix
                    statements.append(
                        (
                            edge.predicate,
                            f"_:{target_prefix}{choice([0, rng.randrange(16)])}",
                        )
                    )
                for field in node_type.properties:
                    value = choice(texts if field.datatype == "string" else numbers)
                    statements.append(
                        (field.predicate, f'"{value}"' + choice(["", "", "^^<xs:any>"]))
                    )
            extra_statements = [
                ("node.type", choice(['"Printer"', '"Computer"', '"User"', "_:User"])),
                (
                    choice(["authOrient", "login", "time", "user"]),
                    choice(['"5"', "_:user1"]),
                ),
                (choice(statements)[0], choice(invalid_objects)),
                choice(statements),
            ]
            statements = [stmt for stmt in statements if rng.random() > 0.06]
            statements += [stmt for stmt in extra_statements if rng.random() < 0.15]
            lines += [
                f"_:{node_type.prefix}{node_index} <{p}> {o} ." for p, o in statements
            ]
    rng.shuffle(lines)
    return [
        (2 * n, choice(["a.rdf/0.txt", "b.rdf/1.txt.gz"]), line)
        for n, line in enumerate(lines)
    ]
