"""The security graph: users, computers, user-computer pairs, and the events that link them.

The type names, label prefixes, folder names and predicates here are the graph's vocabulary.
Loaders and queries depend on their exact spelling.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from eventgraph.functions.text import DEFAULT_SEPARATOR, split_user_name
from eventgraph.model.mapping import (
    Edge,
    EntityType,
    EventType,
    GraphMapping,
    Mention,
    Property,
)
from eventgraph.operators.duplicates import OCCURRENCES
from eventgraph.operators.intervals import as_interval, pair_start_end_events
from eventgraph.sources.logs import AUTH, DNS, FLOWS, LOGS, PROC, REDTEAM

DEFAULT_COLLAPSE = (FLOWS.name, REDTEAM.name)
PROCESS_EVENT_TYPES = ("Start", "End")

# A compromised account was used from the source computer, so it is not paired with the target.
MENTIONS = (
    Mention(AUTH.name, {"user_name": "src_user", "computer": "src_computer"}),
    Mention(AUTH.name, {"user_name": "dst_user", "computer": "dst_computer"}),
    Mention(PROC.name, {"user_name": "user_name", "computer": "computer"}),
    Mention(FLOWS.name, {"computer": "src_computer"}),
    Mention(FLOWS.name, {"computer": "dst_computer"}),
    Mention(DNS.name, {"computer": "src_computer"}),
    Mention(DNS.name, {"computer": "resolved_computer"}),
    Mention(REDTEAM.name, {"user_name": "user_name", "computer": "src_computer"}),
    Mention(REDTEAM.name, {"computer": "dst_computer"}),
)


def successful_logons(auth: DataFrame) -> DataFrame:
    """Filter authentication events to successful logons."""
    return auth.where("auth_orientation = 'LogOn' AND outcome = 'Success'")


def remote_logons(auth: DataFrame) -> DataFrame:
    """Return successful logons whose source and destination computers are non-null and differ."""
    return successful_logons(auth).where("src_computer <> dst_computer")


def filter_start_end_events(proc: DataFrame) -> DataFrame:
    """Return process start and end events, dropping rows that contain nulls."""
    return proc.dropna().where(col("event_type").isin(*PROCESS_EVENT_TYPES))


def process_runs(proc: DataFrame) -> DataFrame:
    """Pair start and end events into intervals per user, computer and process name.

    The log has no process ids, so a start is paired only with an end that directly follows it.
    """
    keys = ["user_name", "computer", "process_name"]
    events = filter_start_end_events(proc).select(
        *keys, "event_time", expr("event_type = 'End' AS ends")
    )
    return pair_start_end_events(events, keys, "event_time", "ends")


_TIME_PROPERTY = Property("time", "event_time", "time")
_OCCURRENCES_PROPERTY = Property("occurrences", OCCURRENCES, "integer")
_PROCESS_NAME_PROPERTY = Property("processName", "process_name")
_INTERVAL_PROPERTIES = (
    Property("start", "start_time", "time"),
    Property("end", "end_time", "time"),
    Property("duration", "duration", "integer"),
)
_COMPUTER_USER_EDGE = Edge(
    "computerUser", "computer_user_id", "ComputerUser", ("user_name", "computer")
)
_SOURCE_COMPUTER_EDGE = Edge(
    "sourceComputer", "src_computer_id", "Computer", ("src_computer",)
)
_DESTINATION_COMPUTER_EDGE = Edge(
    "destinationComputer", "dst_computer_id", "Computer", ("dst_computer",)
)
_SOURCE_PAIR = ("src_user", "src_computer")
_DESTINATION_PAIR = ("dst_user", "dst_computer")

_USER = EntityType(
    name="User",
    prefix="user",
    folder="users.rdf",
    keys=("user_name",),
    properties=(
        Property("id", "user_name"),
        Property("login", "login"),
        Property("domain", "domain"),
    ),
)
_COMPUTER = EntityType(
    name="Computer",
    prefix="comp",
    folder="computers.rdf",
    keys=("computer",),
    properties=(Property("id", "computer"),),
)
_COMPUTER_USER = EntityType(
    name="ComputerUser",
    prefix="cu",
    folder="computerUsers.rdf",
    keys=("user_name", "computer"),
    edges=(
        Edge("user", "user_id", "User", ("user_name",)),
        Edge("computer", "computer_id", "Computer", ("computer",)),
    ),
)
_AUTH_EVENT = EventType(
    name="AuthEvent",
    prefix="auth",
    folder="auth-events.rdf",
    source=AUTH.name,
    required=AUTH.required,
    edges=(
        Edge(
            "sourceComputerUser", "src_computer_user_id", "ComputerUser", _SOURCE_PAIR
        ),
        Edge(
            "destinationComputerUser",
            "dst_computer_user_id",
            "ComputerUser",
            _DESTINATION_PAIR,
        ),
    ),
    properties=(
        Property("authType", "auth_type"),
        Property("logonType", "logon_type"),
        Property("authOrientation", "auth_orientation"),
        Property("outcome", "outcome"),
        _TIME_PROPERTY,
        _OCCURRENCES_PROPERTY,
    ),
)
_PROCESS_EVENT = EventType(
    name="ProcessEvent",
    prefix="proc",
    folder="proc-events.rdf",
    source=PROC.name,
    required=PROC.required,
    edges=(_COMPUTER_USER_EDGE,),
    properties=(
        _PROCESS_NAME_PROPERTY,
        Property("eventType", "event_type"),
        _TIME_PROPERTY,
        _OCCURRENCES_PROPERTY,
    ),
)
_FLOW_DURATION = EventType(
    name="FlowDuration",
    prefix="flow",
    folder="flow-durations.rdf",
    source=FLOWS.name,
    required=FLOWS.required,
    derive=as_interval,
    edges=(_SOURCE_COMPUTER_EDGE, _DESTINATION_COMPUTER_EDGE),
    properties=(
        Property("sourcePort", "src_port", "integer"),
        Property("destinationPort", "dst_port", "integer"),
        Property("protocol", "protocol", "integer"),
        Property("packets", "packets", "integer"),
        Property("bytes", "bytes", "long"),
        *_INTERVAL_PROPERTIES,
        _OCCURRENCES_PROPERTY,
    ),
)
_DNS_EVENT = EventType(
    name="DnsEvent",
    prefix="dns",
    folder="dns-events.rdf",
    source=DNS.name,
    required=DNS.required,
    edges=(
        _SOURCE_COMPUTER_EDGE,
        Edge(
            "resolvedComputer",
            "resolved_computer_id",
            "Computer",
            ("resolved_computer",),
        ),
    ),
    properties=(_TIME_PROPERTY, _OCCURRENCES_PROPERTY),
)
_COMPROMISE_EVENT = EventType(
    name="CompromiseEvent",
    prefix="red",
    folder="compromise-events.rdf",
    source=REDTEAM.name,
    required=REDTEAM.required,
    edges=(
        replace(_COMPUTER_USER_EDGE, keys=("user_name", "src_computer")),
        _DESTINATION_COMPUTER_EDGE,
    ),
    properties=(_TIME_PROPERTY, _OCCURRENCES_PROPERTY),
)
_PROCESS_DURATION = EventType(
    name="ProcessDuration",
    prefix="pdur",
    folder="proc-durations.rdf",
    source=PROC.name,
    required=PROC.required,
    derive=process_runs,
    edges=(_COMPUTER_USER_EDGE,),
    properties=(_PROCESS_NAME_PROPERTY, *_INTERVAL_PROPERTIES),
)


def security_mapping(
    collapse: Collection[str] = DEFAULT_COLLAPSE,
    separator: str = DEFAULT_SEPARATOR,
    process_durations: bool = False,
) -> GraphMapping:
    """Build the mapping from the five logs to the security graph.

    ``collapse`` lists the logs whose duplicate rows are merged into one node. ``separator`` is the
    regex that splits login from domain. ``process_durations`` adds nodes for process lifetimes.
    """
    if unknown := set(collapse) - {log.name for log in LOGS}:
        raise ValueError(f"Unknown logs to collapse: {', '.join(sorted(unknown))}")

    def add_login_and_domain(users: DataFrame) -> DataFrame:
        return users.withColumns(split_user_name("user_name", separator))

    node_types = [
        replace(_USER, derive=add_login_and_domain),
        _COMPUTER,
        _COMPUTER_USER,
    ]
    for event_type in (
        _AUTH_EVENT,
        _PROCESS_EVENT,
        _FLOW_DURATION,
        _DNS_EVENT,
        _COMPROMISE_EVENT,
    ):
        node_types.append(replace(event_type, collapse=event_type.source in collapse))
    if process_durations:
        node_types.append(_PROCESS_DURATION)
    return GraphMapping(tuple(node_types), MENTIONS)


SECURITY = security_mapping()
