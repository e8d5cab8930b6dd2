"""Turn security logs into a temporal graph on Spark; export, load and analyse it."""

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime
from importlib import import_module
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

import eventgraph.jobs
from eventgraph.functions.text import DEFAULT_SEPARATOR
from eventgraph.jobs.quality import compute_log_statistics
from eventgraph.model.mapping import TYPE_PREDICATE, GraphMapping
from eventgraph.model.schema import VALUE_TYPES, GraphSchema, RdfStyle
from eventgraph.model.security import DEFAULT_COLLAPSE, security_mapping
from eventgraph.operators.assembly import faults
from eventgraph.operators.traversal import Lookup
from eventgraph.plans.export import export_graph
from eventgraph.plans.load import bulk_load
from eventgraph.plans.merge import merge_rdf
from eventgraph.plans.update import apply_run
from eventgraph.scratch import store
from eventgraph.session import get_spark_session
from eventgraph.sources import files
from eventgraph.sources.logs import LOGS, LogSpec
from eventgraph.sources.rdf import parse_triples, read_lines
from eventgraph.sources.text_logs import open_logs
from eventgraph.streaming.ingest import ingest_logs

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, job in available_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("eventgraph").setLevel(logging.INFO)
    try:
        options.command(get_spark_session(), options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"eventgraph: {error}\n")


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required arguments are ``spark`` and ``folder``, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(eventgraph.jobs.__path__, "eventgraph.jobs."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            is_job = (
                required == ["spark", "folder"]
                and signature.return_annotation is DataFrame
            )
            if (
                is_job
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Build the graph from the five logs and export it as RDF, along with its schema."""
    logs = _open_logs(spark, options)
    if options.statistics:
        compute_log_statistics(logs, options.collapse).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    export_graph(
        _build_mapping(options), logs, options.output, _build_rdf_style(options)
    )


def _update(spark: SparkSession, options: Namespace) -> None:
    """Merge logs into a stored graph, and write the new nodes as an incremental RDF export."""
    logs = _open_logs(spark, options)
    if not apply_run(
        _build_mapping(options),
        logs,
        options.output,
        options.run,
        _build_rdf_style(options),
    ):
        print(f"Run {options.run} is in the store already.")


def _open_logs(spark: SparkSession, options: Namespace) -> dict[str, DataFrame]:
    """Stage the text logs as Parquet for reuse by later runs."""
    return open_logs(
        spark, options.input, options.stage_folder, options.stage, options.refresh
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load RDF files into one typed table per node type."""
    bulk_load(spark, _resolve_schema(spark, options), options.patterns, options.output)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge RDF graphs, one per pattern, deduplicating user, computer and computer-user nodes."""
    graphs = {
        f"graph{index}": [pattern] for index, pattern in enumerate(options.patterns, 1)
    }
    mapping = security_mapping(process_durations=True)
    merge_rdf(spark, graphs, _resolve_schema(spark, options), mapping, options.output)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Validate RDF files against a schema, and write all violations to a table."""
    schema = _resolve_schema(spark, options)
    path = f"{options.output}/faults"
    triples = store(parse_triples(read_lines(spark, options.patterns)))
    faults(triples.frame, schema).write.parquet(path, mode="overwrite")
    spark.read.parquet(path).groupBy("problem").count().show(truncate=False)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest text logs from an inbox folder and append them to typed tables."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    ingest_logs(spark, options.inbox, options.output).start(
        **trigger
    ).awaitTermination()


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a folder of tables, and write its output to the 'result' table."""
    job = available_jobs()[options.job]
    job_kwargs, param_names = (
        dict(options.set),
        list(inspect.signature(job).parameters)[2:],
    )
    if unknown := set(job_kwargs) - set(param_names):
        raise ValueError(
            f"{options.job} has no setting {min(unknown)}; it takes {param_names}."
        )
    type_hints = get_type_hints(job)
    try:
        job_kwargs = {
            name: _coerce_to_type(type_hints[name], value)
            for name, value in job_kwargs.items()
        }
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"A setting of {options.job} has the wrong form: {error}"
        ) from error
    if "output" in param_names:
        job_kwargs["output"] = options.output
    result_df = job(spark, options.input, **job_kwargs)
    result_df.write.parquet(f"{options.output}/result", mode="overwrite")


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        if value.startswith(("[", "{")):
            raise
        return name, value


def _coerce_to_type(target_type: type, value: object) -> object:
    """Convert a parsed JSON value to a job parameter's type, such as a datetime or dataclass."""
    if target_type is datetime:
        return datetime.fromisoformat(value)
    if target_type is LogSpec:
        return {log.name: log for log in LOGS}[value]
    if target_type is Lookup and "value" in value:
        return Lookup.exactly(**value)
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        return target_type(
            **{
                name: _coerce_to_type(field_types[name], item)
                for name, item in dict(value).items()
            }
        )
    if isinstance(value, list) and get_args(target_type):
        return [_coerce_to_type(get_args(target_type)[0], item) for item in value]
    return value


def _build_mapping(options: Namespace) -> GraphMapping:
    return security_mapping(
        options.collapse, options.separator, options.process_durations
    )


def _build_rdf_style(options: Namespace) -> RdfStyle:
    tags = frozenset(options.tags)
    return RdfStyle(options.type_predicate, tags, options.epoch, options.compress)


def _resolve_schema(spark: SparkSession, options: Namespace) -> GraphSchema:
    if options.schema.endswith(".json"):
        schema = GraphSchema.from_json(files.read_text(spark, options.schema))
    else:
        schema = GraphSchema.from_table(spark.read.parquet(options.schema))
    return replace(
        schema, type_predicate=options.type_predicate or schema.type_predicate
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="eventgraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    log_parser = _log_options()
    graph_parser = _graph_options()
    rdf_parser = _rdf_options()
    add_command("stage", _open_logs, log_parser)
    export = add_command("export", _export, log_parser, graph_parser)
    export.add_argument(
        "--statistics", action="store_true", help="print the logs' statistics too"
    )
    update = add_command("update", _update, log_parser, graph_parser)
    update.add_argument(
        "--run", type=int, required=True, help="the number of this batch of logs"
    )
    add_command("load", _load, rdf_parser)
    add_command("merge", _merge, rdf_parser)
    add_command("validate", _validate, rdf_parser)
    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "inbox", help="folder with one numbered folder of text logs per delivery"
    )
    ingest.add_argument("output", help="folder for the tables and the checkpoint")
    ingest.add_argument(
        "--every", help="keep watching at an interval such as '1 minute'"
    )
    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=available_jobs(), metavar="job", help="see the command 'jobs'"
    )
    run.add_argument("input", help="folder of Parquet tables, or the output of a load")
    run.add_argument(
        "output", help="folder for the result and whatever else the job writes"
    )
    run.add_argument(
        "--set", nargs="*", type=_parse_setting, default=(), metavar="NAME=JSON"
    )
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(command=None)
    return parser


def _log_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "input",
        help="folder with auth.txt[.gz] and the other logs, or their Parquet copies",
    )
    add(
        "--stage",
        action=BooleanOptionalAction,
        default=True,
        help="keep Parquet copies",
    )
    add("--stage-folder", help="where the copies lie, if not beside the text")
    add("--refresh", action="store_true", help="rebuild the copies from the text")
    return parser


def _graph_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    log_names = [log.name for log in LOGS]
    add("output", help="folder to write to")
    add(
        "--collapse",
        nargs="*",
        choices=log_names,
        default=DEFAULT_COLLAPSE,
        help="merge equal rows",
    )
    add(
        "--separator",
        default=DEFAULT_SEPARATOR,
        help="regular expression after a user's login",
    )
    add(
        "--process-durations",
        action="store_true",
        help="add nodes for process lifetimes",
    )
    add("--compress", action=BooleanOptionalAction, default=True, help="write gzip")
    add(
        "--tags",
        nargs="*",
        choices=VALUE_TYPES,
        default=(),
        help="datatypes to tag literals with",
    )
    add(
        "--epoch",
        type=datetime.fromisoformat,
        help="write times as date-times since this moment",
    )
    add(
        "--type-predicate",
        default=TYPE_PREDICATE,
        help="the predicate that gives a node's type",
    )
    return parser


def _rdf_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "schema", help="an export's graph.schema.json, or a table of predicates"
    )
    parser.add_argument(
        "patterns", nargs="+", help="glob patterns of plain or gzip RDF files"
    )
    parser.add_argument("output", help="folder to write to")
    parser.add_argument(
        "--type-predicate", help="the predicate that gives a node's type"
    )
    return parser
