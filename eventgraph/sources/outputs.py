"""Track a job's outputs in a manifest, since reruns may write a different set of subfolders."""

import json
import logging
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession

from eventgraph.sources import files

SUPERSEDED_FOLDER = "_superseded"

logger = logging.getLogger(__name__)


def read_registered_outputs(spark: SparkSession, output: str, job: str) -> list[str]:
    """Return the subfolders registered by the job's last run in this output folder."""
    manifest_path = _manifest_path(output, job)
    content = (
        files.read_text(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else ""
    )
    return json.loads(content) if content else []


def register_outputs(
    spark: SparkSession, output: str, job: str, parts: Collection[str]
) -> None:
    """Register the subfolders a run is about to write, and archive the job's stale outputs.

    Stale outputs could be mistaken for new ones, so they are moved under ``_superseded`` until
    manually deleted. The manifest is written before any data, so it also covers interrupted runs.
    Files that the job does not own are never modified.
    """
    archive_path = f"{output}/{SUPERSEDED_FOLDER}/{uuid4().hex}"
    for part in sorted(set(read_registered_outputs(spark, output, job)) - set(parts)):
        is_subpath = not {"", ".", ".."} & set(part.split("/"))
        if is_subpath and files.exists(spark, f"{output}/{part}"):
            logger.warning("Moving the earlier run's %s to %s", part, archive_path)
            files.move(spark, f"{output}/{part}", f"{archive_path}/{part}")
    files.write_text(spark, _manifest_path(output, job), json.dumps(list(parts)))


def register_output_tables(
    spark: SparkSession, output: str, job: str, tables: Collection[str]
) -> None:
    """Register tables named like inputs, raising if an existing one was not written by this job."""
    parts = [f"{table}.parquet" for table in tables]
    for part in sorted(set(parts) - set(read_registered_outputs(spark, output, job))):
        if files.exists(spark, f"{output}/{part}"):
            raise ValueError(
                f"{output}/{part} was not written by {job}; choose another folder."
            )
    register_outputs(spark, output, job, parts)


def _manifest_path(output: str, job: str) -> str:
    return f"{output}/_{job}_parts.json"
