"""Shared storage access for tasks that read or write formats Spark does not support."""

import re

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (local mount, HDFS or object store) to a filesystem and path."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri).groups()
    if is_mounted(uri):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def is_mounted(uri: str) -> bool:
    """Return whether the URI refers to a local or mounted filesystem."""
    return uri.startswith("file:")


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    filesystem, path = locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)
