"""Direct file I/O from tasks, in a directory shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from lendscope.sources.filesystem import Location


def new_folder(spark: SparkSession, output_dir: str) -> str:
    """Create a directory for task output and return its full URI. Raise ``FileExistsError`` if it is not empty."""
    path = Location(spark, output_dir)
    if path.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    path.create_folder()
    return path.uri()


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that task failures and retries are safe."""
    filesystem, path = resolve_uri(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)
