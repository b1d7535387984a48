"""Read and write binary files on shared storage from Spark tasks.

Spark's commit protocol does not cover these files, so each task attempt writes to a unique name
and returns that name as a row for Spark to commit. Readers only use the committed rows, so they
never see orphaned files from failed or duplicate attempts.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def unique_attempt_name() -> str:
    """Return a name that is unique across tasks and attempts."""
    return f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing. ``path`` must be absolute or use a scheme Arrow supports."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rsplit("/", 1)[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1024**2)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    # Unlike Arrow URIs, Hadoop paths are not percent-encoded and use the s3a scheme for S3.
    uri = quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(path if path.startswith("/") else uri)
