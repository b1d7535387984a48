"""Directory and materialization utilities for shared storage, using the Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="axlehouse-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/axlehouse/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but use Parquet for compression and column pruning."""
    return _materialize_to(rows, new_work_folder(rows.sparkSession, prefix))


def materialize_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a previously completed result under ``path``, or materialize the result of ``compute``.

    Each attempt writes to its own directory, so failed attempts need no cleanup and are never read.
    """
    if success_markers := Folders(spark, path).glob(f"{path}/attempt-*/_SUCCESS"):
        return spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
    return _materialize_to(compute(), f"{path}/attempt-{uuid.uuid4().hex}")


def _materialize_to(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, reused: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed.

    Caching is skipped when ``reused`` is false, since it would only add a pass over the data.
    """
    if not reused:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folders:
    """Directory operations used by stored tables, on the file system of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()
        self.root: str = self._fs.makeQualified(self._path(root)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted by name."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def make(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a directory. Fail if ``target`` exists, as Hadoop would nest ``source`` in it."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move(self, source: str, target: str) -> None:
        """Move a path, creating missing parents and retaining ownership of published paths."""
        self.make(target.rsplit("/", 1)[0])
        self.rename(source, target)
        if self._is_own(source):
            self._published.add(target)

    @contextmanager
    def publish(self, path: str) -> Iterator[str]:
        """Yield a hidden staging directory and, on success, commit it to ``path`` in one rename."""
        staging_dir = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
        self.make(staging_dir)
        try:
            yield staging_dir
            self.rename(staging_dir, path)
        except Exception:
            self._fs.delete(self._path(staging_dir), True)
            raise
        self._published.add(path)

    def discard(self, path: str) -> None:
        """Delete ``path`` only if this instance published it or its parent."""
        if self._is_own(path):
            self._fs.delete(self._path(path), True)

    def _is_own(self, path: str) -> bool:
        return path in self._published or path.rsplit("/", 1)[0] in self._published
