"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from catalogsift.session import is_local
from catalogsift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediate_paths: ContextVar[list[str]] = ContextVar("stashed_on_the_way")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local mode may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="catalogsift-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint and return the checkpointed DataFrame."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet so Spark has size statistics to choose join strategies.

    The files are deleted when the application or the enclosing `scratch_scope` exits.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        stash_folder(rows, prefix)
    )


def stash_folder(rows: DataFrame, prefix: str) -> str:
    """Write temporary Parquet and return its path, readable by any session in the application."""
    path = new_temp_path(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd")
    files.delete_on_exit(rows.sparkSession, path)
    _intermediate_paths.get([]).append(path)
    return path


def create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration that deletes shuffle files after each query.

    Otherwise, shuffle files stay on disk until garbage collection runs on the driver.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    return session


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``compute`` with `stash`, then delete its intermediate tables."""
    with _track_intermediate_paths() as temp_paths:
        df = compute()
    result = stash(df, prefix)
    for path in temp_paths:
        files.delete(df.sparkSession, path)
    return result


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables written inside this context on normal exit."""
    with _track_intermediate_paths() as temp_paths:
        yield
    for path in temp_paths:
        files.delete(spark, path)


@contextmanager
def _track_intermediate_paths() -> Iterator[list[str]]:
    temp_paths: list[str] = []
    token = _intermediate_paths.set(temp_paths)
    try:
        yield temp_paths
    finally:
        _intermediate_paths.reset(token)
