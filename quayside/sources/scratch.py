"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.session import is_local
from quayside.sources.folders import join_path, resolve_hadoop_path
from quayside.sources.tables import is_broadcastable, write_table

_cleanup_callbacks: ContextVar[list[Callable[[], object]]] = ContextVar("to_free")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_dir = f"quayside-{spark.sparkContext.applicationId}"
    return join_path(get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch table, truncating lineage and giving the optimizer accurate size statistics.

    The table is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    return _ScratchTable(rows, *partition_by).rows


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless the DataFrame is known to be small enough to broadcast.

    Spark estimates an aggregate to be as large as its input, and would start shuffling the other side
    of a join before runtime statistics are available. A materialized table is planned using its actual size.
    """
    return rows if is_broadcastable(rows) else materialize(rows)


def cached(rows: DataFrame) -> DataFrame:
    """Persist `rows` on the executors until the enclosing `scratch_scope` exits. Lost partitions are recomputed."""
    _cleanup_callbacks.get([]).append(rows.unpersist)
    return rows.persist()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch tables and caches of a block or decorated function. Write outputs before it exits."""
    token = _cleanup_callbacks.set([])
    try:
        yield
    finally:
        for callback in reversed(_cleanup_callbacks.get()):
            callback()
        _cleanup_callbacks.reset(token)


class RollingCheckpoint:
    """A checkpoint for iterative algorithms. Each save deletes the previous state's scratch table."""

    def __init__(self) -> None:
        self._table: _ScratchTable | None = None

    def save(self, state: DataFrame) -> DataFrame:
        """Checkpoint `state` and return a DataFrame that reads it from storage."""
        previous, self._table = self._table, _ScratchTable(state)
        if previous:
            previous.free()
        return self._table.rows


class _ScratchTable:
    """A temporary table in a new, randomly named directory. Cleanup only ever deletes that directory."""

    def __init__(self, rows: DataFrame, *partition_by: str) -> None:
        path = new_scratch_path(rows.sparkSession, "rows")
        self.rows = write_table(rows, path, *partition_by)
        self._file_system, self._location = resolve_hadoop_path(rows.sparkSession, path)
        self._file_system.deleteOnExit(self._location)
        _cleanup_callbacks.get([]).append(self.free)

    def free(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
