"""Scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from staylens.session import runs_in_one_process
from staylens.sources.files import SharedPath, TemporaryFolder

SCRATCH_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_verified_roots: set[str] = set()


def create_scratch_folder(
    spark: SparkSession, label: str, scope: ExitStack | None = None
) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when its scope or the application ends."""
    return _create_temp_folder(spark, label, scope).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they don't accumulate in long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives the
    optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    folder = _create_temp_folder(spark, "step")
    frame.write.parquet(f"{folder.path}/rows", partitionBy=list(partition_by) or None)
    table = spark.read.schema(frame.schema).parquet(f"{folder.path}/rows")
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).discard()


def _create_temp_folder(
    spark: SparkSession, label: str, scope: ExitStack | None = None
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _scratch_root(spark), f"staylens-{label}")
    if scope := scope or _scope.get():
        scope.callback(folder.discard)
    return folder


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if runs_in_one_process(spark):
        return root or Path(tempfile.gettempdir()).as_uri()
    if not root or not (
        root in _verified_roots or _is_visible_to_executors(spark, root)
    ):
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that all executors can reach"
        )
    _verified_roots.add(root)
    return root


def _is_visible_to_executors(spark: SparkSession, root: str) -> bool:
    """Check that a task can read a file under ``root``. Tables on node-local disk would silently read as empty."""
    folder = TemporaryFolder(spark, root, "staylens-probe")
    try:
        SharedPath(spark, f"{folder.path}/probe").write_text("shared")
        return spark.read.text(f"{folder.path}/probe").count() == 1
    except (Py4JJavaError, PySparkException):
        return False
    finally:
        folder.discard()
