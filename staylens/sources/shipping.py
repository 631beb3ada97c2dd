"""Distribute the package so tasks can import it on executors where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from contextlib import ExitStack
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from staylens.sources.files import SharedPath
from staylens.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        # Use a dedicated scope that is never closed: the archive must outlive the job that first ships it.
        zip_path = SharedPath(
            spark,
            f"{create_scratch_folder(spark, 'modules', ExitStack())}/staylens-modules.zip",
        )
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified())
        _shipped_contexts.add(spark.sparkContext)
