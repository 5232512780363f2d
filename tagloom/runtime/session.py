"""Create a Spark session and make this package importable on its executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tagloom.runtime import files, memory
from tagloom.runtime.scratch import scratch_dir

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(memory.MMAP_THRESHOLD_BYTES),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(memory.TRIM_THRESHOLD_BYTES),
}

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended defaults. The library also works with other sessions."""
    builder = SparkSession.builder.appName("tagloom").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors, once per application.

    This is a no-op if the package was loaded from an archive passed to ``--py-files``.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = files.qualify_path(spark, f"{scratch_dir(spark, 'code')}.zip")
        files.write_bytes_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc)
