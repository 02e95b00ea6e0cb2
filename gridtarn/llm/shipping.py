"""Distribute this package to executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import gridtarn
from gridtarn.sources.scratch import create_scratch_folder
from gridtarn.sources.storage import join

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package to shared scratch storage and distribute it to the executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(gridtarn.__file__).parent
        # Code that runs from an archive was submitted with the job, so the executors already have it.
        if package_dir.is_dir():
            folder = create_scratch_folder(spark, "code")
            archive_path = folder.absolute(join(folder.path, "gridtarn-code.zip"))
            folder.create_bytes(archive_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(archive_path)
        _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
