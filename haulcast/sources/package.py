"""Distribute this package to Spark executors."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import haulcast
from haulcast.session import new_scratch_dir
from haulcast.sources.files import Folder

_ARCHIVE = "haulcast-sources.zip"

# Models are fitted concurrently, and Spark rejects a second file with the same name.
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors where it is not installed, once per session."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
            return
        package_dir = Path(haulcast.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        scratch_dir = Folder(spark, new_scratch_dir(spark))
        scratch_dir.create(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{scratch_dir.path}/{_ARCHIVE}")
