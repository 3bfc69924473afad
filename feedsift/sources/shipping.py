"""Ship this library to the executors so that Python tasks can run where it is not installed."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from feedsift.sources.files import Folder
from feedsift.sources.scratch import get_scratch_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it with `addPyFile`, once per SparkContext.

    Does nothing if the library is running from an archive, since it has then already been distributed.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    scratch_dir = get_scratch_dir(spark)
    archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    Folder(spark, scratch_dir).publish(archive_name, zip_buffer.getvalue())
    sc.addPyFile(f"{Folder(spark, scratch_dir).uri()}/{archive_name}")
    _shipped_contexts.add(sc)
