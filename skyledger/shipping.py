"""Distribute this package so that Spark's Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from skyledger.scratch import new_scratch_path
from skyledger.sources.files import HadoopFolder

_PACKAGE_DIR = Path(__file__).parent
_supplied, _supplying = WeakSet(), Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Zip the package source and distribute it via the shared folder, once per SparkContext.

    This is a no-op when running from a zip file, since the workers already have the package.
    """
    spark = spark or SparkSession.active()
    with _supplying:
        if spark.sparkContext in _supplied or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as zip_file:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                relative_path = module_path.relative_to(_PACKAGE_DIR.parent).as_posix()
                zip_file.writestr(relative_path, module_path.read_bytes())
        folder = HadoopFolder(spark, new_scratch_path(spark, "code"))
        folder.write("skyledger-source.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/skyledger-source.zip")
        _supplied.add(spark.sparkContext)
