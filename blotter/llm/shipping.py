"""Sending this package to the executors.

Arrow functions run in Python workers that import the package. Where it is not installed on the
executors, ``ship_package`` sends it along, as ``spark-submit --py-files`` would.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import blotter

_SHIPPED: set[str] = set()
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in the workers of this application; later calls do nothing.

    Documents are large rows, so Arrow batches are also cut from Spark's default of 10,000 rows to 1,000,
    unless the session asks for another number.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")
    application = spark.sparkContext.applicationId
    root = Path(blotter.__file__).parent
    if application in _SHIPPED or not root.is_dir():
        return
    archive = shutil.make_archive(str(Path(tempfile.mkdtemp()) / "blotter"), "zip", root.parent, root.name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(application)
