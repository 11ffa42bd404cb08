"""Making this package importable in the Python workers of a session.

Steps that run Python on executors (``mapInPandas``, ``mapInArrow``) refer
to functions of this package, so each worker must be able to import it.
When it is not installed on the executors, a zip of the package is built
once per session in the shared folder and added with ``addPyFile``.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="eventsmith-zip-")
    archive = shutil.make_archive(
        os.path.join(staging, "eventsmith"), "zip", root_dir=os.path.dirname(package_dir), base_dir="eventsmith"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
