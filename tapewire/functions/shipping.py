"""Make this package importable by the Python workers of a session.

Arrow UDFs and ``mapInArrow`` functions are pickled by reference, so every
executor's Python worker must be able to import ``tapewire``.  When the
package is installed (site-packages) nothing is needed.  Otherwise the
package's files are zipped once per Spark application and registered with
``addPyFile``, which Spark copies to every executor, as ``--py-files`` would.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tapewire

_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = Path(tapewire.__file__).resolve().parent
    if not {"site-packages", "dist-packages"} & set(package_dir.parts):
        archive = Path(tempfile.mkdtemp(prefix="tapewire-code-")) / "tapewire.zip"
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for f in sorted(package_dir.rglob("*")):
                if f.is_file() and "__pycache__" not in f.parts:
                    z.write(f, f.relative_to(package_dir.parent))
        sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)
