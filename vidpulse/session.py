"""The shared folder that jobs write to, and the code their Python workers run.

Jobs that write tables, samples or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``: every executor can reach it, so the
files survive the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session with
    no such setting gets a fresh folder of its own; anywhere else a missing
    setting is an error, since a machine-local folder would not outlive an
    executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="vidpulse-")
        sc.setCheckpointDir(folder)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vidpulse-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python in tasks call this first. On a cluster the
    package is installed on the executors like any other dependency; a local
    session gets a zip of the package added with ``addPyFile`` once.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    import vidpulse

    pkg_dir = os.path.dirname(os.path.abspath(vidpulse.__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="vidpulse-py-"), "vidpulse.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)
