"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC.

    Forecast instants are epoch seconds and weekdays are taken in the session
    zone; pinning UTC keeps them independent of where the job runs.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job work files.

    It is ``spark.checkpoint.dir`` (or a directory already set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    either gets a fresh private folder of its own; on a cluster the setting is
    required, because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for this job on a cluster"
        )
    local = tempfile.mkdtemp(prefix="wxlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``) pickle
    functions by reference, so workers must import ``wxlake``.  When the
    package is not installed on the executors it is zipped into the shared
    folder and added with ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = fresh_dir(spark, "pyfiles")
    local = target.removeprefix("file:")
    if "://" in local:
        local = os.path.join(tempfile.mkdtemp(prefix="wxlake-zip-"), "wxlake.zip")
    else:
        os.makedirs(local, exist_ok=True)
        local = os.path.join(local, "wxlake.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(local)
    _SHIPPED.add(sc.applicationId)
