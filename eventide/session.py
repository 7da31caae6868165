"""Session settings the jobs rely on, and where lineage-cutting data goes."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

# Features are bucketed into UTC hours and exported as UTC text.
UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs on a session it did not create.

    Only settings that decide results are forced: the session time zone (the
    exported ``computed_at`` text and collected timestamps are UTC) and the
    acceptance of JSON objects with a repeated key.  Adaptive
    execution and skew-join splitting are switched on because the hot users and
    popular content items of an event log make join partitions uneven.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", UTC)
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The Arrow-batched steps run code of this package inside executors.  A
    cluster deployment ships it with ``--py-files`` or installs it on the
    executors; a local session gets it zipped once per application and added
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="eventide-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(folder, "eventide"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, setting it only when unset.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="eventide-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint folder for tables a job writes itself."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        # Remote file systems: a unique child path; Spark creates it on write.
        import uuid

        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
