"""Session construction and shared scratch locations.

Jobs that write tables, checkpoints or snapshots need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; jobs read it from the running session and never
fall back to a machine-local folder there.  Only a local-mode session without
that setting (tests, a laptop) gets a private folder under the system
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "kestrel", cpus: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local-mode session tuned for small inputs: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    for value in (sc.getConf().get("spark.checkpoint.dir"),
                  spark.conf.get("spark.checkpoint.dir", None)):
        if value:
            sc.setCheckpointDir(value)
            return sc.getCheckpointDir() or value
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local-mode
    session without it gets a fresh private folder; a cluster session without
    it is a configuration error, because a machine-local folder would not be
    visible to the other executors.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="kestrel-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root, one per call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A catalog identifier that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


_SHIPPED_APPS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python inside tasks (Arrow-batched functions) pickle
    references to this package's functions; the package is zipped on the
    driver and distributed with ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_APPS:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="kestrel-pyfiles-"), "kestrel.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED_APPS.add(sc.applicationId)
