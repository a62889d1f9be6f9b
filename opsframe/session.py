"""Session helpers: a configured SparkSession and a shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints written by a job are removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_spark(master: str | None = None, app: str = "opsframe", conf: dict | None = None) -> SparkSession:
    """Return a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="opsframe-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = sc.getCheckpointDir()
    return current


_run_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path for tables that a job needs until its session ends.

    All of them stand in one folder of this run under the shared working
    folder. The run makes that folder, and its file system removes it at exit.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _run_folders:
        folder = sc._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex[:12]}")
        files = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        files.deleteOnExit(folder)
        _run_folders[sc.applicationId] = folder.toString()
    return f"{_run_folders[sc.applicationId]}/{name}-{uuid.uuid4().hex[:12]}"
