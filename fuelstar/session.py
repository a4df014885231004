"""Spark session and shared-storage helpers.

Jobs that store tables (dimensions, facts, silver, exports) write below the
session's ``spark.checkpoint.dir``, which on a cluster names a folder every
executor can reach. The folder is read from the session; a local one is only
created when the session runs in local mode and none was configured.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Defaults that suit the survey workload: adaptive execution re-plans joins
# and coalesces small shuffles at runtime, skewed join partitions are split,
# timestamps are compared in UTC and Arrow moves pandas batches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fuelstar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for stored tables and checkpoints, shared by all executors.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh folder under the system temp directory;
    any other session must be configured, because a machine-local folder is
    invisible to the other executors of a cluster.
    """
    sc = spark.sparkContext
    # Spark adds a random folder to the configured one for its own checkpoints; tables that
    # later applications look for belong in the configured folder itself.
    conf_dir = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not conf_dir:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for this cluster")
        conf_dir = tempfile.mkdtemp(prefix="fuelstar-")
        sc.setCheckpointDir(conf_dir)
        conf_dir = sc.getCheckpointDir()
    return conf_dir.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def data_set_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which every run of a job over the tables of ``data_dir`` stores them."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{key}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
