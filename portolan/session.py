"""Session settings and the shared folder that stored tables go to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and shuffle
# sizes at run time, and UTC keeps date arithmetic independent of the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "portolan",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting falls back to a folder on
    this machine, one for the whole session.
    """
    folder = _conf_value(spark, "spark.checkpoint.dir")
    if folder:
        return folder.rstrip("/")
    master = _conf_value(spark, "spark.master") or ""
    if master.startswith("local"):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="portolan-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder under the shared folder for one run's tables."""
    return f"{shared_folder(spark)}/portolan/{label}-{uuid.uuid4().hex[:12]}"


def cluster_settings(input_bytes: int, total_cores: int,
                     partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings that size tasks for an input of ``input_bytes`` on ``total_cores`` cores.

    Scan splits and post-shuffle partitions target ``partition_bytes`` so
    each task fits in executor memory without spilling much. Shuffles start
    with enough partitions for the whole input (at least three waves of
    tasks) and adaptive execution merges the small ones and splits skewed
    ones. Pass the result as ``conf`` to :func:`build_session` or to
    ``spark-submit``.
    """
    shuffle_partitions = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
