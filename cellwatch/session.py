"""Session set-up and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or detector stores put
them under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is absent (a laptop or a test run) is a private folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that suit the workloads here at any size: adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time, and skewed
# join partitions (one hot grid cell) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cellwatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a cluster
    raises an error; in local mode a private folder is made and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` works as well.
    """
    conf_dir = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            conf_dir = None
    if not conf_dir:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        conf_dir = tempfile.mkdtemp(prefix="cellwatch-")
        try:
            spark.conf.set(_CHECKPOINT_KEY, conf_dir)
        except Exception:
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_dir.rstrip("/") + "/rdd")
    return conf_dir.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cellwatch/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: its lineage ends there."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
