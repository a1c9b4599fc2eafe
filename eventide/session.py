"""Session settings and the shared work folder used for tables, checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every eventide job expects. Times are computed from epoch numbers,
#: so results do not depend on the zone, but rendering and date casts do.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "eventide", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their result tables, quarantines and streaming checkpoints below it,
    so on a cluster it must be a shared file system or object store path. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("eventide needs spark.checkpoint.dir set to a shared folder")
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; runs never overwrite each other."""
    return f"{work_dir(spark)}/eventide/{name}/{uuid.uuid4().hex}"


def named_output_dir(spark: SparkSession, name: str, run: str | None) -> str:
    """The folder of the run called ``run``, the same on every call; a fresh one without a name."""
    return f"{work_dir(spark)}/eventide/{name}/{run}" if run else new_output_dir(spark, name)
