"""Session settings and the shared working folder.

Every job in this library works in UTC: days, hours and text layouts of
timestamps are all UTC.  Jobs that write tables, checkpoints or landed
files put them under the shared folder that the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Where streams keep their state: on disk, with a log of the changes of each micro-batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Settings a job of this library expects.  Adaptive execution re-plans
#: joins and coalesces shuffle partitions at run time and splits skewed
#: join partitions; partial JSON results keep the good fields of a record
#: whose other fields have the wrong type.  Streaming state (seen ids of
#: the dedup jobs) lives in RocksDB, so it can outgrow executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_STORE,
}


def build_session(master: str | None = None, app_name: str = "ingestwatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC; days and hours are UTC throughout."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session has none: a job that writes must not fall back
    to a folder only one machine can see.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """The path of a fresh folder under the shared checkpoint root; the job's first write makes it."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
