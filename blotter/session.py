"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "blotter", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    ANSI mode stays on (the jobs use ``try_*`` functions where input text may be bad), adaptive
    execution re-plans joins and coalesces shuffle partitions at run time, and the session time
    zone is UTC so that report dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set on the context).
    Raises when neither is set: on a cluster a machine-local folder would not survive the loss
    of an executor, so the caller must name a shared one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/blotter-{purpose}-{uuid.uuid4().hex[:12]}"
