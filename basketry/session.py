"""Session settings the operators rely on, and the job work folder.

Operators never create a session.  Jobs read two things from the caller's
session: the UTC time zone (minute and day boundaries are UTC) and the
shared checkpoint folder named by ``spark.checkpoint.dir``, under which
they keep streaming checkpoints, state tables and written outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; buckets and days are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs keep their state and outputs "
            "under that shared folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/basketry/{job}/{run_id or uuid.uuid4().hex}"
