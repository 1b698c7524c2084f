"""Session helpers: where durable scratch data lives and the UTC clock.

Jobs that must cut lineage or keep state (stream checkpoints, staged
rewrites) put it under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so the
data survives the loss of any one of them.  Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext) and makes sure the SparkContext uses it for
    ``DataFrame.checkpoint``.  Raises if the cluster names none.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


def utc_now_text() -> str:
    """The current UTC instant as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def ts(text: str) -> Column:
    """A timestamp literal parsed in the session time zone (pin it to UTC)."""
    return F.lit(text).cast("timestamp")


def pin_utc(spark: SparkSession) -> None:
    """Feed timestamps are UTC; pin the session clock to UTC for every job."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
