"""Spark session settings and the shared work folder.

Jobs write their stage tables under the folder the cluster names in
``spark.checkpoint.dir``; that folder must be shared storage visible to every
executor, so a lost executor never takes a finished stage with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion by measured size), UTC time and
# row code that the JVM compiles (see ``keep_rows_compiled``).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "stockline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_rows_compiled(spark: SparkSession) -> None:
    """Let Spark split the row code of wide tables into methods that the JVM compiles.

    HotSpot only interprets methods of more than 8000 bytes, and the code for a
    part's many columns grows far beyond that. A limit that the session already
    has is kept.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the session has one."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        value = None
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    return None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only for local sessions.

    On a cluster the setting must name shared storage; a missing setting is an
    error there rather than a silent fall-back to a machine-local folder.
    """
    root = checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="stockline-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the checkpoint root for one run's stage tables."""
    root = ensure_checkpoint_root(spark)
    return f"{root.rstrip('/')}/stockline-{label}-{uuid.uuid4().hex[:12]}"
