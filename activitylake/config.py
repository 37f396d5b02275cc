"""Session-level settings: where jobs write their tables and checkpoints.

Jobs never invent machine-local folders. Output tables go under the
*workspace root*, read from the session setting ``spark.activitylake.root``
or, when unset, a folder under ``spark.sql.warehouse.dir`` (the location a
cluster already shares for managed tables). If that is still Spark's default, which
lies on the local disk, the checkpoint folder is preferred. Lineage checkpoints go under
``spark.checkpoint.dir``; when a session has none (a local test session),
one is placed under the workspace root. A stream keeps its checkpoint inside
its own output folder, so output and progress always move together.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import SparkSession

ROOT_SETTING = "spark.activitylake.root"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def workspace_root(spark: SparkSession) -> str:
    """Folder under which jobs create their output tables."""
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        shared = spark.conf.get("spark.sql.warehouse.dir")
        if re.fullmatch(r"(file:)?/.*/spark-warehouse/?", shared):  # the default, on this machine's own disk
            shared = _session_checkpoint_dir(spark) or shared
        root = _strip_slash(shared) + "/activitylake"
    return _strip_slash(root)


def _session_checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured checkpoint folder, or the one that the running session was given."""
    return spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; one under the workspace root only when unset.

    Returns the configured folder itself. (Spark's own lineage checkpoints add
    a per-application subfolder beneath it.)
    """
    configured = _session_checkpoint_dir(spark)
    root = _strip_slash(configured) if configured else workspace_root(spark) + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_version() -> str:
    """A fresh, sortable folder name for one run's output."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def source_tag(*parts: str) -> str:
    """Short stable tag naming an input, so state of different inputs never mixes."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:12]


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{_strip_slash(tables_dir)}/{name}.parquet"
