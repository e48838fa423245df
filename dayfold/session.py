"""Session helpers: where jobs keep intermediate and output folders.

Jobs that cut lineage or stage output write into the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own, so tests and laptops work unchanged while a
cluster never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up for local sessions.

    The setting is read from the session.  A local session without it gets a
    fresh folder and registers it as the checkpoint folder; any other session
    without it is refused, because executors on other machines could not see
    a local folder.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="dayfold-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/dayfold/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    shared_root(spark)
