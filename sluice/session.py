"""Session-level helpers: where jobs may write intermediate and output data.

Jobs that write (ingest, streams, save-mode checks) need a folder every executor can reach. On a
cluster that is the shared folder named by ``spark.checkpoint.dir``; this module reads it from the
session and never falls back to a machine-local folder unless the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc._jsc.sc().getCheckpointDir().get()
    return None


def work_root(spark: SparkSession) -> str:
    """The shared scratch folder of this session (``spark.checkpoint.dir``).

    When the setting is absent and the session runs in local mode, a fresh private folder is
    created and registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too. On a
    cluster without the setting this raises, because a driver-local folder is not visible to
    executors.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="sluice-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the session's work folder, unique per call."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(prefix: str) -> str:
    """A catalog table name that no earlier call returned."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
