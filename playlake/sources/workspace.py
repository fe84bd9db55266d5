"""Where jobs keep the tables and checkpoints they create.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so
their tables and checkpoints survive the loss of an executor.  Only when the
setting is absent (a local session, as in tests) is a folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from playlake import schemas
from playlake.sources.tables import read_table


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            root = tempfile.mkdtemp(prefix="playlake-")
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/playlake/{label}-{uuid.uuid4().hex[:16]}"


# Declared schemas of the tables a data folder may hold, by table name.
_FOLDER_TABLES = {
    "session_events": schemas.LANDED_EVENTS,
    "landing_lines": schemas.LANDING_LINES,
    "raw_session_events": schemas.RAW_EVENTS,
    "player_sessions": schemas.SESSIONS,
    "started_sessions": schemas.SERVING,
    "completed_sessions": schemas.SERVING,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
}


def folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", _FOLDER_TABLES[name])
