"""Session helpers: shared working folder and the settings the jobs expect."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a caller may apply when building a session for these jobs.  None of
# the jobs depend on them for correctness: timestamps are zoneless and every
# conversion is explicit, so the session time zone and ANSI flag do not matter.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job scratch tables.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder when the
    cluster names one. Only a local session may go without: it gets a fresh
    local folder, which other machines could not read.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not root:
        root = tempfile.mkdtemp(prefix="bronzeflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
