"""Where jobs keep the tables they write.

On a cluster every written table lives in the shared folder the cluster names
in ``spark.checkpoint.dir`` (the same folder Spark uses to cut lineage). Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="matwise-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's written tables inside the shared work folder."""
    return "/".join([shared_dir(spark), "matwise", *parts])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new folder of the shared work folder and read back.

    Later steps then survive lost executors without repeating the work, and
    plans that use the table twice do not compute it twice.
    """
    path = job_dir(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def catalog_key(root: str) -> str:
    """A folder name identifying a catalog, so jobs over different catalogs never share state."""
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", root.rstrip("/").rsplit("/", 1)[-1]) or "catalog"
    return f"{base}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"
