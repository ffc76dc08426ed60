"""Session settings the jobs rely on.

Jobs never invent storage locations on a cluster: intermediate results that must
survive executor loss go to the shared folder named by ``spark.checkpoint.dir``, and
published tables go under the session's ``spark.sql.warehouse.dir`` unless the caller
names an output folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder a job publishes into: ``out_dir`` if given, else ``<warehouse>/<job>``."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{job}"
