"""Where jobs keep checkpoints and the tables they create.

Everything a job writes lives under the shared folder named by the session's
``spark.checkpoint.dir`` (the same folder RDD checkpoints use), so on a cluster
it is reachable from every executor and survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``.

    A cluster must name it. A local session (master ``local``) without one
    gets a fresh temporary folder, set on the session for later calls.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tidelake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/tidelake/{name}/{uuid.uuid4().hex}"


def fresh_name(prefix: str) -> str:
    """A table name nobody else uses, for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD and DataFrame checkpoints go to the shared folder of the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()
