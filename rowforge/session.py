"""Session helpers: where jobs keep their outputs, and how tables are read.

Every job that materialises something (a checkpoint, a written table, a text
report) places it under the shared folder named by the session setting
``spark.checkpoint.dir``. On a cluster that folder must be shared storage
visible to every executor; only a local-mode session without the setting
gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and make sure checkpoints go there."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder (for example on "
                "the cluster file system) that every executor can read and write"
            )
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="rowforge-")
        root = _LOCAL_ROOTS[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/rowforge-runs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return the saved copy.

    Used where a result is read more than once (for example a sorted set that
    must be numbered and also written), so it is computed exactly once and an
    executor loss cannot re-derive it differently.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
