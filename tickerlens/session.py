"""Session helpers: shared work folders, size-checked broadcasts, settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bounds under which a dimension table is shipped whole to every task.
# Above them the join falls back to a shuffle join chosen by the optimizer.
DEFAULT_BROADCAST_ROWS = 2_000_000


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for (UTC, AQE with skew handling)."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, because a
    machine-local folder is not visible to executors on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and work tables")
    root = tempfile.mkdtemp(prefix="tickerlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared checkpoint folder.

    The result reads the stored table, so later branches and retries start
    from shared storage, not from the sources, and an executor lost later
    costs no recomputation.  Unlike an RDD checkpoint of an unpersisted
    plan, the data is computed once.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven to be small.

    Counting a dimension table is cheap; when it exceeds ``max_rows`` the
    DataFrame is returned without a hint and the join shuffles instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small table to the driver, refusing one over ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; too large to ship to tasks")
    return rows
