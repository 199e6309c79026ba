"""Session-level helpers: where shared outputs go, and the session check.

Nothing here creates or configures a session; the caller (``spark-submit``, a
notebook or a test) owns it. Output folders live on shared storage named by the
cluster: the ``claimlens.work.dir`` setting if given, else the checkpoint folder
(``spark.checkpoint.dir``), else the session's warehouse folder
(``spark.sql.warehouse.dir``). A machine-local temporary folder is never chosen
here.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("claimlens")

WORK_DIR_KEY = "claimlens.work.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None if none is set."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for outputs under the shared work root, e.g. ``work_dir(spark, 'gold', 'city_report')``."""
    root = spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        base = checkpoint_dir(spark) or spark.conf.get(WAREHOUSE_DIR_KEY, None)
        if not base:
            raise RuntimeError("No shared folder for outputs: set claimlens.work.dir or spark.checkpoint.dir")
        root = base.rstrip("/") + "/claimlens"
    return "/".join([root.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work root (a random suffix is appended)."""
    return work_dir(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def can_checkpoint(spark: SparkSession) -> bool:
    """Whether ``DataFrame.checkpoint()`` has a shared folder to write to. The
    context picks up ``spark.checkpoint.dir`` at start; a folder named only in
    the session's settings is applied to the context here."""
    if spark.sparkContext.getCheckpointDir() is not None:
        return True
    named = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return True
    return False


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder,
    which cuts its lineage: a lost executor's part is read again, not recomputed."""
    if not can_checkpoint(df.sparkSession):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    return df.checkpoint()


def check_session(spark: SparkSession) -> DataFrame:
    """Proves the session can run a query: one trivial query, run eagerly.

    Returns a one-row DataFrame with the date the query saw, and logs it.
    """
    row = spark.range(1).select(F.current_date().alias("today")).first()
    log.info("Session check passed; the current date is %s", row.today)
    return spark.createDataFrame([(row.today,)], "today DATE")
