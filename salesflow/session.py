"""Spark session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (coalescing, skew splitting,
# runtime broadcast of small join sides), UTC session time, no UI server.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Partitioned writes with a handful of partition values (such as the three cleaned
    # datasets) keep one open file per value instead of sorting each task's rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "salesflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Tasks of a few hundred thousand lines, whose groups and open files fit into memory.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


@contextmanager
def defaults(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Settings for the jobs that run inside; what the session sets itself stays."""
    added = [key for key in conf if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


WORK_DIR_CONF = "salesflow.work.dir"


WAREHOUSE_DIR_CONF = "salesflow.warehouse.dir"


def stored_at(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The lasting place of what is built from ``data_dir`` for a purpose.

    It lies under ``salesflow.warehouse.dir`` if that is set, else in the shared work folder, and
    is named after the data folder, so that later deliveries and other applications find it."""
    root = spark.conf.get(WAREHOUSE_DIR_CONF, None) or f"{shared_work_dir(spark)}/salesflow"
    return f"{root.rstrip('/')}/{purpose}/{re.sub(r'[^A-Za-z0-9.]+', '-', data_dir).strip('-.')}"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Taken from ``salesflow.work.dir`` when set, else ``spark.checkpoint.dir`` (or the
    context's checkpoint folder). Only a local session without one gets a fresh temporary
    folder; a cluster session must name one, because a machine-local folder is not visible
    to every executor.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="salesflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
