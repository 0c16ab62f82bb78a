"""Readers for the feed and the stored warehouse tables, always with declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesflow.schemas import TABLES
from salesflow.session import shared_work_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema; no inference, columns in schema order."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, n) for n in names)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than half of the cluster's task slots.

    A small feed delivered as a few files with one row group each is read by a few tasks, so
    typing and partial aggregation would run on a few cores. Spreading costs one shuffle of
    a small input. A large input keeps at least half of the slots busy, because Spark sizes
    its scan tasks by the slots, and is returned unchanged: shuffling all of it would cost
    more than the idle slots. Rows are dealt round-robin (which Spark makes repeatable on retry),
    so even a line repeated in a third of all rows is split evenly over the slots."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line-item feed ``retail_lines`` as delivered (before NA mapping)."""
    return read_table(spark, data_dir, "retail_lines")


def written_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that several steps use what was
    computed once, also after an executor is lost."""
    folder = f"{shared_work_dir(df.sparkSession)}/intermediate-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
