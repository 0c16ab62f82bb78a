"""Positions in a global order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: list[Column], keep: Callable[[DataFrame], DataFrame], name: str = "position") -> DataFrame:
    """Add each row's position, from 0, in the given order; rows that tie get neighbouring ones.

    The rows are sorted over range partitions. ``keep`` stores the sorted rows (as
    ``DataFrame.checkpoint`` does), so that they are numbered as they were counted. A position is the
    rows of earlier partitions plus the place within its own; only one count per partition is
    summed up in one task.
    """
    within = 33  # monotonically_increasing_id keeps the place within a partition in the lower 33 bits
    numbered = keep(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, within)
    counts = numbered.groupBy(part.alias("_part")).count()
    before = counts.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    return numbered.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(
        name, F.col("_before") + F.col(name).bitwiseAND(F.lit((1 << within) - 1))).drop("_part", "_before")
