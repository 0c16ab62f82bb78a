"""Helpers the operators share: reading tables, cutting lineage, and streaming sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import shared_work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_key() -> Column:
    """Stands for ``text`` where rows are told apart or joined by it; null for null."""
    return F.md5(F.col("text").cast("binary"))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that later steps read it and a lost
    executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_work_dir(df.sparkSession))
    return df.checkpoint()


def attach(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Join ``facts``, one row per ``key`` with the number of its rows as ``holders``, to ``rows``.

    Facts that over a thousandth of all rows need, at most a thousand of them, are broadcast. So no
    task gets all rows of a frequent key. Rows without facts are left out.
    """
    often = F.col("holders") > F.lit(rows.count() / 1000)
    hot, rest = facts.where(often).drop("holders"), facts.where(~often).drop("holders")
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(rest, key))


def whole_groups(frames: Iterator[pd.DataFrame], key: str, rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``key`` so that no group is split between two of them.

    Holds about ``rows`` rows, or one group where that is larger.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        held.append(frame)
        if sum(map(len, held)) < rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        keys = joined[key].to_numpy()
        last = int(np.argmax(keys == keys[-1]))
        if last:
            yield joined.iloc[:last]
        held = [joined.iloc[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)
