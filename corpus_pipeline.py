"""Prepares a training corpus from the table of documents, in five stages.

Low-quality documents go, one of each group of near copies stays, documents that contain
benchmark items go, personal data is masked, and the rest is mixed to the target weights of its
sources. Each stage's result is written as Parquet and read again by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import jobs, leaks, mix, personal, quality, simhash
from salesflow.llm.shared import read
from salesflow.session import shared_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = jobs.quality_model(docs, read(spark, data_dir, "labels"))
    return docs.where(quality.quality_of(F.col("text"), model) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leaks.without_leaks(docs, read(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with e-mail, IP, card and phone numbers replaced by their kind."""
    return personal.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: runs of words by output shard and slot."""
    return mix.mixed_text(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; intermediate tables go to the shared work folder."""
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
