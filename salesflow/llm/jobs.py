"""The operators applied to whole tables: one function of (spark, data_dir) per job.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
Parquet. Rows that are held out are chosen by the CRC-32 of their id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    codes,
    language,
    leaks,
    main_text,
    manifest,
    mix,
    near_vectors,
    neighbours,
    passages,
    personal,
    quality,
    simhash,
)
from salesflow.llm.shared import read


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from training; one without id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.BoostedTrees:
    """A model learned from two thirds of the labels."""
    return quality.learn_quality(docs, labels.where(~held_out("doc_id", 3, 1)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of training."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and the
    spans (kind:start:end) of everything found, the model's additions included."""
    found = personal.find_personal_data(read(spark, data_dir, "documents"))

    def listed(spans: str) -> Column:
        order = F.array(*map(F.lit, personal.KINDS))
        ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("all", F.concat("found", "added")).select(
        "doc_id", *map(counted, personal.KINDS), F.sha2(listed("found"), 256).alias("base_sha256"), listed("all").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix.mix_sources(read(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    return neighbours.nearest_vectors(read(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked after line breaks went from every other one.

    Which documents are tampered with is decided by the CRC-32 of their id."""
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    return manifest.build_manifest(read(spark, data_dir, "documents"), tampered).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.col("siblings").cast("binary"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in four bytes, with the error of each and of all that share its label."""
    return codes.compress_vectors(read(spark, data_dir, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and group of near copies of every vector."""
    return near_vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a language model that learns from six sevenths of them."""
    docs = read(spark, data_dir, "documents")
    scored = language.score_texts(docs, ~held_out("doc_id", 7, 2))
    return scored.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what stays."""
    return passages.remove_repeated_passages(read(spark, data_dir, "documents")).drop("spans")
