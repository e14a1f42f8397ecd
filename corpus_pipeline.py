"""Turn a table of documents into a training mix, one stage after the other.

Each stage reads what the one before kept and returns it with the columns of
``documents``; the last adds how often each document is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.decontamination import benchmark_overlap
from portolan.llm.mixing import mix_sources
from portolan.llm.queries import severity_model
from portolan.llm.rows import free_name, stored, with_row
from portolan.llm.secrets import find_secrets, redact
from portolan.llm.simhash import near_duplicates
from portolan.llm.toxicity import grade_texts


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic, by what the labelled ones teach.

    Null and empty texts are harmless. Without labelled texts everything stays.
    """
    graded = free_name(docs, "graded")
    model = severity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return grade_texts(docs, model, out_col=graded).where(F.col(graded)["grade"] == 0).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Null and empty texts are copies of each other. Of rows that share an id, or have
    none, the first by text counts as the smaller.
    """
    row = free_name(docs, "row")
    rows = with_row(docs, "doc_id", "text", row)
    groups = near_duplicates(rows.select(row, "text"), id_col=row, shingle=3)
    return rows.join(groups.where("doc_id = component").select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item; null and empty texts hold none."""
    overlap = free_name(docs, "overlap")
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10, out_col=overlap)
    return found.where(F.size(F.col(overlap)["hits"]) == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret; null texts stay null."""
    secrets = free_name(docs, "secrets")
    found = find_secrets(docs, out_col=secrets).withColumn("text", redact(F.col("text"), F.col(secrets)))
    size = F.when(F.size(secrets) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", size).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix uses, with the number of ``copies`` to train on.

    A column ``copies`` is replaced. Texts without words take nothing of it and stay.
    """
    row = free_name(docs, "row")
    rows = with_row(docs.drop("copies"), "doc_id", "text", row)
    used = mix_sources(rows.select(row, "text", "source"), id_col=row, weights=(5, 2, 1), share=1.5, most=2.0).where("copies > 0")
    return rows.join(used.select(F.col("doc_id").alias(row), "copies"), row).drop(row)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
