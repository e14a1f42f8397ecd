"""Ready-to-run corpus jobs over the tables in one folder.

Each takes the session and the folder with ``documents.parquet`` and the other
tables, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.alignment import TokenizerPair, align_tokens, count_links, score_links
from portolan.llm.decontamination import benchmark_overlap
from portolan.llm.language import learn_languages, predict_languages
from portolan.llm.mixing import mix_sources
from portolan.llm.rows import stored
from portolan.llm.secrets import describe, find_secrets
from portolan.llm.simhash import near_duplicates
from portolan.llm.substring_dedup import remove_repeated_passages
from portolan.llm.suffix_dedup import remove_repeated_strings
from portolan.llm.syncmers import compare_with_edits, fingerprint, likeness
from portolan.llm.toxicity import SeverityModel, grade_texts, learn_severity
from portolan.llm.warc import captures, read_archives, write_archives
from portolan.llm.wrappers import extract_articles
from portolan.session import new_run_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat passages of 20 words seen earlier, and a digest of the rest."""
    out = remove_repeated_passages(_table(spark, sf_dir, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document repeat strings of 100 bytes seen earlier, and a digest of the rest."""
    out = remove_repeated_strings(_table(spark, sf_dir, "documents"), window=100)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The similarity fingerprint of each document and the group of near copies it belongs to."""
    out = near_duplicates(_table(spark, sf_dir, "documents"), shingle=3)
    return out.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of 10 words from benchmark items, and of which items."""
    out = benchmark_overlap(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"), window=10)
    return out.select("doc_id", "overlap.*").select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read the captures back and say how each payload was stored."""
    path = new_run_folder(spark, "archives")
    write_archives(_table(spark, sf_dir, "pages"), path, least_bytes=0)
    found = stored(captures(read_archives(spark, path).drop("payload")).select(
        "id", F.element_at("metadata.fields", "page-id").cast("long").alias("page_id"), F.col("response.length").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("target")), "captures")
    stored_as = found.where("record_type = 'response'").select(F.col("id").alias("target"), F.col("page_id").alias("refers_to"))
    return found.join(stored_as, "target", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document from what two thirds of the documents teach."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = learn_languages(docs.where("NOT held_out AND doc_id IS NOT NULL"), "doc_id")
    out = predict_languages(docs.select("doc_id", "held_out", "text"), model)
    return out.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), "predicted.score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that brings every source to its share."""
    out = mix_sources(_table(spark, sf_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys, long hexadecimal strings and other random strings."""
    out = find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return out.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(describe(F.filter("secrets", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), describe(F.col("secrets")).alias("spans"))


def severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel | None:
    """Learn grades 0 to 2 from labels that only tell toxic texts (1) from others (0)."""
    return learn_severity(docs, labels, "doc_id", "toxic", degrees=2)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade the toxicity of each document from 0 to 2."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    out = grade_texts(docs, severity_model(docs, _table(spark, sf_dir, "labels")))
    return out.select("doc_id", "toxicity.severity", "toxicity.grade", F.col("toxicity.chance").alias("chance_toxic"), (F.col("toxicity.grade") > 0).alias("toxic"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint each document and an edited version, and compare them and the neighbouring document."""
    out = compare_with_edits(_table(spark, sf_dir, "documents"))
    return out.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("of_edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("of_edited")).alias("near_edited"), likeness(F.col("own"), F.col("of_next")).alias("near_next"), "next_id")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in each document.

    The tokenizers' files are in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = align_tokens(_table(spark, sf_dir, "documents").select("doc_id", "text"), pair).select("doc_id", "alignment.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    docs = stored(found.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    scored = score_links(docs, count_links(docs.select("links"), pair))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "score.*", "groups_sha256")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each page, without menus, adverts and other parts of the site's template."""
    out = extract_articles(_table(spark, sf_dir, "pages"), out_col="article")
    return out.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
