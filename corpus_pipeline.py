"""Turns raw documents into tokenised training text: the stages, in order, each a function (spark, docs, data_dir).

Every stage takes all documents that the one before it kept, with their columns, and returns those that it keeps.
Rows with the same doc_id count as one document, and so do rows without one that have the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import find_benchmark_passages
from tarmac.llm.line_dedup import dedup_lines
from tarmac.llm.quality_classifier import classify_quality
from tarmac.llm.sentencepieces import encode_texts, model_bytes
from tarmac.llm.simhash import near_duplicates
from tarmac.session import new_workspace


def id_or_text(docs: DataFrame) -> Column:
    """A document's id, or a number made from its text, larger than other ids, where it has none."""
    from_text = F.lit(1 << 62) + F.pmod(F.xxhash64(F.coalesce(docs["text"], F.lit(""))), F.lit(1 << 61))
    return F.coalesce(docs["doc_id"], from_text)


def named(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", id_or_text(docs))


def matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose id, or the one made from their text, is (left_semi) or isn't (left_anti) among ``ids``."""
    ids = ids.select(F.col("doc_id").alias("other_id"))
    return docs.join(ids, id_or_text(docs) == ids["other_id"], how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    rated = classify_quality(named(docs), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return matching(docs, rated.where("predicted = 0"), "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that other documents hold too; every document stays, with its text and n_chars brought up to date."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = dedup_lines(docs, carry=others)
    own = {c: F.col("carried")[c] for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in own:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select([own[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return matching(docs, near_duplicates(named(docs)).where("doc_id = component_id"), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold benchmark questions, as they are or with other names and numbers."""
    found = find_benchmark_passages(named(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return matching(docs, found, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's piece ids, and where every piece comes from in its text."""
    encoded = encode_texts(docs, model_bytes())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "begins", "ends")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored in the shared folder and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
