"""Labelled documents for fitting classifiers, without rows that are set aside for testing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text; null for a null id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """(text, label: int) of up to ``rows_per_class`` documents of each class, 0 and 1, chosen by a hash of the id.

    ``docs`` has doc_id and text; ``labels`` has doc_id and the column ``label``. Null labels are no labels; of several
    for one id the largest holds. The bound makes the chosen ids small enough to send to every executor.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    picked = [
        labels.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        for value in (0, 1)
    ]
    return docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "label")
