"""Classifiers against labelled documents that they have not learnt from."""

import numpy as np
import pytest
from tarmac.llm.quality_classifier import quality_of_documents
from tests.conftest import data_dir


@pytest.mark.parametrize(
    ("classify", "label", "least"), [(quality_of_documents, "quality", 0.97)]
)
def test_held_out_documents_are_classified(spark, classify, label, least):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    held_out = classify(spark, folder).where("held_out").join(labels, "doc_id").selectExpr(f"predicted = {label} as right")
    right = [r.right for r in held_out.collect()]
    assert len(right) > 500 and sum(right) / len(right) >= least
