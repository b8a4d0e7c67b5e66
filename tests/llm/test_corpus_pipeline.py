"""The stages on a small corpus made up for the test: missing ids, empty texts, repeated rows and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

QUESTION = "A train leaves Rome at 9 and travels 300 km before lunch; when does Anna meet it on the way home?"
NOTICE = "This notice stands at the end of every page that we publish."


def words(name, n=60):
    return " ".join(f"{name}{i * i % 97}" for i in range(n))


ROWS = [
    (1, words("river")), (2, words("river")), (None, words("river")), (None, words("forest")), (None, words("forest")), (3, words("stone")),
    (3, words("stone")), (None, f"{words('cloud')} {QUESTION} {words('cloud')}"), (4, f"{words('grass')}\n{NOTICE}"),
    (5, f"{words('metal')}\n{NOTICE}"), (6, f"{words('paper')}\n{NOTICE}"), (7, None), (8, ""), (None, "junk junk junk"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (7, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    return folder, docs.withColumns({c: F.lit("extra") for c in ("other_id", "score", "carried", "component_id", "label")})


def kept(docs):
    return sorted((r.doc_id or 0, r.text or "") for r in docs.collect())


def test_a_rejected_text_without_id_takes_no_others_along(spark, corpus, monkeypatch):
    folder, docs = corpus

    def reject_junk(named, labels):
        return named.select("doc_id", F.when(F.col("text").startswith("junk"), 0).otherwise(1).alias("predicted"))

    monkeypatch.setattr(corpus_pipeline, "classify_quality", reject_junk)
    out = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert out.columns == docs.columns
    assert kept(out) == sorted((i or 0, t or "") for i, t in ROWS if t != "junk junk junk")


def test_one_of_each_group_stays_and_benchmark_questions_go(spark, corpus):
    folder, docs = corpus
    out = kept(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    assert [i for i, t in out if t == words("river")] == [1]
    assert [i for i, t in out if t == words("forest")] == [0, 0] and [i for i, t in out if t == words("stone")] == [3, 3]
    assert [i for i, t in out if not t] == [7]
    out = kept(corpus_pipeline.drop_benchmark_passages(spark, docs, folder))
    assert out == sorted((i or 0, t or "") for i, t in ROWS if QUESTION not in (t or ""))


def test_shared_lines_go_and_all_documents_stay(spark, corpus):
    folder, docs = corpus
    out = corpus_pipeline.drop_shared_lines(spark, docs, folder)
    assert out.columns == docs.columns and out.count() == len(ROWS)
    assert [r.doc_id for r in out.where(F.col("text").contains(NOTICE)).collect()] == [6]
    assert out.where("n_chars != length(text)").count() == 0


def test_all_stages_run(spark, corpus):
    folder, docs = corpus
    docs.write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "n_tokens", "ids"} <= set(out.columns) and out.count() > 0
