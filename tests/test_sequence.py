"""Skew-split operators against their plain single-window versions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.asof import asof_join
from tarmac.operators.sequence import with_next, with_previous
from tarmac.operators.topk import top_k_per_group


def _events(spark):
    random.seed(5)
    rows = []
    base = dt.datetime(2026, 3, 1)
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"   # one key holds two thirds of the rows
        rows.append((key, base + dt.timedelta(minutes=37 * i + random.randint(0, 30)), random.choice("abc")))
    return spark.createDataFrame(rows, "k string, ts timestamp, v string").dropDuplicates(["k", "ts"])


def test_previous_and_next_equal_plain_windows(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("ts")
    plain = df.withColumn("p", F.lag("v").over(w)).withColumn("n", F.lead("v").over(w))
    split = with_next(with_previous(df, "k", "ts", "v", "p"), "k", "ts", "v", "n")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.select("k", "ts", "v", "p", "n").collect()))


def test_asof_fallback_equals_broadcast_path(spark):
    ev = _events(spark).withColumn("id", F.monotonically_increasing_id())
    versions = (_events(spark).where(F.col("v") == "a").select(F.col("k").alias("key"), F.col("ts").alias("at"),
                                                               F.col("v").alias("label"), F.col("ts").alias("at2")))
    ev = ev.unionByName(spark.createDataFrame([("hot", None, "z", 10 ** 9), (None, dt.datetime(2026, 3, 2), "z", 10 ** 9 + 1)],
                                              ev.schema))
    small = asof_join(ev, versions, "k", "key", "ts", "at", ["label", "at2"])
    big = asof_join(ev, versions, "k", "key", "ts", "at", ["label", "at2"], max_broadcast_rows=0)
    assert sorted(map(str, small.collect())) == sorted(map(str, big.collect()))
    assert small.count() == ev.count()


def test_salted_top_k_equals_plain_ranking(spark):
    rows = [("c1" if i % 4 else "c2", f"d{i % 211}", i % 13) for i in range(5000)]
    df = spark.createDataFrame(rows, "city string, driver string, n int").groupBy("city", "driver").agg(
        F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("driver").asc()]
    salted = top_k_per_group(df, ["city"], order, 10, salt_col="driver", salt_buckets=8)
    plain = top_k_per_group(df, ["city"], order, 10)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
