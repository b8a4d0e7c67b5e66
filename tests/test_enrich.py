"""Lookup joins broadcast only small lookups, and give the same rows either way."""

from pyspark.sql import functions as F
from tarmac.operators.enrich import Lookup, enrich
from tarmac.plans import inputs
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_lookup_with_many_bytes_is_joined_by_shuffle_with_the_same_rows(spark, scratch):
    d = data_dir("odd")
    rides = inputs.staged_table(spark, d)
    inputs.lookups(spark, d)["map_cities"].withColumn("notes", F.expr("array_join(transform(sequence(1, 4000), i -> sha2(concat(updated_at, city, i), 256)), '')")).write.parquet(scratch)
    cities = spark.read.parquet(scratch)  # few rows, but large ones
    columns = (("pickup_city", "city"), ("region", "region"))
    small = enrich(rides, inputs.lookups(spark, d)["map_cities"], Lookup("map_cities", (("pickup_city_id", "city_id"),), columns))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        assert "BroadcastHashJoin" in _plan(small)
        big = enrich(rides, cities, Lookup("map_cities", (("pickup_city_id", "city_id"),), (*columns, ("notes", "notes"))))
        assert "BroadcastHashJoin" not in _plan(big) and "SortMergeJoin" in _plan(big)
        assert sorted(map(str, small.collect())) == sorted(map(str, big.drop("notes").collect()))
        assert big.count() > rides.count()  # city versions repeat rides
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
