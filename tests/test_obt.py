"""The one big table from configuration: join order, fan-out and predicates after the joins."""

import copy

from pyspark.sql import functions as F

from tarmac.plans import inputs, obt
from tarmac.schema import OBT_COLUMNS
from tests.conftest import data_dir


def test_shipped_configuration_gives_the_58_columns(spark):
    df = obt.build_obt(inputs.staged_table(spark, data_dir("sf0.001")), inputs.lookups(spark, data_dir("sf0.001")))
    assert df.columns == OBT_COLUMNS


def test_predicates_are_anded_after_the_joins(spark):
    d = data_dir("odd")
    staged, tables = inputs.staged_table(spark, d), inputs.lookups(spark, d)
    config = copy.deepcopy(obt.OBT_CONFIG)
    config[1]["where"] = "vehicle_make = 'Altura'"          # a predicate on a lookup column only
    config[4]["where"] = "   "                              # blank predicates are ignored
    config[5]["where"] = "region <> 'North'"                # NULL region (unmatched city) drops the row
    filtered = obt.build_obt(staged, tables, config)
    full = obt.build_obt(staged, tables)
    expected = full.where((F.col("vehicle_make") == "Altura") & (F.col("region") != "North"))
    assert sorted(map(str, filtered.collect())) == sorted(map(str, expected.collect()))
    assert 0 < filtered.count() < full.count()


def test_unmatched_and_null_ids_keep_the_ride(spark):
    d = data_dir("odd")
    staged = inputs.staged_table(spark, d)
    full = obt.build_obt(staged, inputs.lookups(spark, d))
    latest = obt.silver_obt_latest_city(spark, d)
    assert latest.count() == staged.count()
    orphans = full.where(F.col("payment_method_id") == 99)
    assert orphans.count() > 0 and orphans.where(F.col("payment_method").isNotNull()).count() == 0
