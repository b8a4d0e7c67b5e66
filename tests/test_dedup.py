"""Picking one row per key."""

from tarmac.operators.dedup import first_per_key, first_per_rare_key

# made up for the test: a repeated key, one that ties on the ordering, NULL keys and keys that come once
ROWS = [("a", 2, "x"), ("a", 1, "y"), ("b", 1, "z"), ("b", 1, "w"), (None, 3, "n"), (None, 2, "m"), ("c", None, "c"), ("d", 4, None)]


def test_rare_repeats_are_picked_like_any_others(spark):
    rows = spark.createDataFrame(ROWS * 2, "id string, at int, text string")
    found = first_per_rare_key(rows, "id", ["at"])
    assert found.columns == rows.columns
    expected = first_per_key(rows, ["id"], ["at"]).collect()
    assert len(expected) == 5 and sorted(map(str, found.collect())) == sorted(map(str, expected))


def test_rows_whose_key_comes_once_are_not_sorted(spark):
    plan = first_per_rare_key(spark.range(9).selectExpr("string(id) id", "id at"), "id", ["at"])._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in plan and plan.count("ShuffledHashJoin") >= 2
