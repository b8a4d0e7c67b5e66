"""Landing ingestion on small JSON files written by the test."""

import json
import os

import pytest

from tarmac.sources import landing


def write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        json.dump(rows, f, indent=1)


def test_schema_inferred_stored_and_widened(spark, scratch):
    land = f"{scratch}/landing"
    layout = landing.BronzeLayout(scratch)
    write(land, "bulk_rides-1.json", [{"ride_id": "a", "n": 1, "x": 2.5, "flag": True, "gone": None}])
    write(land, "map_cities.json", [{"city_id": 1}])
    assert landing.ingest_dataset(spark, land, "bulk_rides", layout) == 1
    schema = {f.name: f.dataType.simpleString() for f in landing.read_bronze(spark, layout, "bulk_rides").schema}
    assert schema == {"ride_id": "string", "n": "bigint", "x": "double", "flag": "boolean", "gone": "string"}
    # a later file with a new field adds a nullable column; the earlier file is not read again
    write(land, "bulk_rides-2.json", [{"ride_id": "b", "n": 2, "x": 3, "extra": "e"}])
    assert landing.ingest_dataset(spark, land, "bulk_rides", layout) == 1
    assert landing.ingest_dataset(spark, land, "bulk_rides", layout) == 0
    rows = {r.ride_id: r for r in landing.read_bronze(spark, layout, "bulk_rides").collect()}
    assert set(rows) == {"a", "b"} and rows["a"].extra is None and rows["b"].extra == "e" and rows["b"].x == 3.0


def test_type_conflict_fails_the_run(spark, scratch):
    land = f"{scratch}/landing"
    layout = landing.BronzeLayout(scratch)
    write(land, "bulk_rides-1.json", [{"ride_id": "a", "n": 1}])
    landing.ingest_dataset(spark, land, "bulk_rides", layout)
    write(land, "bulk_rides-2.json", [{"ride_id": "b", "n": "one"}])
    with pytest.raises(landing.SchemaConflictError):
        landing.ingest_dataset(spark, land, "bulk_rides", layout)


FIRST = [{"ride_id": "a", "driver": {"id": "d1", "car": {"id": "c1"}}, "stops": [{"at": 1}]}]
LATER = [{"ride_id": "b", "driver": {"id": "d2", "age": 40, "car": {"id": "c2", "colour": "red"}}, "stops": [{"at": 2, "by": "x"}]},
         {"ride_id": "c", "driver": {"id": None, "car": {"id": None}}, "stops": None}]


@pytest.mark.parametrize("deliveries", [(FIRST, LATER), (LATER, FIRST)])
def test_nested_objects_gain_fields(spark, scratch, deliveries):
    land, layout = f"{scratch}/landing", landing.BronzeLayout(scratch)
    for i, rows in enumerate(deliveries):
        write(land, f"rides-{i}.json", rows)
        assert landing.ingest_dataset(spark, land, "rides", layout) == len(rows)
    assert landing.ingest_dataset(spark, land, "rides", layout) == 0
    table = landing.read_bronze(spark, layout, "rides")
    assert table.schema["driver"].dataType.simpleString() == "struct<age:bigint,car:struct<colour:string,id:string>,id:string>"
    rows = {r.ride_id: r.asDict(True) for r in table.collect()}
    assert rows["a"]["driver"] == {"age": None, "car": {"colour": None, "id": "c1"}, "id": "d1"}
    assert rows["a"]["stops"] == [{"at": 1, "by": None}] and rows["b"]["stops"] == [{"at": 2, "by": "x"}]
    assert rows["b"]["driver"] == {"age": 40, "car": {"colour": "red", "id": "c2"}, "id": "d2"}
    assert rows["c"]["driver"] == {"age": None, "car": {"colour": None, "id": None}, "id": None}


def test_nested_types_conflict_unless_all_values_are_null(spark, scratch):
    land, layout = f"{scratch}/landing", landing.BronzeLayout(scratch)
    write(land, "rides-1.json", [{"n": 1, "driver": {"age": 40}}])
    landing.ingest_dataset(spark, land, "rides", layout)
    write(land, "rides-2.json", [{"n": None, "driver": {"age": None, "note": None}}])
    assert landing.ingest_dataset(spark, land, "rides", layout) == 1
    assert landing.read_bronze(spark, layout, "rides").schema["driver"].dataType.simpleString() == "struct<age:bigint,note:string>"
    write(land, "rides-3.json", [{"n": 3, "driver": {"age": "forty"}}])
    with pytest.raises(landing.SchemaConflictError, match="driver.age"):
        landing.ingest_dataset(spark, land, "rides", layout)


def test_manifest_reports_missing_datasets(spark, scratch):
    land = f"{scratch}/landing"
    write(land, "map_cities.json", [{"city_id": 1}, {"city_id": 1}])
    manifest = spark.createDataFrame([("map_cities",), ("map_cities",), ("never_landed",)], "file string")
    got = sorted(tuple(r) for r in landing.ingest_manifest(spark, manifest, land, landing.BronzeLayout(scratch))
                 .collect())
    assert got == [("map_cities", True, 2), ("never_landed", False, 0)]


def test_inventory_lists_hidden_files_without_reading(spark, scratch):
    land = f"{scratch}/landing"
    write(land, "bulk_rides-1.json", [{"a": 1}])
    with open(os.path.join(land, ".hidden"), "w") as f:
        f.write("xyz")
    os.makedirs(os.path.join(land, "sub"))
    with open(os.path.join(land, "sub", "_SUCCESS"), "w") as f:
        f.write("")
    got = {r.file_name: r.size_bytes for r in landing.list_landing(spark, land).collect()}
    assert got == {"bulk_rides-1.json": os.path.getsize(os.path.join(land, "bulk_rides-1.json")),
                   ".hidden": 3, "_SUCCESS": 0}


def test_small_files_are_replaced_whole(spark, scratch):
    from tarmac.sources import fs
    for text in ("first", "second"):
        fs.write_text(f"{scratch}/pointer", text)
        assert fs.read_text(f"{scratch}/pointer") == text
    assert [name for name, _ in fs.list_files_recursive(scratch)] == ["pointer"]
