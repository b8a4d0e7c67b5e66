"""Large JSON arrays read in byte ranges. The objects are made up to be hard to cut."""

import json
import os
import tracemalloc

import pyarrow as pa
import pytest

from tarmac.sources import json_arrays

HARD = [
    {"id": 0, "text": 'quotes " and braces } ] { [ and , in text'},
    {"id": 1, "text": "\\", "more": '\\"}', "last": "\\\\\\\\"},
    {"id": 2, "nested": {"a": [{"b": "}{"}, {"c": {}}]}, "empty": {}},
    {"id": 3, "text": "ünï 😀 {" * 9},
    {"id": 4},
    {"id": 5, "text": 'a "quoted \\"text\\"" ' * 7},
]


@pytest.mark.parametrize("layout", [{"indent": 1}, {"separators": (",", ":")}, {"ensure_ascii": False}])
def test_objects_are_found_wherever_the_ranges_are_cut(spark, tmp_path, layout):
    path, one = tmp_path / "rides.json", tmp_path / "one object.json"
    path.write_text(json.dumps(HARD, **layout), encoding="utf-8")
    one.write_text(json.dumps(HARD[2], **layout))
    for size in range(1, 60):
        with open(path, "rb") as file:
            inside, depth, found = False, 0, []
            for start in range(0, os.path.getsize(path), size):
                found += json_arrays.objects(file, start, size, inside, depth)
                _, kinds = json_arrays.tokens(json_arrays._read(file, start, size), json_arrays._escaped(file, start))
                depth += int(json_arrays.depths(kinds, inside)[-1]) if len(kinds) else 0
                inside ^= int((kinds == json_arrays.QUOTE).sum()) % 2 == 1
        assert [json.loads(text) for text in found] == HARD
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length")
    states = json_arrays.range_states(files, 50)
    assert len(states) > 10
    for known in (states, {}):
        found = [json.loads(r.value) for r in json_arrays.read_objects(files, known, 50).collect()]
        assert sorted(found, key=str) == sorted(HARD + [HARD[2]], key=str)


def test_a_range_is_read_in_pieces(tmp_path):
    """Made-up objects with quotes, backslashes and braces in their texts, in one range of 24 MB."""
    rows = [{"n": i, "text": '}"{\\' * (i % 50), "in": {"of": "x" * (i % 300)}} for i in range(75_000)]
    path = tmp_path / "rows.json"
    path.write_text(json.dumps(rows))
    size = path.stat().st_size
    with pa.OSFile(str(path)) as file:
        assert [json.loads(text) for text in json_arrays.objects(file, 0, size, False, 0)] == rows
        tracemalloc.start()
        found = sum(1 for _ in json_arrays.objects(file, 0, size, False, 0))
        changes = json_arrays._changes(file, 0, size)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert found == len(rows) and changes[:2] == (0, 0)
    assert peak < size
