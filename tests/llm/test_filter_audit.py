"""The filter audit against a plain version of it, on texts made up for the test."""

import re
from itertools import permutations

from tarmac.llm import filter_audit

GOOD = " ".join(f"word{i}" for i in range(120))
TEXTS = {
    1: ("en", GOOD), 2: ("en", GOOD), 3: ("de", GOOD), 4: (None, GOOD + " #"), 5: ("", "short"), 6: ("en", None), 7: ("de", ""),
    8: ("de", "SHOUT " * 130), 9: ("en", "again and again " * 50), 10: ("en", "ÄÖÜ é 😀 x y " + GOOD), 11: ("en", "AB cd #"),
    12: ("de", "AB cd #"), 13: (None, "x" * 100_000),
}
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (3, 1, None), (8, 0, 1), (None, 1, 1), (99, 1, 1)]


def failed(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""),
        "D": bool(re.search(r"[#$%&*|]", text or "")),
        "E": any((other or "") == (text or "") for i, (_, other) in TEXTS.items() if i < doc_id),
    }
    return {name for name, bad in tests.items() if bad}


def test_every_order_equals_running_the_filters_one_after_the_other(spark):
    docs = spark.createDataFrame([(i, t, p, "extra") for i, (p, t) in TEXTS.items()], "doc_id long, text string, lang string, n string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit.filter_interactions(docs, labels).collect()
    good, toxic = {1, 2, 3}, {2, 3, 8}
    assert len(rows) == 3 * 120 * 5
    fails = {i: failed(i, t) for i, (_, t) in TEXTS.items()}
    removed_in_all = {}
    for part in ("", "de", "en"):
        members = {i for i, (p, _) in TEXTS.items() if (p or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(members)
            for name in order:
                gone = {i for i in left if name in fails[i]}
                left -= gone
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    for row in rows:
        members = {i for i, (p, _) in TEXTS.items() if (p or "") == row.part}
        before, name = set(row.filter_order[: row.step - 1]), row.filter_order[row.step - 1]
        gone = {i for i in members if name in fails[i] and not fails[i] & before}
        kept = {i for i in members if not fails[i] & (before | {name})}
        late = {i for i in members if name in fails[i] and fails[i] & before}
        assert (row.kept, row.removed, row.redundant) == (len(kept), len(gone), len(late))
        assert row.unique_fails == sum(fails[i] == {name} for i in members)
        assert (row.good_lost, row.toxic_lost) == (len(gone & good), len(gone & toxic))
        assert row.shapley == removed_in_all[row.part, name]


def test_words_with_equal_hashes_get_codes_of_their_own(spark):
    words = [f"w{i}".encode() for i in range(200)]
    texts = spark.createDataFrame([(" ".join(w.decode() for w in words[i::4]),) for i in range(4)], "text string")
    codes = filter_audit.WordCodes(filter_audit.shared_codes(texts, bits=6), bits=6)
    assert len({codes[word] for word in words}) == len(words)
    assert filter_audit.shared_codes(texts) == {}


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "a", "en"), (1, "a", "en"), (2, "a", "en")], "doc_id long, text string, lang string")
    rows = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.removed, r.kept) for r in rows] == [(1, 4)]
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
