"""Each operator against a plain version of itself, on small rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tarmac.llm import decontamination, licenses, line_dedup, quality_rules, sentencepieces
from tarmac.llm import sharding, simhash, training_order
from tarmac.operators.components import connected_components

NOTICE = "This page uses cookies to improve your visit."
PLAIN = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None,
    "",
    " \n\t\n",
    f"{NOTICE}\nalpha beta gamma delta epsilon zeta eta theta",
    f"  {NOTICE.upper()} \nother text",
    f"{NOTICE}\n{NOTICE}\nlast one",
    PLAIN,
    PLAIN,
    PLAIN + " tail",
    "x" * 50_000,
    "same same same same same same same same same same same same same same same same same same same same same",
    "Licensed under the Apache License, Version 2.0. ünïcödé 😀 ▁ end",
]
#: Columns named as the operators name their own.
CLASHES = ("score", "shard", "slot", "label", "fingerprint", "key", "carried", "n_words", "row", "window", "ids")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, PLAIN), (6, PLAIN)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({c: F.lit("extra") for c in CLASHES})


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(len(TEXTS))] + [(None, 1, 1), (3, None, None), (3, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    question = "A train leaves Rome at 9 and travels 300 km before lunch; when does Anna meet it on the way home?"
    return spark.createDataFrame([(1, question), (2, None), (3, ""), (4, question)], "item_id long, text string")


def test_pieces_match_the_library_and_cover_the_text():
    model = sentencepieces.model_bytes()
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepieces.OffsetEncoder(model)
    for text in filter(None, TEXTS):
        ids, begins, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text) and encoder.decode(ids) == library.decode(library.encode(text))
        assert begins[0] == 0 and ends[-1] == len(text.encode()) and (begins[1:] == ends[:-1]).all()


@pytest.mark.parametrize("squeeze", [b"", b"\x1a\x02\x20\x01"])
def test_character_map_matches_the_library(squeeze):
    """The library's own NFKC rules, added to the model's settings as one more part of them."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model = sentencepieces.model_bytes() + rules + squeeze
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepieces.OffsetEncoder(model)
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = "".join(rng.choice(list("aﬁ Ａ１é①\t\n　か゛ﾊﾟ½ｶﾞ한▁x"), rng.integers(0, 20)))
        assert encoder.encode(text)[0].tolist() == library.encode(text), text
    ids, begins, ends = encoder.encode("ﬁ Ａ")
    assert ["ﬁ Ａ".encode()[a:b].decode() for a, b in zip(begins, ends)] == ["ﬁ", " Ａ"]


def test_shared_lines_stay_in_the_last_document_only(docs):
    kept = {r.doc_id: r for r in line_dedup.dedup_lines(docs.where("doc_id between 3 and 5")).collect()}
    assert kept[3].text == "alpha beta gamma delta epsilon zeta eta theta" and kept[4].text == "other text"
    assert kept[5].text == TEXTS[5] and [kept[i].n_dropped for i in (3, 4, 5)] == [1, 1, 0]


def test_a_full_filter_only_costs_work(docs):
    """With the smallest filter nearly every line is suspected, and the result is the same."""
    tight = line_dedup.dedup_lines(docs, max_filter_bits=64)
    assert sorted(map(str, tight.collect())) == sorted(map(str, line_dedup.dedup_lines(docs).collect()))


def test_repeated_passages_are_counted_with_their_first_occurrence():
    words = [b"w%d" % i for i in range(10)]
    assert quality_rules.repeated_words(words + [b"x"] + words, 8) == 20
    assert quality_rules.repeated_words([b"a"] * 9, 8) == 9 and quality_rules.repeated_words(words, 8) == 0


def test_distinct_words_are_judged_over_the_whole_text():
    rng = np.random.default_rng(1)
    varied, poor = [f"word{i}" for i in range(1000)], [f"same{i}" for i in rng.integers(0, 9, 20_000)]
    few = quality_rules.RULES["few_distinct_words"]
    assert few(quality_rules.Measures(" ".join(varied + poor)))
    assert not few(quality_rules.Measures(" ".join(poor[:1000] + varied * 9)))


def test_close_fingerprints_are_linked_as_by_comparing_all(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, np.uint64)
    prints = {int(c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, False)))) for c in centres for k in (0, 1, 2, 3, 5, 7)}
    rows = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.print_links(spark.createDataFrame(rows, "fingerprint long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    signed = [r for r, in rows]
    root = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[p]] == root[p] for p in signed):
            break
    assert {p: found.get(p, p) for p in signed} == root


def test_changed_numbers_and_names_are_caught_only_if_they_correspond(spark, benchmark):
    same = "A train leaves {} at {} and travels {} km before lunch; when does {} meet it on the way home?"
    rows = [
        (1, "Intro. " + same.format("Rome", 9, 300, "Anna")),
        (2, "Intro. " + same.format("Oslo", 7, 120, "Omar")),
        (3, "A train leaves. Nothing else here has to do with the question at all, not even a bit of it."),
    ]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r.doc_id: (r.item_ids, r.changed) for r in found.collect()} == {1: ([1], False), 2: ([1], True)}


@pytest.mark.parametrize(
    ("question", "text"),
    [
        (
            "Yesterday the teacher Anna put all her old books into one big box and then carried it down the long stairs to "
            "the cellar where her friend Anna was waiting",
            "Yesterday the teacher Anna put all her old books into one big box and then carried it down the long stairs to "
            "the cellar where her friend Maria was waiting",
        ),
        ("if you add 3 apples to 5 pears what do you get", "if you add 4 apples to 4 pears what do you get"),
        ("Anna buys 4 pens. Ben buys 7 pens. Who has more?", "Omar buys 6 pens. Lisa buys 2 pens. Who has more?"),
    ],
    ids=["one name changed", "two values become one", "names start sentences"],
)
def test_partly_changed_questions_are_caught(spark, question, text):
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(7, text)], "doc_id long, text string")
    assert [r.item_ids for r in decontamination.find_benchmark_passages(docs, items).collect()] == [[1]]


def test_short_questions_are_found_where_they_stand_whole(spark):
    items = [(1, "What is the capital of France?"), (2, "Who wrote Hamlet?"), (3, "法国的首都是哪个城市?"), (4, "Why?"), (5, "你好"), (6, "")]
    texts = {
        10: "Quiz night. Question one: what is the capital of France? Paris.",
        11: "What is the capital of France and of Spain?",
        12: "Who wrote Hamlet",
        13: "考试题。法国的首都是哪个城市?答案是巴黎。",
        14: "Why? 你好。 Who wrote it? What is the capital of Spain?",
        15: "Who wrote. Hamlet?",
        16: None,
        17: "Hamlet?",
    }
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r.item_ids for r in found.collect()} == {10: [1], 12: [2], 13: [3], 15: [2]}


def test_sequences_come_back_in_training_order(docs, scratch):
    ranks, length = training_order.rank_file(), 32
    written = training_order.write_training_order(docs, scratch, ranks, length, 10).orderBy("slot").collect()
    assert [r.slot for r in written] == list(range(len(written)))
    read = list(training_order.read_sequences(scratch, 0, length, 10))
    assert len(read) == len(written)
    assert [a.tolist() for a in training_order.read_sequences(scratch, 13, length, 10)] == [a.tolist() for a in read[13:]]
    encoder = training_order.tokenizer(ranks)
    expected = Counter(t for r in docs.collect() for t in encoder.encode_ordinary(r.text or ""))
    found = Counter(t for row in read for t in row.tolist() if t != training_order.END_OF_TEXT)
    assert found == expected


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_slots_are_a_permutation(size):
    assert sorted(training_order.permuted(np.arange(size), size, 5)) == list(range(size))


def test_shards_are_exact_and_rows_whole(spark):
    rows = spark.range(1003).withColumn("shard", F.lit("old"))
    shards = sharding.shuffle_into_shards(rows, 7).collect()
    slots = {s: sorted(r.slot for r in shards if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {143, 144}
    assert sorted(r.id for r in shards) == list(range(1003))


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    drawn = [sharding.draw_hypergeometric(rng, 300, 700, 100) for _ in range(4000)]
    assert abs(np.mean(drawn) - 30) < 0.4 and abs(np.var(drawn) - 100 * 0.3 * 0.7 * 900 / 999) < 1.5


def test_notices_are_found_without_naming_the_licence():
    scanner = licenses.Scanner(licenses.PHRASES, licenses.NOTICES, 100, {})
    for notice in licenses.NOTICES:
        text = "intro words " + re.sub(r" (?=\w+$)", "\n * ", notice.text)
        assert notice.label in scanner.scan(text)[5].split(",")
    assert scanner.scan("permission without restriction")[5] == ""
