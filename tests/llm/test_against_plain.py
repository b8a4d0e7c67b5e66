"""Text operators against plain versions that look at all documents at once. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from tarmac.llm import licenses, line_dedup, quality_rules, simhash

SPACE = " \t\n\v\f\r"
WORD = re.compile(f"[^{SPACE}]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["river", "Stone", "light", "#tag", "été", "naïve", "MIT", "license", "cc", "by", "apache", "License,", "general", "a|b", " x", "数据"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(60)]
    lines += ["", "  \t", "GNU General Public License", "exactly twenty chars", "nineteen characters"]
    found = [None, "", "\n", "x" * 40_000, "\r\n".join(lines), "same words again and again and so on " * 12]
    for _ in range(250):
        part = rng.choices(lines, k=rng.randint(1, 9))
        found.append("\n".join(rng.choice([s, s.upper(), f"\t{s} "]) for s in part))
    found += found[20:40] + [f"{t} end" for t in found[40:60]]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts):
    from tarmac.session import new_workspace
    root = new_workspace(spark, "plain")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5).write.parquet(f"{root}/documents.parquet")
    return root


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_line_dedup(spark, folder, texts):
    def key(line):
        return lower(line.strip(SPACE))

    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [s for s in lines if len(key(s)) < 20 or len(holders[key(s)]) < 3 or max(holders[key(s)]) == doc]
        expected[doc] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert any(dropped for _, dropped, _ in expected.values())
    found = line_dedup.deduplicated_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == expected


def test_quality_figures(spark, folder, texts):
    def figures(text):
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = text.split("\n")
        copies = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed

    found = quality_rules.rated_documents(spark, folder).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found} == {d: figures(t or "") for d, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in found)


def test_license_phrases(spark, folder, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

    def places(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        hits = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in hits]
        return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in hits}))

    found = licenses.licensed_documents(spark, folder).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found} == {d: places(t or "") for d, t in texts.items()}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)


def test_fingerprints_and_their_groups(spark, folder, texts):
    def fingerprint(text):
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d: fingerprint(t or "") for d, t in texts.items()}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            if least < group[a]:
                group[a], changed = least, True
    found = simhash.grouped_documents(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}
