"""Finding licence notices in texts, by exact phrases and by notices that may be reworded or reflowed.

Every notice is indexed by its words that are rarest among all texts, with their positions. A text's occurrences of
those words point to the places where the notice would have to begin; where enough of them agree, the notice's key
phrases are looked for there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.texts import documents, id_and_text, map_texts

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RARE_WORDS = 12
#: Share of a notice's rare words that must agree on where it begins, and by how many words they may differ.
MIN_AGREEMENT = 0.6
SLACK_WORDS = 6


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


@dataclass(frozen=True)
class Notice:
    """A licence notice and the phrases without which a text does not count as holding it."""

    label: str
    text: str
    phrases: tuple[str, ...]


#: Phrases that name a licence outright, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The usual notices, as their licences word them.
NOTICES = (
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        ("free software", "general public license"),
    ),
    Notice(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        ("apache license", "in compliance with the license"),
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "with or without modification"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "hereby granted"),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        ("mozilla public license",),
    ),
    Notice(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution",),
    ),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice(
        "public-domain",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)


def text_frequencies(texts: DataFrame, words: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """(number of texts, how many of them hold each of ``words``), over all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                holding.update({b"", *words.intersection(words_of(text.as_py()))})
        yield pa.RecordBatch.from_pydict({"word": list(holding), "n": list(holding.values())})

    found = texts.mapInArrow(count, "word binary, n long").groupBy("word").sum("n").collect()
    totals = {bytes(word): n for word, n in found}
    return totals.pop(b"", 0), totals


class Scanner:
    """Finds phrases and notices in one text at a time."""

    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...], n_texts: int, holding: dict[bytes, int]):
        self.phrases = [(words_of(p), label) for p, label in phrases.items()]
        self.notices = [(n.label, len(words_of(n.text)), [words_of(p) for p in n.phrases]) for n in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.rare_words = []
        for which, notice in enumerate(notices):
            words = words_of(notice.text)
            rarest = sorted(set(words), key=lambda w: (-log((n_texts + 1) / (holding.get(w, 0) + 1)), w))[:RARE_WORDS]
            self.rare_words.append(len(rarest))
            for at, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((which, at))
        self.wanted = {w for phrase, _ in self.phrases for w in phrase[:1]} | set(self.postings)

    def scan(self, text: str | None) -> tuple:
        words = words_of(text)
        wanted = self.wanted.intersection(words)
        where: dict[bytes, list[int]] = defaultdict(list)
        if wanted:
            for at, word in enumerate(words):
                if word in wanted:
                    where[word].append(at)
        base = [
            (at, label)
            for phrase, label in self.phrases
            for at in where.get(phrase[0], ())
            if words[at : at + len(phrase)] == phrase
        ]
        starts, labels = [at for at, _ in base], {label for _, label in base}
        found = self._notices(words, where)
        score = max([0.0, *found.values(), *[1.0 for _ in base[:1]]])
        return (
            len(words),
            len(base),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(labels)),
            ",".join(sorted(labels | set(found))),
            score,
        )

    def _notices(self, words: list[bytes], where: dict[bytes, list[int]]) -> dict[str, float]:
        """Labels of the notices found, each with the share of its rare words that stand in their places."""
        begins: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for word, places in where.items():
            for which, offset in self.postings.get(word, ()):
                begins[which] += [(at - offset, word) for at in places]
        found: dict[str, float] = {}
        for which, votes in begins.items():
            label, length, phrases = self.notices[which]
            votes.sort()
            first, near = 0, Counter()
            for begin, word in votes:
                near[word] += 1
                while begin - votes[first][0] > SLACK_WORDS:
                    near[votes[first][1]] -= 1
                    near += Counter()
                    first += 1
                if len(near) >= MIN_AGREEMENT * self.rare_words[which]:
                    part = words[max(0, begin - 2 * SLACK_WORDS) : begin + length + 2 * SLACK_WORDS]
                    if all(holds(part, phrase) for phrase in phrases):
                        found[label] = max(found.get(label, 0.0), len(near) / self.rare_words[which])
        return found


def holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return b" " + b" ".join(phrase) + b" " in b" " + b" ".join(words) + b" "


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, its words, where licence phrases stand, and the labels of all licences found.

    ``base_labels`` come from phrases alone, ``labels`` also from notices. ``score`` is 1 for a phrase, otherwise the
    share of the best notice's rare words found in place. Null and empty texts have no words, labels '' and score 0.
    Repeated rows repeat in the result; other columns are left out.
    """
    texts = id_and_text(docs, id_col, text_col)
    n_texts, holding = text_frequencies(texts.select("text"), {w for n in notices for w in words_of(n.text)})
    columns = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return map_texts(texts, columns, lambda: Scanner(phrases, notices, n_texts, holding).scan)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan_licenses(documents(spark, data_dir))
