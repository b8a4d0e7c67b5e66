"""Quality rules for web text, run as a cascade that stops at a text's first failed rule.

Every rule only rejects, so their order never changes which texts are kept, only how much work it takes. The order
comes from a sample: rules that reject the most texts per second of work run first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.texts import documents, id_and_text, map_texts

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BLOCK_WORDS = 1000
MAX_POOR_PERCENT = 30
SAMPLE_ROWS = 2_000


class Measures:
    """Figures of one text, each worked out when a rule first asks for it. Words are runs without ASCII white space."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.data) - len(self.data.translate(None, SPACES)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = Counter(line for line in self.data.split(b"\n") if line.strip())
        return lines.total() - len(lines)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that occur twice or more in the text, first occurrences included."""
        return repeated_words(self.words, WINDOW)

    @cached_property
    def poor_share(self) -> float:
        """Share of blocks in which fewer than one word in 20 is new; a text's blocks are equally long, 1,000 words at most."""
        n, blocks = len(self.words), max(1, -(-len(self.words) // BLOCK_WORDS))
        ends = [n * i // blocks for i in range(blocks + 1)]
        return sum(20 * len(set(self.words[a:b])) < b - a for a, b in zip(ends, ends[1:])) / blocks

    @cached_property
    def letters(self) -> int:
        return sum(map(str.isalpha, self.text))

    @cached_property
    def base_failed(self) -> bool:
        n = len(self.words)
        return n < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * n


def repeated_words(words: list[bytes], window: int) -> int:
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - window + 1
    rolled = np.zeros(n, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    _, which, counts = np.unique(rolled, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[which] > 1)
    change = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + window, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(change)))


#: Each rule is true of a text to reject. They speak of shares of the text, so they hold for texts of any length.
RULES: dict[str, Callable[[Measures], bool]] = {
    "many_symbols": lambda m: 10 * m.n_symbols > 3 * len(m.words),
    "odd_word_length": lambda m: not 2 * len(m.words) <= m.word_chars <= 20 * len(m.words),
    "repeated_lines": lambda m: m.n_dup_lines > 3 and 10 * m.n_dup_lines > 3 * (m.data.count(b"\n") + 1),
    "few_letters": lambda m: 10 * m.letters < 6 * m.word_chars,
    "few_distinct_words": lambda m: len(m.words) >= 100 and 100 * m.poor_share > MAX_POOR_PERCENT,
    "shouting": lambda m: 2 * sum(map(str.isupper, m.text)) > m.letters,
}


def cascade_order(
    docs: DataFrame, rules: dict[str, Callable[[Measures], bool]], sample_rows: int = SAMPLE_ROWS, text_col: str = "text"
) -> list[str]:
    """Rule names by rejected texts per second on about ``sample_rows`` texts, best first; ties keep the given order.

    Each rule is timed on texts that no other rule has touched, so shared figures count towards every rule's cost.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    names = list(rules)

    def trial(text: str | None) -> tuple:
        out = []
        for rule in rules.values():
            start = time.perf_counter()
            rejects = rule(Measures(text))
            out.append((rejects, time.perf_counter() - start))
        return [int(r) for r, _ in out], [s for _, s in out]

    sample = docs.sample(share, seed=7).select(F.col(text_col).alias("text"))
    tried = map_texts(sample, "rejects array<int>, seconds array<double>", lambda: trial)
    totals = tried.select([F.sum(F.col(c)[i]).alias(f"{c}{i}") for i in range(len(names)) for c in ("rejects", "seconds")])
    row = totals.first()
    gain = {n: (row[f"rejects{i}"] or 0) / max(row[f"seconds{i}"] or 0, 1e-9) for i, n in enumerate(names)}
    return sorted(names, key=lambda n: -gain[n])


def apply_rules(
    docs: DataFrame,
    rules: dict[str, Callable[[Measures], bool]] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, the base figures, ``base_failed`` and ``kept``.

    A text is kept if it passes the base rules (enough words, few repeated passages) and every rule of the cascade.
    Null counts as the empty text, which has no words and fails. Repeated rows repeat; other columns are left out.
    """
    order = cascade_order(docs, rules, sample_rows, text_col) if rules else []

    def measure(text: str | None) -> tuple:
        m = Measures(text)
        kept = not m.base_failed and not any(rules[name](m) for name in order)
        return len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.base_failed, kept

    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean"
    )
    return map_texts(id_and_text(docs, id_col, text_col), columns, lambda: measure)


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's base figures and whether the quality rules keep it."""
    return apply_rules(documents(spark, data_dir))
