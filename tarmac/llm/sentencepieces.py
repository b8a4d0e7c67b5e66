"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it came from.

A text is normalised here, by longest-prefix replacement through the model's compiled character map, while noting
where the normalised bytes came from. The library then merges the normalised text into pieces, and each piece's
range is projected back to the original bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm.texts import documents, id_and_text, map_texts

SPACE_MARK = "▁"
#: Appended to a model, these normaliser settings replace its own: no dummy prefix, spaces kept as they are, no map.
PLAIN_NORMALIZER = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
NORMALIZER_FIELD, TRAINER_FIELD = 3, 2


def model_bytes(path: str | None = None) -> bytes:
    """A model file; by default the 32k piece model in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, data[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 keys, then the NUL-ended replacements it points to."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        self.starts: dict[str, bool] = {}

    def _walk(self, key: bytes) -> tuple[int, int, int]:
        """(bytes followed, length of the longest key found, its replacement's position)"""
        unit, node, length, value = self.units[0], 0, 0, -1
        for depth, byte in enumerate(key):
            node ^= (unit >> 10) << ((unit & 512) >> 6) ^ byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                return depth, length, value
            if unit & 256:
                length, value = depth + 1, self.units[node ^ (unit >> 10) << ((unit & 512) >> 6)] & 0x7FFFFFFF
        return len(key), length, value

    def may_start(self, char: str) -> bool:
        if char not in self.starts:
            self.starts[char] = self._walk(key := char.encode())[0] == len(key)
        return self.starts[char]

    def longest(self, text: str) -> tuple[int, str]:
        """The characters of ``text`` that the longest matching key takes (0: none matches), and their replacement."""
        key = text.encode()
        _, length, value = self._walk(key)
        if not length:
            return 0, ""
        return len(key[:length].decode()), self.replacements[value : self.replacements.index(0, value)].decode()


class OffsetEncoder:
    """Encodes texts as the library does with the same model, and locates every piece in the original bytes.

    The model needs byte fallback, so that every character has pieces of its own.
    """

    LONGEST_KEY = 64

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        self.merger = SentencePieceProcessor(model_proto=model + PLAIN_NORMALIZER)
        rules, trained = (self._settings(model, field) for field in (NORMALIZER_FIELD, TRAINER_FIELD))
        self.map = CharacterMap(rules[2]) if rules.get(2) else None
        self.dummy_prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        size = range(self.library.get_piece_size())
        if not any(map(self.library.is_byte, size)) or trained.get(24):
            raise ValueError("the model must have byte fallback and mark spaces at the start of words")
        pieces = [self.library.id_to_piece(i) for i in size]
        self.piece_bytes = np.array(
            [1 if self.library.is_byte(i) else len(p.replace(SPACE_MARK, " ").encode()) for i, p in enumerate(pieces)]
        )

    @staticmethod
    def _settings(model: bytes, field: int) -> dict[int, int | bytes]:
        """One of the model's settings messages; where it comes in several parts, later values hold."""
        return dict(message_fields(b"".join(v for n, v in message_fields(model) if n == field)))

    def _replacements(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(start, end, new text) of every replacement, in order."""
        starts = {c for c in set(text) if self.map and self.map.may_start(c)}
        end = 0
        for found in re.finditer(f"[{re.escape(''.join(starts | {SPACE_MARK}))}]", text):
            at = found.start()
            if at < end:
                continue
            taken, new = self.map.longest(text[at : at + self.LONGEST_KEY]) if text[at] in starts else (0, "")
            if taken or text[at] == SPACE_MARK:
                end = at + max(taken, 1)
                yield at, end, new.replace(SPACE_MARK, " ") if taken else " "

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """(normalised text with plain spaces, its alignment as ``project`` takes it)"""
        out: list[str] = []
        here = there = last = 0
        marks = [(0, 0, 1)]
        for start, end, new in self._replacements(text):
            size = len(text[last:start].encode())
            out += text[last:start], new
            marks.append((here + size, there + size, 0))
            here, there = here + size + len(new.encode()), there + size + len(text[start:end].encode())
            marks.append((here, there, 1))
            last = end
        plain, alignment = "".join([*out, text[last:]]), np.array(marks)
        if self.squeeze:
            plain, alignment = squeezed(plain, alignment)
        if self.dummy_prefix and plain:
            plain, alignment = " " + plain, np.vstack([[0, alignment[0, 1], 0], alignment + [1, 0, 0]])
        return plain, alignment

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(piece ids, first byte, byte after the last) of every piece in the UTF-8 bytes of the original text."""
        plain, alignment = self.normalize(text or "")
        ids = np.array(self.merger.encode(plain), np.int32)
        edges = project(np.append([0], np.cumsum(self.piece_bytes[ids])), alignment)
        return ids, edges[:-1].astype(np.int32), edges[1:].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def project(positions: np.ndarray, alignment: np.ndarray) -> np.ndarray:
    """Original byte positions of byte positions in the normalised text.

    An alignment row holds a position in the normalised text, the original one, and whether both then advance alike
    (1) or the original one stays (0), as within a replacement.
    """
    at, source, step = alignment[np.searchsorted(alignment[:, 0], positions, side="right") - 1].T
    return source + step * (positions - at)


def squeezed(text: str, alignment: np.ndarray) -> tuple[str, np.ndarray]:
    """Drops spaces at both ends and all but the first of each run."""
    data = text.encode()
    keep = np.ones(len(data) + 1, bool)
    for found in re.finditer(rb"^ +| +$|(?<= ) +", data):
        keep[found.start() : found.end()] = False
    kept = np.flatnonzero(keep)
    where = project(kept, alignment)
    return bytes(np.frombuffer(data, np.uint8)[kept[:-1]]).decode(), np.stack([np.arange(len(kept)), where, 0 * kept], 1)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, its piece ``ids``, each piece's ``begins`` and ``ends`` in the text's UTF-8 bytes,
    and the ``decoded`` text.

    A null or empty text has no pieces and decodes to the empty text. Every row is encoded for itself, so repeated
    rows repeat in the result; other columns of ``docs`` are left out. Bytes that normalisation drops belong to the
    piece before them; a piece made inside one replaced character starts and ends at that character.
    """

    def prepare():
        encoder = OffsetEncoder(model)

        def one(text: str | None) -> tuple:
            ids, begins, ends = encoder.encode(text)
            return ids, begins, ends, encoder.decode(ids)

        return one

    columns = "ids array<int>, begins array<int>, ends array<int>, decoded string"
    return map_texts(id_and_text(docs, id_col, text_col), columns, prepare)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document and returns digests of both, for comparing two runs or two tokenizers.

    ``source_bytes`` is where the last piece ends in the original text: its length, when all of it is covered.
    """
    return piece_digests(encode_texts(documents(spark, data_dir), model_bytes()))


def piece_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("source_bytes"),
    )
