"""Packing of tokenized documents into training sequences of one length.

Documents over one window are first cut into full windows; what is left is packed
by best-fit decreasing: longest piece first, each into the open window whose free
space fits it most tightly.  A segment tree over the free space finds that window.
Documents are dealt to groups of bounded size by hash, and each group is packed by
itself, which costs at most a few partly filled windows a group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 4096
END_ID = 2
CACHED_WORDS = 1_500_000
GROUP_DOCS, GROUP_DOCS_WITH_IDS = 50_000, 10_000


def _byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in printable else next(rest)) for b in range(256)}


class _WordIds(dict):
    """Little-endian 32-bit ids of each word between spaces or line ends, as they are met.

    A tokenizer that drops white space gives a text the ids of its words in order, so each
    word is tokenized once.  Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.letters = tokenizer, _byte_letters()
        self.by_word = self.encode("Ab, \u00c9\n c") == self.encode("ab,") + self.encode("\u00e9") + self.encode("c")
        self.direct = self.by_word and all(self.letters_only(x) == self.encode(x) for x in ("then", "\u00e9t\u00e9", "stra\u00dfe"))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letters_only(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, straight from the merges."""
        return np.array([x.id for x in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word.encode())))], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.direct and len(word) > 1 and word[-1] in ".,!" and word[:-1].isalpha():  # letters and marks are never merged
            return self[word[:-1]] + self[word[-1]]
        plain = self.direct and word.isalpha() and word == word.lower() and is_normalized("NFC", word)
        ids = self[word] = self.letters_only(word) if plain else self.encode(word)
        return ids

    def of(self, text: str) -> bytes:
        if not self.by_word or "<|" in text:  # special tokens are found in the text as it is
            return self.encode(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        text = text.replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset for each length, all at most ``window``; longest first, ties in order."""
    size = 1 << window.bit_length()
    tree = bytearray(2 * size)  # whether any open window has free space in a node's range
    free: dict[int, list[int]] = {}
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        node = size + length
        while node and not tree[node]:
            # Up to the nearest node to the right that has a window.
            while node and (node & 1 or not tree[node + 1]):
                node >>= 1
            node += 1 if node else 0
        while 0 < node < size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - size
            number = free[room].pop()
            if not free[room]:
                _mark(tree, node, 0)
        else:
            room, number, opened = window, opened, opened + 1
        place[i], offset[i] = number, window - room
        if room > length:
            rest = free.setdefault(room - length, [])
            rest.append(number)
            if len(rest) == 1:
                _mark(tree, size + room - length, 1)
    return place, offset


def _mark(tree: bytearray, node: int, value: int) -> None:
    tree[node] = value
    while node > 1:
        node >>= 1
        tree[node] = tree[2 * node] | tree[2 * node + 1]


def _pieces(docs: DataFrame, model: str, window: int, end_id: int, with_ids: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(Tokenizer.from_str(shared.value))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                rows, kept = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = words.of(text or "") + end
                    for start in range(0, len(ids) // 4, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                        if with_ids:
                            kept.append(piece)
                columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                if with_ids:
                    ends = np.cumsum([0, *map(len, kept)]) // 4
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(kept), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{x} long" for x in names) + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies in sequences of ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is its
    text's ids by the tokenizer of ``tokenizer_file`` (by default ``word_bpe_49k.json`` in
    the folder that ``TOKENIZER_DIR`` names), then ``end_id``; a null or empty text is
    ``end_id`` alone.  Returns per piece ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids_crc32`` (of its ids as unsigned little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, and with ``with_ids``
    the ``ids`` themselves.  Sequences are filled from 0 without gaps; the rest is padding.
    Repeated rows are packed each by itself.  An empty table gives no pieces.
    """
    model = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")
    pieces = _pieces(docs, model, window, end_id, with_ids)
    groups = 1 + docs.count() // (GROUP_DOCS_WITH_IDS if with_ids else GROUP_DOCS)
    fields = pieces.schema.simpleString()[len("struct<") : -1]

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns("bucket").sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        place, offset = best_fit(table["length"].to_numpy(), window)
        return table.append_column("sequence_id", pa.array(place + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    bucket = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(pack, f"{fields}, sequence_id:bigint, offset:bigint")
