"""Packing of tokenized documents into fixed-length training sequences.

Long documents first fill whole sequences. What remains of each document is packed
by minimum bin slack: over a window of waiting remainders, subset sums are kept as
the bits of one integer, the highest reachable sum within the capacity is taken, and
the remainders behind it are found by walking the sums back. Every task packs the rows it
reads, so nothing is shuffled and memory holds one window and one batch.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from monsoon.llm.common import bytes_by_sign, few_at_once, table

CAPACITY = 4096
END_ID = 2
WINDOW = 96
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


# Stands for the end of a word, which the vocabulary writes as </w>.
END = "\U0010ffff"
PARTS = re.compile("[A-Za-z]+|[^A-Za-z]+")


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers.

    The vocabulary must be of the ``word_bpe`` kind: white space and case are dropped,
    and ids follow the order of merges. A text's ids are then those of its words in turn,
    and each word is encoded once. Words of letters only go through a faster encoder of
    the same merges, all new ones of a text at once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        byte, end = bytes_by_sign(), END.encode()
        ids = {bytes([n]): -1 for n in range(256)} | {end[:n]: -1 for n in (2, 3, 4)}
        special = self.tokenizer.get_added_tokens_decoder()
        for entry, number in sorted(self.tokenizer.get_vocab().items(), key=lambda item: item[1]):
            if number not in special:
                word = entry.removesuffix("</w>")
                ids[bytes(byte[c] for c in word) + (end if word != entry else b"")] = number
        self.ids = np.array(list(ids.values()))
        self.is_end = np.array([len(entry) > 4 and entry.endswith(end) for entry in ids])
        ranks = {entry: rank for rank, entry in enumerate(ids)}
        self.letters = tiktoken.Encoding("words", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > 500_000:
            self.known.clear()
            new = list(set(words))
        if new:
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: list[str]) -> None:
        # Letters never join other signs, but for endings after an apostrophe and special tokens.
        mixed = {
            w: PARTS.findall(w)
            for w in words
            if w.isascii() and not w.isalpha() and "'" not in w and "<|" not in w
        }
        parts = {p for own in mixed.values() for p in own if p not in self.known}
        parts.update(w for w in words if w not in mixed)
        simple = [w for w in parts if w.isalpha() and (w.isascii() or w.islower() and is_normalized("NFC", w))]
        if simple:
            self.encode_letters(simple)
        other = [w for w in parts if w not in self.known]
        for word, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(e.ids, dtype="<u4").tobytes()
        for word, own in mixed.items():
            self.known[word] = b"".join(map(self.known.__getitem__, own))

    def encode_letters(self, words: list[str]) -> None:
        ranks = np.array(self.letters.encode_ordinary(END.join(words).lower() + END))
        data, start = self.ids[ranks].astype("<u4").tobytes(), 0
        for word, last in zip(words, np.flatnonzero(self.is_end[ranks]).tolist(), strict=True):
            self.known[word] = data[4 * start : 4 * last + 4]
            start = last + 1


def fullest(lengths: list[int], capacity: int) -> list[int]:
    """Positions of the lengths whose sum comes closest to ``capacity`` from below.

    The first length is always among them, so that none waits for ever.
    """
    room = capacity - lengths[0]
    mask = (1 << (room + 1)) - 1
    sums = [1]
    for n in lengths[1:]:
        sums.append((sums[-1] | sums[-1] << n) & mask)
        if sums[-1] >> room:
            break
    best = sums[-1].bit_length() - 1
    chosen = [0]
    for i in range(len(sums) - 1, 0, -1):
        if not sums[i - 1] >> best & 1:
            chosen.append(i)
            best -= lengths[i]
    return chosen


def packed(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with its sequence and its offset there.

    Each document's ids end with ``end_id``; null and empty texts are that id
    alone. Equal rows are packed once each. ``sequence_id`` is unique over all tasks.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = WordEncoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []
        out: list[tuple] = []

        def close() -> None:
            nonlocal sequence
            offset = 0
            chosen = fullest([p[2] for p in waiting], capacity)
            for i in sorted(chosen, reverse=True):
                piece = waiting.pop(i)
                out.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1

        def table_of(rows: list[tuple]) -> pd.DataFrame:
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                ids = encode(text) + end
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    own = None if pd.isna(doc_id) else int(doc_id)
                    piece = (own, start, len(part) // 4, zlib.crc32(part), n)
                    if piece[2] == capacity:
                        out.append((*piece, sequence, 0))
                        sequence += 1
                        continue
                    waiting.append(piece)
                    if len(waiting) >= WINDOW:
                        close()
            if out:
                yield table_of(out)
                out = []
        while waiting:
            close()
        if out:
            yield table_of(out)

    return few_at_once(docs).select("doc_id", "text").mapInPandas(pack, PIECES)


def vocabulary() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token of every document lies in the training sequences."""
    return packed(table(spark, folder, "documents"), vocabulary())


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The packed pieces of the documents that reach this stage."""
    return packed(docs, vocabulary())
