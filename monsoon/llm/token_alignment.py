"""Alignment of two tokenizers' tokens over the bytes they share.

Both tokenizers cut the same bytes. Offsets where tokens of both end divide a text into
groups, the smallest pieces that either can express without the other's tokens. The last
tokens of a group end together and are linked.

Alignment works on ranges of bytes. A range knows only the tokens that end inside it, so
what it yields is a fragment: an open start up to its first common end, closed groups,
and an open rest. Fragments of neighbouring ranges join into the fragment of both, in any
grouping, so a very long text is cut into ranges that other tasks align, and their
fragments are joined in a tree.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monsoon.llm.common import bytes_by_sign, few_at_once, rows_of, settled, table

RANGE = 1 << 16  # characters of a long text that one task aligns at a time
FAN_IN = 32
REMEMBERED = 1 << 22  # characters of aligned words that a worker remembers
LONGEST_TEXT = 1 << 31  # bytes that a string of a row can have

# No token of either tokenizer reaches over a blank that follows a visible character.
CUT = re.compile(r"(?<=\S) ")


class Fragment(NamedTuple):
    """What a range of bytes says about the groups of its text; ids are written as text.

    ``a`` and ``b`` are the tokens up to the first common end, or all if ``cut`` is false
    because there is none; ``groups`` the groups after it; ``a_rest`` and ``b_rest`` what
    follows the last common end.
    """

    a: str = ""
    b: str = ""
    cut: bool = False
    groups: str = ""
    a_rest: str = ""
    b_rest: str = ""


def listed(*ids: str) -> str:
    return ",".join(filter(None, ids))


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. Associative; ``Fragment()`` changes nothing."""
    if not x.cut:
        return y._replace(a=listed(x.a, y.a), b=listed(x.b, y.b))
    a, b = listed(x.a_rest, y.a), listed(x.b_rest, y.b)
    if not y.cut:
        return x._replace(a_rest=a, b_rest=b)
    groups = ";".join(filter(None, (x.groups, f"{a}|{b}", y.groups)))
    return Fragment(x.a, x.b, True, groups, y.a_rest, y.b_rest)


def of_groups(groups: str) -> Fragment:
    """The fragment of a range that starts and ends where groups do."""
    if not groups:
        return Fragment()
    first, _, rest = groups.partition(";")
    a, _, b = first.partition("|")
    return Fragment(a, b, True, rest)


def whole_text(fragment: Fragment) -> str:
    """All groups of a text, as ``a1,a2|b1;a3|b2,b3``."""
    return ";".join(filter(None, (f"{fragment.a}|{fragment.b}" if fragment.cut else "", fragment.groups)))


class Span(NamedTuple):
    """A range of a text, aligned. ``links`` holds a 64-bit number per pair of linked ids."""

    fragment: Fragment
    links: bytes
    n_a: int
    n_b: int


# Blanks in such numbers overflow the stack of the faster encoder of A.
MANY_BLANKS = re.compile(r"\s{50000}")

# How byte-level vocabularies of this kind cut a text before they merge its bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Aligner:
    """Aligns a byte-level vocabulary (A) with a SentencePiece vocabulary (B).

    A's ids must follow the order of its merges. B must put blanks only at the start of
    its pieces and add one before a text; A gets that blank from here.
    """

    def __init__(self, a_path: str, b_path: str):
        byte = bytes_by_sign()
        with open(a_path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {token["id"] for token in vocabulary["added_tokens"]}
        ranks = {
            bytes(byte[c] for c in entry): i
            for entry, i in vocabulary["model"]["vocab"].items()
            if i not in special
        }
        self.a_path = a_path
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{b_path} has pieces that reach over a blank between words")
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.blank = self.b.piece_to_id("▁")
        a_sizes = np.zeros(max(ranks.values()) + 1, int)
        a_sizes[list(ranks.values())] = [len(entry) for entry in ranks]
        self.sizes = a_sizes, np.array([len(entry) for entry in self.b_bytes])
        # Every id as text, before another id, the other vocabulary, a group, another word.
        self.count = max(map(len, self.sizes))
        self.shown = np.array([f"{i}{mark}" for mark in ",|;\n" for i in range(self.count)], dtype=object)
        self.known: dict[str, tuple[str, bytes, int, int]] = {}
        self.held = 0

    def ids_of_a(self, part: str) -> list[int]:
        if len(part) < 50_000 or not MANY_BLANKS.search(part):
            return self.a.encode_ordinary(part)
        slower = Tokenizer.from_file(self.a_path)
        slower.encode_special_tokens = True
        return slower.encode(part, add_special_tokens=False).ids

    def tokens(self, part: str) -> tuple[np.ndarray, ...] | None:
        """The ids of A and of B for ``part``, and the bytes at which each token ends.

        ``part`` is a stretch of text with the blank before it. None if the tokens of A
        or B don't make up its bytes.
        """
        data = part.encode()
        b = self.b.encode(part[1:]) if len(part) > 1 else [self.blank]
        if b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return None
        ids = np.array(self.ids_of_a(part)), np.array(b)
        ends = [np.cumsum(sizes[own]) for own, sizes in zip(ids, self.sizes)]
        return (*ids, *ends) if ends[0][-1] == len(data) else None

    def codes(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Numbers in ``shown`` of closed groups' tokens, and where each group's last one is.

        Each group shows its tokens of A, then those of B.
        """
        a_place = np.arange(len(a)) + np.repeat(np.append(0, b_last[:-1] + 1), np.diff(a_last, prepend=-1))
        b_place = np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
        codes = np.empty(len(a) + len(b), int)
        codes[a_place], codes[b_place] = a, b
        codes[a_place[a_last]] += self.count
        codes[b_place[b_last]] += 2 * self.count
        return codes, b_place[b_last]

    def learn(self, words: list[str]) -> bool:
        """Align distinct words in one go and remember them; false if tokens don't make them up."""
        found = self.tokens(" " + " ".join(words))
        if found is None:
            return False
        a, b, a_ends, b_ends = found
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, common), np.searchsorted(b_ends, common)
        codes, closing = self.codes(a, b, a_last, b_last)
        last = np.searchsorted(common, np.cumsum([len(word.encode()) + 1 for word in words]))
        codes[closing[last]] += self.count
        groups = "".join(self.shown[codes].tolist()).split("\n")
        links = (a[a_last].astype("<i8") << 32 | b[b_last]).tobytes()
        ends = [0, *(8 * last + 8).tolist()]
        links = [links[start:end] for start, end in zip(ends, ends[1:])]
        sizes = (np.diff(own[last], prepend=-1).tolist() for own in (a_last, b_last))
        self.known.update(zip(words, zip(groups, links, *sizes)))
        self.held += sum(map(len, words))
        return True

    def of_words(self, words: list[str]) -> Span | None:
        """What the tokens of whole words say, each with the blank before it."""
        if not words:
            return Span(Fragment(), b"", 0, 0)
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        # In their order: only the last word of a text can end with a blank.
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        if new and not self.learn(new):
            return None
        groups, links, n_a, n_b = zip(*map(self.known.__getitem__, words))
        return Span(of_groups(";".join(groups)), b"".join(links), sum(n_a), sum(n_b))

    def of_range(self, part: str, low: int, high: int) -> Span | None:
        """What the tokens that end in the bytes (low, high] of ``part`` say, token by token."""
        found = self.tokens(part)
        if found is None:
            return None
        inside = [(low < ends) & (ends <= high) for ends in found[2:]]
        a, b, a_ends, b_ends = (own[i] for own, i in zip(found, 2 * inside))
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        rest, groups, links = (a, b), "", b""
        if len(common):
            a_last, b_last = np.searchsorted(a_ends, common), np.searchsorted(b_ends, common)
            a_cut, b_cut = a_last[-1] + 1, b_last[-1] + 1
            groups = "".join(self.shown[self.codes(a[:a_cut], b[:b_cut], a_last, b_last)[0]].tolist())[:-1]
            links = (a[a_last].astype("<i8") << 32 | b[b_last]).tobytes()
            rest = a[a_cut:], b[b_cut:]
        rest = Fragment(*(",".join(map(str, own.tolist())) for own in rest))
        return Span(joined(of_groups(groups), rest), links, len(a), len(b))

    def span(self, part: str, low: int = 0, high: float = math.inf) -> Span | None:
        """What the tokens that end in the bytes (low, high] of ``part`` say.

        ``part`` is a stretch of text with the blank before it; borders of the range lie in
        its first and last word. Both vocabularies cut a word alike wherever it stands, so
        words between are aligned once. None if the tokens of A or B don't make up its bytes.
        """
        words = CUT.split(part[1:])
        if high == math.inf and not low:
            return self.of_words(words)
        last = " " + words[-1]
        before = len(part.encode()) - len(last.encode())
        if not before:
            return self.of_range(part, low, high)
        spans = (
            self.of_range(" " + words[0], low, high),
            self.of_words(words[1:-1]),
            self.of_range(last, 0, high - before),
        )
        if None in spans:
            return None
        fragments, links, n_a, n_b = zip(*spans)
        return Span(reduce(joined, fragments), b"".join(links), sum(n_a), sum(n_b))


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a blank and ``text`` into ranges of about ``size`` characters.

    Yields (part, low, high): the range is the bytes (low, high] of ``part``, which adds
    the rest of the words at both borders. A word longer than a range stays in one piece,
    so no word is in more than two parts.
    """
    text = " " + text
    start = word = 0
    while start < len(text):
        end = min(start + size, len(text))
        cut = CUT.search(text, end)
        last = cut.start() if cut else len(text)
        inside = [m.start() for m in CUT.finditer(text, start + 1, end)]
        if not inside:
            end = last
        yield text[word:last], len(text[word:start].encode()), len(text[word:end].encode())
        start, word = end, last if end == last else inside[-1]


ROW = "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
CUT_ROW = "row long, doc_id string, number int, part string, low long, high long"
SAID = (
    "valid boolean, n_a long, n_b long, pairs binary, times binary, "
    "a string, b string, cut boolean, groups string, a_rest string, b_rest string"
)
SAID_ROW = f"row long, doc_id string, number int, {SAID}"


def counted(links: bytes, times: bytes | None = None) -> tuple[bytes, bytes]:
    """Distinct links and how often each occurs, as 64-bit numbers."""
    pairs, at = np.unique(np.frombuffer(links, "<i8"), return_inverse=True)
    weights = None if times is None else np.frombuffer(times, "<i8")
    sums = np.bincount(at, weights, len(pairs)).astype("<i8")
    return pairs.tobytes(), sums.tobytes()


def said(span: Span | None) -> tuple:
    """The columns ``SAID`` of a range; None stands for a range without valid tokens."""
    if span is None:
        return False, 0, 0, b"", b"", *Fragment()
    return True, span.n_a, span.n_b, *counted(span.links), *span.fragment


def document(doc_id: str | None, valid: bool, n_a: int, n_b: int, pairs: bytes, times: bytes, *fragment) -> tuple:
    """A row of ``ROW`` from what the range of a whole text says."""
    doc_id = None if doc_id is None else int(doc_id)
    if not valid:
        return doc_id, 0, 0, 0, "", [], []
    pairs, times = np.frombuffer(pairs, "<i8"), np.frombuffer(times, "<i8")
    digest = sha256(whole_text(Fragment(*fragment)).encode()).hexdigest()
    return doc_id, n_a, n_b, int(times.sum()), digest, pairs, times


def aligned_texts(docs: DataFrame, a_path: str, b_path: str, size: int = RANGE) -> DataFrame:
    """One row per row of ``docs``: token counts, the digest of its groups, and its links.

    ``n_links`` is the number of links and of groups, since every group ends with one.
    ``pairs`` holds each distinct link, A's id in the upper and B's in the lower 32 bits,
    and ``times`` how often it occurs. Texts that are null, empty or not made up by the
    tokens of either vocabulary (such as texts with the sign that B shows blanks as) have
    no tokens and no digest. Rows that repeat are aligned each; other columns are ignored.

    Texts over ``size`` characters are cut into ranges that are dealt to all tasks.
    """
    # Ids travel as text: numbers with nulls among them would lose digits on the way.
    docs = few_at_once(docs).select(F.col("doc_id").cast("string"), "text")
    is_long = F.coalesce(F.length("text") > size, F.lit(False))

    def align_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            spans = (aligner.span(" " + text) if text else None for text in batch["text"])
            yield rows_of([document(i, *said(span)) for i, span in zip(batch["doc_id"], spans)], ROW)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in batch.itertuples(index=False):
                for number, part in enumerate(ranges(text, size)):
                    yield rows_of([(row, doc_id, number, *part)], CUT_ROW)

    def align_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            parts = batch.itertuples(index=False)
            yield rows_of([(*part[:3], *said(aligner.span(*part[3:]))) for part in parts], SAID_ROW)

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("number")
        row, doc_id, number = parts.iloc[0][["row", "doc_id", "number"]]
        fragments = parts[list(Fragment._fields)].itertuples(index=False)
        whole = (
            bool(parts["valid"].all()),
            *(int(parts[c].sum()) for c in ("n_a", "n_b")),
            *counted(b"".join(parts["pairs"]), b"".join(parts["times"])),
            *reduce(joined, (Fragment(*f) for f in fragments)),
        )
        return rows_of([(row, doc_id, number // FAN_IN, *whole)], SAID_ROW)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield rows_of([document(r[1], *r[3:]) for r in batch.itertuples(index=False)], ROW)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long_texts = docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = long_texts.mapInPandas(cut, CUT_ROW).repartition(tasks, "row", "number")
    parts = parts.mapInPandas(align_parts, SAID_ROW)
    # As many levels as the longest text that a row can hold needs.
    for _ in range(math.ceil(math.log(LONGEST_TEXT / size, FAN_IN))):
        neighbours = F.floor(F.col("number") / FAN_IN).alias("neighbours")
        parts = parts.groupBy("row", neighbours).applyInPandas(join, SAID_ROW)
    return docs.where(~is_long).mapInPandas(align_texts, ROW).union(parts.mapInPandas(finish, ROW))


def scored(aligned: DataFrame) -> DataFrame:
    """Stored rows of ``aligned_texts`` with ``n_best`` and ``count_sum`` over all of them.

    A link's count is how often its two ids are linked in all rows; it is best if no other
    count of its B id is higher. Linked tokens end together, so the bytes of one end with
    those of the other: there are no more distinct links than both vocabularies have
    bytes, whatever the number of texts, and their counts can be broadcast.
    """
    aligned = aligned.withColumn("row", F.monotonically_increasing_id())
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_b))
    sums = (
        links.join(F.broadcast(counts), "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"),
        )
    )
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    aligned = aligned_texts(
        table(spark, folder, "documents"),
        os.path.join(vocabularies, "byte_bpe_50k.json"),
        os.path.join(vocabularies, "piece_bpe_32k.model"),
    )
    return scored(settled(aligned, "token-alignment")).select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
