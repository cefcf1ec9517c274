"""Token alignment against a plain walk over both token lists of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from monsoon.llm import token_alignment as ta

DOCS = "doc_id long, text string, row long, pairs string"
TEXTS = [
    *("", " ", "  a", "a ", "it's  don't 's", "a\tb \n c", "é è 1234 5,6", "🙂 🙂🙂 x", "\x00 a\x1c b"),
    *("中文字没有空格的文本" * 5, "</s> <s> <|endoftext|> q", "<0x41> b", "the sign ▁ in a text"),
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner(files):
    return ta.Aligner(*files)


@pytest.fixture(scope="module")
def vocabularies(files):
    """Encoder and bytes by id of each vocabulary, from the public loaders."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    pieces = [b.id_to_piece(i) for i in range(len(b))]
    b_bytes = [
        bytes.fromhex(p[3:5]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
    ]
    tables = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    shown = {tables.pre_tokenize_str(chr(n))[0][0]: chr(n).encode() for n in range(128)}
    for n in range(128, 2048):
        shown |= dict(zip(tables.pre_tokenize_str(chr(n))[0][0], (bytes([x]) for x in chr(n).encode())))
    for n in range(2048, 0x110000, 1024):
        if not 0xD800 <= n < 0xE000:
            shown |= dict(zip(tables.pre_tokenize_str(chr(n))[0][0], (bytes([x]) for x in chr(n).encode())))
    a_bytes = {i: b"".join(shown.get(c, b"?") for c in entry) for entry, i in a.get_vocab().items()}
    return (lambda t: a.encode(" " + t, add_special_tokens=False).ids, a_bytes), (b.encode, b_bytes)


def some_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choice(" ab,'1\n\t é中🙂s.") for _ in range(rng.randrange(1, 60))) for _ in range(count)]


def plain(vocabularies, text):
    """(tokens of A, tokens of B, links, groups as text) from the tokens of the whole text."""
    if not text:
        return 0, 0, [], ""
    tokens = [(encode(text), entry) for encode, entry in vocabularies]
    if any(b"".join(entry[i] for i in ids) != (" " + text).encode() for ids, entry in tokens):
        return 0, 0, [], ""
    ends = []
    for ids, entry in tokens:
        at, found = 0, {}
        for i in ids:
            at += len(entry[i])
            found[at] = i
        ends.append(found)
    links, groups, last = [], [], 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        links.append((ends[0][end], ends[1][end]))
        groups.append("|".join(",".join(str(i) for at, i in e.items() if last < at <= end) for e in ends))
        last = end
    return len(tokens[0][0]), len(tokens[1][0]), links, ";".join(groups)


def test_ranges_of_any_size_join_to_the_whole_text(aligner, vocabularies):
    for text in filter(None, TEXTS + some_texts(500)):
        n_a, n_b, links, groups = plain(vocabularies, text)
        for size in (1, 3, 7, 20, 1000):
            spans = [aligner.span(*r) for r in ta.ranges(text, size)]
            if None in spans:
                assert n_a == 0
                continue
            assert ta.whole_text(reduce(ta.joined, (s.fragment for s in spans))) == groups
            assert (sum(s.n_a for s in spans), sum(s.n_b for s in spans)) == (n_a, n_b)
            assert sum(len(s.links) for s in spans) == 8 * len(links)


def test_millions_of_blanks(aligner, vocabularies):
    text = "x" + "\n" * 2_000_000 + " y"
    assert aligner.span(" " + text).n_a == len(vocabularies[0][0](text))


def test_joining_is_associative(aligner):
    parts = [aligner.span(*r).fragment for r in ta.ranges("antidisestablishmentarianism is, well, long " * 3, 4)]
    for i in range(len(parts) - 2):
        x, y, z = parts[i : i + 3]
        assert ta.joined(ta.joined(x, y), z) == ta.joined(x, ta.joined(y, z))
        assert ta.joined(x, ta.Fragment()) == x == ta.joined(ta.Fragment(), x)


@pytest.mark.parametrize("size", [16, 1 << 16])
def test_documents_equal_a_plain_walk(spark, files, vocabularies, tmp_path, size):
    texts = [None, *TEXTS, *some_texts(60), "again and again " * 40]
    rows = [(n, text, 1, "p") for n, text in enumerate(texts)] + [(None, "no id " * 9, 1, None), (3, texts[3], 1, "p"), (2**53 + 1, "an id of many digits", 1, "p")]
    aligned = ta.aligned_texts(spark.createDataFrame(rows, DOCS), *files, size=size)
    aligned.write.parquet(str(tmp_path / "aligned"))
    got = ta.scored(spark.read.parquet(str(tmp_path / "aligned"))).collect()
    found = [(r[0], *plain(vocabularies, r[1])) for r in rows]
    counts = Counter(link for *_, links, _ in found for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [
        (
            *(i, n_a, n_b, len(links), sha256(groups.encode()).hexdigest() if groups else ""),
            *(sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)),
        )
        for i, n_a, n_b, links, groups in found
    ]
    mine = [(r.doc_id, r.n_a, r.n_b, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in got]
    assert sorted(mine, key=str) == sorted(want, key=str)


def test_no_documents_no_rows(spark, files, tmp_path):
    ta.aligned_texts(spark.createDataFrame([], DOCS), *files).write.parquet(str(tmp_path / "aligned"))
    assert ta.scored(spark.read.parquet(str(tmp_path / "aligned"))).count() == 0
