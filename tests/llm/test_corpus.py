"""Corpus operators against brute-force versions on small invented texts."""

from __future__ import annotations

import itertools
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.llm import (
    licences,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    outliers,
    packing,
    repeats,
    surrogates,
    toxicity,
)


def test_search_finds_nearest_and_expands_equal_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (None, rows[1][1]), rows[2]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()
    x = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    hits = 0
    for q in range(0, 330, 20):
        order = [i for i in sorted(range(330), key=lambda i: (-(x[i] @ x[q]), i)) if i != q][:5]
        mine = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(mine) == 5
        hits += len(set(mine) & set(order))
    assert hits >= 0.9 * 5 * 17


def test_search_of_nothing(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(df, df).count() == 0


def test_near_copies_are_grouped_like_brute_force(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(4)] + base
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, simhash long")
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_dedup.grouped(df).collect()}
    assert got == dict(enumerate(group))


def test_different_texts_with_null_or_equal_ids_all_stay(documents, spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=80)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, texts[4])]
    got = near_dedup.one_of_each(spark, documents(rows), "").collect()
    assert sorted(r.text for r in got) == sorted(texts[:5])


def test_later_copies_of_three_lines_go(documents):
    docs = documents([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, None), (5, "")])
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("a\nb", 0), 4: (None, 0), 5: ("", 0)}


def test_repeated_strings_lose_every_byte(documents):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcdefghé ", k=n))
    shared = word(260)
    texts = [word(300) + shared + word(90), word(20) + shared, word(400), shared[:150], None, "z" * 450]
    texts += [shared[40:] + word(9) + shared[:230], "", "ab" * 300, texts[0][5:280] + "é" + texts[2][100:301], texts[2]]
    got = {r.doc_id: r for r in repeats.without_repeats(documents(enumerate(texts))).collect()}
    data = [(t or "").encode() for t in texts]
    seen = [d[i : i + 200] for d in data for i in range(len(d) - 199)]
    for n, d in enumerate(data):
        gone = {i + k for i in range(len(d) - 199) if seen.count(d[i : i + 200]) > 1 for k in range(200)}
        assert bytes(got[n].kept) == bytes(c for i, c in enumerate(d) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (got[n].n_bytes, got[n].n_removed, got[n].n_spans) == (len(d), len(gone), spans)


def test_neighbouring_runs_stay_apart_when_cut():
    block = repeats.Block(b"yz" * 200)
    at, size, before, *_ = block.runs(200)
    shorter_at, shorter_size, *_ = block.shorter(at, size, before, repeats.STEP, 200)
    assert size.max() == 2 and shorter_size.max() == 2
    assert set(at) <= set(shorter_at) and shorter_size.sum() == size.sum()


def test_monotonous_passages_are_judged_string_by_string(documents):
    rng = random.Random(1)
    first, second, third = ("".join(rng.choices("abcdef ", k=300)) for _ in range(3))
    passage = "yz" * 100 + second[:7]
    texts = [first + passage + second[7:], third + passage + first[:50]]
    got = {r.doc_id: r for r in repeats.without_repeats(documents(enumerate(texts))).collect()}
    for n, text in enumerate(texts):
        assert bytes(got[n].kept).decode() == text.replace(passage, "")
        assert (got[n].n_removed, got[n].n_spans) == (207, 1)


@pytest.mark.parametrize("block_size", [1 << 20, 500])
def test_a_long_text_repeats_itself_over_blocks(documents, block_size):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choices("abcd", k=n))
    passages = [word(n) for n in (199, 200, 201, 215, 231, 333, 700)]
    data = "".join(word(rng.randrange(120)) + rng.choice(passages) for _ in range(40)).encode()
    places = {}
    for i in range(len(data) - 199):
        places.setdefault(data[i : i + 200], []).append(i)
    gone = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(200)}
    (row,) = repeats.without_repeats(documents([(1, data.decode())]), block_size=block_size).collect()
    assert bytes(row.kept) == bytes(c for i, c in enumerate(data) if i not in gone)


def test_no_text_repeats_in_an_empty_table(documents):
    assert repeats.without_repeats(documents([])).collect() == []


def test_pieces_rebuild_every_document(documents, spark):
    vocabulary = packing.vocabulary()
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    texts = ["It's A test\tof  words\nand Ünïcode 123", None, "", "word " * 9000, "one two\x1cthree"]
    encode = packing.WordEncoder(vocabulary)
    for t in texts:
        assert np.frombuffer(encode(t), "<u4").tolist() == whole.encode(t or "", add_special_tokens=False).ids
    rows = packing.packed(documents(enumerate(texts)), vocabulary).collect()
    for n in range(len(texts)):
        own = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start)
        assert sum(r.length for r in own) == own[0].doc_tokens
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in pieces:
            assert r.offset == end
            end += r.length
        assert end <= packing.CAPACITY


def test_fullest_matches_all_subsets():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randrange(1, 40) for _ in range(8)]
        sums = [lengths[0] + sum(c) for n in range(8) for c in itertools.combinations(lengths[1:], n)]
        assert sum(lengths[i] for i in packing.fullest(lengths, 60)) == max(s for s in sums if s <= 60)


def test_rates_meet_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    steps, targets = mixing.fit_rates(df, np.array([0.5, 0.5]))
    got = mixing.with_rates(df, steps).collect()
    totals = sum(np.array(r.posterior) * r.n_tokens * r.rate for r in got)
    assert min(r.rate for r in got) >= 0
    assert np.abs(totals - targets).sum() <= 0.01 * targets.sum()


@pytest.mark.parametrize("floor", [0.0, 1.0])
def test_small_domains_meet_their_targets_too(spark, floor):
    sizes = [900, 70, 20, 10]
    mostly = [[0.97 if i == d else 0.01 for i in range(4)] for d in range(4)]
    rows = [(10 + i % 7, mostly[d]) for d, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    steps, targets = mixing.fit_rates(df, floor=floor)
    got = mixing.with_rates(df, steps, floor).collect()
    totals = sum(np.array(r.posterior) * r.n_tokens * r.rate for r in got)
    assert min(r.rate for r in got) >= floor
    assert totals == pytest.approx(targets, rel=0.01)


def test_targets_out_of_reach_are_reported(spark):
    df = spark.createDataFrame([(10, [0.5, 0.5])] * 4, "n_tokens long, posterior array<double>")
    with pytest.raises(ValueError, match="reached"):
        mixing.fit_rates(df, np.array([0.9, 0.1]))


def test_misspelled_and_quoted_terms():
    # Terms made up for the test.
    model = toxicity.Model({"grumbol": 3.0}, {"grumbol": 3.0}, coefficients=(-2, 1, 0, 0, 0, 0))
    assert model.weight("grumbol") == (3.0, False)
    for near in ("grumbl", "grumbool", "grunbol", "rumbol"):
        assert model.weight(near) == (pytest.approx(2.4), True)
    assert model.weight("grnbol")[0] == 0
    assert model.score("a grumbol here") > model.score('a "grumbol" here') > model.score(None)


def test_rare_terms_match_misspelled_and_masked(spark):
    # Texts and terms made up for the test; each term marks few of the toxic texts.
    rng = random.Random(9)
    terms = [c + "rumb" + v + "lax" for c in "bdfgklmnprstvwz" for v in "aiou"]
    filler = ["house", "river", "green", "walks", "table", "music", "drumbolax"]
    text = lambda *own: " ".join([*rng.choices(filler, k=20), *own])
    rows = [(text(terms[i % 60]), 1) for i in range(1200)] + [(text(), 0) for _ in range(1200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    for plain, near in (("grumbolax", "grumbolx"), ("krumbilax", "krumb1lax"), ("prumbulax", "pr*mbulax")):
        assert model.words[plain] and model.score(f"green house {near}") > 0.5 > model.score("green house drumbolax")
    assert model.weight("x2grumbolax") == (model.words["grumbolax"], False)


def test_names_are_replaced_in_their_own_script(spark):
    # Names made up for this test.
    names = ["Παπαδοπούλου", "Müller", "Łść", "Семёнов", "Schmidt"]
    values = spark.createDataFrame([(n,) for n in names], "value string")
    got = {r.value: r.surrogate for r in surrogates.replacements(values, "key").collect()}
    other = {r.value: r.surrogate for r in surrogates.replacements(values, "other").collect()}
    for name, alphabet in zip(names, ["α-ω", "a-z", "a-z", "а-я", "a-z"]):
        assert re.fullmatch(f"[{alphabet.upper()}][{alphabet}]+", got[name]) and len(got[name]) == len(name)
        assert got[name] != other[name]


def test_surrogates_are_distinct_and_consistent(documents):
    # Personal data made up for the test.
    docs = documents([(1, "mail ann@example.com or 10.0.0.1"), (2, "ann@example.com, Mrs. Petrova"), (3, None), (4, "")])
    got = {r.doc_id: r.text for r in surrogates.pseudonymised(docs, "key").collect()}
    mail = got[1].split()[1]
    assert mail != "ann@example.com" and mail[3] == "@" and got[2].startswith(mail)
    assert got[2].split()[1] == "Mrs." and "Petrova" not in got[2]
    assert got[3] is None and got[4] == ""
    many = docs.sparkSession.range(60).select(F.format_string("%02d", "id").alias("value"))
    with pytest.raises(RuntimeError):
        surrogates.replacements(many, "key", max_rounds=2)


def test_full_names_later_mentions_and_national_numbers_go(documents):
    # Personal data made up for the test.
    rows = [
        (1, "Mr. John Smith met Dr. Anne-Marie van der Berg. Smith's friend Anne-Marie left; John stayed in Smithfield."),
        (2, "Mrs. Petrova spoke. Later Petrova went home."),
        (3, "call (555) 123-4567, 555-123-4568 or 020 7946 0958"),
        (4, "cards 3782 822463 10005, 378282246310006, 30569309025904 and 4222222222222"),
        (5, "On 01-02-2003 Smith sold 120 of 4500 units; Dr. Li agreed"),
    ]
    got = {r.doc_id: r.text for r in surrogates.pseudonymised(documents(rows), "key").collect()}
    new = got[1].replace(".", "").replace(";", "").replace("'s", "").split()
    assert new[2] == new[9] and new[1] == new[13] and new[5] == new[11] and new[16] == "Smithfield"
    assert not {"John", "Smith", "Anne-Marie", "Berg"} & set(new)
    assert "Petrova" not in got[2] and got[2].split()[1] == got[2].split()[4]
    for real in ("123-4567", "123-4568", "7946", "822463", "378282246310006", "30569309025904", "4222222222222"):
        assert real not in got[3] + got[4]
    assert got[5].startswith("On 01-02-2003 Smith sold 120 of 4500 units; Dr. ") and " Li " not in got[5]


def test_licence_spelling_case_and_copyright_do_not_matter(documents, spark):
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    text = "Copyright (c) 2020 Someone\n" + licences.MIT.upper().replace("SUBLICENSE", "sub-licence")
    got = licences.licensed(documents([(1, text), (2, "x\nreleased under the MIT licence"), (3, None)]), known)
    assert {tuple(r) for r in got.collect()} == {(1, "MIT", True), (2, "MIT", False)}


def test_full_licences_and_usual_notices_are_found(documents, spark):
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    folder = Path(licences.__file__).parent / "licence_texts"
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "MPL-2.0"]
    texts = [(folder / f"{n}.txt").read_text(encoding="utf-8") for n in names]
    # Other line breaks, holders and spellings than in the known texts.
    texts = [" ".join(t.split()) if n != "Apache-2.0" else t.replace("[yyyy]", "2020") for n, t in zip(names, texts)]
    texts[2] = "Copyright (c) 2021, Example\nAll rights reserved.\n" + texts[2].replace("of the copyright holder nor", "of Example nor")
    texts[6] = texts[6].replace("authorized", "authorised").replace("https:", "http:")
    notices = ["x\nThis project is licensed under the BSD 3-Clause Licence.", "SPDX-License-Identifier: ISC", "a licence to print money"]
    got = licences.licensed(documents(enumerate(texts + notices)), known).collect()
    assert {r.doc_id: r.licence for r in got} == dict(enumerate([*names, "BSD-3-Clause", "ISC"]))


def test_outliers_are_rejected_and_short_texts_fail(documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randrange(2, 9)))
    rows = [(i, " ".join(word() for _ in range(120))) for i in range(60)]
    rows += [(60, " ".join("#|#<>" + word() for _ in range(120))), (61, "short"), (62, None)]
    got = {r.doc_id: r for r in outliers.judged(outliers.counted(documents(rows))).collect()}
    assert all(got[i].kept for i in range(60)) and not got[60].kept
    assert got[61].base_failed and got[62].n_words == 0 and not got[62].kept
    assert outliers.text_counts("a b c a b c\nx\nx") == (8, 8, 0, 1, 6)


def test_moderately_bad_texts_leave_a_clean_group(documents):
    # Texts invented for the test; the last three are deliberately poor.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(3, 9)))
    words = lambda n: [word() for _ in range(n)]
    rows = [(i, " ".join(words(120))) for i in range(60)]
    rows += [(60, " ".join(w + "#" * (i % 5 < 3) for i, w in enumerate(words(120))))]
    rows += [(61, " ".join(words(66) + words(9) * 6)), (62, " ".join(words(100)) + "\nsame line" * 12)]
    got = {r.doc_id: r for r in outliers.judged(outliers.counted(documents(rows))).collect()}
    assert not any(got[i].base_failed for i in got)
    assert [i for i in got if not got[i].kept] == [60, 61, 62]
