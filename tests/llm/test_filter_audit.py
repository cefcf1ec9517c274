"""The filter audit against running every order of filters in turn."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from monsoon.llm import filter_audit

DOCS = "doc_id long, text string, source string, mask int, digest string"
LABELS = "doc_id long, quality int, toxic int, source string"


def failed(rows):
    """The letters of the filters that each row fails, worked out row by row."""
    least = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(
            letter
            for letter, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": i is not None and least[text] < i,
            }.items()
            if fails
        )


def one_after_another(rows, good, toxic):
    fails = list(failed(rows))
    parts = {r[2] or "" for r in rows}
    found, credit = {}, Counter()
    for order in permutations("ABCDE"):
        for part in parts:
            left = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                credit[part, letter] += len(out)
                found[part, "".join(order), step] = [
                    len(left),
                    len(out),
                    sum(letter in f for _, f in everyone) - len(out),
                    sum(f == letter for _, f in everyone),
                    sum(i in good for i, _ in out),
                    sum(i in toxic for i, _ in out),
                ]
    return {(p, o, s): [*v, credit[p, o[s - 1]]] for (p, o, s), v in found.items()}


def test_every_order_equals_running_the_filters(spark):
    varied = " ".join(f"word{n}" for n in range(220))
    texts = [
        varied,
        varied + " #1",
        varied.upper(),
        "same " * 250,
        "a few words",
        "é x y\x0bz",
        "",
        None,
        "SHOUT | " * 3,
    ]
    rows = [(n, texts[n % len(texts)], ["x", "y", None, ""][n % 4], None, "?") for n in range(40)]
    rows += [(None, varied, "x", None, None), (None, varied, None, None, None), rows[0], rows[11]]
    labels = [(n, n % 2, n % 3 == 0, "z") for n in range(0, 40, 2)] + [(3, None, None, None), (None, 1, 1, None)]
    labels = [(i, q, None if t is None else int(t), s) for i, q, t, s in labels]
    good = {i for i, q, _, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t, _ in labels if t == 1 and i is not None}
    counts = filter_audit.failures(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audited(counts, 5).collect()}
    assert got == one_after_another(rows, good, toxic)


def test_no_documents_no_rows(spark):
    counts = filter_audit.failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.audited(counts, 5).count() == 0


def test_removal_step_is_the_first_failed_filter():
    steps, orders = filter_audit.removal_steps(3)
    for mask in range(1, 8):
        for order, at in zip(orders, steps[mask]):
            assert at == next(n for n, f in enumerate(order, 1) if mask >> f & 1)
