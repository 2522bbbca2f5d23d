"""The filter audit against applying the filters one after another, on small made-up texts."""

from __future__ import annotations

import re
from itertools import permutations

from carelake.llm.filter_audit import filter_interactions

WORDS = " ".join(f"word{i}" for i in range(200))
DOCS = [(1, WORDS, "en"), (2, WORDS, "en"), (3, "short", None), (4, None, "en"), (5, "", "de"), (6, "SHORT # text", "de"),
        (7, "same " * 300, "en"), (8, WORDS + " |", "de"), (9, WORDS, "de"), (9, WORDS, "de"), (10, "SHORT # text", ""),
        (None, WORDS, "fr"), (11, WORDS.upper(), "en"), (12, " ".join(["a"] * 500), "fr")]
LABELS = [(1, 1, 0), (2, 1, 0), (6, 0, 1), (9, 1, 1), (9, None, 0), (None, 1, 1), (11, 1, None)]


def failures(key, text) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = [k for k, t, _ in DOCS if (t or "") == text and key is not None and (k is None or k < key)]
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": bool(smaller)}
    return {k for k, failed in tests.items() if failed}


def applied_one_by_one() -> set[tuple]:
    failed = [(part or "", failures(key, text), any(k == key and q == 1 for k, q, _ in LABELS if k),
               any(k == key and t == 1 for k, _, t in LABELS if k)) for key, text, part in DOCS]
    rows, shares = [], {}
    for part in {f[0] for f in failed}:
        for order in permutations("ABCDE"):
            left = [f for f in failed if f[0] == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone),
                             sum(name in f[1] for f in everyone) - len(gone), sum(f[1] == {name} for f in everyone),
                             sum(f[2] for f in gone), sum(f[3] for f in gone)))
    return {(*r, shares[r[0], r[1][r[2] - 1]]) for r in rows}


def test_equal_to_filtering_in_every_order(spark):
    docs = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, lang string, fails int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_interactions(docs, labels).collect()]
    assert len(got) == 4 * 600
    assert set(got) == applied_one_by_one()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).collect() == []
