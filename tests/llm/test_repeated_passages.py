"""Repeated passages against a direct count of every window, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import repeated_passages as R

SPAN = 40


def made_up(rng: random.Random, n: int, letters: str = "abcde é") -> str:
    return "".join(rng.choice(letters) for _ in range(n))


def expected(texts: list[str | None], span: int) -> list[tuple[int, int, int, str]]:
    """(bytes, removed, runs, digest of the rest) by counting every window."""
    bodies = [(t or "").encode() for t in texts]
    times = Counter(b[i:i + span] for b in bodies for i in range(len(b) - span + 1))
    out = []
    for b in bodies:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - span + 1):
            if times[b[i:i + span]] > 1:
                gone[i:i + span] = True
        rest = bytes(x for x, g in zip(b, gone) if not g)
        runs = int(np.sum(gone & ~np.append(False, gone[:-1]))) if len(gone) else 0
        out.append((len(b), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()))
    return out


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_suffix_array_and_common_prefixes(letters):
    rng = random.Random(3)
    for n in (1, 2, 30, 200):
        body = made_up(rng, n, letters).encode()
        data = np.frombuffer(body, np.uint8)
        order = R.suffix_array(data)
        assert order.tolist() == sorted(range(n), key=lambda i: body[i:])
        shared = R.common_prefixes(data, order)
        for a, b, common in zip(order, order[1:], shared[1:]):
            assert body[a:a + common] == body[b:b + common]
            assert body[a + common:a + common + 1] != body[b + common:b + common + 1]


@pytest.mark.parametrize("crowd,shard_bytes,common", [
    (R.CROWD, R.SHARD_BYTES, R.COMMON), (R.CROWD, 300, R.COMMON), (1, R.SHARD_BYTES, R.COMMON), (1, R.SHARD_BYTES, 2)],
    ids=["one shard", "merged shards", "crowded grams", "common passages"])
def test_cuts_equal_a_direct_count(spark, tmp_path, crowd, shard_bytes, common):
    rng = random.Random(5)
    passage = made_up(rng, 90)
    texts = [made_up(rng, rng.randint(0, 60)) + passage[rng.randint(0, 30):rng.randint(50, 90)] + made_up(rng, 30)
             for _ in range(40)]
    texts += [None, "", "short", passage, passage, "x" * 500, "ab" * 100, made_up(rng, 300), "é" * 20, texts[0]]
    rows = [(None if i == 3 else i, t, "kept", i) for i, t in enumerate(texts)] + [(0, texts[0], "kept", 0)]
    stored = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, key string, cut int").write.parquet(stored)
    out = R.cut_repeats(spark.read.parquet(stored), span=SPAN, crowd=crowd, shard_bytes=shard_bytes,
                        common=common)
    assert out.columns == ["doc_id", "text", "key", "cut"]
    got = Counter((r.text, len((r.text or "").encode()), r.cut.n_removed, len(r.cut.spans),
                   hashlib.sha256(r.cut.kept).hexdigest()) for r in out.collect())
    all_texts = [r[1] for r in rows]
    assert got == Counter((t, *e) for t, e in zip(all_texts, expected(all_texts, SPAN)))


def test_rows_of_a_common_key_stay_in_their_partitions(spark):
    rows = spark.range(0, 400, 1, 4).selectExpr("IF(id % 10 < 8, -1, id DIV 20) AS k", "id")
    out = R.occurring_twice(rows, ["k"], "times", common=100).withColumn("part", F.spark_partition_id()).collect()
    assert Counter((r.k, r.times) for r in out) == {(-1, 320): 320} | {(k, 4): 4 for k in range(20)}
    assert sorted(Counter(r.part for r in out if r.k == -1).values()) == [80] * 4


def test_memory_of_the_largest_group_compared_in_one_task():
    """As many near copies of one place as a task may get, each as long as places can be."""
    rng = np.random.default_rng(7)
    copies = np.tile(rng.integers(97, 123, 2 * R.SPAN - R.GRAM - 1, np.uint8), (R.CROWD, 1))
    copies[np.arange(R.CROWD), rng.integers(0, copies.shape[1], R.CROWD)] = 48
    tracemalloc.start()
    try:
        found = R.repeated_windows([c.tobytes() for c in copies])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == R.CROWD
    assert peak < 300e6


def test_empty_table(spark, tmp_path):
    stored = str(tmp_path / "none")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(stored)
    assert R.cut_repeats(spark.read.parquet(stored)).collect() == []
