"""The text operators on small tables with odd rows, against brute force and exact round trips.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import decontaminate, fingerprints, language_model, near_duplicates, pieces, quality, secrets, toxicity
from carelake.llm.words import shingles, token_hashes

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randint(3, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = words(1, 60)
    near = base[:30] + ["changed"] + base[31:]
    long = " ".join(words(2, 30_000))
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", "  ", "!!", "one two", "One, two!", long,
             "Grüße ▁ 日本語 😀\n\n  two  blanks ", " ".join(words(3, 50))]
    # The extra column ``score`` clashes with a name that operators use.
    return [(i, t, None if i % 2 else "en", len(t) if t else None, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_tokens_have_equal_hashes():
    a, b = token_hashes("The cat, the CAT"), token_hashes("cat the")
    assert a.tolist() == [b[1], b[0], b[1], b[0]]
    assert len(token_hashes(None)) == 0 and len(shingles(b, 5)) == 1


def test_near_duplicates(docs, empty):
    found = dict(near_duplicates.near_duplicate_classes(docs.unionByName(docs.limit(2))).collect())
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs.sparkSession, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 3, 5, 6, 7, 9, 10, 11}


def test_signatures_estimate_similarity():
    left, right = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    sign = lambda x: near_duplicates.prob_minhash(near_duplicates.mix(x + np.uint64(5)), np.ones(len(x)), 4000)
    assert abs((sign(left) == sign(right)).mean() - 800 / 1200) < 0.04


def test_repeated_passages_do_not_hide_near_copies():
    """Texts of similarity 0.8, one of which repeats half of its words 40 times, share a band."""
    pairs = []
    for i in range(200):
        passage, rest, other = words(3 * i, 50), words(3 * i + 1, 50), words(3 * i + 2, 24)
        pairs += [" ".join(passage * 40 + rest), " ".join(passage * 2 + rest + other)]
    sets = [set(shingles(token_hashes(t), 5).tolist()) for t in pairs[:2]]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.82
    bands = next(near_duplicates._band_column(iter([pairs])))
    assert sum(not set(bands[i]) & set(bands[i + 1]) for i in range(0, 400, 2)) <= 1


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_group_of_near_copies_of_one_text(spark, seed):
    """Copies with some words changed, many of them under the limit: every link must be found."""
    rng, base = random.Random(seed), words(9, 300)
    copies = [" ".join(w if rng.random() > 0.01 else f"x{rng.random()}" for w in base) for _ in range(60)]
    sets = [set(shingles(token_hashes(t), 5).tolist()) for t in copies]
    expected = list(range(60))
    for i in range(60):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(enumerate(copies), "doc_id long, text string"))
    assert dict(found.collect()) == dict(enumerate(expected))


def test_near_copies_inside_a_family_that_shares_a_passage(spark):
    """Texts just under the limit fill every band; the few pairs over it must still be found."""
    passage, texts = words(20, 263), []
    for i in range(300):
        shared = words(1000 + i // 2, 12)  # two texts each have these words in common
        texts.append(" ".join(passage + shared + words(5000 + i, 25)))
    sets = [set(shingles(token_hashes(t), 5).tolist()) for t in texts]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert alike(0, 1) >= 0.8 > 0.79 > alike(1, 2) > 0.75
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert dict(found.collect()) == {i: i - i % 2 for i in range(300)}


def brute_force_hits(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = split(text), set(), set()
    for name, item in items:
        w = split(item)
        for i in range(max(1, len(w) - 12) if w else 0):
            window = w[i:i + 13]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {name} - {None}
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [decontaminate.BLOCK_WINDOWS, 2])
def test_benchmark_passages(spark, docs, rows, block):
    items = [("a", " ".join(words(1, 60)[5:40])), ("b", "TWO"), ("b", "one two"), ("c", None), ("d", "?!"),
             (None, " ".join(words(3, 50)[:13]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.with_passages(docs, bench, block_windows=block).collect()
    assert {r.doc_id: (r.passages.n_words, r.passages.n_hit, r.passages["items"]) for r in found} == \
        {r[0]: brute_force_hits(r[1], items) for r in rows}
    none = decontaminate.with_passages(docs, bench.limit(0)).agg(F.sum("passages.n_hit")).first()[0]
    assert none == 0


def test_secrets(spark, docs, empty):
    """Credentials are made up; ordinary words around them teach the tests what text looks like."""
    key = "AKIA" + "QWERTYUIOP12"
    random_key = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=40))
    texts = ["", None, f"é Password: 'abcdefgh' {key}", "token=short", "f" * 31 + " " + "ab" * 16, f"x {random_key} y",
             "an-ordinary-hyphenated-compound-word", "Heading\n" + "=" * 40, "-" * 25 + "_" * 30, "=" * 25 + "a", "+" * 21]
    ordinary = [" ".join("-".join(words(100 * i + j, 5)) for j in range(20)) for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts + ordinary)), "doc_id long, text string").coalesce(2)
    limits = secrets.text_limits(table)
    assert limits
    found = dict(table.select("doc_id", secrets._listed(secrets.secret_spans(F.coalesce("text", F.lit("")), limits))).collect())
    assert {i: found[i] for i in range(len(texts))} == {
        0: "", 1: "", 2: "assign:2:21,access:23:39", 3: "", 4: "hex:32:64", 5: "random:2:42", 6: "", 7: "", 8: "", 9: "", 10: ""}
    masked = secrets.mask_secrets(spark, table.withColumn("n_chars", F.length("text")), "").orderBy("doc_id").collect()
    assert masked[1].text is None and masked[2].text == "é [secret]' [secret]" and masked[2].n_chars == 20
    assert secrets.mask_secrets(spark, empty, "").count() == 0
    assert secrets.mask_secrets(spark, docs, "").columns == docs.columns


def test_random_keys_are_found_alone_and_in_paths(spark):
    """Keys are random and made up for the test."""
    rng = random.Random(11)
    places = {"alone": ("see ", 32), "in a path": ("/api/v1/projects/members/invite/", 32),
              "short, in a path": ("/download/attachments/documents/shared/", 24)}
    rows = [(kind, len(before), before + "".join(rng.choices(string.ascii_letters + string.digits, k=n)) + " end")
            for kind, (before, n) in places.items() for _ in range(100)]
    ordinary = [("text", 0, " ".join("/".join(words(50 * i + j, 6)) for j in range(20))) for i in range(60)]
    table = spark.createDataFrame(rows + ordinary, "kind string, start int, text string").coalesce(2)
    spans = secrets.secret_spans(F.col("text"), secrets.text_limits(table))
    hit = F.exists(spans, lambda s: (s["start"] <= F.col("start")) & (s["stop"] == F.char_length("text") - 4))
    found = dict(table.where("kind <> 'text'").groupBy("kind").agg(F.avg(hit.cast("int"))).collect())
    assert all(share >= 0.95 for share in found.values()), found
    flagged = table.where("kind = 'text'").agg(F.sum(F.size(spans))).first()[0]
    assert flagged < 0.1 * 60 * 20


def test_fingerprints_recover_the_difference(spark):
    lines = [" ".join(words(i, 8)) for i in range(400)]
    texts = [("\n".join(lines[:n]), "\n".join(lines[k:m])) for n, k, m in
             [(0, 0, 0), (1, 0, 1), (1, 1, 2), (9, 2, 12), (60, 50, 120), (300, 1, 400)]]
    table = spark.createDataFrame(texts, "a string, b string")
    a, b = (fingerprints.paragraph_digests(F.col(c)) for c in "ab")
    found = table.select("a", "b", a.alias("x"), b.alias("y")).withColumn("d", fingerprints.differing(F.col("x"), F.col("y")))
    for r in found.collect():
        assert r.d == len(set(r.a.split("\n")) ^ set(r.b.split("\n")))


def test_next_document(docs, empty):
    linked = fingerprints.with_next(docs.select("doc_id", "text"), ["doc_id"]).collect()
    assert {r.doc_id: r.next.doc_id for r in linked} == {i: (i - 1) % 12 for i in range(12)}
    assert fingerprints.with_next(empty, ["doc_id"]).count() == 0


def test_language_model_adds_up_to_one(spark):
    rng = np.random.default_rng(0)
    size = language_model.CONTEXTS
    keys = np.unique(rng.integers(0, 16 * size, 3000).astype(np.uint64))
    counts = rng.geometric(0.3, len(keys)).astype(np.uint32)
    words_, context = np.unique(keys // np.uint64(size)), (keys % np.uint64(size)).astype(int)
    totals = language_model.Totals(int(counts.sum()), len(words_), np.bincount(context, counts, minlength=size), 0.6,
                                   [np.bincount(context, minlength=size).astype(float)], [float(len(words_))])
    for _ in range(language_model.SWEEPS):
        s = language_model.Seating(0, keys.tobytes(), counts.tobytes(), totals)
        totals.tables.append(np.bincount(s.context, s.tables, minlength=size))
        totals.parent_tables.append(s.parent_tables.sum())
    model = language_model.Seating(0, keys.tobytes(), counts.tobytes(), totals)
    for c in (0, int(context[0]), size - 1):
        every = np.append(words_, np.uint64(1 << 40)) * np.uint64(size) + np.uint64(c)  # all words and an unknown one
        assert (10 ** model.log10(every)[0]).sum() == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("discount, pull", [(0.7, 10.0), (0.7, 0.01), (0.4, 3.0), (0.9, 200.0), (0.5, 2000.0)])
def test_drawn_tables_of_many_customers(discount, pull):
    n, rng = 1000, np.random.default_rng(0)
    weight = language_model.log_stirling(discount, n)[n, 1:] + np.arange(1, n + 1) * np.log(pull)
    share = np.exp(weight - weight.max())
    exact = (share * np.arange(1, n + 1)).sum() / share.sum()
    drawn = language_model.draw_tables(np.full(20_000, n), np.full(20_000, pull), discount,
                                       language_model.log_stirling(discount), rng)
    assert drawn.mean() == pytest.approx(exact, rel=0.05)


def test_language_model_base_scores_equal_a_direct_count(docs, rows):
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts = Counter(t for i, text, *_ in rows if i % 3 for t in tokens(text))
    total = sum(counts.values())
    for r in language_model.score_texts(docs.withColumn("train", F.col("doc_id") % 3 != 0), "train").collect():
        own = tokens(rows[r.doc_id][1])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_language_model_knows_its_words_however_tables_are_sent(spark, arrow):
    texts = [(i, " ".join(f"word{i * 7 + k}" for k in range(40))) for i in range(30)]
    # Left to themselves, tables this small share one partition.
    conf = {"spark.sql.execution.arrow.pyspark.enabled": arrow, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("train", F.lit(True))
        scored = language_model.score_texts(docs, "train").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [(r.n_tokens, r.n_known) for r in scored] == [(41, 41)] * 30


def test_language_model_scores(docs, empty):
    scored = language_model.score_texts(docs.withColumn("train", F.col("doc_id") != 2), "train").collect()
    by_id = {r.doc_id: r for r in scored}
    assert len(by_id) == 12 and by_id[3].n_tokens == 1 and by_id[2].n_known == 61
    assert by_id[2].score > by_id[2].base_score  # a copy of a text the model has seen
    assert language_model.score_texts(empty.withColumn("train", F.lit(True)), "train").count() == 0


def test_pieces_round_trip_and_best_score(docs, rows):
    texts = {"▁": -3.0, "▁a": -2.0, "ab": -1.5, "a": -4.0, "b": -4.0, "abab": -4.0, "▁▁": -9.0}
    own = {i: t for i, t in enumerate(texts.items())}
    vocabulary = pieces.build_vocabulary(own, {b: 10 + b for b in range(256)}, 266)
    encoder = pieces.Encoder(vocabulary)

    def best(text):  # every way to cut the text
        if not text:
            return 0.0
        cuts = [texts[p] + best(text[len(p):]) for p in texts if text.startswith(p)]
        return max(cuts + ([] if text[0] in texts else [min(texts.values()) - 10 + best(text[1:])]))

    for text in ("abab ab", "b  a", "aébab", "ba ba\nab"):
        ids = encoder.encode([text])[0]
        whole = sum(vocabulary.score[i] for i in ids if i < 10)
        unknown = sum(1 for c in text if c not in "ab ")
        assert whole + unknown * (min(texts.values()) - 10) == pytest.approx(best("▁" + text.replace(" ", "▁")))
    encoded = pieces.with_pieces(docs, vocabulary).collect()
    assert all(r.pieces.exact for r in encoded)
    assert {r.doc_id for r in encoded if not r.pieces.ids} == {3, 4}
    assert [pieces.decode(np.array(r.pieces.ids, int), vocabulary) for r in sorted(encoded)] == [r[1] or "" for r in rows]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts where two marker words and marks decide the labels."""
    rng, common = random.Random(4), words(8, 200)
    rows = []
    for i in range(900):
        toxic, good = i % 5 == 0, i % 4 != 0
        text = rng.choices(common, k=40) + (["grumblefoo", "snarkbar"][: 1 + i % 2] if toxic else [])
        rows.append((i, " ".join(text) if good else " !! ".join(text), int(toxic), int(good)))
    table = spark.createDataFrame(rows + [(None, "x", 1, 1), (2000, None, None, None)],
                                  "doc_id long, text string, toxic int, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")


def test_toxicity_on_held_out_texts(labelled):
    docs, labels = labelled
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).join(labels, "doc_id").collect()
    held_out = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 3 == 1 and r.toxic is not None]
    assert np.mean([(r.score >= 0.7) == r.toxic for r in held_out]) > 0.97
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.with_toxicity(docs, unlabelled).where("score BETWEEN 0 AND 0.5").count() == docs.count()


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels)).join(labels, "doc_id").collect()
    held_out = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.quality is not None]
    assert np.mean([(r.score >= 0.5) == r.quality for r in held_out]) > 0.97
    nothing = quality.with_quality(docs, quality.fit_quality(docs, labels.limit(0)))
    assert nothing.where("score = 0.5").count() == docs.count()


def test_report_hashes_sorted_items(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", "one two"), ("a", "two")], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    report = {r.doc_id: r for r in decontaminate.contamination_report(spark, str(tmp_path)).collect()}
    assert report[7].items_sha256 == hashlib.sha256(b"a,b").hexdigest() and report[7].contaminated
    assert report[3].n_words == 0 and not report[3].contaminated
