"""Group documents whose texts are copies or near copies of each other.

Two texts are near copies when at least ``SIMILARITY`` of their runs of five words are
shared (Jaccard). Candidates come from ProbMinHash signatures: every shingle arrives at
random registers at exponentially distributed times, and each register keeps its first
arrival. All shingles weigh the same, however often the text repeats them, because the
comparison that follows does not count repeats either. A shingle is dropped as soon as
its next arrival would come too late for every register. Texts that agree on a whole
band of registers are compared word for word, first with a few leaders of their band,
so that a group of a million copies costs a million comparisons and not their square.
Texts whose bands still hold several classes are then compared with every text of another
class that shares one of their rarest shingles. No near copy can lack such a shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import mix, shingles, text_or_empty, token_hashes
from carelake.session import checkpoint_root, ship_package

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6  # a pair at 0.8 shares a band with probability 0.9993
BLOCK_SHINGLES = 200_000  # signed together
BROADCAST_IDS = 1_000_000  # 8 MB of ids
TURNS = 2  # comparisons with leaders, before all that is left is compared
COUNTERS = 1 << 20  # shingles share counters; this affects only the order in which they are tried


def prob_minhash(hashes: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS,
                 sizes: list[int] | None = None) -> np.ndarray:
    """The shingle that reaches each register first; two texts agree on one with their probability Jaccard.

    ``sizes`` says how many of the shingles belong to each text, where there are several;
    the result has one row per text.
    """
    sizes = [len(hashes)] if sizes is None else sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.full((len(sizes), registers), np.inf)
    winner = np.zeros((len(sizes), registers), np.uint64)
    time, turn = np.zeros(len(hashes)), 0
    while len(hashes):
        turn += 1
        draw = mix(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        at = text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first.reshape(-1), at, time)
        won = time == first.reshape(-1)[at]
        winner.reshape(-1)[at[won]] = hashes[won]
        alive = time < first.max(axis=1)[text]
        hashes, weights, time, text = hashes[alive], weights[alive], time[alive], text[alive]
    return winner


def band_keys(found: list[np.ndarray]) -> list[list[int]]:
    """One key per band of each text's signature, from its different shingles; none for a text without words."""
    if not found:
        return []
    hashes, sizes = np.concatenate(found), [len(h) for h in found]
    signatures = prob_minhash(hashes, np.ones(len(hashes)), sizes=sizes).reshape(-1, BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x100000001B3) + signatures[:, :, i])
    return [k if n else [] for k, n in zip(keys.view(np.int64).tolist(), sizes)]


def _band_column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        keys, found, held = [], [], 0
        for text in batch:
            found.append(np.unique(shingles(token_hashes(text), WORDS)))
            held += len(found[-1])
            if held >= BLOCK_SHINGLES:
                keys += band_keys(found)
                found, held = [], 0
        yield pd.Series(keys + band_keys(found), dtype=object)


def _similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    last, kept = None, np.empty(0, np.uint64)
    for left, right in batches:
        out = []
        for a, b in zip(left, right):
            if a != last:
                last, kept = a, np.unique(shingles(token_hashes(a), WORDS))
            other = np.unique(shingles(token_hashes(b), WORDS))
            common = len(np.intersect1d(kept, other, assume_unique=True))
            out.append(common >= SIMILARITY * (len(kept) + len(other) - common))
        yield pd.Series(out, dtype=bool)


def _count_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(counts, (np.unique(shingles(token_hashes(text), WORDS)) % np.uint64(COUNTERS)).astype(np.int64), 1)
    at = np.flatnonzero(counts)
    yield pd.DataFrame({"counter": at, "n": counts[at]})


def _pack_counts(part: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros(COUNTERS // 256, np.int64)
    counts[part["counter"] // 256] = part["n"]
    return pd.DataFrame({"part": part["part"].iloc[:1], "counts": [counts.tobytes()]})


def rarest(own: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's rarest shingles and their places in its order of rarity.

    There are so many that a near copy, which shares at least ``SIMILARITY`` of them, has one of
    them among its own rarest. ``counts`` gives the order; shingles of one text only are left out.
    """
    often = counts[(own % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((own, often))[:len(own) - math.ceil(SIMILARITY * len(own) - 1e-6) + 1]
    kept = np.flatnonzero(often[order] > 1)
    return own[order[kept]], kept


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b), as (node, class_id).

    Alternates the large-star and small-star steps, which point every node at the
    smallest neighbour known so far, until no link changes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("class_id"))
        before = state


def _new_pairs(banded: DataFrame, tried: DataFrame, turn: int) -> DataFrame:
    """Pair each (node, band, class_id) with the leaders of its band that are in other classes.

    Pairs in ``tried`` are left out. In the first turn one leader is the same in all bands where it occurs, so that small groups
    need few comparisons; all others differ from band to band and from turn to turn.
    """
    order = [F.xxhash64("node"), F.xxhash64("node", "band")] if turn == 0 else \
        [F.xxhash64("node", "band", F.lit(turn), F.lit(i)) for i in range(4)]
    first = [F.min(F.struct(o.alias("o"), "node", "class_id")).alias(f"l{i}") for i, o in enumerate(order)]
    leaders = (banded.groupBy("band").agg(F.count("*").alias("n"), *first).where("n > 1")
               .select("band", F.explode(F.array_distinct(F.array(*[
                   F.struct(f"l{i}.node", f"l{i}.class_id") for i in range(len(order))]))).alias("leader")))
    return (banded.join(leaders, "band").where("class_id <> leader.class_id")
            .select(F.greatest("node", "leader.node").alias("a"), F.least("node", "leader.node").alias("b"))
            .distinct().join(tried, ["a", "b"], "left_anti").checkpoint())


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are near copies, found by comparing their shingles."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    # Where the ids fit in memory, only texts that some pair needs are moved; else all are, to find them.
    few = needed.count() <= BROADCAST_IDS
    wanted = texts.join(F.broadcast(needed) if few else needed, "doc_id", "left_semi")
    similar = F.pandas_udf(_similar, "boolean")
    return (pairs.join(wanted.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(wanted.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(similar("text_b", "text_a")).select("a", "b"))


def _rare_pairs(nodes: DataFrame, texts: DataFrame, tried: DataFrame) -> DataFrame:
    """All pairs of ``nodes`` (node, class_id) in different classes that can be near copies, without those in ``tried``."""
    spark = nodes.sparkSession
    sized = nodes.join(nodes.groupBy("class_id").agg(F.count("*").alias("n")), "class_id")
    few = nodes.count() <= BROADCAST_IDS
    own = texts.withColumnRenamed("doc_id", "node").join(F.broadcast(sized) if few else sized, "node")
    total = own.select("text").mapInPandas(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    # Packed on the executors: 256 rows of 32 KB at any size of input.
    packed = total.withColumn("part", F.col("counter") % 256).groupBy("part").applyInPandas(_pack_counts, "part long, counts binary")
    counts = np.zeros((COUNTERS // 256, 256), np.int64)
    for part, column in packed.collect():
        counts[:, part] = np.frombuffer(column, np.int64)
    counts = counts.reshape(-1)
    shared = spark.sparkContext.broadcast(counts)

    def rare(batch: pd.Series) -> pd.DataFrame:
        own = [np.unique(shingles(token_hashes(t), WORDS)) for t in batch]
        found = [rarest(o, shared.value) for o in own]
        return pd.DataFrame({"size": [len(o) for o in own], "keys": [k.view(np.int64) for k, _ in found],
                             "places": [p for _, p in found]})

    found = F.pandas_udf(rare, "size int, keys array<long>, places array<int>")("text")
    keyed = (own.select("node", "class_id", "n", found.alias("rare"))
             .select("node", "class_id", "n", "rare.size", F.explode(F.arrays_zip("rare.keys", "rare.places")).alias("k"))
             .select("node", "class_id", "n", "size", F.col("k.keys").alias("key"), F.col("k.places").alias("place")))
    keyed = keyed.checkpoint()
    # Of two classes, one is not the key's largest: its texts meet all others, and a large class never meets itself.
    mixed = (keyed.groupBy("key").agg(F.max(F.struct("n", "class_id"))["class_id"].alias("largest"),
                                      F.min("class_id").alias("x"), F.max("class_id").alias("y"))
             .where("x <> y").select("key", "largest"))
    left = keyed.join(mixed, "key").where("class_id <> largest").select(
        *[F.col(c).alias(f"other_{c}") for c in ("key", "node", "class_id", "size", "place")])
    # What both can still share from this shingle on must reach what near copies of their sizes share.
    least = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) - 1e-6
    possible = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) >= least
    return (keyed.join(left, (F.col("key") == F.col("other_key")) & (F.col("class_id") != F.col("other_class_id")) & possible)
            .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"))
            .distinct().join(tried, ["a", "b"], "left_anti").checkpoint())


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, class_id) after joining those that ``links`` (a, b) connect."""
    for end in ("a", "b"):
        links = (links.join(classes.withColumnRenamed("node", end), end, "left")
                 .withColumn(end, F.coalesce("class_id", end)).drop("class_id"))
    moved = connected(links)
    old = classes.join(moved.select(F.col("node").alias("class_id"), F.col("class_id").alias("least")), "class_id", "left")
    return old.select("node", F.coalesce("least", "class_id").alias("class_id")).unionByName(moved).checkpoint()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and class_id, the smallest doc_id among its copies and near copies.

    Equal texts always share a class, empty and NULL ones too; a text without words is
    in a class only with equal texts. Rows that share a doc_id count as one document, and
    rows without one are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    bands = F.pandas_udf(_band_column, "array<long>")
    text = text_or_empty()
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", text.alias("text"))
    signed = texts.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"),
                          bands("text").alias("bands")).checkpoint()
    # One row per different text, however many copies it has.
    copies = signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    copies = copies.checkpoint()
    # Rows that share a doc_id tie their texts together.
    members = signed.join(copies.drop("bands"), ["h1", "h2"]).select("doc_id", "node").distinct()
    links = (members.join(_repeated(signed), "doc_id", "left_semi").where("doc_id <> node")
             .select(F.col("doc_id").alias("a"), F.col("node").alias("b"))).checkpoint()
    open_bands = copies.select("node", F.explode("bands").alias("band"), F.col("node").alias("class_id"))
    classes, tried = connected(links), links.limit(0)
    for turn in range(TURNS):
        pairs = _new_pairs(open_bands, tried, turn)
        tried = tried.unionByName(pairs)
        found = _similar_pairs(pairs, texts).checkpoint()
        classes = _joined(classes, found)
        # Go on, with other leaders, where a band still holds several classes.
        nodes = open_bands.drop("class_id").join(classes, "node", "left").withColumn("class_id", F.coalesce("class_id", "node"))
        several = nodes.groupBy("band").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).where("x <> y")
        open_bands = nodes.join(several.select("band"), "band", "left_semi").checkpoint()
    # Leaders miss texts that have few partners in a crowded band: compare all that is left there.
    left = open_bands.select("node", "class_id").distinct().checkpoint()
    if not left.isEmpty():
        classes = _joined(classes, _similar_pairs(_rare_pairs(left, texts, tried), texts).checkpoint())
    return (members.join(classes, "node", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "node")).alias("class_id")))


def _repeated(signed: DataFrame) -> DataFrame:
    """Ids that occur with more than one text."""
    return signed.groupBy("doc_id").agg(F.min("h1").alias("x"), F.max("h1").alias("y")).where("x <> y").select("doc_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of its copies and near copies."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id. Rows without an id stay."""
    classes = near_duplicate_classes(docs)
    dropped = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
