"""Toxicity scores from a classifier that learns from toxic and unlabelled text only.

Confirmed toxic documents are the positives. Everything else is unlabelled, not
clean: the training risk subtracts the share of toxic text hidden in it (the class
prior) and is kept from going below zero, which would mean overfitting
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import fold, fresh_name, text_or_empty, token_hashes
from carelake.session import ship_package

SLOTS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def word_slots(text: str | None) -> np.ndarray:
    """The distinct hashed words of a text, as positions in the weight vector."""
    return np.unique(token_hashes(text) % np.uint64(SLOTS)).astype(np.int32)


def _slots_column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda t: word_slots(t).tobytes())


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
          epochs: int = 30, batch: int = 512, rate: float = 0.05, decay: float = 1e-6,
          least_share: float = 0.01, least_purity: float = 0.4, seed: int = 7) -> ToxicityModel:
    """Fit a linear model by the non-negative risk ``prior*R+(p) + max(0, R-(u) - prior*R-(p))``.

    A word counts once per text, scaled by its log ratio between the two sets; words in
    under ``least_share`` of the toxic texts are left out, as they mostly mark copies of one text. Without positives or unlabelled
    texts the model gives every text the prior.
    """
    prior = float(np.clip(prior, 1e-4, 0.99))
    bias = float(np.log(prior / (1 - prior)))
    weights = np.zeros(SLOTS)
    if not positive or not unlabelled:
        return ToxicityModel(weights.astype(np.float32), bias)
    count = lambda rows: np.bincount(np.concatenate(rows), minlength=SLOTS).astype(float)
    in_p, in_u = count(positive), count(unlabelled)
    ratio = np.log((in_p + 1) / (len(positive) + 2)) - np.log((in_u + 1) / (len(unlabelled) + 2))
    # By the prior, ``least_purity`` of the texts with a kept word are toxic at least, chance allowed for.
    # A text without any kept word has nothing to be judged by but the prior.
    spread = np.sqrt(1 / (in_p + 1) + 1 / (in_u + 1))
    kept = (in_p >= max(3, least_share * len(positive))) & (ratio - 2 * spread > np.log(max(1.5, least_purity / prior)))
    scale = np.where(kept, ratio, 0)
    rng = np.random.default_rng(seed)
    first, second = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    state, step = np.append(np.ones(SLOTS), bias), 0
    rows = {1: [r[kept[r]] for r in positive], 0: [r[kept[r]] for r in unlabelled]}

    def margin(part: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.repeat(np.arange(len(part)), [len(r) for r in part])
        slots = np.concatenate(part).astype(np.int64)
        return np.bincount(at, state[slots] * scale[slots], minlength=len(part)) + state[-1], at, slots

    def slope(per_row: np.ndarray, at: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(slots, per_row[at] * scale[slots], minlength=SLOTS), per_row.sum())

    steps = max(1, len(unlabelled) // batch)
    for _ in range(epochs * steps):
        some = {k: [rows[k][i] for i in rng.integers(0, len(rows[k]), min(batch, len(rows[k])))] for k in rows}
        zp, at_p, slots_p = margin(some[1])
        zu, at_u, slots_u = margin(some[0])
        # Sigmoid loss, bounded so that single texts can't outweigh the correction by the prior.
        dp, du = _sigmoid(zp) * _sigmoid(-zp) / len(zp), _sigmoid(zu) * _sigmoid(-zu) / len(zu)
        as_clean = _sigmoid(zu).mean() - prior * _sigmoid(zp).mean()
        g_toxic = -prior * slope(dp, at_p, slots_p)
        g_clean = slope(du, at_u, slots_u) + g_toxic
        grad = g_toxic + g_clean if as_clean >= 0 else -g_clean
        grad[:-1] += decay * state[:-1]
        step += 1
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad * grad
        state -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel((state[:-1] * scale).astype(np.float32), float(state[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out_fold: int = 1, folds: int = 3,
                 max_positive: int = 6000, max_unlabelled: int = 12000) -> ToxicityModel:
    """Learn from ``labels.toxic``, leaving out the documents of the held-out fold.

    At most ``max_positive`` toxic and ``max_unlabelled`` other documents are used,
    picked by a hash of their id; only their hashed words reach the driver. The class
    prior is the toxic share of the labels. Rows without an id or a label are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
             .where(F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
             .where(fold("id", folds) != held_out_fold))
    n, toxic = known.agg(F.count("*"), F.sum("toxic")).first()
    order = F.xxhash64("id")
    toxic_ids = known.where("toxic = 1").select("id").distinct()
    # The unlabelled set is drawn from all documents alike, toxic ones included.
    any_ids = (docs.select(F.col("doc_id").alias("id")).where("id IS NOT NULL")
               .where(fold("id", folds) != held_out_fold).distinct())
    picked = (toxic_ids.orderBy(order, "id").limit(max_positive).withColumn("set", F.lit(1))
              .unionByName(any_ids.orderBy(order, "id").limit(max_unlabelled).withColumn("set", F.lit(0)))
              .groupBy("id").agg(F.collect_list("set").alias("sets")))
    slots = F.pandas_udf(_slots_column, "binary")
    sample = (docs.select(F.col("doc_id").alias("id"), text_or_empty().alias("text"))
              .join(F.broadcast(picked), "id")  # at most max_positive + max_unlabelled ids
              .select("sets", slots("text").alias("slots")).toLocalIterator())
    rows: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for sets, data in sample:
        for k in sets:
            rows[k].append(np.frombuffer(data, np.int32))
    return train(rows[1], rows[0], (toxic or 0) / n if n else 0.1)


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; an empty text gets the bias alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for batch in texts:
            yield pd.Series(_sigmoid(np.array([known.weights[word_slots(t)].sum(dtype=float) for t in batch])
                                     + known.bias), dtype=float)

    return docs.withColumn(name, F.pandas_udf(score, "double")(text_or_empty()))


THRESHOLD = 0.7


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic; columns stay as they are."""
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    score = fresh_name(docs, "toxicity")
    return with_toxicity(docs, model, score).where(F.col(score) < THRESHOLD).drop(score)
