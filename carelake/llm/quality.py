"""Quality scores from a logistic regression over hashed word n-grams.

Training follows the regularised leader (FTRL-Proximal): each coordinate keeps the
sum of its past gradients and gets the weight that would have been best so far under
an L1 and an L2 penalty, so n-grams that never helped keep a weight of exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import WORDS_AND_MARKS, fold, text_or_empty, token_hashes
from carelake.session import ship_package

SLOTS = 1 << 20


def ngram_vector(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: counts of its words, mark runs and neighbouring pairs, at length 1."""
    words = token_hashes(text, WORDS_AND_MARKS)
    pairs = words[:-1] * np.uint64(0x100000001B3) + words[1:]
    slots, n = np.unique(np.concatenate((words, pairs)) >> np.uint64(44), return_counts=True)
    return slots.astype(np.int32), (n / max(1.0, np.sqrt((n.astype(float)**2).sum()))).astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, alpha: float = 2.0,
          beta: float = 1.0, l1: float = 0.3, l2: float = 0.1) -> np.ndarray:
    """Weights, the bias last, after ``epochs`` passes over (slots, values, label) rows in their order."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    penalty = np.append(np.full(SLOTS, l1), 0)  # the bias is free

    def leader(at: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(0, np.abs(z[at]) - penalty[at])
        return -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for slots, values, label in rows:
            at, x = np.append(slots, SLOTS), np.append(values, 1.0)
            w = leader(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return leader(slice(None)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5,
                max_texts: int = 16000) -> np.ndarray:
    """Learn from ``labels.quality`` outside the held-out fold.

    At most ``max_texts`` labelled documents are used, picked and ordered by a hash of
    their id; only their hashed n-grams reach the driver. Rows without an id or a
    label are ignored; with none left, every text scores one half.
    """
    ship_package(docs.sparkSession)
    picked = (labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).where(fold("id", folds) != held_out_fold)
              .groupBy("id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_texts))

    def vectors(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [ngram_vector(t) for t in batch]
            yield pd.DataFrame({"slots": [s.tobytes() for s, _ in found], "values": [v.tobytes() for _, v in found]})

    vector = F.pandas_udf(vectors, "slots binary, values binary")
    sample = (docs.select(F.col("doc_id").alias("id"), text_or_empty().alias("text"))
              .join(F.broadcast(picked), "id")  # at most max_texts ids
              .select(F.xxhash64("id").alias("place"), "id", "label", vector("text").alias("v")))
    rows = [(r.place, r.id, np.frombuffer(r.v.slots, np.int32), np.frombuffer(r.v["values"], np.float32), r.label)
            for r in sample.toLocalIterator()]
    rows.sort(key=lambda r: r[:2])
    return train([r[2:] for r in rows])


def with_quality(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; an empty text gets the bias alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for batch in texts:
            z = np.array([w[s] @ v for s, v in map(ngram_vector, batch)], dtype=float) + w[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))), dtype=float)

    return docs.withColumn(name, F.pandas_udf(score, "double")(text_or_empty()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    weights = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_quality(docs, weights).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
