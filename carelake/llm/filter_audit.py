"""How text filters interact: what each removes, in every order they could run in.

With several filters, how much one removes depends on those before it. All that is needed to
tell is how many documents fail each *combination* of filters, so Spark counts those and
everything else follows from 32 numbers per part of the collection. A coalition's worth is the number
of documents that its filters remove together. The Hart-Mas-Colell potential of a coalition
follows from those of the coalitions one filter smaller, and a filter's fair share (Shapley)
is the potential of all filters less the potential of all others.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import text_or_empty

FILTERS = "ABCDE"
COPY_FILTER = "E"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters that look at it alone.

    A: under 200 words. B: under half of its words are different. C: over 3 % capital
    letters A-Z. D: holds one of the marks ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.char_length(text),
            "D": text.rlike(r"[#$%&*|]")}


def coalition_worths(counts: np.ndarray) -> np.ndarray:
    """Documents that fail at least one filter of each coalition, from counts by exact combination."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets[None, :]) > 0) @ counts


def potentials(worths: np.ndarray, filters: int) -> list[int]:
    """The potential of each coalition, times filters! so that it stays whole."""
    out = [0] * len(worths)
    for coalition in range(1, len(worths)):
        members = [1 << i for i in range(filters) if coalition >> i & 1]
        smaller = sum(out[coalition ^ m] for m in members)
        out[coalition] = (math.factorial(filters) * int(worths[coalition]) + smaller) // len(members)
    return out


def audit_orders(part: str, documents: np.ndarray, good: np.ndarray, toxic: np.ndarray,
                 filters: str = FILTERS) -> pd.DataFrame:
    """One row per order and step, from counts by combination of failed filters (bit i: filter i)."""
    removed, good_removed, toxic_removed = map(coalition_worths, (documents, good, toxic))
    potential, everyone = potentials(removed, len(filters)), len(documents) - 1
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            bit, after = 1 << i, before | 1 << i
            here = removed[after] - removed[before]
            rows.append((part, "".join(filters[j] for j in order), step, documents.sum() - removed[after], here,
                         removed[bit] - here, documents[bit], good_removed[after] - good_removed[before],
                         toxic_removed[after] - toxic_removed[before], potential[everyone] - potential[everyone ^ bit]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id") -> DataFrame:
    """Audit the filters A to E over ``docs``, apart for each value of ``part``; see ``text_failures``.

    E fails a document whose text a document with a smaller key also has, in any part. NULL
    texts count as empty, a NULL part as '', and a NULL key comes before all others. Rows that
    share key and text are not copies of each other. A document is good or toxic if any of its
    labels says so; without a label it is neither. An empty table gives no rows.
    """
    text = text_or_empty()
    bits = reduce(lambda a, b: a + b, [F.when(fails, 1 << FILTERS.index(name)).otherwise(0)
                                       for name, fails in text_failures(text).items()])
    seen = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       bits.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    kinds = ["digest", "part", "fails", "good", "toxic"]
    per_document = (seen.join(marks, "key", "left").fillna(False, ["good", "toxic"])
                    .groupBy("key", *kinds).agg(F.count(F.lit(1)).alias("n")))
    # Copies share a digest. Each kind of copy is one row before they meet, so no text is too common.
    per_kind = per_document.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct("key", "n")).alias("first"))
    first = per_kind.groupBy("digest").agg(F.min("first")["key"].alias("first_key"))
    counted = per_kind.join(first, "digest").select("part", "fails", "good", "toxic", "n", F.when(
        F.col("first.key").eqNullSafe(F.col("first_key")), F.col("first.n")).otherwise(0).alias("originals"))
    copy_bit = 1 << FILTERS.index(COPY_FILTER)
    combinations = (counted.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("fails"), F.col("originals").alias("n")),
        F.struct((F.col("fails") + copy_bit).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))).alias("c"))
        .groupBy("part", "c.fails").agg(F.sum("c.n").alias("n"), *[
            F.sum(F.when(F.col(c), F.col("c.n")).otherwise(0)).alias(c) for c in ("good", "toxic")]))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:  # at most 32 rows to a part
        counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
        counts[:, rows["fails"]] = rows[["n", "good", "toxic"]].to_numpy().T
        return audit_orders(rows["part"].iloc[0], *counts)

    return combinations.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from ``documents`` in each language, in all 120 orders."""
    return filter_interactions(spark.read.parquet(f"{root}/documents.parquet"),
                               spark.read.parquet(f"{root}/labels.parquet"))
