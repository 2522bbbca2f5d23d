"""Score texts with a hierarchical Pitman-Yor language model learnt from part of them.

The model seats words in restaurants. Each preceding word has a restaurant, shared with others only
where a corpus has more words than ``CONTEXTS``. All restaurants share a parent that knows words
without context. A word that opens a new table sends a customer to the parent. Gibbs sweeps
draw anew how many tables each word takes in each restaurant, given all others, and the
predictive probabilities of several sweeps are averaged.

All that concerns a word lies in one of many parts, chosen by the word's hash. Parts are
worked on apart and only exchange totals per restaurant, so a sweep is one pass over the
counts. Where frequent words make a part large, its texts are scored in several groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import fold, text_or_empty, token_hashes
from carelake.session import checkpoint_root, ship_package

CONTEXTS = 1 << 16
SWEEPS, BURN_IN = 4, 1
STRENGTH = 1.0
EXACT_CUSTOMERS = 40
BLOCK_TOKENS = 2_000_000
GROUP_TOKENS = 6_000_000
LEAST_PARTS, PART_CHARACTERS = 64, 64_000_000
END, START = np.uint64(0xE5D), np.uint64(0x57A27)
NO_ID = -(1 << 63)
NOT_BLANK = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)], dtype=np.uint8)
_WORD_BITS = np.uint64(16)  # CONTEXTS is 2 to this power

BLOCK = "part int, slice int, words binary, runs binary, contexts binary, numbers binary, ids binary"


@dataclass
class Totals:
    """What the parts share: tokens, different words, discounts, and per sweep the tables in each restaurant."""
    tokens: int
    words: int
    customers: np.ndarray
    discount: float
    tables: list[np.ndarray] = field(default_factory=list)
    parent_tables: list[float] = field(default_factory=list)


def token_keys(text: str | None) -> np.ndarray:
    """Word and context class of each token, the end of the text included, in one number."""
    words = np.append(token_hashes(text, NOT_BLANK), END)
    context = np.concatenate(([START], words[:-1])) >> np.uint64(64) - _WORD_BITS
    return (words >> _WORD_BITS << _WORD_BITS) | context


def _blocks(parts: int, count: bool, slices: np.ndarray | None = None) -> Callable:
    """Cut (id, text) rows into blocks by part: counts of their tokens, or which document has which."""
    def block(keys: list[np.ndarray], ids: list[int]) -> Iterator[tuple]:
        sizes = [len(k) for k in keys]
        key = np.concatenate(keys)
        if count:
            key, number = np.unique(key, return_counts=True)
        else:
            order = np.argsort(key, kind="stable")
            key, number = key[order], np.repeat(np.arange(len(ids)), sizes)[order]
        word = key >> _WORD_BITS
        part = (word % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[p]:bounds[p + 1]]
            own, runs = np.unique(word[at], return_counts=True)
            here, numbers = (np.empty(0, np.int64), number[at]) if count else np.unique(number[at], return_inverse=True)
            turn = 0 if slices is None else ids[0] % int(slices[p])
            yield (int(p), turn, own.tobytes(), runs.astype(np.uint32).tobytes(),
                   (key[at] % np.uint64(CONTEXTS)).astype(np.uint16).tobytes(), numbers.astype(np.uint32).tobytes(),
                   np.array(ids, np.int64)[here].tobytes())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, ids, held = [], [], 0
        for batch in batches:
            for i, text in zip(batch["id"], batch["text"]):
                keys.append(token_keys(text))
                ids.append(int(i))
                held += len(keys[-1])
                if held >= BLOCK_TOKENS:
                    yield pd.DataFrame(block(keys, ids), columns=[c.split()[0] for c in BLOCK.split(", ")])
                    keys, ids, held = [], [], 0
        if keys:
            yield pd.DataFrame(block(keys, ids), columns=[c.split()[0] for c in BLOCK.split(", ")])
    return cut


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    """(word with context, number) of a block."""
    words = np.repeat(np.frombuffer(row.words, np.uint64), np.frombuffer(row.runs, np.uint32))
    return words << _WORD_BITS | np.frombuffer(row.contexts, np.uint16), np.frombuffer(row.numbers, np.uint32)


def _merge(blocks: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one part."""
    keys, numbers = (np.concatenate(x) for x in zip(*map(_unpack, blocks.itertuples())))
    found, at = np.unique(keys, return_inverse=True)
    counts = np.bincount(at, numbers).astype(np.uint32)
    return pd.DataFrame({"part": [blocks["part"].iloc[0]], "keys": [found.tobytes()], "counts": [counts.tobytes()]})


def log_stirling(discount: float, most: int = EXACT_CUSTOMERS) -> np.ndarray:
    """Log of the weight of all ways to seat c customers at t tables (generalised Stirling numbers)."""
    out = np.full((most + 1, most + 1), -np.inf)
    out[0, 0] = 0
    with np.errstate(divide="ignore"):
        for c in range(1, most + 1):
            t = np.arange(1, c + 1)
            out[c, 1:c + 1] = np.logaddexp(out[c - 1, :c], out[c - 1, 1:c + 1] + np.log(np.maximum(c - 1 - t * discount, 0)))
    return out


def draw_tables(customers: np.ndarray, pull: np.ndarray, discount: float, stirling: np.ndarray,
                rng: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of each word take; ``pull`` is the weight of opening a new one.

    Up to ``EXACT_CUSTOMERS`` this draws from the exact conditional distribution; beyond,
    from a Poisson distribution about its mean. The mean follows from the generating function
    exp(pull * (1 - (1 - x)^discount) / discount) of the seatings, at its saddle point.
    """
    tables = np.minimum(customers, 1).astype(float)
    for c in range(2, EXACT_CUSTOMERS + 1):
        at = np.flatnonzero(customers == c)
        for some in np.array_split(at, len(at) // 100_000 + 1) if len(at) else ():
            weight = stirling[c, 1:c + 1] + np.log(pull[some])[:, None] * np.arange(1, c + 1)
            tables[some] = 1 + np.argmax(weight + rng.gumbel(size=weight.shape), axis=1)
    at = np.flatnonzero(customers > EXACT_CUSTOMERS)
    n, a = customers[at].astype(float), pull[at]
    low, high = np.full(len(at), -300.0), np.zeros(len(at))  # log(1 - x), by bisection
    for _ in range(50):
        middle = (low + high) / 2
        beyond = np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(n / a)
        low, high = np.where(beyond, middle, low), np.where(beyond, high, middle)
    tables[at] = np.clip(1 + rng.poisson(-a * np.expm1(discount * high) / discount), 1, n)
    return tables


class Seating:
    """The restaurants of one part, replayed up to the last sweep whose totals are known."""

    def __init__(self, part: int, keys: bytes, counts: bytes, totals: Totals):
        self.keys = np.frombuffer(keys, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.context = (self.keys % np.uint64(CONTEXTS)).astype(np.int64)
        self.words, self.word = np.unique(self.keys >> _WORD_BITS, return_inverse=True)
        self.word_counts = np.bincount(self.word, self.counts, minlength=len(self.words))
        self.totals, d = totals, totals.discount
        rng, stirling = np.random.default_rng(part), log_stirling(d)
        tables = np.ones(len(self.keys))
        sent = np.bincount(self.word, tables, minlength=len(self.words))  # customers of the parent
        parent_tables = np.minimum(sent, 1)
        self.kept: list[tuple[np.ndarray, np.ndarray, float, np.ndarray]] = []
        for sweep, (in_all, parents) in enumerate(zip(totals.tables, totals.parent_tables)):
            rest = (STRENGTH + d * parents) / (totals.words + 1)
            prior = (sent - d * parent_tables + rest) / (STRENGTH + in_all.sum())
            if sweep > BURN_IN:
                self.kept.append((tables, prior, rest / (STRENGTH + in_all.sum()), in_all))
            if sweep < SWEEPS:
                tables = draw_tables(self.counts, (STRENGTH + d * in_all[self.context]) * prior[self.word], d, stirling, rng)
                sent = np.bincount(self.word, tables, minlength=len(self.words))
                parent_tables = draw_tables(sent.astype(np.int64), np.full(len(sent), rest), d, stirling, rng)
        self.tables, self.parent_tables = tables, parent_tables

    def log10(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Averaged log10 probability of each token, and the count of its word."""
        t, word, context = self.totals, keys >> _WORD_BITS, (keys % np.uint64(CONTEXTS)).astype(np.int64)
        if not len(self.keys):
            return np.full(len(keys), -np.log10(t.words + 1)), np.zeros(len(keys))
        w = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        pair = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known, met = self.words[w] == word, self.keys[pair] == keys
        total = np.zeros(len(keys))
        for tables, prior, unseen, in_all in self.kept:
            own = np.where(met, (self.counts - t.discount * tables)[pair], 0)
            back = (STRENGTH + t.discount * in_all)[context] * np.where(known, prior[w], unseen)
            total += (own + back) / (STRENGTH + t.customers[context])
        return np.log10(total / len(self.kept)), np.where(known, self.word_counts[w], 0)


def _tables_by_context(totals: Totals) -> Callable:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(CONTEXTS + 1)
        for batch in batches:
            for row in batch.itertuples():
                s = Seating(row.part, row.keys, row.counts, totals)
                sums += np.append(np.bincount(s.context, s.tables, minlength=CONTEXTS), s.parent_tables.sum())
        yield pd.DataFrame({"context": np.arange(CONTEXTS + 1), "tables": sums})
    return count


def _first_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per context its tokens and pairs, those seen once and twice for the discount, and a share of the words."""
    sums, words = np.zeros((4, CONTEXTS)), 0
    for batch in batches:
        for row in batch.itertuples():
            keys, n = np.frombuffer(row.keys, np.uint64), np.frombuffer(row.counts, np.uint32)
            context = (keys % np.uint64(CONTEXTS)).astype(np.int64)
            words += len(np.unique(keys >> _WORD_BITS))
            for total, weight in zip(sums, (n, n > 0, n == 1, n == 2)):
                total += np.bincount(context, weight, minlength=CONTEXTS)
    yield pd.DataFrame({"context": np.arange(CONTEXTS), "n": sums[0], "pairs": sums[1], "words": words / CONTEXTS,
                        "once": sums[2], "twice": sums[3]})


def _sum_counts(counts: pd.Series) -> pd.Series:
    return counts.map(lambda b: float(np.frombuffer(b, np.uint32).sum()))


def score_texts(docs: DataFrame, train: str) -> DataFrame:
    """Per doc_id: n_tokens, n_known, train_tokens, base_score and score (both log10 probabilities).

    The model learns from rows where the boolean column ``train`` is true. Rows that share
    a doc_id count as one document, those without one too; an empty text is its end alone.
    Without any training text all words are equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty().alias("text"), train)
    length = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # Each document gets a sum from every part that holds a word of it: never more rows than it has tokens.
    # Parts are as many at every size until memory asks for more.
    parts = max(LEAST_PARTS, length // PART_CHARACTERS + 1)
    counts = (texts.where(train).select("id", "text").mapInPandas(_blocks(parts, count=True), BLOCK)
              .groupBy("part").applyInPandas(_merge, "part int, keys binary, counts binary").checkpoint())
    first = (counts.mapInPandas(_first_totals, "context int, n double, pairs double, words double, once double, twice double")
             .groupBy("context").agg(*[F.sum(c).alias(c) for c in ("n", "pairs", "words", "once", "twice")])
             .toPandas().set_index("context").reindex(range(CONTEXTS), fill_value=0.0))  # one row per context class
    once, twice = first["once"].sum(), first["twice"].sum()
    totals = Totals(int(first["n"].sum()), round(first["words"].sum()), first["n"].to_numpy(),
                    float(np.clip(once / max(1.0, once + 2 * twice), 0.1, 0.95)),
                    [first["pairs"].to_numpy()], [float(first["words"].sum())])
    for _ in range(SWEEPS):
        drawn = (counts.mapInPandas(_tables_by_context(totals), "context int, tables double").groupBy("context")
                 .agg(F.sum("tables").alias("tables")).toPandas().set_index("context")["tables"]
                 .reindex(range(CONTEXTS + 1), fill_value=0.0).to_numpy())
        totals.tables.append(drawn[:-1])
        totals.parent_tables.append(float(drawn[-1]))

    # Parts with more tokens than one group should hold are scored in slices, each beside the same counts.
    tokens = F.pandas_udf(_sum_counts, "double")
    sized = counts.withColumn("slices", F.floor(tokens("counts") * 1.5 / GROUP_TOKENS).cast("int") + 1)
    sizes = np.ones(parts, np.int64)
    for part, n in sized.select("part", "slices").toLocalIterator():  # one number per part
        sizes[part] = n
    blocks = texts.select("id", "text").mapInPandas(_blocks(parts, count=False, slices=sizes), BLOCK)
    shared = spark.sparkContext.broadcast(totals)

    def score(own: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        t, out = shared.value, []
        part, keys, counts = (own["part"].iloc[0], own["keys"].iloc[0], own["counts"].iloc[0]) if len(own) else (0, b"", b"")
        seating = Seating(int(part), keys or b"", counts or b"", t)
        for row in blocks.itertuples():
            tokens, doc = _unpack(row)
            ids = np.frombuffer(row.ids, np.int64)
            log, n = seating.log10(tokens)
            base = np.log10((n + 0.5) / (t.tokens + 0.5 * (t.words + 1)))
            out.append(pd.DataFrame({"id": ids, "n_tokens": np.bincount(doc, minlength=len(ids)),
                                     "n_known": np.bincount(doc, n > 0, minlength=len(ids)).astype(np.int64),
                                     "base_score": np.bincount(doc, base, minlength=len(ids)),
                                     "score": np.bincount(doc, log, minlength=len(ids))}))
        kinds = {"id": np.int64, "n_tokens": np.int64, "n_known": np.int64, "base_score": float, "score": float}
        return pd.concat(out) if out else pd.DataFrame({k: np.empty(0, v) for k, v in kinds.items()})

    # Part and slice are int on both sides: equal keys of other types would land in different partitions.
    model = sized.select("part", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "keys", "counts")
    scored = (model.groupBy("part", "slice").cogroup(blocks.groupBy("part", "slice"))
              .applyInPandas(score, "id long, n_tokens long, n_known long, base_score double, score double"))
    return (scored.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_tokens", "n_known",
                    F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").withColumn("train", fold("doc_id", 5) != 1)
    scores = score_texts(docs, "train")
    return scores.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
