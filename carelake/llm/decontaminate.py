"""Find benchmark passages inside documents, word for word.

A benchmark item is cut into windows of consecutive words. A document can only hold
a window if it holds the window's rarest word, so that one word is enough as a join
key: each of its occurrences gives the only place where the window could start, the
window must fit between the text's ends from there, and then all its words are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import WORDS_ONLY, fresh_name, text_or_empty
from carelake.session import checkpoint_root, ship_package

WINDOW = 13
BLOCK_WINDOWS = 200_000


@dataclass
class Passages:
    """The windows of one block of benchmark items, as word numbers."""
    numbers: dict[bytes, int] = field(default_factory=dict)
    items: dict[bytes, set[str | None]] = field(default_factory=lambda: defaultdict(set))
    # By key word: where in the window it stands, and how long the window is.
    places: dict[int, set[tuple[int, int]]] = field(default_factory=lambda: defaultdict(set))

    def add(self, item_id: str | None, text: str | None, size: int) -> None:
        words = text_words(text)
        ids = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int32)
        for i in range(max(1, len(ids) - size + 1) if len(ids) else 0):
            self.items[ids[i:i + size].tobytes()].add(item_id)

    def key_by_rarity(self, counts: np.ndarray) -> None:
        for window in self.items:
            ids = np.frombuffer(window, np.int32)
            at = int(np.lexsort((ids, counts[ids]))[0])
            self.places[int(ids[at])].add((at, len(ids)))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORDS_ONLY).split()


def word_numbers(text: str | None, numbers: dict[bytes, int]) -> np.ndarray:
    """The text's words as numbers, -1 for words outside ``numbers``."""
    words = text_words(text)
    return np.fromiter((numbers.get(w, -1) for w in words), np.int32, len(words))


def find_passages(ids: np.ndarray, passages: Passages, is_key: np.ndarray) -> tuple[np.ndarray, set[str | None]]:
    """Which words lie inside an occurrence of a window, and the items whose windows occur."""
    hit, items = np.zeros(len(ids) + 1, np.int32), set()
    for at in np.flatnonzero(is_key[ids]):
        for before, length in passages.places[int(ids[at])]:
            start = at - before
            if start >= 0 and start + length <= len(ids):
                found = passages.items.get(ids[start:start + length].tobytes())
                if found:
                    hit[start] += 1
                    hit[start + length] -= 1
                    items |= found
    return np.cumsum(hit[:-1]) > 0, items


def _blocks(benchmark: DataFrame, size: int, most: int) -> Iterator[Passages]:
    block = Passages()
    for item_id, text in (benchmark.select(F.col("item_id").cast("string"), text_or_empty())
                          .toLocalIterator()):
        block.add(item_id, text, size)
        if len(block.items) >= most:
            yield block
            block = Passages()
    yield block


def _count_words(docs: DataFrame, passages: Passages) -> np.ndarray:
    """How often each word of the block occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(passages.numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(word_numbers(text, shared.value) + 1, minlength=len(total))
        seen = np.flatnonzero(total[1:])
        yield pd.DataFrame({"word": seen, "n": total[1:][seen]})

    counts = np.zeros(len(passages.numbers), np.int64)
    per_word = docs.select(text_or_empty().alias("text")).mapInPandas(count, "word long, n long").groupBy("word")
    for word, n in per_word.agg(F.sum("n")).toLocalIterator():  # at most one row per word of the block
        counts[word] = n
    return counts


def _matcher(shared: Broadcast) -> Callable:
    """A function for Spark that adds what one block of passages finds to what earlier blocks found."""
    def match(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        known = Passages(*shared.value)
        is_key = np.zeros(len(known.numbers) + 1, bool)  # the last slot is for -1
        is_key[list(known.places)] = True
        for texts, before in batches:
            rows = []
            for text, marks, listed in zip(texts, before["marks"], before["items"]):
                hit, items = find_passages(word_numbers(text, known.numbers), known, is_key)
                if marks:
                    hit |= np.unpackbits(np.frombuffer(marks, np.uint8), count=len(hit)).astype(bool)
                items = {i for i in items if i is not None}.union(() if listed is None else listed)
                rows.append((len(hit), int(hit.sum()), sorted(items), np.packbits(hit).tobytes() if hit.any() else b""))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "marks"])

    return match


def with_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                  block_windows: int = BLOCK_WINDOWS, name: str = "passages") -> DataFrame:
    """``docs`` with a struct of n_words, n_hit and the sorted item ids found in each whole text.

    A text without words has neither hits nor items. Items of fewer than ``size`` words
    are one window, items without words never match, repeated items count once, and an
    item without an id marks words but is not listed. The benchmark is sent to the
    executors in blocks of about ``block_windows`` windows; each further block is one
    more pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out, earlier = docs, None
    for passages in _blocks(benchmark, size, block_windows):
        passages.key_by_rarity(_count_words(docs, passages))
        shared = spark.sparkContext.broadcast((passages.numbers, dict(passages.items), dict(passages.places)))
        if earlier:
            checkpoint_root(spark)
            out = out.checkpoint()  # so that only one block is in an executor's memory

        column = F.pandas_udf(_matcher(shared), "n_words long, n_hit long, items array<string>, marks binary")
        none_yet = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("items"), F.lit(b"").alias("marks"))
        out = out.withColumn(name, column(text_or_empty(), F.col(name) if earlier else none_yet))
        earlier = passages
    return out


def _contaminated(name: str):
    """At least a twentieth of the words lie inside benchmark passages."""
    hit, words = F.col(f"{name}.n_hit"), F.col(f"{name}.n_words")
    return (hit > 0) & (20 * hit >= words)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items it holds."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "passages.n_words", "passages.n_hit",
                        F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("passages.items"), ","), 256).alias("items_sha256"),
                        _contaminated("passages").alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the rows that hold benchmark passages; columns stay as they are."""
    name = fresh_name(docs, "passages")
    found = with_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"), name=name)
    return found.where(~_contaminated(name)).drop(name)
