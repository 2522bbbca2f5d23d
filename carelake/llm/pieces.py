"""Turn texts into vocabulary pieces and back, without losing a character.

A text is cut into the pieces whose log scores add up to the most (unigram Viterbi).
The pieces that start at each position are found by walking a double-array trie, for
all positions of many words at once. A blank is written as the marker U+2581 that the
vocabulary uses; characters without a piece become one piece per UTF-8 byte, a marker
that stands in the text itself included, so decoding gives back the exact text.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import text_or_empty
from carelake.session import ship_package

MARK = "▁".encode()
OWN_MARK = b"\xff"  # stands for a marker that the text itself holds; never a byte of UTF-8
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 200_000
BLOCK_WORDS = 40_000


@dataclass(frozen=True)
class Vocabulary:
    base: np.ndarray     # trie: the child of node s by byte c is base[s] + c ...
    check: np.ndarray    # ... if check of that slot is s
    piece: np.ndarray    # the piece that ends in a node, or -1
    score: np.ndarray    # log score by piece
    bytes_of: list[bytes]  # what each piece decodes to
    byte_piece: np.ndarray  # the piece of each single byte
    words_apart: bool    # no piece reaches over the start of a word or a line break


def build_vocabulary(pieces: dict[int, tuple[str, float]], byte_pieces: dict[int, int], size: int) -> Vocabulary:
    """``pieces``: id to text and log score; ``byte_pieces``: byte value to id; ``size``: ids in all."""
    if len(byte_pieces) != 256:
        raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
    children: list[dict[int, int]] = [{}]
    ends = {}
    score, decoded = np.full(size, -np.inf), [b""] * size
    for i, (text, value) in pieces.items():
        data, node = text.encode(), 0
        for c in data:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        ends.setdefault(node, i)
        score[i], decoded[i] = value, data.replace(MARK, b" ")
    for value, i in byte_pieces.items():
        decoded[i] = bytes([value])
    # Wide nodes choose their places first, while there is room; narrow ones fill the gaps.
    bases, used, low = [0] * len(children), {0}, 1
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
        keys, start = list(children[node]), low
        while any(start + c in used for c in keys):
            start += 1
        used.update(start + c for c in keys)
        bases[node] = start
        if start - low > 64:
            low += (start - low) // 8  # give up on places that hardly anything fits
    slot = [0] * len(children)
    size_of_trie = max(used) + 257
    base, check, piece = np.zeros(size_of_trie, np.int64), np.full(size_of_trie, -1), np.full(size_of_trie, -1)
    for node, below in enumerate(children):  # parents come before their children
        base[slot[node]], piece[slot[node]] = bases[node], ends.get(node, -1)
        for c, child in below.items():
            slot[child] = bases[node] + c
            check[slot[child]] = slot[node]
    inner = [t.lstrip("▁") for t, _ in pieces.values()]
    apart = not any("▁" in t for t in inner) and not any("\n" in t for t, _ in pieces.values())
    return Vocabulary(base, check, piece, score, decoded, np.array([byte_pieces[b] for b in range(256)]), apart)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    Where the file holds merge ranks (whole numbers from 0 down) and not log scores, a piece of rank r
    gets the score log(1 / (r + 2)), as frequencies fall about with the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    own_bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    plain = {i: (model.id_to_piece(i), model.get_score(i)) for i in ids
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    scores = np.array([s for _, s in plain.values()])
    if scores.max(initial=0) == 0 and (scores == np.round(scores)).all():
        plain = {i: (t, -float(np.log(2 - s))) for i, (t, s) in plain.items()}
    return build_vocabulary(plain, own_bytes, len(ids))


def best_pieces(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of all words, one word after the other, and how many each word has."""
    data = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    starts, total = ends - lengths, int(lengths.sum())
    stop = np.repeat(ends, lengths)
    place = np.arange(total) - np.repeat(starts, lengths)
    heads = (data[:total] & 0xC0) != 0x80  # first bytes of characters
    after = np.append(np.flatnonzero(heads)[1:], total) if total else np.empty(0, np.int64)
    at, node, depth = np.flatnonzero(heads), np.zeros(int(heads.sum()), np.int64), 0
    width = after - at
    lone = np.zeros(total, bool)  # characters that are a piece of their own
    width_at = np.zeros(total, np.int64)
    width_at[at] = width
    begin, length, found = [], [], []
    while len(at):
        child = v.base[node] + data[at + depth]
        ok = v.check[child] == node
        at, node, depth = at[ok], child[ok], depth + 1
        whole = v.piece[node] >= 0
        begin.append(at[whole])
        length.append(np.full(int(whole.sum()), depth))
        found.append(v.piece[node[whole]])
        lone[at[whole][width_at[at[whole]] == depth]] = True
        more = at + depth < stop[at]
        at, node = at[more], node[more]
    missing = np.flatnonzero(heads & ~lone)
    begin, length, found = (np.concatenate(x) for x in ((*begin, missing), (*length, width_at[missing]),
                                                      (*found, np.full(len(missing), -1))))
    known = v.score[np.isfinite(v.score)]
    gain = np.where(found >= 0, v.score[found], (known.min() if len(known) else 0) - UNKNOWN_PENALTY)
    # Pieces that start at the same place of their words and are equally long never meet in one slot.
    group = place[begin] * (int(length.max(initial=0)) + 1) + length
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    shift = np.repeat(np.arange(len(words)), lengths)  # each word has one slot more than bytes
    best, back = np.full(total + len(words), -np.inf), np.full(total + len(words), -1, np.int64)
    best[starts + np.arange(len(words))] = 0
    source = begin + shift[begin]
    for e in np.split(order, cuts) if len(order) else ():
        reached = best[source[e]] + gain[e]
        better = reached > best[source[e] + length[e]]
        e, reached = e[better], reached[better]
        best[source[e] + length[e]] = reached
        back[source[e] + length[e]] = e
    # Walk all words back from their ends together.
    here, word, steps = ends + np.arange(len(words)), np.arange(len(words)), []
    while True:
        edge = back[here]
        go = edge >= 0
        here, word, edge = here[go], word[go], edge[go]
        if not len(edge):
            break
        steps.append((word, edge))
        here = source[edge]
    if not steps:
        return np.empty(0, np.int32), np.zeros(len(words), np.int64)
    owner, edge = (np.concatenate(x) for x in zip(*steps))
    order = np.lexsort((begin[edge], owner))
    owner, edge = owner[order], edge[order]
    size = np.where(found[edge] >= 0, 1, length[edge])
    inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    pieces = np.where(np.repeat(found[edge], size) >= 0, np.repeat(found[edge], size),
                      v.byte_piece[data[np.repeat(begin[edge], size) + inside]]).astype(np.int32)
    return pieces, np.bincount(owner, size, minlength=len(words)).astype(np.int64)


class Encoder:
    """Encodes texts, remembering the pieces of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = re.compile(rb"\n| *[^ \n]+| +" if vocabulary.words_apart else rb"(?s).+")
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.pieces, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        known, rows = len(self.numbers), []
        for text in texts:
            data = b" " + text.encode("utf-8", "replace").replace(MARK, OWN_MARK) if text else b""
            words = self.pattern.findall(data)
            rows.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        new = list(self.numbers)[known:]
        for i in range(0, len(new), BLOCK_WORDS):
            self._learn(new[i:i + BLOCK_WORDS])
        out = []
        for row in rows:
            first, size = self.starts[row], self.starts[row + 1] - self.starts[row]
            inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            out.append(self.pieces[np.repeat(first, size) + inside])
        return out

    def _learn(self, words: list[bytes]) -> None:
        pieces, counts = best_pieces([w.replace(b" ", MARK) for w in words], self.vocabulary)
        own = pieces == self.vocabulary.byte_piece[0xFF]
        if own.any():  # a marker of the text's own: write its three bytes
            word = np.repeat(np.arange(len(words)), counts)
            counts = counts + 2 * np.bincount(word[own], minlength=len(words))
            first = np.flatnonzero(own) + 2 * np.arange(int(own.sum()))
            pieces = np.repeat(pieces, np.where(own, 3, 1))
            for i, byte in enumerate(MARK):
                pieces[first + i] = self.vocabulary.byte_piece[byte]
        self.pieces = np.concatenate((self.pieces, pieces))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))


def decode(pieces: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that was encoded; the blank put before its first word is taken away again."""
    return b"".join(map(vocabulary.bytes_of.__getitem__, pieces.tolist()))[1:].decode("utf-8", "replace")


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, name: str = "pieces") -> DataFrame:
    """``docs`` with a struct of ``ids``, the pieces of the whole text, and ``exact``: whether they decode to it.

    An empty or NULL text has no pieces.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        # Results leave in small frames, so that a task holds the pieces of few texts at a time.
        for texts in (batch.iloc[i:i + 500] for batch in batches for i in range(0, len(batch), 500)):
            ids = encoder.encode(texts.tolist())
            yield pd.DataFrame({"ids": ids, "exact": [decode(p, shared.value) == t for p, t in zip(ids, texts)]})

    return docs.withColumn(name, F.pandas_udf(encode, "ids array<int>, exact boolean")(text_or_empty()))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to its exact text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_pieces(docs, load_vocabulary(default_model())).select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.ids", "pieces.exact")


def add_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with the ids of each text's pieces as ``piece_ids``."""
    out = with_pieces(docs, load_vocabulary(default_model()), "piece_ids")
    return out.withColumn("piece_ids", F.col("piece_ids.ids"))
