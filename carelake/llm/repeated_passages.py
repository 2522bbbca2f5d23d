"""Find and cut passages that occur more than once in a collection of texts, to the byte.

A *window* is a string of ``span`` bytes (400 by default). Every byte covered by a window
that also starts anywhere else, in the same text or another, is repeated. The search is exact:

1. Each window belongs to one *gram*: of the 32-byte strings inside it, the one with the
   smallest hash. Neighbouring windows mostly share it, so a text falls into a few *places*
   (a gram and the windows it owns). Equal windows have equal grams, so a gram that occurs
   once rules all of its windows out, and places that are equal throughout are settled by
   counting. Only digests are moved for this.
2. What is left are places that share a gram but differ somewhere. Their bytes are dealt out
   by gram into shards of up to 1 MB. A shard's suffix array is sorted by Larsson-Sadakane
   refinement, and Kasai's common prefixes tell which of its windows are equal. Shards that
   hold parts of the same gram are merged by binary search.
3. A gram with more than ``crowd`` different places would outgrow one task. Its windows are
   counted one by one instead, by digest, spread over all tasks.

Rows are marked as repeated where they lie if their key is very common, so that a passage
found in most texts does not send its places to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import fresh_name, mix, text_or_empty
from carelake.session import scratch_path, ship_package

SPAN = 400
GRAM = 32
# A place holds up to 767 bytes, and merging shards takes about 50 bytes of memory for each.
CROWD = 5_000
# Keys of more rows than this are few enough to be sent to every task.
COMMON = 10_000
# Texts are hashed together up to this many bytes, at about 70 bytes of memory for each; a longer one is hashed alone.
BATCH_BYTES = 1 << 20
# Ranks and places in a shard take 20 bits each, so that three of them sort as one number.
BITS = 20
SHARD_BYTES = (1 << BITS) - 2

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_LOW = np.uint64((1 << 32) - 1)


class RollingHash:
    """Hashes of any stretches of one byte string, each from two running sums."""

    def __init__(self, data: np.ndarray, base: int):
        powers = np.full(len(data) + 1, base, np.uint64)
        self.inverse = np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
        powers[0] = self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks, n = padded.reshape(-1, width), len(values) - width + 1
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def places(texts: list[bytes], span: int = SPAN, gram: int = GRAM) -> pd.DataFrame:
    """The places of each text: gram, digest of the whole place, number of the text, start, windows.

    Texts shorter than ``span`` have none.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    stops = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows = len(data) - span + 1
    if windows < 1:
        return pd.DataFrame({k: np.empty(0, np.int64) for k in ("gram", "digest", "text", "start", "windows")})
    at = np.arange(len(data) - gram + 1)
    grams = RollingHash(data, _BASES[0]).of(at, at + gram)
    # Equal hashes: the leftmost counts, as places fill the low bits.
    owner = (sliding_minimum((grams & ~_LOW) | at.astype(np.uint64), span - gram + 1) & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)[:windows]
    inside = np.arange(windows) + span <= stops[text]
    first = np.ones(windows, bool)
    first[1:] = (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(first & inside)
    stop = np.minimum(np.append(start[1:], windows), stops[text[start]] - span + 1)
    digest = RollingHash(data, _BASES[1]).of(start, stop - 1 + span)
    return pd.DataFrame({"gram": grams[owner[start]].view(np.int64), "digest": digest.view(np.int64),
                         "text": text[start], "start": start - (stops - lengths)[text[start]],
                         "windows": stop - start})


def _words(data: np.ndarray, size: int) -> np.ndarray:
    """At each position, the next ``size`` bytes as one number, first byte highest; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(size, np.uint8))).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for i in range(size):
        out = (out << np.uint64(8)) | padded[i:len(data) + i]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of up to ``SHARD_BYTES`` bytes, in order.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes are sorted by 2h using
    the ranks h further on, and only groups that are still tied are sorted again.
    """
    n, low = len(data), np.uint64((1 << BITS) - 1)
    bits, two = np.uint64(BITS), np.uint64(2 * BITS)
    order = np.sort((_words(data, 5) << bits) | np.arange(n, dtype=np.uint64))
    suffixes = (order & low).astype(np.int64)
    rank = np.zeros(n + 1, np.uint64)  # rank 0: past the end
    tied, depth = np.arange(n), 5
    keys = order >> bits
    while len(tied):
        # Ranks are the first slot of each group, counted from 1.
        new = np.ones(len(tied), bool)
        new[1:] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(tied)))
        rank[suffixes[tied]] = np.repeat(tied[heads] + 1, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        at = suffixes[tied]
        beyond = rank[np.minimum(at + depth, n)]
        order = np.sort((rank[at] << two) | (beyond << bits) | at.astype(np.uint64))
        suffixes[tied] = (order & low).astype(np.int64)
        keys, depth = order >> bits, 2 * depth
    return suffixes


def common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in order (Kasai).

    Where the bytes in front of both suffixes agree, the length follows from the position
    before: it is one less. Only the other positions are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    fresh = np.ones(n, bool)
    at = np.flatnonzero(before[1:] > 0) + 1
    fresh[at] = data[at - 1] != data[before[at] - 1]
    words = np.append(_words(data, 8), np.zeros(8, np.uint64))
    shared = np.zeros(n, np.int64)
    at = np.flatnonzero(fresh & (before >= 0))
    while len(at):
        a, b = at + shared[at], before[at] + shared[at]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = np.full(len(at), 8)
        for i in range(8):  # the highest byte that differs ends the match
            same[(same == 8) & (differ >> np.uint64(56 - 8 * i) & np.uint64(255) > 0)] = i
        room = n - np.maximum(a, b)
        shared[at] += np.minimum(same, room)
        at = at[(same == 8) & (room > 8)]
    source = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return np.maximum(shared[source] - (np.arange(n) - source), 0)[suffixes]


def _repeated_in_shard(data: np.ndarray, valid: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Which valid windows occur twice in the shard, and one window of each different content."""
    suffixes = suffix_array(data)
    shared = common_prefixes(data, suffixes)
    slots = np.flatnonzero(valid[suffixes])
    repeated = np.zeros(len(data), bool)
    if not len(slots):
        return repeated, slots
    # Between two valid windows, the shortest common prefix on the way counts.
    follows = np.zeros(len(slots), bool)
    if len(slots) > 1:
        follows[1:] = np.minimum.reduceat(shared[:slots[-1] + 1], slots[:-1] + 1) >= span
    alike = np.append(follows[1:], False)
    repeated[suffixes[slots]] = alike | follows
    return repeated, suffixes[slots[~follows]]


def repeated_windows(strings: list[bytes], span: int = SPAN, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each string, whether each of its windows occurs elsewhere in any of them."""
    lengths = np.array([len(s) for s in strings])
    shard = np.zeros(len(strings), np.int64)
    filled = 0
    for i, n in enumerate(lengths):  # whole strings to a shard, in order
        filled, shard[i] = (filled + n, shard[i - 1]) if i and filled + n <= shard_bytes else (n, shard[i - 1] + 1)
    out, seen, where, second = [], np.empty(0, np.uint64), np.empty((0, 2), np.int64), np.empty(0, np.uint64)
    for number, s in enumerate(np.unique(shard)):
        own = np.flatnonzero(shard == s)
        data = np.frombuffer(b"".join(strings[i] for i in own), np.uint8)
        stops = np.cumsum(lengths[own])
        valid = np.arange(len(data)) + span <= np.repeat(stops, lengths[own])
        repeated, distinct = _repeated_in_shard(data, valid, span)
        if shard[-1] != shard[0]:  # merge with the shards before
            first = RollingHash(data, _BASES[0]).of(distinct, distinct + span)
            order = np.argsort(first)
            distinct, first = distinct[order], first[order]
            check = RollingHash(data, _BASES[1]).of(distinct, distinct + span)
            at = np.minimum(np.searchsorted(seen, first), max(len(seen) - 1, 0))
            hit = (seen[at] == first) & (second[at] == check) if len(seen) else np.zeros(len(first), bool)
            repeated[distinct[hit]] = True
            others, slots = where[at[hit]].T if len(seen) else np.empty((2, 0), np.int64)
            for other in np.unique(others):
                out[other][0][slots[others == other]] = True
            slots = np.searchsorted(seen, first[~hit])
            seen, second = np.insert(seen, slots, first[~hit]), np.insert(second, slots, check[~hit])
            where = np.insert(where, slots, np.stack((np.full((~hit).sum(), number), distinct[~hit]), 1), axis=0)
        out.append((repeated, stops, lengths[own]))
    return [repeated[stop - n:max(stop - span + 1, stop - n)]
            for repeated, stops, sizes in out for stop, n in zip(stops, sizes)]


def _runs(flags: np.ndarray) -> np.ndarray:
    """(start, stop) of each run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8))).reshape(-1, 2)


def _batches(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows in pieces holding about ``size`` bytes of ``body``, never more than one long text beyond."""
    for frame in frames:
        piece = frame["body"].map(len).cumsum() // size
        yield from (rows for _, rows in frame.groupby(piece, sort=False))


def _find_places(span: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _batches(frames, BATCH_BYTES):
            found = places(list(rows["body"]), span)
            found["key"] = rows["key"].to_numpy()[found["text"]]
            yield found[["gram", "digest", "key", "start", "windows"]]
    return run


def _cut_places(span: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _batches(frames, BATCH_BYTES):
            out = [(p["gram"], p["variants"], p["times"], key, p["start"],
                    body[p["start"]:p["start"] + p["windows"] + span - 1])
                   for key, body, wanted in zip(rows["key"], rows["body"], rows["wanted"]) for p in wanted]
            yield pd.DataFrame(out, columns=["gram", "variants", "times", "key", "start", "body"])
    return run


def _compare(span: int, shard_bytes: int):
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(list(rows["body"]), span, shard_bytes)
        out = [(key, start + a, start + b - 1 + span) for key, start, times, flags
               in zip(rows["key"], rows["start"], rows["times"], found) if times == 1 for a, b in _runs(flags)]
        return pd.DataFrame(out, columns=["key", "start", "stop"])

    def whole_grams(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sizes = rows["body"].map(len)
        before = (sizes.cumsum() - sizes).groupby(rows["gram"], sort=False).transform("first")
        yield from (compared(part) for _, part in rows.groupby(before // (shard_bytes // 2 + 1), sort=False))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows come sorted by gram; the last gram of a frame may go on in the next
        for frame in frames:
            rows = frame if held is None else pd.concat((held, frame), ignore_index=True)
            going_on = rows["gram"] == rows["gram"].iloc[-1]
            yield from whole_grams(rows[~going_on])
            held = rows[going_on]
        if held is not None:
            yield from whole_grams(held)
    return run


def _each_window(span: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _batches(frames, BATCH_BYTES // 16):
            for key, start, body in zip(rows["key"], rows["start"], rows["body"]):
                data = np.frombuffer(body, np.uint8)
                at = np.arange(len(data) - span + 1)
                first, second = (RollingHash(data, b).of(at, at + span).view(np.int64) for b in _BASES)
                yield pd.DataFrame({"first": first, "second": second, "key": key, "start": at + start})
    return run


def occurring_twice(rows: DataFrame, by: list[str], times: str, common: int = COMMON) -> DataFrame:
    """The rows whose key ``by`` (never NULL) occurs more than once, and how often, as ``times``.

    Keys of more than ``common`` rows are broadcast, so their rows stay where they are; the
    others are shuffled by key.
    """
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias(times)).where(F.col(times) > 1)
    often = F.broadcast(counts.where(F.col(times) > common))
    return rows.join(often, by).unionByName(
        rows.join(often, by, "left_anti").join(counts.where(F.col(times) <= common), by))


def repeated_ranges(texts: DataFrame, span: int = SPAN, crowd: int = CROWD,
                    shard_bytes: int = SHARD_BYTES, common: int = COMMON) -> DataFrame:
    """(key, start, stop) of repeated bytes in ``texts`` (key long, body binary); ranges may overlap.

    A gram of places that all agree is settled by counting; see the module's text for the rest.
    """
    spark = texts.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "repeated-places")
    texts.mapInPandas(_find_places(span), "gram long, digest long, key long, start int, windows int").write.parquet(path)
    found = spark.read.parquet(path)
    # The first place stands for all equal ones. Any will do, as their bytes are the same.
    kinds = found.groupBy("gram", "digest").agg(
        F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in ("key", "start", "windows")])
    ranges = occurring_twice(found, ["gram", "digest"], "times", common).select(
        "key", "start", (F.col("start") + F.col("windows") + (span - 1)).alias("stop"))

    wanted = occurring_twice(kinds, ["gram"], "variants", common).groupBy("key").agg(  # at most one place per byte
        F.collect_list(F.struct("gram", "variants", "times", "start", "windows")).alias("wanted"))
    open_path = scratch_path(spark, "open-places")
    (texts.join(wanted, "key")
     .mapInPandas(_cut_places(span), "gram long, variants long, times long, key long, start int, body binary")
     .write.parquet(open_path))
    open_places = spark.read.parquet(open_path)
    shards = (open_places.where(F.col("variants") <= crowd).repartition("gram").sortWithinPartitions("gram")
              .mapInPandas(_compare(span, shard_bytes), "key long, start int, stop int"))
    windows = open_places.where(F.col("variants") > crowd).mapInPandas(
        _each_window(span), "first long, second long, key long, start int")
    single = occurring_twice(windows, ["first", "second"], "times", common).select(
        "key", "start", (F.col("start") + span).alias("stop"))
    return ranges.unionByName(shards).unionByName(single)


def _without(spans_of_rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for bodies, ranges in spans_of_rows:
        out = []
        for body, cuts in zip(bodies, ranges):
            if cuts is None or not len(cuts):
                out.append((body, 0, []))
                continue
            edges = np.zeros(len(body) + 1, np.int64)
            np.add.at(edges, [c["start"] for c in cuts], 1)
            np.add.at(edges, [c["stop"] for c in cuts], -1)
            gone = np.cumsum(edges[:-1]) > 0
            out.append((np.frombuffer(body, np.uint8)[~gone].tobytes(), int(gone.sum()),
                        [{"start": a, "stop": b} for a, b in _runs(gone).tolist()]))
        yield pd.DataFrame(out, columns=["kept", "n_removed", "spans"])


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", name: str = "cut", span: int = SPAN,
                crowd: int = CROWD, shard_bytes: int = SHARD_BYTES, common: int = COMMON) -> DataFrame:
    """``docs`` with a column ``name``: the text without repeated passages, and where they stood.

    The struct holds ``kept`` (bytes that remain; a cut may part a character), ``n_removed``
    and ``spans`` (start and stop of every removed run, in bytes). ``docs`` is read several
    times, so pass a stored table. NULL texts count as empty; texts under ``span`` bytes stay
    whole; repeated rows are copies of each other and lose all bytes of a long enough text.
    ``key`` only tells rows apart and may be NULL. A column called ``name`` is replaced;
    an empty table gives an empty one.
    """
    own, body, ranges = (fresh_name(docs, n) for n in ("key", "body", "ranges"))
    keyed = docs.withColumn(own, F.xxhash64(F.col(key), text_or_empty(text)))
    texts = keyed.select(F.col(own).alias("key"), text_or_empty(text).cast("binary").alias("body"))
    per_text = (repeated_ranges(texts, span, crowd, shard_bytes, common)
                .groupBy(F.col("key").alias(own))  # at most a few ranges per place of one text
                .agg(F.collect_set(F.struct("start", "stop")).alias(ranges)))
    without = F.pandas_udf(_without, "kept binary, n_removed long, spans array<struct<start:int,stop:int>>")
    return (keyed.join(per_text, own, "left")
            .withColumn(name, without(text_or_empty(text).cast("binary"), F.col(ranges)))
            .select(*[c for c in docs.columns if c.lower() != name.lower()], name))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many are removed as repeated, in how many runs, and the rest's digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), F.col("cut.n_removed"),
        F.size("cut.spans").cast("long").alias("n_spans"), F.sha2(F.col("cut.kept"), 256).alias("kept_sha256"))
