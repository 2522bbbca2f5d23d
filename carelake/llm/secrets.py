"""Find credentials in texts: by their usual spellings, and by how random a string looks.

Everything is DataFrame expressions. Besides three fixed spellings, every long string of
letters and digits is put to three tests against a uniformly random string in its own
encoding: how evenly it uses the alphabet (chi-squared), how often it changes between
the alphabet's halves (runs), and whether neighbours go together (serial correlation).
Strings that fail are ordinary text; the rest are reported. A long string is tested whole, and
so are its parts between ``/ _ - =``, as a key may stand in a path or after a name. How small a p-value counts
as failing is set over all documents, for each encoding and length apart, so that of the
strings set aside as text only a small share can be expected to be random
(Benjamini-Hochberg).
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import fresh_name, text_or_empty

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
PART = r"[A-Za-z0-9+]{20,}"
RANDOM = "random"

# Encodings from the narrowest alphabet to the widest; a string is read in the first that fits.
ALPHABETS = {
    "hex": ("0123456789abcdef", r"^(?=.*[a-f])(?=.*[0-9])[0-9a-f]+$"),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^(?=.*[2-7])[A-Z2-7]+=*$"),
    "base36": ("0123456789abcdefghijklmnopqrstuvwxyz", r"^(?=.*[0-9])[0-9a-z]+$"),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", r"^[A-Za-z0-9+/_=-]+$"),
}
FALSE_DISCOVERIES = 0.01


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """The matches of a pattern as (start, rank, stop, kind, found), leftmost first, in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What stands before each match, and the match: adding up their lengths gives its place.
    steps = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("found"))
    nothing = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string,found:string>>")

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + F.char_length(step["gap"])
        stop = start + F.char_length(step["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
                        F.lit(kind).alias("kind"), step["found"].alias("found"))
        return F.struct(stop.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    all_spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), all_spans).otherwise(nothing)


def spelled_secrets(text: Column) -> Column:
    """Spans of the fixed spellings, by start and then in the order of ``KINDS``."""
    found = {k: _spans(text, p, k, i) for i, (k, p) in enumerate(KINDS.items())}
    found["assign"] = F.filter(found["assign"], lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 8)
    return F.array_sort(F.concat(*found.values()))


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def _look(found: Column) -> Column:
    """(family, bin) of a string: encoding and length class, and tenths of -log10 of its combined p-value."""
    encoding = reduce(lambda other, k: F.when(found.rlike(ALPHABETS[k][1]), k).otherwise(other),
                      reversed(ALPHABETS), F.lit("base64"))
    text = F.when(encoding == "base64", F.translate(found, "-_=", "+/")).otherwise(F.translate(found, "=", ""))

    def tests(s: Column) -> Column:
        n, k = F.greatest(F.size(s["v"]), F.lit(2)).cast("double"), s["k"].cast("double")
        even = F.aggregate(F.array_distinct(s["v"]), F.lit(0.0), lambda t, v: t + F.pow(
            F.size(F.filter(s["v"], lambda w: w == v)), 2)) * k / n - n
        pairs = F.arrays_zip(F.slice(s["v"], 1, F.greatest(F.size(s["v"]) - 1, F.lit(0))).alias("a"),
                             F.slice(s["v"], 2, F.size(s["v"])).alias("b"))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] < k / 2) != (p["b"] < k / 2)))
        mean = (k - 1) / 2
        together = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["a"] - mean) * (p["b"] - mean)) / ((k * k - 1) / 12)
        p = F.least(_tail((even - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)),
                    2 * _tail(F.abs(2 * changes - (n - 1)) / F.sqrt(n - 1)),
                    2 * _tail(F.abs(together) / F.sqrt(n - 1)))
        return F.struct(F.concat_ws(":", s["encoding"], F.floor(F.log2(n))).alias("family"),
                        F.floor(-10 * F.log10(F.least(F.lit(1.0), 3 * p))).cast("int").alias("bin"))

    alphabet = reduce(lambda other, k: F.when(encoding == k, ALPHABETS[k][0]).otherwise(other), ALPHABETS, F.lit(""))
    values = F.transform(F.regexp_extract_all(text, F.lit("."), F.lit(0)), lambda c: F.instr(alphabet, c) - 1)
    # A one-element array, so that the values are worked out once.
    return F.transform(F.array(F.struct(encoding.alias("encoding"), F.char_length(alphabet).alias("k"),
                                        values.alias("v"))), tests)[0]


def _inside(a: Column, b: Column) -> Column:
    """Whether span ``a`` lies in ``b`` and is shorter."""
    return ((b["start"] <= a["start"]) & (a["stop"] <= b["stop"])
            & (a["stop"] - a["start"] < b["stop"] - b["start"]))


def random_candidates(text: Column) -> Column:
    """Long strings and their parts with the outcome of their tests, as spans with ``family`` and ``bin``.

    Strings of hardly anything but ``=``, which underline headings, have nothing to test.
    """
    def with_parts(runs: Column) -> Column:
        parts = F.filter(_spans(text, PART, RANDOM, len(KINDS)), lambda p: F.exists(runs, lambda r: _inside(p, r)))
        return F.filter(F.concat(runs, parts), lambda s: F.char_length(F.translate(s["found"], "=", "")) >= 16)

    # One-element arrays, so that spans are found once.
    spans = F.transform(F.array(_spans(text, CANDIDATE, RANDOM, len(KINDS))), with_parts)[0]
    return F.transform(spans, lambda s: F.struct(s.alias("span"), _look(s["found"]).alias("look")))


def text_limits(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[str, int]:
    """Per family, the bin from which on strings are set aside as text; learnt from all documents."""
    counts = (docs.select(F.explode(random_candidates(text_or_empty())).alias("c"))
              .groupBy("c.look.family", "c.look.bin").count().collect())  # families and bins are few at any size
    families: dict[str, dict[int, int]] = defaultdict(dict)
    for family, tenths, n in counts:
        families[family][tenths] = n
    limits = {}
    for family, bins in families.items():
        total, beyond = sum(bins.values()), 0
        for tenths in sorted(bins, reverse=True):
            beyond += bins[tenths]
            if 10 ** (-tenths / 10) <= rate * beyond / total:
                limits[family] = tenths
    return limits


def secret_spans(text: Column, limits: dict[str, int]) -> Column:
    """All spans of a text: the fixed spellings, and random-looking strings that touch none of them."""
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None

    def join_in(base: Column) -> Column:
        looks_random = F.filter(random_candidates(text), lambda c: ~F.exists(
            base, lambda b: (b["start"] < c["span"]["stop"]) & (c["span"]["start"] < b["stop"]))
            & (F.lit(True) if limit is None else c["look"]["bin"] < F.coalesce(limit[c["look"]["family"]], F.lit(1 << 30))))
        # Of a string and its parts, the longest that looks random counts.
        whole = F.transform(F.array(F.transform(looks_random, lambda c: c["span"])), lambda kept: F.filter(
            kept, lambda a: ~F.exists(kept, lambda b: _inside(a, b))))[0]
        return F.array_sort(F.concat(base, whole))

    return F.transform(F.array(spelled_secrets(text)), join_in)[0]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each spelling it holds, and where all its secrets stand."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(text_or_empty(), text_limits(docs)).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and ``n_chars`` brought up to date.

    No row is dropped, and texts without a secret, NULL ones included, stay as they are.
    """
    spans = fresh_name(docs, "spans")
    text = F.col("text")

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]  # else it overlaps the one before, which is masked already
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"]).alias("text"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                         lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.char_length(text))))
    found = docs.withColumn(spans, secret_spans(text_or_empty(), text_limits(docs)))
    changed = F.size(spans) > 0
    out = found.withColumn("text", F.when(changed, masked).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return out.select(docs.columns)
