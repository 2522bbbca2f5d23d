"""Fingerprints that tell which paragraphs two versions of a text do not share.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest is added to
one cell in each of three tables; a cell keeps the number of digests and their XOR.
Subtracting the cells of two texts cancels the paragraphs they share. A cell left with a
single digest gives it away, and taking that digest out of its other cells frees more of
them, until all differing digests are known. If that gets stuck, it starts again with
larger tables. Everything is DataFrame expressions.

A digest is a 64-bit number: 16 bits check the rest, 12 pick the cell in each table, and
12 pick the group of digests it is compared in, so that long texts take many small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.words import text_or_empty

# A paragraph ends at a line break; longer ones go on in stretches that end between words.
PARAGRAPH = r"[^\n]{1,160}(?=\s|$)|\S+"
TABLES = 3
CELLS = (8, 32, 128, 1024, 4096)  # per table: the first size, then larger ones for another try
GROUP = 12  # digests of two texts that are compared in one set of tables, about


def _check(key: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(key, 16)).bitwiseAND(0xFFFF)


def paragraph_digests(text: Column) -> Column:
    """One number per different paragraph of a text; blanks around paragraphs do not count."""
    found = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    high = F.transform(F.array_distinct(found), lambda p: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.trim(p)), 16), 16))
    return F.array_distinct(F.transform(high, lambda h: h.bitwiseOR(_check(h))))


def _cell(key: Column, table: Column, cells: Column) -> Column:
    """Where a digest goes in a table of ``cells`` cells, a power of two."""
    shifted = F.when(table == 0, F.shiftrightunsigned(key, 16)).when(table == 1, F.shiftrightunsigned(key, 28)) \
        .otherwise(F.shiftrightunsigned(key, 40))
    return shifted.bitwiseAND(cells - 1)


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value worked out once."""
    return F.transform(F.array(value), body)[0]


def lookup_table(digests: Column, cells: Column) -> Column:
    """The cells (n, key) of all tables, one table after the other."""
    def one(i: Column) -> Column:
        table, cell = F.floor(i / cells), i % cells
        inside = F.filter(digests, lambda d: _cell(d, table, cells) == cell)
        return _let(inside, lambda x: F.struct(F.size(x).alias("n"), F.aggregate(
            x, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d)).alias("key")))
    return F.transform(F.sequence(F.lit(0).cast("long"), TABLES * cells - 1), one)


def _peel(table: Column, cells: Column) -> Column:
    """(found, left): how many digests came out of a subtracted table, and whether it is not empty yet."""
    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["table"], lambda c: (F.abs(c["n"]) == 1) & (
            c["key"].bitwiseAND(0xFFFF) == _check(c["key"]))))

        def without(pure: Column) -> Column:
            rest = F.transform(state["table"], lambda c, i: F.aggregate(
                F.filter(pure, lambda p: _cell(p["key"], F.floor(i / cells), cells) == i % cells), c,
                lambda a, p: F.struct((a["n"] - p["n"]).alias("n"), a["key"].bitwiseXOR(p["key"]).alias("key"))))
            return F.when(F.size(pure) == 0, state).otherwise(
                F.struct(rest.alias("table"), (state["found"] + F.size(pure)).alias("found")))
        return _let(single, without)

    start = F.struct(table.alias("table"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(16)), start, step, lambda s: F.struct(
        s["found"].alias("found"), F.exists(s["table"], lambda c: (c["n"] != 0) | (c["key"] != 0)).alias("left")))


def differing(a: Column, b: Column) -> Column:
    """How many digests are in one of two arrays only, read off their subtracted tables.

    Should even the largest tables fail, all digests of that group count as different.
    """
    def attempt(state: Column, cells: Column, x: Column, y: Column) -> Column:
        subtracted = F.zip_with(lookup_table(x, cells), lookup_table(y, cells), lambda p, q: F.struct(
            (p["n"] - q["n"]).alias("n"), p["key"].bitwiseXOR(q["key"]).alias("key")))
        return F.when(state["left"], _let(subtracted, lambda t: _peel(t, cells))).otherwise(state)

    def group(g: Column, groups: Column) -> Column:
        own = lambda d: F.shiftrightunsigned(d, 52) % groups == g
        return _let(F.struct(F.filter(a, own).alias("a"), F.filter(b, own).alias("b")), lambda s: _let(
            F.aggregate(F.array(*[F.lit(c).cast("long") for c in CELLS]), F.struct(F.lit(0).alias("found"), F.lit(True).alias("left")),
                        lambda state, cells: attempt(state, cells, s["a"], s["b"])),
            lambda r: F.when(r["left"], F.size(s["a"]) + F.size(s["b"])).otherwise(r["found"])))

    groups = F.floor((F.size(a) + F.size(b)) / GROUP) + 1
    return _let(groups, lambda n: F.aggregate(F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda g: group(g, n)),
                                              F.lit(0), lambda t, d: t + d))


def likeness(a: Column, b: Column) -> Column:
    """The share of two texts' paragraphs that both have, 0 to 1; two texts without any are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(1 - differing(a, b) / both)


def fingerprint(digests: Column) -> Column:
    """The table of the first size as text: number and XOR of each cell in hexadecimal."""
    cells = F.transform(lookup_table(digests, F.lit(CELLS[0]).cast("long")),
                        lambda c: F.concat(F.hex(c["n"]), F.lit("."), F.hex(c["key"])))
    return F.array_join(cells, " ")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` (with a ``doc_id``) and a struct ``next`` of the columns of the next lower id; the lowest gets the highest's.

    The ids are cut into ranges of about equal size, one for each shuffle partition.
    Each range also gets a copy of the top row of the range below, its last row's next.
    Rows without an id come last. Rows with equal ids follow each other in any order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts, highest = docs.agg(F.percentile_approx("doc_id", shares, 10 * parts), F.max("doc_id")).first()
    tops = sorted({*(cuts or []), *([] if highest is None else [highest])})
    bounds = F.array(*[F.lit(t) for t in tops]).cast("array<long>")
    part = F.coalesce(F.size(F.filter(bounds, lambda t: t < F.col("doc_id"))), F.lit(0))
    # The row at the top of a range is next to the last row of the range above, the highest to the very last.
    above = F.when(F.array_contains(bounds, F.col("doc_id").cast("long")), (part + 1) % max(1, len(tops)))
    places = F.filter(F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")),
                              F.struct(above.alias("part"), F.lit(True).alias("extra"))), lambda p: p["part"].isNotNull())
    spread = docs.withColumn("place", F.explode(places))
    order = Window.partitionBy("place.part").orderBy("place.extra", F.desc_nulls_last("doc_id"))
    return spread.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT place.extra").drop("place")


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from the next document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", text_or_empty().alias("text"))
    linked = with_next(docs.withColumn("digests", paragraph_digests(F.col("text"))), ["text", "digests"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
                      F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), half))
    pairs = (linked.withColumn("edited", edited).withColumn("edited_digests", paragraph_digests(F.col("edited")))
             .withColumn("next_digests", F.coalesce("next.digests", F.array().cast("array<long>"))))
    return pairs.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("digests")).alias("fingerprint"), fingerprint(F.col("edited_digests")).alias("edited_fingerprint"),
        likeness(F.col("digests"), F.col("edited_digests")).alias("near_edited"),
        likeness(F.col("digests"), F.col("next_digests")).alias("near_next"))
