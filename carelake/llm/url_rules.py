"""Allow or block web addresses by rules, without trying every rule on every address.

A rule is indexed under one word that any address it fits must hold: of its own words
the one that fewest addresses hold. The words of an address fetch the rules indexed
under them, and only those rules run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for addresses whose host and path match ``pattern``; they must hold all of ``words``."""
    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    listed: bool = True


def site_rule(verdict: str, name: str) -> UrlRule:
    """A rule like ``example.com/de/``: a host with all its subdomains, and how the path begins."""
    host, slash, path = name.partition("/")
    # The last word of the path may go on in the address, unless something else ends it.
    words = re.findall(WORD, host) + re.findall(f"{WORD}(?=[^A-Za-z0-9])", slash + path)
    return UrlRule(name, verdict, f"^(?:[^/]*\\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words))


def host_word_rule(word: str) -> UrlRule:
    """Blocks hosts that hold ``word`` between dots or hyphens; listed site rules go first."""
    return UrlRule(word, "block", f"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", (word,), listed=False)


SITE_RULES = (site_rule("block", "net/"), site_rule("allow", "example.net/en/"),
              site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"))
# Words in host names that mark advertising, gambling, adult and bulk sites.
HOST_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "loans", "lottery", "pharmacy",
              "pills", "poker", "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx")


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``url``, ``rule``, ``pattern`` and ``verdict`` of every different address that some rule fits.

    The longest listed rule that fits decides, before any unlisted one; equally long ones
    go by name. NULL addresses and those without a host fit no rule.
    """
    spark = pages.sparkSession
    urls = pages.select("url").where("url IS NOT NULL").distinct()
    place = F.concat(url_host(F.col("url")), url_path(F.col("url")))
    # Every address also holds the empty word, for rules without a word of their own.
    words = urls.select("url", place.alias("place"), F.explode(F.array_union(
        F.array(F.lit("")), F.regexp_extract_all(place, F.lit(WORD), F.lit(0)))).alias("word"))
    literals = sorted({w for r in rules for w in r.words})
    counts = dict(words.where(F.col("word").isin(literals)).groupBy("word").count().collect())  # a row per rule word
    index = spark.createDataFrame(
        [(min(r.words, key=lambda w: (counts.get(w, 0), w), default=""), r.name, r.verdict, r.pattern, r.listed)
         for r in rules], "word string, name string, verdict string, regex string, listed boolean")
    fits = words.join(index, "word").where(F.expr("place RLIKE regex"))
    best = fits.groupBy("url").agg(F.min(F.struct(
        (~F.col("listed")).alias("unlisted"), (-F.length("name")).alias("shorter"), "name", "verdict")).alias("best"))
    return best.select("url", F.when(~F.col("best.unlisted"), F.col("best.name")).alias("rule"),
                       F.col("best.name").alias("pattern"), "best.verdict")


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address with the rule that decides on it; without any rule it is allowed."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, SITE_RULES + tuple(map(host_word_rule, HOST_WORDS)))
    return pages.join(judged, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"), "pattern")
