"""Judge URLs by allow and block rules, trying only the rules whose rarest word the URL has.

A rule is ``host/path``, such as ``example.com/en/``. It fits the host and its subdomains
when the URL's path starts with the rule's; ``*`` stands for any characters but a slash.
Each rule is indexed by the one of its words that the fewest URLs hold, so a URL meets only
the rules that could fit, and a regular expression decides among those.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules that name a site or a section of it; the longest that fits decides.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Patterns for what no site rule covers.
PATTERN_RULES = (
    ("adult-*/", "block"),
    ("*-adult.*/", "block"),
    ("casino-*/", "block"),
    ("*-casino.*/", "block"),
    ("xxx/", "block"),
)
NO_RULE = "allow"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _pattern(rule: str) -> str:
    return r"^(?:[^/]*\.)?" + "[^/]*".join(re.sub(r"([^A-Za-z0-9/])", r"\\\1", part) for part in rule.split("*"))


def _words(rule: str) -> list[str]:
    """Words that any fitting URL holds whole: no wildcard or end of the rule touches them."""
    return re.findall(r"(?<![*A-Za-z0-9])[A-Za-z0-9]+(?=[^*A-Za-z0-9])", rule) or [""]


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[tuple[str, str]] = SITE_RULES,
    pattern_rules: Sequence[tuple[str, str]] = PATTERN_RULES,
) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, deciding site rule and verdict.

    ``rule`` is null where no site rule fits; the longest fitting pattern then decides, and
    without one the URL is allowed. Null URLs and those without ``://`` have an empty host
    and path. Repeated rows each get a row; other columns are not read. The rules come as
    Python values, which bounds what is broadcast, whatever the number of pages.
    """
    spark = pages.sparkSession
    rules = [(r, v, True, _pattern(r), _words(r)) for r, v in site_rules]
    rules += [(r, v, False, _pattern(r), _words(r)) for r, v in pattern_rules]
    names = ["rule", "verdict", "is_site", "pattern", "words"]
    kinds = [pa.string(), pa.string(), pa.bool_(), pa.string(), pa.list_(pa.string())]
    table = pa.table([pa.array([r[i] for r in rules], kind) for i, kind in enumerate(kinds)], names)
    rule_words = spark.createDataFrame(table).withColumn("word", F.explode("words")).drop("words")

    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.concat("host", "path"), "[^A-Za-z0-9]+")))
    url_words = urls.select("host", "path").distinct().withColumn("word", F.explode(words))

    known = F.broadcast(rule_words.select("word").distinct())
    counts = url_words.join(known, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word")
    index = rule_words.join(counts, "word", "left").groupBy("rule", "verdict", "is_site", "pattern").agg(rarest)

    fitting = url_words.join(F.broadcast(index), "word").where(F.expr("concat(host, path) rlike pattern"))
    first = F.max(F.struct("is_site", F.length("rule").alias("size"), "rule", "verdict")).alias("best")
    decided = fitting.groupBy("host", "path").agg(first)
    return urls.join(decided, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(NO_RULE)).alias("verdict"),
        F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern"),
    )
