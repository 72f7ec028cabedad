"""Allow and block rules for URLs, looked up by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return pages.withColumn("host", F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn("path", path)


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Apply the most specific rule to every page.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and
    ``path``.  A rule fits its host and all subdomains when the page's path
    starts with the rule's.  The longest rule (host and path together) wins,
    then the longer host, then ``block``.  Pages without a fitting rule get
    ``default``.  Returns ``key``, ``host``, ``path``, ``rule`` and
    ``verdict`` for every row, repeated rows included.

    Every distinct host and path is expanded into its host suffixes and
    path prefixes, limited to the label counts and lengths that rules have.
    Expressions meet rules on a short hash prefix; the full digest confirms.
    """
    split = with_host_and_path(pages.select(F.col(key).alias("key"), F.col(url).alias("url")))
    split = split.select("key", "host", "path")
    rules = rules.select("verdict", F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"))
    # Lengths are bounded by the longest URL, however many rules there are.
    lengths = [row[0] for row in rules.select(F.length("rule_path")).distinct().collect()]
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0

    def digest(host: str, path: str):
        return F.sha2(F.concat(F.length(host).cast("string"), F.lit(":"), F.col(host), F.col(path)), 256)

    keyed = (rules.withColumn("digest", digest("rule_host", "rule_path"))
             .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                 lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (
        split.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes)).withColumn("start", F.explode(prefixes))
        .withColumn("found", digest("suffix", "start"))
        .withColumn("prefix", F.substring("found", 1, PREFIX_DIGITS)))
    order = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host"), F.col("verdict"))
    fitting = (expressions.join(keyed, "prefix").where(F.col("found") == F.col("digest"))
               .groupBy("host", "path")
               .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"),
                             order).alias("won")))
    return split.join(fitting, ["host", "path"], "left").select(
        F.col("key").alias(key), "host", "path", F.col("won.rule").alias("rule"),
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
