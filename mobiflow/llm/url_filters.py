"""Allow and block rules for URLs, matched like a browser's list of unsafe sites.

A URL is expanded into every suffix of its host and every start of its path
that a rule could name.  Each expression meets the rules in an equality join on
a short prefix of its digest; the full digest then confirms the match.  Among
the rules that fit, the longest decides.  The work of a URL does not depend on
the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 8  # hexadecimal digits of the digest in the join key


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's.  ``rule`` is host and
    path of the longest rule that fits, else null with the verdict
    ``otherwise``.  URLs without ``://``, and null ones, have an empty host and
    path and fit no rule.  Repeated rows get a row each.  Of two rules for the
    same host and path, ``block`` wins.
    """
    rules = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.concat("host", "path").alias("rule"), "verdict", F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
                     F.length("path").alias("n")))
    # Lengths of rule paths: at most as many values as a path has characters.
    lengths = [r["n"] for r in rules.select("n").distinct().orderBy("n").collect()]
    urls = (pages.groupBy("page_id", "url").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"),
                      lambda p: p.isNotNull())
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda p: F.sha2(F.concat_ws("\n", h, p), 256))))
    asked = urls.select("page_id", "url", "rows", "host", "path", F.explode_outer(F.array_distinct(expressions)).alias("asked"))
    short = lambda digest: F.substring(digest, 1, PREFIX)
    matched = asked.join(rules.withColumn("short", short("digest")), short("asked") == F.col("short"), "left")
    hit = F.when((F.col("asked") == F.col("digest")) & (F.col("host") != ""), F.struct(F.length("rule").alias("n"), "rule", "verdict"))
    best = matched.groupBy("page_id", "url", "rows", "host", "path").agg(F.max(hit).alias("best"))
    return (best.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
