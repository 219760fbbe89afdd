"""Blocking and allowing URLs by host and path rules.

A rule names a host and the start of a path; it fits that host and all its
subdomains.  Every URL is expanded into its host suffixes joined with its path
prefixes, cut at the lengths that rule paths have.  Expansions and rules are
matched on the first 32 bits of their SHA-256 digests, and a match counts only
if the full digests agree.  The longest rule that fits decides; of two equally
long ones, that with the longer host.  A URL that no rule fits gets the default
verdict.

A null URL and one without ``://`` have an empty host and path and fit no rule.
Equal host and path pairs are judged once, so a very frequent page costs no more
than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the deciding rule (else null) and the verdict.

    ``rules`` has the columns host, path and verdict.  Input columns named like
    one of the results are replaced.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).dropna()
    known = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))).withColumn("short", F.substring("digest", 1, 4))
    lengths = [row[0] for row in rules.select(F.length("rule_path")).distinct().collect()]  # no more than a path has characters

    named = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"), lambda n: n <= F.length("path"))
    expanded = (
        named.filter("host <> ''").select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("cut", F.explode(cuts))
        .withColumn("full", _digest(F.col("suffix"), F.substring(F.col("path"), F.lit(1), F.col("cut"))))
    )
    confirmed = expanded.withColumn("short", F.substring("full", 1, 4)).join(known, "short").filter(F.col("full") == F.col("digest"))
    weight = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), "rule_verdict")
    decided = confirmed.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), weight).alias("decided"))
    given = [F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return named.join(decided, ["host", "path"], "left").select(*given, "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", F.lit(default)).alias("verdict"))
