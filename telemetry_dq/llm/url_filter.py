"""URLs judged by host and path rules, in DataFrame functions only."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.sources.tables import bounded_broadcast, read_table

# (host, path, verdict): a rule covers its host and all subdomains, and paths that start with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BROADCAST_RULES = 1_000_000


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, "^(?s)(.*/)?", 0)


def _expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Every host suffix of up to ``labels`` labels, joined to every path prefix that is empty or ends
    with one of the first ``slashes`` slashes."""
    parts, folders = F.split(host, "\\."), F.split(path, "/")
    n = F.size(parts)
    hosts = F.transform(F.sequence(F.lit(1), F.least(n, F.lit(labels))), lambda k: F.array_join(F.slice(parts, n - k + 1, k), "."))
    depth = F.least(F.size(folders) - 1, F.lit(slashes))
    paths = F.transform(F.sequence(F.lit(0), depth), lambda k: F.when(k == 0, "").otherwise(
        F.concat(F.array_join(F.slice(folders, F.lit(1), k), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat_ws("|", h, p))))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(url, host, path, rule, verdict)`` for each distinct non-null url.

    ``rules`` holds ``host``, ``path`` and ``verdict``. Each url is expanded into host suffixes and path
    prefixes, no deeper than the deepest rule. These meet the rules on the first four bytes of a digest;
    the full digest and the rest of the rule's path then confirm a match. The longest matching rule wins
    (host and path together; between rules written alike, ``allow``). Without one, ``rule`` is null and
    the verdict is ``default``.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.sha2(F.concat_ws("|", "host", _folder(F.col("path"))), 256).alias("rule_digest"), F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"), "verdict",
        F.size(F.split("host", "\\.")).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("slashes"))
    deepest = rules.agg(F.coalesce(F.max("labels"), F.lit(1)), F.coalesce(F.max("slashes"), F.lit(0))).first()
    rules = rules.withColumn("short", F.substring("rule_digest", 1, 8)).drop("labels", "slashes")

    parsed = urls.select("url").where("url is not null").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    matches = (parsed.select("url", "path", F.explode(_expressions(F.col("host"), F.col("path"), *deepest)).alias("expression"))
               .withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, 8))
               .join(bounded_broadcast(rules, BROADCAST_RULES), "short")
               .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")))
    best = matches.groupBy("url").agg(F.max(F.struct(
        F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict")).alias("best"))
    return parsed.join(best, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every row of ``pages`` by ``RULES``. A null url has an empty host and path, fits no
    rule and is allowed; rows with the same url have the same verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return pages.join(judge_urls(pages, rules), "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
