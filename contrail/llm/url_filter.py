"""Allow or block URLs by rules on hosts and paths.

A rule names a host, with all its subdomains, and the start of a path. Every
URL has few possible rules: one for each ending of its host and each rule-path length. A
blocked Bloom filter over the listed rules drops nearly all of these
keys where they arise, and an exact join with the rules settles the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import bloom

# A list of up to this many rules is broadcast; a longer one is joined by shuffling.
BROADCAST_RULES = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, with A-Z lower-cased; empty without '://'."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hash(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for every row of pages.

    rules has host (lower case), path (with its leading '/') and verdict. A rule fits a URL if the host is the rule's or
    a subdomain of it and the path starts with the rule's. The longest fitting rule wins, the longer host
    among equals; of equal rules an allowing one. Without one, rule is null and the verdict is `otherwise`. That also
    holds for null URLs and those without '://'. Repeated rows of pages are judged
    each; repeated rules count once, and rules with a null column never fit.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    # One row: the number of rules and the distinct lengths of their paths, few even for long lists.
    size = rules.agg(F.count("*").alias("rules"), F.collect_set(F.length("path")).alias("lengths")).first()
    blocks = bloom.blocks_for(size["rules"])
    listed = bloom.build(rules.select(_hash(F.col("host"), F.col("path")).alias("key")), blocks)

    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(size["lengths"])]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(endings, lambda end: F.transform(lengths, lambda n: F.struct(end.alias("host"), F.substring(F.col("path"), F.lit(1), n).alias("path")))))
    passed = F.filter(keys, lambda k: bloom.may_contain(listed, blocks, _hash(k["host"], k["path"])))
    judged = judged.withColumn("passed", passed)
    possible = judged.select("url", F.explode("passed").alias("key"))
    # Equal URLs have one verdict, so hits are reduced by URL before they meet the rules' texts.
    exact = rules.select(F.struct("host", "path").alias("key"), "verdict")
    hits = possible.distinct().join(F.broadcast(exact) if size["rules"] <= BROADCAST_RULES else exact, "key").groupBy("url").agg(
        F.max_by(
            F.struct(F.concat("key.host", "key.path").alias("rule"), "verdict"),
            F.struct(F.length("key.host") + F.length("key.path"), F.length("key.host"), F.when(F.col("verdict") == "allow", 1).otherwise(0)),
        ).alias("best")
    )
    # URLs without a possible rule, null ones among them, are spread by their rows instead of meeting in one task.
    some = F.size("passed") > 0
    place = F.when(some, F.col("url")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    rows = judged.select("page_id", "url", "host", "path", some.alias("some"), place.alias("place"))
    return rows.join(hits.select(F.lit(True).alias("some"), F.col("url").alias("place"), "best"), ["some", "place"], "left").select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
