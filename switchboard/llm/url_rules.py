"""Allow and block rules for URLs, matched by one sorted sweep.

A host is written with its labels reversed (``www.example.org`` becomes
``org.example.www.``), so a rule's host and all its subdomains form one
interval of keys, and the intervals of different rules are nested or apart.
URLs and rules are sorted together.  Walking in that order, the rules whose
interval is open form a stack; each rule row carries its own stack, so a URL
needs only the last rule row before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchboard.llm.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host of a URL in lower case: what lies between ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL: what follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot; an empty host has an empty key."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule host: its key and all rules on it and on the hosts above it."""
    keyed = rules.select(host_key(F.col("host")).alias("key"), "host", "path", "verdict").dropDuplicates(["key", "path"])
    labels = F.split("key", r"\.")
    above = keyed.select("key").distinct().select(
        F.col("key").alias("open_key"),
        F.explode(F.transform(F.sequence(F.lit(0), F.size(labels) - 1), lambda n: F.when(n == 0, F.lit("")).otherwise(
            F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit("."))))).alias("key"))
    rule = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                    "key", "path", F.concat("host", "path").alias("rule"), "verdict")
    return above.join(keyed, "key").groupBy("open_key").agg(F.collect_list(rule).alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """Find the longest rule that fits each URL.

    ``rules`` has the strings host, path and verdict.  A rule fits a URL on its
    host or a subdomain whose path starts with the rule's path.  The longest
    rule by characters wins, between equals the one with the longer host; of
    rules that repeat a host and path, any one counts; a rule without a host fits
    every URL whose path starts with its path.  The result has one row
    (id, host, path, rule, verdict) per input row; where no rule fits, rule is
    null and the verdict is ``default``.  A null URL and one without ``://``
    have an empty host and path.

    The sort breaks ties by a hash of the id, so a host with very many URLs is
    spread over several partitions; each partition takes over the last rule
    row of those before it.
    """
    url = F.col(url_col)
    events = urls.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                         F.lit(None).cast(_stack_type(rules)).alias("stack"))
    events = events.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"),
                           F.xxhash64("id", "path").alias("spread"), "id", "host", "path", "stack")
    opened = _rule_stacks(rules).select(
        F.col("open_key").alias("key"), F.lit(0).alias("is_url"), F.lit(0).cast("long").alias("spread"),
        F.lit(None).cast(urls.schema[id_col].dataType).alias("id"), F.lit("").alias("host"), F.lit("").alias("path"), "stack")
    line = ["key", "is_url", "spread"]
    dealt = materialize(events.unionByName(opened).repartitionByRange(*line).withColumn("part", F.spark_partition_id()), "url-sweep")

    last_opened = dealt.where("is_url = 0").groupBy("part").agg(F.max_by("stack", "key").alias("stack"))
    parts = dealt.select("part").distinct().join(last_opened, "part", "left")
    carried = parts.select("part", F.last("stack", ignorenulls=True).over(
        W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)).alias("carried"))
    swept = (dealt.withColumn("stack", F.last("stack", ignorenulls=True).over(
                 W.partitionBy("part").orderBy(*line).rowsBetween(W.unboundedPreceding, 0)))
             .where("is_url = 1").join(carried, "part")
             .withColumn("stack", F.coalesce("stack", "carried")))
    fits = lambda r: F.col("key").startswith(r["key"]) & F.col("path").startswith(r["path"])
    best = F.array_max(F.filter("stack", fits))
    return (swept.withColumn("best", best)
            .select("id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def _stack_type(rules: DataFrame):
    return _rule_stacks(rules).schema["stack"].dataType
