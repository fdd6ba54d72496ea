"""Judging URLs by given rules and by association rules mined from labels.

A given rule names a host with its subdomains and the start of a path. URLs
without one are judged by what labelled URLs teach: tokens, and combinations
of tokens of blocked URLs, become rules if they nearly always mean a blocked URL. Each mined rule is filed under its
rarest token, so a URL only meets the rules of its own tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.session import materialize

#: Host, path and verdict of each given rule.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

MIN_SUPPORT = 0.0005
#: Blocked URLs that are enough for a rule, however many URLs are labelled.
ENOUGH_URLS = 20
MIN_CONFIDENCE = 0.9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty for null and for URLs without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def given_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct tokens: host labels, path segments and names of query parameters; numbers count as one token."""
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)

    def tokens(kind: str, text: Column, separator: str) -> Column:
        parts = F.filter(F.split(text, separator), lambda x: x != "")
        return F.transform(parts, lambda x: F.concat(F.lit(kind), F.regexp_replace(x, "[0-9]+", "0")))

    names = F.regexp_replace(query, "=[^&]*", "")
    return F.array_distinct(
        F.concat(tokens("host:", host, r"\."), tokens("path:", path, "/"), tokens("query:", names, "&"))
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    enough_urls: int = ENOUGH_URLS,
) -> DataFrame:
    """Rules ``tokens, key, confidence`` for blocked URLs, from ``labelled (url, blocked)``.

    A rule must hold for a share of ``min_support`` of the labelled URLs or for
    ``enough_urls`` of them, whichever is less, and of all labelled URLs with
    its tokens a share of ``min_confidence`` must be blocked. Tokens that are
    rules by themselves come first; combinations are mined from the blocked
    URLs that these leave over. Rows with a null URL or label teach nothing;
    without blocked URLs there are no rules.
    """
    urls = materialize(
        labelled.where("url is not null and blocked is not null").select(
            F.monotonically_increasing_id().alias("row"), "blocked", url_tokens(F.col("url")).alias("items")
        )
    )
    least = max(1, min(min_support * urls.count(), enough_urls))
    confidence = F.col("bad") / F.col("freq")
    tokens = materialize(
        urls.select("blocked", F.explode("items").alias("token"))
        .groupBy("token").agg(F.count("*").alias("freq"), F.count_if("blocked").alias("bad"))
        .where(F.col("bad") >= least)
        .select("token", "freq", confidence.alias("confidence"), (confidence >= min_confidence).alias("rule"))
    )
    single = tokens.where("rule").select(F.array("token").alias("tokens"), F.col("token").alias("key"), "confidence")
    blocked = urls.where("blocked").select("row", F.explode("items").alias("token")).join(tokens, "token")
    open_urls = blocked.groupBy("row").agg(
        F.max("rule").alias("covered"), F.collect_list(F.struct("freq", "token")).alias("items")
    ).where("not covered").select("row", F.inline("items"))
    combined = _combinations(urls, materialize(open_urls), least, min_confidence)
    return materialize(single.unionByName(combined))


def _combinations(urls: DataFrame, open_urls: DataFrame, least: float, min_confidence: float) -> DataFrame:
    """All smallest rules of several tokens for blocked URLs, given as ``open_urls (row, freq, token)``.

    Tokens that stand in exactly the same of these URLs are one unit. Sets of
    units grow by one unit at a time. A set is dropped if it is too rare, holds a
    rule already, or has a unit that keeps no allowed URL out: no rule that
    contains it could be a smallest one. So only sets that blocked and allowed
    URLs share grow on, however many tokens a URL has.
    """
    same = open_urls.groupBy("token", "freq").agg(F.bit_xor(F.xxhash64("row")).alias("rows"), F.count("*").alias("n"))
    units = materialize(
        same.groupBy("rows", "n")
        .agg(F.min(F.struct("freq", "token")).alias("first"), F.collect_list("token").alias("members"))
        .select(F.col("first.token").alias("unit"), "first", "members")
    )
    whole = (
        urls.select("row", "blocked", F.explode("items").alias("token"))
        .join(units.select("unit", F.size("members").alias("size"), F.explode("members").alias("token")), "token")
        .groupBy("row", "blocked", "unit", "size").count().where("count = size")
    )
    is_open = open_urls.select("row").distinct().withColumn("open", F.lit(True))
    found = materialize(
        whole.join(is_open, "row", "left")
        .select("row", "blocked", F.coalesce("open", F.lit(False)).alias("open"), F.array("unit").alias("units"))
    )
    smaller = urls.agg(F.array().cast("array<string>").alias("part"), F.count_if(~F.col("blocked")).alias("before"))
    rules, size = [], 1
    while True:
        counts = found.groupBy("units").agg(
            F.count_if("open").alias("n"), F.count_if(~F.col("blocked")).alias("allowed"),
            F.avg(F.col("blocked").cast("int")).alias("confidence"),
        ).where(F.col("n") >= least)
        parts = F.explode(F.transform("units", lambda unit: F.array_remove("units", unit)))
        sets = materialize(
            counts.withColumn("part", parts).join(smaller, "part").where("allowed < before")
            .groupBy("units", "allowed", "confidence").count().where(F.col("count") == size)
        )
        rules.append(sets.where(F.col("confidence") >= min_confidence).select("units", "confidence"))
        growing = sets.where(F.col("confidence") < min_confidence)
        if growing.isEmpty():
            break
        smaller = growing.select(F.col("units").alias("part"), F.col("allowed").alias("before"))
        found = materialize(_grown(found.join(growing.select("units"), "units"), size))
        size += 1
    return (
        reduce(DataFrame.unionByName, rules).select("units", "confidence", F.explode("units").alias("unit"))
        .join(units, "unit").groupBy("units", "confidence")
        .agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("tokens"), F.min("first").alias("first"))
        .where("size(tokens) > 1").select("tokens", F.col("first.token").alias("key"), "confidence")
    )


def _grown(found: DataFrame, size: int) -> DataFrame:
    """The sets of ``size + 1`` units in each URL, joined from two of its sets that differ in the last unit only."""
    alike = found.groupBy("row", "blocked", "open", F.slice("units", 1, size - 1).alias("start")).agg(
        F.array_sort(F.collect_list(F.element_at("units", -1))).alias("ends")
    )
    return alike.select("*", F.posexplode("ends").alias("at", "end")).select(
        "row", "blocked", "open", "start", "end", F.explode(F.expr("slice(ends, at + 2, size(ends))")).alias("last")
    ).select("row", "blocked", "open", F.concat("start", F.array("end", "last")).alias("units"))


def judge_urls(pages: DataFrame, mined: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and ``mined_rule``, one row per page.

    ``verdict`` is that of the longest given rule that fits, else ``block`` if
    a mined rule matches, else ``allow``. ``mined_rule`` is the most confident
    one that matches, also where a given rule decides.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", F.col("url").cast("string").alias("url"))
    matched = (
        urls.where("url is not null").select("url").distinct()
        .select("url", url_tokens(F.col("url")).alias("own"))
        .select("url", "own", F.explode("own").alias("key"))
        .join(mined, "key")
        .where("size(array_except(tokens, own)) = 0")
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "tokens")).alias("best"))
    )
    rows = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("given", given_rule(F.col("host"), F.col("path")))
    return rows.join(materialize(matched), "url", "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(F.col("best").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.array_join("best.tokens", " ").alias("mined_rule"),
    )
