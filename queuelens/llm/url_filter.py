"""Allow and block lists for URLs.

Each URL is expanded into expressions, a suffix of its host followed by a prefix of its
path.  They meet the rules in an equi-join on a short hash prefix; the full digests then
confirm the match, and the longest matching rule decides.  The words of the host name are
expressions too and meet a list of unwanted words in the same join; they decide where no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that rules and expressions are joined on.
HASH_PREFIX = 8

#: Words in host names that mark unwanted sites.
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "porn", "spam"]


def url_host(url: str = "url") -> Column:
    """The host: from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def match_rules(urls: DataFrame, rules: DataFrame, unwanted: list[str] | None = None) -> DataFrame:
    """What decides on each distinct ``host, path``: ``host, path, rule, verdict``, where anything does.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains if the path starts
    with the rule's.  The longest rule wins, of equally long ones that with the longer host, and
    ``allow`` wins over ``block`` for the same rule given twice.  Rules with a null part are left out.
    Where no rule fits, an ``unwanted`` word between dots and hyphens of the host blocks, with a null ``rule``.
    """
    words = F.array(*(F.lit(word) for word in (UNWANTED_HOST_WORDS if unwanted is None else unwanted))).cast("array<string>")
    sites = rules.dropna().select(F.lit(True).alias("is_site"), "host", "path", "verdict")
    listed = rules.sparkSession.range(1).select(F.lit(False), F.explode(words), F.lit(""), F.lit("block"))
    digest = _digest(F.concat("host", "path"))
    known = sites.union(listed).select(
        F.col("is_site").alias("for_site"),
        F.col("host").alias("rule_host"),
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        digest.alias("rule_digest"),
        F.substring(digest, 1, HASH_PREFIX).alias("prefix"),
    )
    # How many labels a rule's host has and how long its path is say which expressions can match.
    labels = F.split("host", r"\.")
    shapes = sites.agg(F.collect_set(F.size(labels)), F.collect_set(F.length("path"))).first()
    label_counts, path_lengths = (F.lit(sorted(values)).cast("array<int>") for values in shapes)

    def expression(is_site: bool, name: Column, start: Column) -> Column:
        return F.struct(F.lit(is_site).alias("is_site"), name.alias("name"), start.alias("start"))

    def site_expressions(taken: Column) -> Column:
        suffix = F.array_join(F.slice(labels, F.size(labels) - taken + 1, taken), ".")
        lengths = F.filter(path_lengths, lambda n: n <= F.length("path"))
        return F.transform(lengths, lambda n: expression(True, suffix, F.substring("path", F.lit(1), n)))

    of_site = F.flatten(F.transform(F.filter(label_counts, lambda n: n <= F.size(labels)), site_expressions))
    of_words = F.transform(F.array_distinct(F.split("host", "[.-]")), lambda word: expression(False, word, F.lit("")))
    expressions = (
        urls.select("host", "path")
        .distinct()
        .select("host", "path", F.inline(F.concat(of_site, of_words)))
        .withColumn("digest", _digest(F.concat("name", "start")))
        .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))
    )
    order = (F.col("is_site"), F.length("rule"), F.length("rule_host"), F.col("rule_verdict") == "allow", F.col("rule"), F.col("rule_verdict"))
    return (
        expressions.join(known, "prefix")
        .filter("digest = rule_digest AND is_site = for_site AND name = rule_host")
        .groupBy("host", "path")
        .agg(F.max(F.struct(*order)).alias("best"))
        .select("host", "path", F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"), F.col("best.rule_verdict").alias("verdict"))
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", unwanted: list[str] | None = None
) -> DataFrame:
    """One row per page: ``<id_col>, host, path, rule, verdict``.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    Repeated pages are judged alike.  Without rules every URL is judged by the words of its host name.
    """
    urls = pages.select(F.col(id_col), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    decided = match_rules(urls, rules, unwanted)
    return urls.join(decided, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )
