"""Allow and block lists for URLs, matched by hashed host and path expressions.

A rule names a host and a path.  It fits its host and every subdomain of it, if
the URL's path starts with the rule's path; the longest fitting rule decides.

Every URL is expanded into expressions "host suffix + directory prefix", as deep
as the deepest rule.  Expressions meet the rules in an equi-join on a short hash
prefix (so the join key is four bytes whatever the URL); the full digest and the
rest of the rule's path then confirm the match.  Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased.

    Empty for a null URL or one without ``://``.
    """
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty as for :func:`url_host`."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _directory(path: Column) -> Column:
    """The path up to its last slash, slash included."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def url_verdicts(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each distinct URL of the column ``url`` that some rule fits.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``.  Returns ``url``,
    ``rule`` (host and path joined) and ``verdict``.  The longest rule wins; of equally long ones
    ``block`` beats ``allow``, then the greater text.  Rules with a null field never fit.
    """
    rules = rules.select("host", "path", "verdict").dropna().select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )
    deepest = rules.agg(
        F.max(F.size(F.split("rule_host", "\\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()
    if deepest[0] is None:
        return urls.select("url", F.lit("").alias("rule"), F.lit(default).alias("verdict")).where("false")
    labels = F.split("host", "\\.")
    steps = F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(deepest[0]))),
        lambda n: F.array_join(F.slice(F.col("labels"), -n, n), "."),
    )
    # split() gives one step more than there are slashes
    prefixes = F.when(F.size("steps") < 2, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size("steps") - 1, F.lit(deepest[1]))),
            lambda n: F.concat(F.array_join(F.slice(F.col("steps"), 1, n), "/"), F.lit("/")),
        )
    )
    expressions = (
        urls.select("url").where(F.col("url").isNotNull()).distinct()
        .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .where("host != '' and path != ''")
        .select("url", "path", labels.alias("labels"), steps.alias("steps"))
        .select("url", "path", suffixes.alias("suffixes"), prefixes.alias("prefixes"))
        .select("url", "path", "prefixes", F.explode("suffixes").alias("suffix"))
        .select("url", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .select("url", "path", _digest(F.concat("suffix", "prefix")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    )
    hashed = rules.withColumn("rule_digest", _digest(F.concat("rule_host", _directory(F.col("rule_path"))))).withColumn(
        "short", F.substring("rule_digest", 1, PREFIX_DIGITS)
    )
    rule = F.concat("rule_host", "rule_path")
    return (
        expressions.join(hashed, "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length(rule).alias("n"), F.col("verdict"), rule.alias("rule"))).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the id and URL of every page.

    ``pages`` has ``page_id`` and ``url``; other columns are left out, so theirs cannot clash.  Every
    row comes back, repeated rows as often as they occur.  A URL that no rule fits, null and malformed
    URLs included, has a null rule and the ``default`` verdict.
    """
    pages = pages.select("page_id", "url")
    found = url_verdicts(pages, rules, default).withColumnRenamed("url", "matched")
    return pages.join(found, pages.url == found.matched, "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
