"""Allow or block URLs by rules, and carry block decisions over to their aliases.

Pages that redirect to each other or name a common canonical address are
aliases: connected components over these links. If a rule blocks one of them,
the others are blocked too, unless a rule of their own allows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components

AFTER_SCHEME = "substring(url, instr(url, '://') + 3)"
LINK_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_address(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty where it has no ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr(AFTER_SCHEME)).otherwise("")
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    return (urls.withColumn("rest", F.coalesce(rest, F.lit(""))).withColumn("host", _lower_ascii(host))
            .withColumn("path", F.regexp_extract(F.expr("substring(rest, length(host) + 1)"), r"(?s)^[^?#]*", 0)).drop("rest"))


def with_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``action`` of the longest of ``rules(rule, action)`` that fits ``host`` and ``path``.

    A rule is a host and the beginning of a path, like ``example.com/en/``. It
    fits its host and all subdomains. Where two are equal, allow comes first.
    """
    slash = F.instr("rule", "/")
    parts = rules.select("rule", "action", F.expr("substring(rule, 1, instr(rule, '/') - 1)").alias("domain"),
                         F.expr("substring(rule, instr(rule, '/'))").alias("begins")).where(slash > 0)
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    per_host = (addresses.select("host").distinct().select("host", F.explode(domains).alias("domain")).join(parts, "domain")
                .groupBy("host").agg(F.collect_set(F.struct(
                    F.length("rule").alias("size"), (F.col("action") == "allow").alias("first"), "rule", "action", "begins")).alias("fitting")))
    best = F.array_max(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["begins"])))
    return (addresses.join(per_host, "host", "left").withColumn("best", best)
            .withColumn("rule", F.col("best.rule")).withColumn("action", F.col("best.action")).drop("best", "fitting"))


def _alias_key(url: str) -> Column:
    """Addresses that differ in scheme or fragment only are the same; null, an alias of nothing, without a host."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(AFTER_SCHEME.replace("url", url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.when(host != "", F.concat(_lower_ascii(host), F.regexp_extract(rest, r"(?s)^[^/?#]*([^#]*)", 1)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(source, target)`` for each page with a canonical link or an immediate refresh to another address."""
    canonical = F.regexp_extract(F.regexp_extract(html_col, LINK_TAG, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    at_once = r"(?i)\bcontent\s*=\s*[\"']?\s*0*(?:\.0*)?\s*[;,]\s*url\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = F.regexp_extract(F.regexp_extract(html_col, REFRESH_TAG, 0), at_once, 1)
    source, target = F.col("source"), F.col("target")
    site = F.regexp_extract(source, r"^[^:]*://[^/?#]*", 0)
    resolved = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
                .when(target.startswith("//"), F.concat(F.substring_index(source, "//", 1), target))
                .when(target.startswith("/"), F.concat(site, target))
                .otherwise(F.concat(site, F.coalesce(F.nullif(F.regexp_extract(source, r"^[^:]*://[^/?#]*(/[^?#]*/|/)", 1), F.lit("")), F.lit("/")), target)))
    return (pages.select(F.col(url_col).alias("source"), F.explode(F.array(canonical, refresh)).alias("target"))
            .where("target <> '' and source like '%://%'").select("source", resolved.alias("target")))


def judged_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``(id_col, host, path, rule, verdict)`` for each page.

    A page's own rule decides. Without one it is blocked if a rule blocks one of
    its aliases, and allowed otherwise. Aliases come from canonical links and
    refreshes in the pages, and from ``redirects(source, target)`` if given; a
    link's target counts whether or not it is a page here. Null URLs and those
    without ``://`` have an empty host and path, no rule and no alias.
    """
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target").where("source like '%://%' and target like '%://%'"))
    groups = connected_components(links.select(_alias_key("source").alias("src"), _alias_key("target").alias("dst")))

    ends = links.select(F.col("source").alias("url")).unionByName(links.select(F.col("target").alias("url"))).distinct()
    blocked = (with_rule(with_address(ends), rules).where("action = 'block'").select(_alias_key("url").alias("node"))
               .join(groups, "node").select("component").distinct())
    aliases = groups.join(blocked, "component").select(F.col("node").alias("alias"), F.lit("block").alias("carried"))

    judged = with_rule(with_address(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))), rules)
    return (judged.withColumn("alias", _alias_key("url")).join(aliases, "alias", "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("action", "carried", F.lit("allow")).alias("verdict")))
