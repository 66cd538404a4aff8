"""Allow and block rules for pages, extended to all addresses of a page.

Addresses joined by redirects or canonical links name the same page, and so do those that
differ only in scheme, fragment, tracking parameters, a leading ``www.`` or ``m.`` or a final ``/`` or ``.html``.  Where no rule
speaks for an address itself, it is blocked if any address of its page is.  A rule of
its own always decides, so an explicit allow outweighs a block taken over from an alias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import stored, table
from tarmac.llm.graph import components

# Verdict, host and path of each rule.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


# Query parameters that follow a visitor and don't choose a page's content.
TRACKING = r"^(utm_\w+|gclid|fbclid|msclkid|dclid|yclid|mc_cid|mc_eid)(=|$)|^$"


def parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), path


def judged(urls: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path`` and the longest rule that fits, ``rule`` and ``ruling``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    host, path = parts(F.col(url))
    split = urls.withColumns({"host": host, "path": path})
    fitting = [F.when((F.concat(F.lit("."), F.col("host")).endswith("." + h)) & F.col("path").startswith(p),
                      F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("ruling")))
               for v, h, p in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,ruling:string>")
    best = F.greatest(none, none, *fitting)
    return split.withColumn("__best", best).select(*split.columns, "__best.rule", "__best.ruling")


def resolved(target: Column, base: Column) -> Column:
    """The absolute address that ``target`` means on a page at ``base``; null if it is no web address."""
    plain = F.regexp_extract(base, "^[^?#]*", 0)
    site = F.regexp_extract(base, "^[^:/?#]+://[^/?#]*", 0)
    folder = F.when(plain == site, F.concat(site, F.lit("/"))).otherwise(F.regexp_extract(plain, "^.*/", 0))
    whole = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
             .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
             .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^[^:]+:", 0), target))
             .when(target.startswith("/"), F.concat(site, target))
             .when(target.startswith("?"), F.concat(plain, target))
             .when(target.startswith("#"), F.concat(F.regexp_extract(base, "^[^#]*", 0), target))
             .otherwise(F.concat(folder, target)))
    # Steps to the same folder (.) or the one above (..) are taken out of the path.
    split = r"^([^:]+://[^/?#]*)([^?#]*)(.*)$"
    path = F.regexp_replace(F.regexp_extract(whole, split, 2), r"/(\.\.?)$", "/$1/")
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda found, step: (
        F.when(step == "..", F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1))))
        .when(step == ".", found).otherwise(F.concat(found, F.array(step)))))
    return F.when(whole.rlike(r"^[^?#]*/\.\.?(/|[?#]|$)"), F.concat(
        F.regexp_extract(whole, split, 1), F.array_join(steps, "/"), F.regexp_extract(whole, split, 3))).otherwise(whole)


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Canonical links and refresh redirects that pages declare, as absolute addresses: (source, target).

    A relative target counts from the page's ``base`` element, if it has one, else from its own address.
    """
    canonical, refresh, base = (F.regexp_extract(html, pattern, 1) for pattern in (CANONICAL, REFRESH, BASE))
    found = (pages.where((canonical != "") | (refresh != ""))
             .select(F.col(url).alias("source"), base.alias("base"), F.explode(F.array(canonical, refresh)).alias("target"))
             .where("source is not null and target != ''"))
    start = F.when(F.col("base") == "", F.col("source")).otherwise(
        F.coalesce(resolved(F.col("base"), F.col("source")), "source"))
    return (found.withColumn("base", start).select("source", resolved(F.col("target"), F.col("base")).alias("target"))
            .where("target is not null"))


def same_page(addresses: DataFrame, url: str = "url") -> DataFrame:
    """Links from each address to the smallest one that names the same page: (source, target).

    Scheme, fragment, tracking parameters, the order of others, a leading ``www.`` or ``m.`` and a
    final ``/`` or ``.html`` make no other page.
    """
    host, path = parts(F.col(url))
    query = F.filter(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"), lambda part: ~part.rlike(TRACKING))
    page = F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/+|\.html)$", ""),
                    F.lit("?"), F.array_join(F.array_sort(query), "&"))
    named = addresses.where(host != "").select(F.col(url).alias("source"), page.alias("page")).distinct()
    first = named.groupBy("page").agg(F.min("source").alias("target"), F.max("source").alias("last"))
    return named.join(first.where("target != last"), "page").where("source != target").select("source", "target")


def filter_urls(pages: DataFrame, redirects: DataFrame | None = None, rules: list[tuple[str, str, str]] = RULES,
                url: str = "url", html: str = "html") -> DataFrame:
    """Judge every page's address: adds ``host``, ``path``, ``rule`` and ``verdict``.

    ``redirects`` (source, target) is the crawl's redirect log, if there is one; links that the
    pages declare and those between addresses of one page are added.  ``verdict`` is the rule's, else block if an
    address joined by links is blocked by a rule, else allow.  Null addresses fit no rule, have no alias and are allowed.
    """
    links = declared_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = stored(links, "url-links")
    addresses = (pages.select(F.col(url).alias("url"))
                 .union(links.select("source")).union(links.select("target")))
    links = stored(links.unionByName(same_page(addresses)), "url-links")
    groups = stored(components(links).where("component is not null"), "url-groups")
    blocked = judged(groups, rules, "node").where("ruling = 'block'").select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("node").alias("__node"), F.lit("block").alias("__taken"))
    found = judged(pages.drop("host", "path", "rule", "ruling", "verdict"), rules, url)
    return (found.join(aliases, F.col(url) == F.col("__node"), "left")
            .withColumn("verdict", F.coalesce("ruling", "__taken", F.lit("allow"))).drop("ruling", "__node", "__taken"))


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Rule and verdict of every page, by the links that addresses and their HTML give."""
    return filter_urls(table(spark, path, "pages")).select("page_id", "host", "path", "rule", "verdict")
