"""Allowing and blocking web pages by rules, for all addresses of a page.

A rule names a host and the start of a path, and fits the host and all its
subdomains; the longest fitting rule decides.  Pages that no rule fits take
over the decision for other addresses of the same page: addresses connected
by redirects or canonical links form a group, found as connected components,
and one blocked address blocks the group, unless an allow rule fits one of
its addresses.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.components import connected_components
from repopulse.operators.hot_keys import join_values
from repopulse.session import scratch_dir

# Parameters that only track where a visitor came from.
TRACKING = "utm_[a-z]+|fbclid|gclid|ref"


@dataclass(frozen=True)
class Rule:
    verdict: str  # "allow" or "block"
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    fitting = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        value = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, value) if fitting is None else fitting.when(fits, value)
    return fitting


def settled(url: Column) -> Column:
    """Where servers usually redirect an address to: https, the host in small
    letters and without ``www.`` or ``m.``, no fragment, tracking parameters,
    page suffix or closing slash."""
    origin = F.regexp_extract(url, r"(?s)^([^/?#]*://[^/?#]*)", 1)
    small = F.translate(origin, string.ascii_uppercase, string.ascii_lowercase)
    url = F.concat(small, F.substr(url, F.length(origin) + 1))
    steps = (
        (r"(?s)#.*$", ""), (r"(?i)^http://", "https://"), (r"(?i)^https://(www|m)\.", "https://"),
        (rf"(?<=[?&])({TRACKING})=[^&]*(&|$)", ""), (r"[?&]$", ""), (r"(\.html?|/)(?=\?|$)", ""),
    )
    for pattern, replacement in steps:
        url = F.regexp_replace(url, pattern, replacement)
    return url


def resolved(link: Column, base: Column) -> Column:
    """``link`` as an absolute address, seen from the address ``base``.

    Null for an empty link, one that is no web address (``mailto:``), and a
    relative one if ``base`` is not absolute.
    """
    origin = F.regexp_extract(base, r"^([^/?#]+://[^/?#]*)", 1)
    own = F.regexp_extract(link, r"^([^?#]*)", 1)
    folder = F.regexp_replace(path_of(base), r"[^/]*$", "")
    path = F.when(F.startswith(own, F.lit("/")), own).otherwise(
        F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), own)
    )
    # Walk down the path; ".." goes up again, but not above the host.
    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    ))
    return (
        F.when(link.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), link)
        .when((link == "") | link.rlike(r"(?i)^[a-z][a-z0-9+.-]*:") | (origin == ""), F.lit(None))
        .when(F.startswith(link, F.lit("//")), F.concat(F.substring_index(origin, "//", 1), link))
        .when(F.startswith(link, F.lit("#")), base)
        .when(F.startswith(link, F.lit("?")), F.concat(origin, path_of(base), link))
        .otherwise(F.concat(origin, F.array_join(parts, "/"), F.regexp_extract(link, r"^[^?#]*(.*)$", 1)))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges ``(source, target)`` from a page's address to others of the same
    page: its usual redirect, canonical link and refresh target.  Relative
    ones start from the page's ``<base>``, or else from its own address."""
    head = F.substring_index(F.col(html), "<body", 1)
    canonical = F.regexp_extract(
        F.regexp_extract(head, r"""(?is)(<link[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)""", 1),
        r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1,
    )
    refresh = F.regexp_extract(
        F.regexp_extract(head, r"""(?is)(<meta[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)""", 1),
        r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1,
    )
    base = F.regexp_extract(head, r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    start = F.coalesce(resolved(base, F.col(url)), F.col(url))
    absolute = [F.when(link != "", settled(resolved(link, start))) for link in (canonical, refresh)]
    return (
        pages.select(F.col(url).alias("source"), F.explode(F.array(settled(F.col(url)), *absolute)).alias("target"))
        .where("source is not null and target is not null and source != target")
    )


def _node(url: str) -> Column:
    """Addresses are compared by a 128-bit digest, which is shorter than most."""
    return F.unhex(F.md5(F.col(url)))


def judge(
    pages: DataFrame, links: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """One row per row of ``pages``: ``(key, host, path, rule, verdict)``.

    ``links`` has edges ``(source, target)`` between addresses; those with a
    null end are ignored.  ``rule`` is null where none fits; such a page gets
    the decision of its group, and ``allow`` without one.  A null address, or
    one without ``://``, has an empty host and path, which no rule fits.
    Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    judged_dir, groups_dir = scratch_dir(spark, "judged-pages"), scratch_dir(spark, "page-groups")
    address = F.col(url)
    pages.select(F.col(key).alias("key"), host_of(address).alias("host"), path_of(address).alias("path"),
                 _node(url).alias("node")).withColumn(
        "fitting", longest_rule(F.col("host"), F.col("path"), rules)
    ).write.parquet(judged_dir)
    judged = spark.read.parquet(judged_dir)

    edges = links.select(_node("source").alias("a"), _node("target").alias("b"))
    connected_components(edges).write.parquet(groups_dir)
    groups = spark.read.parquet(groups_dir)
    # Link targets count even if the page itself was not fetched.
    ruled = links.select(F.explode(F.array("source", "target")).alias("url")).select(
        _node("url").alias("node"), longest_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("verdict")
    ).where("verdict is not null").distinct()
    decided = groups.join(ruled, "node").groupBy("component").agg(F.min("verdict").alias("group_verdict"))
    by_node = groups.join(decided, "component").select("node", "group_verdict")
    return join_values(judged, by_node, "node").select(
        F.col("key").alias(key), "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", "group_verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    links_dir = scratch_dir(spark, "page-links")
    page_links(pages).write.parquet(links_dir)
    return judge(pages, spark.read.parquet(links_dir))
