"""Allow and block rules for URLs, carried over to the other addresses of a page.

A rule names a host, with all its subdomains, and the start of a path. Redirects and canonical links
tell which addresses lead to the same page: if a rule blocks one of them, all those that no rule fits
are blocked as well. An address that a rule allows stays allowed, whatever it is linked with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.sources.tables import new_run_folder, stage

RULE_SCHEMA = "host string, path string, verdict string"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column | str) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case; '' without it."""
    found = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host, up to a question mark or hash; '' without a host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _resolved(target: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` names."""
    site = F.regexp_extract(url, "^[^/?#]*://[^/?#]*", 0)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, "^[^/?#]*:", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, F.regexp_replace(path(url), "[^/]*$", ""), target))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Other addresses that pages (url, html) name as their own: url, target.

    These are the canonical link and an immediate redirect by a meta element. Pages without a URL have none.
    """
    canonical = F.regexp_extract("html", r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>""", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"""(?i)\bhref=["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?i)\bcontent=["']?\s*0\s*;\s*url=["']?([^"'\s>]+)""", 1),
    )
    named = pages.where("url is not null and html is not null").select("url", F.explode(targets).alias("target")).where("target <> ''")
    return named.select("url", _resolved(F.col("target"), F.col("url")).alias("target"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each URL: url, rule, verdict; URLs that none fits are left out.

    Of equally long rules, one that allows wins.
    """
    labels = F.split(host("url"), r"\.")
    own = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    named = urls.select("url", F.explode(own).alias("host")).where("host <> ''")
    listed = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.col("path").alias("start"), "verdict")
    met = named.join(listed, "host").where(F.startswith(path("url"), F.col("start")))
    rule = F.concat("host", "start")
    return met.groupBy("url").agg(
        F.max(F.struct(F.length(rule).alias("n"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict")).alias("best")
    ).select("url", "best.rule", "best.verdict")


def aliases_of_blocked(links: DataFrame, ruled: DataFrame, folder: str) -> DataFrame:
    """URLs linked, over any number of ``links`` (url, target), with one that a rule blocks: url."""
    groups = stage(connected_components(links.select(F.col("url").alias("a"), F.col("target").alias("b"))), f"{folder}/groups")
    blocked = ruled.where("verdict = 'block'").select(F.col("url").alias("id"))
    # Stored first, so that the join can split a group that holds a large share of all addresses.
    blocked = stage(groups.join(blocked, "id").select("component").distinct(), f"{folder}/blocked")
    return groups.join(blocked, "component").select(F.col("id").alias("url"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """One row per page: page_id, url, host, path, rule and verdict ('allow' or 'block').

    ``pages`` has page_id and url, ``rules`` host, path and verdict, ``links`` url and target. ``rule`` is the
    longest rule that fits the page's URL and decides; without one it is null, and the page is blocked if
    links lead from its URL to a blocked one, in either direction. Pages without a URL, or with one that
    names no host, are allowed. Repeated pages each get a row; links with a null end are ignored.
    """
    folder = new_run_folder(pages.sparkSession, "url-rules")
    links = stage(links.where("url is not null and target is not null and url <> target").select("url", "target").distinct(), f"{folder}/links")
    own = pages.select("page_id", "url")
    urls = own.select("url").unionByName(links.select(F.explode(F.array("url", "target")).alias("url"))).where("url is not null").distinct()
    ruled = stage(fitting_rules(urls, rules), f"{folder}/ruled")
    aliases = aliases_of_blocked(links, ruled, folder).join(ruled, "url", "left_anti")
    decided = stage(ruled.unionByName(aliases.select("url", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))), f"{folder}/decided")
    return own.join(decided, "url", "left").select(
        "page_id", "url", host("url").alias("host"), path("url").alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )
