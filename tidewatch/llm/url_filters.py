"""URL filters: allow and block rules, carried over redirects and canonical links to all aliases of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.storage import Workspace

CANONICAL = r"""(?i)<link\s[^>]*rel=["']?canonical["']?[^>]*>"""
HREF = r"""(?i)href=["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a url; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda c: F.coalesce(c, F.lit(""))
    return part(F.translate(host, upper, upper.lower())), part(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; of equal ones, an allow rule."""
    fits = []
    for verdict, rule in rules:
        domain, slash, prefix = rule.partition("/")
        known = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits.append(F.when(known & F.startswith(path, F.lit(slash + prefix)), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(verdict == "allow").alias("allow"), F.lit(rule).alias("rule"),
            F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def canonical_links(pages: DataFrame) -> DataFrame:
    """All canonical links that each page's html states, as links from its url."""
    tags = pages.select(F.col("url").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(CANONICAL), 0)).alias("tag"))
    return tags.select("a", F.regexp_extract("tag", HREF, 1).alias("b")).where("b <> ''")


def judge_pages(pages: DataFrame, redirects: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Allow or block every page by its own rule, or else by those of its aliases.

    ``rules`` holds (verdict, rule) pairs such as ("block", "net/"): a host with its subdomains and the start of a path.
    ``redirects`` has columns a and b, the urls that a redirect leads from and to. They and the canonical links in the
    pages' html join urls to groups of aliases. A page without a rule is allowed if an allow rule fits any alias, else
    blocked if a block rule does, else allowed. Returns page_id, host, path, rule and verdict.

    A null url has no host, rule or alias. Repeated rows are judged alike, an empty table gives no rows, and
    other columns are ignored.
    """
    space = Workspace(pages.sparkSession, "url-filters")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    links = redirects.select("a", "b").union(canonical_links(rows))
    aliases = space.table(connected_components(space, links))
    own = matching_rule(*host_and_path(F.col("node")), rules)
    groups = aliases.select("component", own["allow"].alias("allow")).where("allow is not null").groupBy("component").agg(
        F.bool_or("allow").alias("allowed"))
    group = space.table(groups)
    told = space.table(aliases.join(group, "component").select(F.col("node").alias("url"), "allowed"))
    host, path = host_and_path(F.col("url"))
    judged = rows.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "own", matching_rule(F.col("host"), F.col("path"), rules))
    by_alias = F.when(F.coalesce("allowed", F.lit(True)), F.lit("allow")).otherwise(F.lit("block"))
    return judged.join(told, "url", "left").select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                                                   F.coalesce("own.verdict", by_alias).alias("verdict"))
