"""URL filters: allow and block rules, and block decisions that follow redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.llm.components import connected_components
from radiolake.llm.storage import stored

#: Verdict, host and path prefix; a rule fits its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_QUOTED = r"""\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """The query with its ``?``, up to ``#`` or the end; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*([^#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """What tells pages apart: host, path and query."""
    return F.concat(url_host(url), url_path(url), url_query(url))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path prefix) and ``verdict``; null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def resolved(target: Column, url: Column) -> Column:
    """Address of a link ``target`` found on the page ``url``: with its own host, from the root, or from the page's folder.

    Null for targets of another kind, such as mail addresses.
    """
    target = F.regexp_extract(target, r"(?s)^[^#]*", 0)
    folder = F.regexp_extract(F.when(url_path(url) == "", "/").otherwise(url_path(url)), r"(?s)^.*/", 0)
    path = F.regexp_replace(F.concat(folder, F.regexp_extract(target, r"(?s)^[^?]*", 0)), r"/\.(?=/)", "")
    # Each pass takes every folder that ".." follows; what is left of ".." would lead above the root.
    passes = F.sequence(F.lit(1), F.greatest(F.regexp_count(path, F.lit(r"/\.\.(?=/)")), F.lit(1)))
    climbed = F.aggregate(passes, path, lambda p, i: F.regexp_replace(p, r"/(?!\.\./)[^/]+/\.\.(?=/)", ""), lambda p: F.regexp_replace(p, r"^(/\.\.)+(?=/)", ""))
    relative = F.concat(url_host(url), climbed, F.regexp_extract(target, r"(?s)\?.*$", 0))
    return (
        F.when(target == "", None)
        .when(target.contains("://"), url_address(target))
        .when(target.startswith("//"), url_address(F.concat(F.lit("http:"), target)))
        .when(target.startswith("/"), F.concat(url_host(url), target))
        .when(target.startswith("?"), F.concat(url_host(url), url_path(url), target))
        .when(~target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), relative)
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each page's address to the one its canonical link or its refresh redirect names.

    Addresses are host, path and query: scheme and fragment don't tell pages apart.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0), rf"(?i)\bhref{_QUOTED}", 1)
    refresh = F.regexp_extract(
        F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1
    )
    target = F.explode(F.transform(F.array(canonical, refresh), lambda link: F.replace(link, F.lit("&amp;"), F.lit("&"))))
    links = pages.where("url is not null and html is not null").select("url", target.alias("target")).where("target <> ''")
    return links.select(url_address(F.col("url")).alias("a"), resolved(F.col("target"), F.col("url")).alias("b")).where("b is not null and a <> b")


def judge_pages(pages: DataFrame, links: DataFrame | None = None, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A page's own rule decides. A page without one follows its aliases, the
    addresses reachable over ``links`` (by default the pages' own canonical
    links and redirects): an explicitly allowed alias lets it pass, else a
    blocked one blocks it, else it passes. Null addresses have no aliases.
    """
    parts = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    judged = parts.select("page_id", "host", "path", url_address(F.col("url")).alias("_address"), matching_rule(F.col("host"), F.col("path"), rules).alias("_own"))
    aliases = connected_components(alias_links(parts) if links is None else links)
    # Targets that are no pages are judged too: a redirect to a blocked address is a redirect to a blocked page.
    own = matching_rule(F.regexp_extract("node", "^[^/?]*", 0), F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1), rules)["verdict"]
    verdicts = stored(
        aliases.withColumn("own", own).groupBy("component").agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked")), "alias-verdicts"
    )
    inherited = aliases.join(verdicts, "component").where("blocked and not coalesce(allowed, false)").select("node")
    inherited = inherited.withColumn("_inherited", F.lit("block"))
    return judged.join(inherited, judged["_address"] == inherited["node"], "left").select(
        "page_id", "host", "path", F.col("_own.rule").alias("rule"), F.coalesce("_own.verdict", "_inherited", F.lit("allow")).alias("verdict")
    )
