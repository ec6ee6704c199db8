"""URL rules that reach the aliases of an address.

A rule allows or blocks a host, with its subdomains, below a path.  Pages
without a rule of their own follow their aliases: addresses joined to them by
redirects or canonical links, directly or through others.  The aliases are
the connected components of the link graph.  Where one of them is explicitly
allowed the whole component is, else one blocked address blocks it.

Everything is DataFrame functions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peergrid.operators.graph import connected_components

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
_TAG = r"(?i)<(?:link|meta)\b[^>]*>"
_HREF = r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_REFRESH = r"(?i)\bcontent\s*=\s*[\"']?\s*\d*\s*;\s*url\s*=\s*['\"]?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _node(url: Column) -> Column:
    """What names an address in the link graph: all but scheme and fragment.
    Null for URLs without ``://``."""
    query = F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))
    return F.when(F.contains(url, F.lit("://")), F.concat(url_host(url), url_path(url), query))


#: Character references by name that an address may hold.
_NAMED = {"amp": "&", "quot": '"', "apos": "'", "lt": "<", "gt": ">"}


def _decoded(text: Column) -> Column:
    """Text of an attribute without character references; those of characters
    beyond ASCII stay, since addresses write such characters otherwise."""
    def piece(p: Column) -> Column:
        number = F.regexp_extract(p, r"^#0*(\d{2,3});", 1).try_cast("int")
        hexadecimal = F.conv(F.regexp_extract(p, r"(?i)^#x0*([0-7][0-9a-f]);", 1), 16, 10).try_cast("int")
        code = F.coalesce(number, hexadecimal)
        rest = F.regexp_replace(p, r"^[^;]*;", "")
        out = F.when(code < 128, F.concat(F.char(code), rest))
        for name, sign in _NAMED.items():
            out = out.when(F.startswith(p, F.lit(f"{name};")), F.concat(F.lit(sign), rest))
        return out.otherwise(F.concat(F.lit("&"), p))

    pieces = F.split(text, "&")
    return F.concat(pieces[0], F.array_join(F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), piece), ""))


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` steps are taken."""
    steps = F.split(path, "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda taken, step: (
        F.when(step == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1))))
        .when(step == ".", taken).otherwise(F.array_append(taken, step))))
    at_folder = F.element_at(steps, -1).isin(".", "..")
    return F.concat(F.array_join(walked, "/"), F.when(at_folder, F.lit("/")).otherwise(F.lit("")))


def _absolute(target: Column, url: Column) -> Column:
    """A link target as a full URL, seen from the page that holds it."""
    site = F.concat(F.lit("http://"), url_host(url))
    folder = F.regexp_replace(url_path(url), r"[^/]*$", "")
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, target))
            .when(F.startswith(target, F.lit("?")), F.concat(site, url_path(url), target))
            .otherwise(F.concat(site, F.when(folder == "", F.lit("/")).otherwise(folder), target)))
    return F.concat(F.lit("http://"), url_host(full), _without_dots(url_path(full)), F.regexp_extract(full, _PARTS, 3))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Canonical links and refresh redirects in page heads, as ``source`` and
    ``target`` URLs.  Pages without a URL or without html have none."""
    tags = F.regexp_extract_all(F.col("html"), F.lit(_TAG), F.lit(0))
    p = pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html")).filter(
        F.col("url").isNotNull() & F.col("html").rlike(r"(?i)\bcanonical\b|http-equiv"))
    t = p.select("url", F.explode(tags).alias("tag"))
    target = (F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?\s*canonical\b"), F.regexp_extract("tag", _HREF, 1))
              .when(F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?\s*refresh\b"), F.regexp_extract("tag", _REFRESH, 1)))
    return (t.select("url", _decoded(target).alias("to")).filter(F.col("to") != "")
            .select(F.col("url").alias("source"), _absolute(F.col("to"), F.col("url")).alias("target")))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host`` and ``path``.

    ``rules`` has ``rule`` (host and path, such as ``example.com/en/``) and
    ``verdict``.  Every host is looked up by all its parent domains, so the
    work does not grow with the number of rules.  Of equal rules with both
    verdicts, allow wins.  Addresses without a rule are left out.
    """
    r = rules.select("rule", "verdict", F.regexp_extract("rule", r"^[^/]*", 0).alias("domain"),
                     F.regexp_extract("rule", r"/.*$", 0).alias("below"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (addresses.select("host", "path").distinct().withColumn("domain", F.explode(domains))
            .join(r, "domain").filter(F.startswith("path", "below")))
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == ALLOW).alias("allow"), "rule", "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("b")).select("host", "path", "b.rule", "b.verdict")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] | DataFrame, links: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Allow or block every page by rules and by its aliases.

    ``rules`` are (verdict, rule) pairs or a table of ``rule`` and
    ``verdict``; ``links`` are redirects known from crawling, as ``source``
    and ``target`` URLs, besides those that the pages hold.  Returns one row
    per input row: id, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  A page's own rule decides; else its aliases do; pages with
    neither are allowed.  Null URLs have an empty host and path.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        listed = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for v, r in rules])
        rules = spark.range(1).select(F.inline(listed))
    own = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                       _node(F.col(url_col)).alias("node"))

    known = page_links(pages, url_col, html_col)
    if links is not None:
        known = known.unionByName(links.select("source", "target"))
    ends = F.array(*[F.struct(_node(F.col(c)).alias("node"), url_host(F.col(c)).alias("host"),
                              url_path(F.col(c)).alias("path")) for c in ("source", "target")])
    known = known.select(ends.alias("e")).filter(F.col("e")[0]["node"].isNotNull() & F.col("e")[1]["node"].isNotNull())
    known = known.checkpoint()
    linked = known.select(F.explode("e").alias("n")).select("n.*").distinct()
    edges = known.select(F.col("e")[0]["node"].alias("src"), F.col("e")[1]["node"].alias("dst"))
    component = connected_components(linked, edges, [])

    ruled = match_rules(own.select("host", "path").unionByName(linked.select("host", "path")), rules)
    votes = (linked.join(ruled, ["host", "path"]).join(component, "node")
             .groupBy("component").agg(F.bool_or(F.col("verdict") == ALLOW).alias("allowed")))
    alias = (component.join(votes, "component")
             .select("node", F.when(F.col("allowed"), ALLOW).otherwise(BLOCK).alias("alias_verdict")))
    return (own.join(ruled, ["host", "path"], "left").join(alias, "node", "left")
            .select(id_col, "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict")))
