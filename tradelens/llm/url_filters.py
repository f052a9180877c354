"""Judge page addresses by host and path rules, and pass decisions on to aliases.

Pages without a rule of their own follow their aliases: addresses joined by redirects,
canonical links, or redirects that sites make as a matter of course (scheme, ``www.`` and
``m.`` prefixes, closing slash, ``.html``, query and fragment). Aliases are the connected
components of these links. A component with a blocked address is blocked, unless one of
its addresses is explicitly allowed. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.tables import own_stages, stage

# (verdict, host, path): a rule holds for its host and all subdomains where the path starts with its own.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TARGETS = (
    r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""",
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _usual_form(host: Column, path: Column) -> Column:
    """The address that the usual redirects of a site end at."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/|/index\.html?|\.html?)$", ""))


def _from_folder(site: Column, url: Column, target: Column) -> Column:
    """The full address of a target such as ``page2.html`` or ``../x``, seen from the folder of the page."""
    own, path = url_path(url), F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.regexp_replace(F.when(own == "", "/").otherwise(own), r"[^/]*$", "")
    whole = F.regexp_replace(F.when(path == "", own).otherwise(F.concat(folder, path)), r"/(\.\.?)$", "/$1/")
    steps = F.filter(F.split(F.regexp_replace(whole, "^/", ""), "/"), lambda s: s != ".")
    kept = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda up, s: F.when(s == "..", F.slice(up, 1, F.greatest(F.size(up) - 1, F.lit(0)))).otherwise(F.concat(up, F.array(s))),
    )
    return F.concat(site, F.lit("/"), F.array_join(kept, "/"), F.regexp_extract(target, r"(?s)[?#].*$", 0))


def _link_targets(url: Column, html: Column) -> Column:
    """Full addresses that a page names as its canonical address or forwards to."""
    small = F.lower(html)
    found = [F.when(F.contains(small, F.lit(word)), F.regexp_extract(html, pattern, 1))
             for word, pattern in zip(("canonical", "refresh"), _TARGETS, strict=True)]
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    full = [F.when(t.contains("://"), t).when(t.startswith("//"), F.concat(F.regexp_extract(url, r"^(.*?:)//", 1), t))
            .when(t.startswith("/"), F.concat(site, t))
            .when((site != "") & (t != "") & ~t.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), _from_folder(site, url, t)) for t in found]
    return F.array_compact(F.array(*full))


def _matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as (verdict, rule)."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(chosen)
    return chosen


@own_stages
def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest rule that
    fits, else NULL), ``verdict`` (the rule's, else that of the page's aliases, else allow)
    and ``alias_group`` (an address that names the aliases; NULL without an address). A NULL
    url or one without ``://`` has empty host and path, no rule and no aliases. Repeated
    rows each give a row. Addresses that only links name count as aliases too.
    """
    url = F.col("url").cast("string")
    linked = pages.select("page_id", url.alias("url"), _link_targets(url, F.col("html").cast("string")).alias("targets"))
    parts = linked.select("page_id", "url", "targets", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = stage(parts.withColumn("own", _matching_rule(F.col("host"), F.col("path"), rules)), "judged")

    named = judged.select("url", F.explode("targets").alias("target"))
    target_host, target_path = url_host(F.col("target")), url_path(F.col("target"))
    usual = F.concat(F.lit("usual:"), _usual_form(F.col("host"), F.col("path")))
    edges = (
        judged.where("host <> ''").select(F.col("url").alias("a"), usual.alias("b"))
        .unionByName(named.select(F.col("url").alias("a"), F.col("target").alias("b")))
        .unionByName(named.select(F.col("target").alias("a"), F.concat(F.lit("usual:"), _usual_form(target_host, target_path)).alias("b")))
    )
    groups = connected_components(edges)

    rated = judged.select("url", "own").unionByName(
        named.select(F.col("target").alias("url"), _matching_rule(target_host, target_path, rules).alias("own"))
    )
    rated = rated.where("own IS NOT NULL").groupBy("url").agg(F.first("own.verdict").alias("verdict"))
    decided = rated.join(groups.withColumnRenamed("vertex", "url"), "url").groupBy("label").agg(F.min("verdict").alias("inherited"))
    by_url = stage(groups.join(decided, "label", "left").select(F.col("vertex").alias("url"), "label", "inherited"), "inherited")
    # "allow" sorts before "block", so the smallest verdict of a group gives allowed addresses precedence.
    return judged.join(by_url, "url", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"), F.col("label").alias("alias_group"),
    )
