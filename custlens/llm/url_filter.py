"""URL filtering: allow and block rules whose block decisions reach all aliases of a page.

Rules name a host, with its subdomains, and the start of a path; the longest
fitting rule decides a URL. URLs that no rule fits are judged by what they
are equivalent to: redirects and canonical links tie URLs together, and a
blocked URL blocks everything it is tied to, whether it is a page of the table
or only the target of one. Alike addresses without such a link are different pages.
An allow rule that fits a URL always wins for that URL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.context import cut_lineage, table_path
from custlens.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` is ``allow`` or ``block``; ``pattern`` is a host followed by the start of a path."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


EXAMPLE_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule (pattern, verdict) that fits; null if none does. Allow comes before block at equal length."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_key(url: Column) -> Column:
    """What links mean by an address: all but its fragment, with scheme and host in lower case. Null without ``://``."""
    scheme = F.translate(F.regexp_extract(url, r"(?s)^.*?(?=://)", 0), _UPPER, _LOWER)
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    query = F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(scheme, F.lit("://"), url_host(url), path, query))


def resolved_address(base: Column, address: Column) -> Column:
    """The full address that a link on the page ``base`` leads to, without ``.`` and ``..`` steps."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(base), r"(?s)^.*/", 0)
    full = (
        F.when(address.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), address)
        .when(address.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^.*?:(?=//)", 0), address))
        .when(address.startswith("/"), F.concat(site, address))
        .when(address.rlike(r"^([?#]|$)"), F.concat(site, url_path(base), address))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), address))
    )
    # A step at the end leads to a folder.
    steps = F.split(F.regexp_replace(url_path(full), r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(
        F.slice(steps, 2, F.greatest(F.size(steps) - 1, F.lit(0))),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    path = F.concat(F.lit("/"), F.array_join(walked, "/"))
    before, after = F.regexp_extract(full, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(full, r"(?s)[?#].*$", 0)
    return F.when(url_path(full).rlike(r"/\.\.?(/|$)"), F.concat(before, path, after)).otherwise(full)


def declared_targets(url: Column, html: Column) -> Column:
    """All addresses that a page names as its canonical link or sends its readers to."""
    head = F.regexp_extract(html, r"(?is)^.*?(?=</head\s*>|<body\b|$)", 0)
    head = F.when(html.rlike(r"(?i)rel\s*=\s*[\"']?canonical|http-equiv\s*=\s*[\"']?refresh"), head)
    links = F.regexp_extract_all(head, F.lit(r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"), 0)
    refreshes = F.regexp_extract_all(head, F.lit(r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"), 0)
    named = F.concat(
        F.transform(links, lambda tag: F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(refreshes, lambda tag: F.regexp_extract(tag, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)),
    )
    return F.transform(F.filter(named, lambda x: x != ""), lambda x: resolved_address(url, F.replace(x, F.lit("&amp;"), F.lit("&"))))


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Verdicts for the URLs of all pages.

    Where a rule fits, it decides. Any other URL is blocked if an address that
    it is equivalent to is blocked by a rule, and allowed otherwise; that
    address need not be a page of the table. Null URLs
    and URLs without ``://`` have an empty host and path, fit no rule, are
    equivalent to nothing and are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``inherited`` (whether the verdict came from an alias).
    """
    url = F.col(url_column)
    judged = pages.select(
        F.col(id_column).alias("page_id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        address_key(url).alias("address"),
    ).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    target = F.col("target_url")
    links = cut_lineage(
        pages.where(url.contains("://"))
        .select(address_key(url).alias("address"), F.explode(declared_targets(url, F.col(html_column))).alias("target_url"))
        .select("address", address_key(target).alias("target"), fitting_rule(url_host(target), url_path(target), rules).alias("found"))
    )
    components = connected_components(links, "address", "target")
    group = F.coalesce("component", "address")
    grouped = judged.join(components, F.col("address") == F.col("node"), "left").withColumn("group", group)
    blocked = (
        judged.select("address", "found")
        .unionByName(links.select(F.col("target").alias("address"), "found"))
        .where("found.verdict = 'block'")
        .select("address")
        .distinct()
        .join(components, F.col("address") == F.col("node"), "left")
        .select(group.alias("group"), F.lit(True).alias("blocked"))
        .distinct()
    )
    inherited = F.col("found").isNull() & F.col("blocked").isNotNull()
    return grouped.join(blocked, "group", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.when(inherited, "block").otherwise(F.coalesce("found.verdict", F.lit("allow"))).alias("verdict"),
        inherited.alias("inherited"),
    )


def url_verdicts_job(spark, data_dir: str) -> DataFrame:
    """Judge the URLs of all ``pages`` by the example rules."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), EXAMPLE_RULES)
