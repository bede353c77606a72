"""Judge urls by host and path rules, and carry the decisions over to redirect aliases.

Urls that redirect to each other, or name the same canonical address, are one
resource. Their equivalence classes are the connected components of the link
table; an explicit allow anywhere in a class beats a block in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.llm.components import connected_components
from postaudit.llm.frames import without

#: (verdict, host suffix, path prefix)
Rule = tuple[str, str, str]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """Host after the first ``://``, ASCII letters lower-cased; empty without one."""
    raw = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*(/[^?#]*)", 1)


def canonical(url: Column) -> Column:
    """The address that the usual redirects lead to: no scheme, www. or m. label, fragment, index page or end slash.

    The query stays, as it may name the page.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?(?:\.html?)?/*$", "")
    return F.concat(host, path, F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]+)", 1))


def resolved(link: Column, url: Column) -> Column:
    """Absolute address of a ``link`` on the page ``url``; null if it is no web address or the page has none."""
    site, scheme = F.regexp_extract(url, "^(.*?://[^/?#]*)", 1), F.regexp_extract(url, "^(.*?:)//", 1)
    own = F.regexp_extract(url, "^.*?://[^/?#]*([^?#]*)", 1)
    there = F.regexp_extract(link, "^[^?#]*", 0)
    path = F.when(there == "", own).when(there.startswith("/"), there)
    path = path.otherwise(F.concat(F.regexp_replace(own, "[^/]*$", ""), F.when(own == "", "/").otherwise(""), there))
    # A last . or .. names a folder.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")

    def walk(kept: Column, part: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    walked = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), walk), "/")
    relative = F.concat(site, walked, F.substring(link, F.length(there) + 1, F.length(link)))
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when((link == "") | (site == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), F.concat(scheme, link))
        .otherwise(relative)
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(a, b)``: canonical links and immediate refreshes that the pages' own markup declares, as absolute addresses."""
    tag = F.regexp_extract(html, r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)", 1)
    canon = F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    fresh = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*\burl\s*=\s*['\"]?([^\"'\s>]+)", 1)
    found = pages.select(F.col(url).alias("a"), F.explode(F.array(canon, fresh)).alias("b"))
    return found.withColumn("b", resolved(F.col("b"), F.col("a"))).where("b is not null")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        chosen = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(df: DataFrame, links: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    A rule that fits decides. Other urls take the decision of their class of aliases:
    allow if any alias is explicitly allowed, block if any is blocked, else allow.
    Null urls and urls without ``://`` have an empty host and path and are allowed.
    ``links(a, b)`` may name urls that ``df`` does not hold; rules judge those too.
    Repeated rows are kept; columns of the four result names are replaced.
    """
    df = without(df, "host", "path", "rule", "verdict")
    rows = df.select(F.struct("*").alias("row"), F.coalesce(F.col(url), F.lit("")).alias("address"))
    rows = rows.withColumns({"host": host_of(F.col("address")), "path": path_of(F.col("address"))})
    rows = rows.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))

    own = rows.select("address").where("address <> ''")
    ends = links.select(F.explode(F.array("a", "b")).alias("address"))
    known = own.unionByName(ends).distinct()
    shape = known.select(F.col("address").alias("a"), F.concat(F.lit("~"), canonical(F.col("address"))).alias("b"))
    classes = connected_components(links.select("a", "b").unionByName(shape))
    judged = classes.where("node not like '~%'").withColumn(
        "said", matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    )
    # "allow" sorts before "block", so the smallest decision of a class is the one with precedence.
    decided = judged.groupBy("root").agg(F.min("said").alias("alias_verdict")).where("alias_verdict is not null")
    by_url = judged.where("said is null").join(decided, "root").select(F.col("node").alias("address"), "alias_verdict")
    out = rows.join(by_url, "address", "left")
    verdict = F.coalesce(F.col("hit.verdict"), F.col("alias_verdict"), F.lit("allow"))
    return out.select("row.*", "host", "path", F.col("hit.rule").alias("rule"), verdict.alias("verdict"))
