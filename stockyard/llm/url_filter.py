"""URL filtering by rules and by trust that spreads over the host graph."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import materialize

#: (verdict, host/path) rules of the default filter.
DEFAULT_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
#: Host of an absolute or protocol-relative link in a page.
LINK_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
STEPS_PER_WRITE = 5


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls.

    A rule fits its host and all subdomains if the path starts with the
    rule's path. The rules become one expression, so no data moves; that
    suits lists of up to some hundred rules."""
    rule = verdict = None
    for action, text in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, action) if verdict is None else verdict.when(fits, action)
    if rule is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return rule, verdict


def host_edges(pages: DataFrame, url_col: str, html_col: str, hosts: DataFrame) -> DataFrame:
    """(src, dst, n): links between different hosts, counted.

    A host and its parent domain count as linking to each other once, since
    one owner runs them. The parent needs no pages of its own, so subdomains
    of one domain are linked through it. Top-level domains are no parents."""
    links = (
        pages.select(url_host(F.col(url_col)).alias("src"), F.regexp_extract_all(F.col(html_col), F.lit(LINK_HOST), F.lit(1)).alias("_to"))
        .filter("size(_to) > 0 and src <> ''")
        .select("src", F.explode("_to").alias("dst"))
        .withColumn("dst", F.translate("dst", string.ascii_uppercase, string.ascii_lowercase))
    )
    named = hosts.filter(~F.col("host").rlike(r"^[0-9.]+(:[0-9]+)?$")).select(F.split("host", r"\.").alias("_parts")).filter("size(_parts) > 2")
    above = "transform(sequence(1, size(_parts) - 2), i -> struct(array_join(slice(_parts, i, size(_parts)), '.') AS src, array_join(slice(_parts, i + 1, size(_parts)), '.') AS dst))"
    child = named.select(F.explode(F.expr(above)).alias("_pair")).select("_pair.*").distinct()
    kin = child.unionByName(child.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.unionByName(kin).filter("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def propagate(edges: DataFrame, seeds: DataFrame, tolerance: float = 1e-3, max_steps: int = 50) -> DataFrame:
    """Personalised PageRank of two kinds at once: (host, trust, distrust).

    ``seeds`` has (host, trust, distrust), each from 0 to 1. Trust flows from
    a host to those that it links to, distrust from a host back to those
    that link to it; both split by link counts. A score is in units of a seed,
    so a fully trusted host without links scores 1. Stops when no score moves
    by more than ``tolerance``. Each step is one join and one map-side
    combined sum; a join on a hub's many links is split by adaptive execution.
    """
    out = edges.groupBy("src").agg(F.sum("n").alias("_out"))
    into = edges.groupBy("dst").agg(F.sum("n").alias("_in"))
    shares = edges.join(out, "src").join(into, "dst")
    shares = shares.select(
        F.col("src").alias("_from"), F.col("dst").alias("host"), (F.col("n") / F.col("_out")).alias("_t"), F.lit(0.0).alias("_d")
    ).unionByName(
        shares.select(F.col("dst").alias("_from"), F.col("src").alias("host"), F.lit(0.0).alias("_t"), (F.col("n") / F.col("_in")).alias("_d"))
    )
    shares = materialize(shares, "host_graph")
    start = seeds.select("host", ((1 - DAMPING) * F.col("trust")).alias("trust"), ((1 - DAMPING) * F.col("distrust")).alias("distrust"))
    scores = start.withColumn("change", F.lit(1.0))
    for step in range(1, max_steps + 1):
        moved = shares.join(scores.select(F.col("host").alias("_from"), "trust", "distrust"), "_from").select(
            "host", (DAMPING * F.col("trust") * F.col("_t")).alias("trust"),
            (DAMPING * F.col("distrust") * F.col("_d")).alias("distrust"), F.lit(0.0).alias("_was"),
        )
        # The scores before the step ride along negated, so the sums also give the change.
        was = scores.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"), (F.col("trust") + F.col("distrust")).alias("_was"))
        total = moved.unionByName(start.withColumn("_was", F.lit(0.0)))
        measured = step % STEPS_PER_WRITE == 0 or step == max_steps
        if measured:
            total = total.unionByName(was)
        scores = total.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"), F.sum("_was").alias("_was"))
        if measured:
            scores = materialize(scores, "host_graph")
            change = scores.agg(F.max(F.abs(F.col("trust") + F.col("distrust") - F.col("_was")))).first()[0]
            if (change or 0) <= tolerance * (1 - DAMPING):
                break
    return scores.select("host", (F.col("trust") / (1 - DAMPING)).alias("trust"), (F.col("distrust") / (1 - DAMPING)).alias("distrust"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
    url_col: str = "url",
    html_col: str = "html",
    block_at: float = 0.5,
) -> DataFrame:
    """Adds host, path, rule, verdict, trust and distrust to each page.

    A page's verdict is that of the longest rule that fits its url. For pages
    without a rule the host decides. Hosts are seeds of trust and of distrust
    by the share of their pages that rules allow or block. Both spread over
    the links between hosts, and a host is blocked where its distrust reaches
    ``block_at`` of a fully blocked host's and exceeds its trust.

    Null urls and urls without a host are judged as an empty host, which has
    no links. Repeated pages are judged alike. Other columns of ``pages`` are
    kept, apart from those named like a result.
    """
    added = ["host", "path", "rule", "verdict", "trust", "distrust"]
    kept = [c for c in pages.columns if c not in added]
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(*(F.col(f"`{c}`") for c in kept if c != html_col), host.alias("host"), path.alias("path"))
    rule, by_rule = longest_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": by_rule})
    share = lambda action: F.avg(F.when(F.col("verdict") == action, 1.0).otherwise(0.0))
    seeds = materialize(
        judged.filter("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")), "host_graph"
    )
    scores = propagate(host_edges(pages, url_col, html_col, seeds.select("host")), seeds)
    bad = (F.col("distrust") >= block_at) & (F.col("distrust") > F.col("trust"))
    return judged.join(scores, "host", "left").withColumn(
        "verdict", F.coalesce("verdict", F.when(bad, "block").otherwise("allow"))
    ).select(*(F.col(f"`{c}`") for c in kept if c != html_col), *added)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for every page: (page_id, host, path, rule, verdict, trust, distrust)."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
