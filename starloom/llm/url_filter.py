"""Allowing and blocking web pages by URL rules and by links between hosts.

Rules judge the pages they fit. The others go by their host: trust spreads from
hosts whose pages are allowed along their links, distrust from hosts whose pages
are blocked back to the hosts that link to them, both as personalised PageRank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import materialize

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"(?i)\bhref\s*=\s*[\"']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
ROUNDS_PER_WRITE = 4
# Ranks have settled once none grows by more than this share of itself between two writes.
SETTLED = 1e-6
# Trust and distrust that differ by no more than this share are equal.
EQUAL = 1e-5


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules from (verdict, "host/path") pairs, as judge_pages takes them."""
    rows = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What stands after the first `://` up to `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts found in the pages: `source`, `target`, `links`."""
    found = pages.select(
        url_host(F.col(url_col)).alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(LINKED_HOST), 1))).alias("target"),
    )
    found = found.withColumn("target", F.translate("target", UPPER, LOWER))
    return found.where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page with `host`, `path`, the `rule` that fits it and a `verdict`.

    A rule "host/path" fits pages of its host and all subdomains whose path
    starts with "/path"; the longest rule wins, and of equal ones the blocking
    one. Pages that no rule fits are blocked if their host has more distrust
    than trust. Hosts that neither reaches, pages without a URL among them, are
    allowed. Repeated pages are judged each.
    """
    located = materialize(
        pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")),
        "page-urls",
    )
    fitting = materialize(_rules_by_host(located.select("host").distinct(), rules), "host-rules")
    fits = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["prefix"]))
    judged = located.join(fitting, "host", "left").withColumn("best", F.array_max(fits)).drop("rules")
    shares = judged.where("host <> ''").groupBy("host").agg(
        *(F.avg(F.when(F.col("best.verdict") == verdict, 1.0).otherwise(0.0)).alias(verdict) for verdict in ("allow", "block"))
    )
    standing = materialize(host_standing(shares, links), "host-standing")
    by_host = F.when(F.col("distrust") > F.col("trust") * (1 + EQUAL), "block").otherwise("allow")
    return judged.join(standing, "host", "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", by_host).alias("verdict"), "trust", "distrust",
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules of each host and its parent domains, longest last in array order."""
    labels = F.split("host", r"\.")
    starts = F.sequence(F.lit(1), F.size(labels))
    parents = F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parted = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(
            F.length("rule").alias("size"),
            "verdict",
            "rule",
            F.expr("substr(rule, instr(rule, '/'))").alias("prefix"),
        ).alias("entry"),
    )
    reached = hosts.select("host", F.explode(parents).alias("domain")).join(parted, "domain")
    return reached.groupBy("host").agg(F.collect_list("entry").alias("rules"))


def host_standing(shares: DataFrame, links: DataFrame) -> DataFrame:
    """`trust` and `distrust` of every host that either reaches.

    `shares` holds for each host the shares of its pages that rules `allow` and
    `block`; these restart the two walks. A host passes its trust on to the
    hosts it links to, and its distrust to those that link to it, each in
    proportion to the number of links. The walks go on until every host within
    reach has its rank, however far it is from a judged page.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "links")
    arcs = forward.unionByName(backward)
    totals = arcs.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    arcs = arcs.join(totals, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("all_links")).alias("share"))
    arcs = materialize(arcs, "host-arcs")
    restarts = shares.select(
        "host",
        F.inline(
            F.array(
                F.struct(F.lit("trust").alias("kind"), F.col("allow").alias("rank")),
                F.struct(F.lit("distrust").alias("kind"), F.col("block").alias("rank")),
            )
        ),
    )
    restarts = restarts.where("rank > 0").select("kind", "host", (F.col("rank") * (1 - DAMPING)).alias("rank"))
    restarts = materialize(restarts, "host-seeds")
    ranks, moving = restarts, not arcs.isEmpty()
    while moving:
        before = ranks.withColumnRenamed("rank", "rank_before")
        for _ in range(ROUNDS_PER_WRITE):
            passed = arcs.join(ranks, ["kind", "host"]).select(
                "kind", F.col("next").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank")
            )
            ranks = passed.unionByName(restarts).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = materialize(ranks, "host-ranks")
        grown = F.col("rank") > F.coalesce("rank_before", F.lit(0.0)) * (1 + SETTLED)
        moving = not ranks.join(before, ["kind", "host"], "left").where(grown).isEmpty()
    rank_of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    # Seven significant digits are the same whatever the order of the sums, and keep small ranks.
    digits = lambda rank: F.format_string("%.6e", rank).cast("double")
    return ranks.groupBy("host").agg(*(digits(rank_of(kind)).alias(kind) for kind in ("trust", "distrust")))
