"""URL filtering by rules and by trust that spreads over the graph of hosts.

Trust starts at hosts that allow rules cover and follows links; distrust
starts at hosts that block rules or listed words cover and runs against the
links, so that it reaches those who link to bad hosts. Both are personalised
PageRank vectors, computed together with one join and one aggregate a step.
Both start from shares of a host's own pages, in one unit, so hosts without a
link to a host do not change how it is judged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import staged, table

#: (host, path, verdict): a rule covers the host and its subdomains where the path begins with the rule's.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Words that mark a host as one to block, as a seed of distrust.
BLOCKED_WORDS = ("adult", "casino")
FOLLOW, STEPS, STEPS_AT_ONCE = 0.85, 10, 5
#: Part of the full starting trust that every host has, whatever its pages.
COMMON_TRUST = 0.2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of the urls in column ``url``; both empty for null and for urls without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(rules, value) -> F.Column:
    """``value(rule)`` of the longest rule that covers columns ``host`` and ``path``, else null."""
    ordered = sorted(rules, key=lambda r: (-len(r[0]) - len(r[1]), r))
    fits = lambda host, path: ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
    return F.coalesce(*[F.when(fits(host, path), F.lit(value((host, path, verdict)))) for host, path, verdict in ordered],
                      F.lit(None).cast("string"))


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """Links between the hosts of ``pages`` with their weights: ``(source, target, weight)``.

    Absolute links of the pages count, and a subdomain and the hosts above it
    that have pages themselves link to each other.
    """
    linked = (pages.select("host", F.explode(F.array_distinct(F.expr(
        f"regexp_extract_all({html_col}, '(?i)<a [^>]*href=[\"\\']?[a-z]+://([^/?#\"\\'> ]+)', 1)"))).alias("target"))
              .select(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target"))
              .groupBy("source", "target").agg(F.count("*").alias("weight")))
    hosts = pages.select("host").distinct()
    above = (hosts.withColumn("labels", F.split("host", r"\."))
             .where(F.size("labels") > 1)
             .select(F.col("host").alias("source"), F.explode(F.expr(
                 "transform(sequence(2, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")).alias("target"))
             .join(hosts.withColumnRenamed("host", "target"), "target").select("source", "target", F.lit(1).alias("weight")))
    both = linked.union(above).union(above.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    return both.where("source <> target").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def host_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host of ``seeds`` (``host``, ``trust``, ``distrust``) after ``STEPS`` steps.

    The scores keep the unit of the seeds, so trust and distrust can be compared.
    """
    start = seeds.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), (COMMON_TRUST + (1 - COMMON_TRUST) * F.col("trust")).alias("seed")),
        F.struct(F.lit("distrust").alias("kind"), F.col("distrust").alias("seed")))).alias("s")).select("host", "s.*")
    start = staged(start, "seeds")
    ways = (links.select(F.lit("trust").alias("kind"), "source", "target", "weight")
            .union(links.select(F.lit("distrust"), F.col("target"), F.col("source"), "weight")))
    out = ways.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    ways = staged(ways.join(out, ["kind", "source"]).selectExpr("kind", "source AS host", "target", "weight / all AS share"),
                  "host-links")
    scores = start.withColumn("score", F.col("seed"))
    for step in range(1, STEPS + 1):
        gained = (scores.join(ways, ["kind", "host"]).groupBy("kind", F.col("target").alias("host"))
                  .agg(F.sum(F.col("score") * F.col("share")).alias("gained")))
        scores = start.join(gained, ["kind", "host"], "left").select(
            "host", "kind", "seed", ((1 - FOLLOW) * F.col("seed") + FOLLOW * F.coalesce("gained", F.lit(0.0))).alias("score"))
        if step % STEPS_AT_ONCE == 0:
            scores = staged(scores, "host-scores")
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k)
                                        for k in ("trust", "distrust")])


def judged_urls(pages: DataFrame, rules=RULES, blocked_words=BLOCKED_WORDS, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Whether each url is allowed or blocked, by the longest rule that covers it, else by its host's standing.

    A host is blocked if distrust is more than half of the trust and distrust
    that reach it. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (as ``host/path``, else null) and
    ``verdict``, one row per input row; other columns are ignored. A null url
    and one without ``://`` have an empty host and path, which no rule covers
    and no link reaches; they are allowed. An empty table gives an empty result.
    """
    host, path = url_parts(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    rule = longest_rule(rules, lambda r: r[0] + r[1])
    verdict = longest_rule(rules, lambda r: r[2])
    named = reduce(lambda a, b: a | b, [F.col("host").contains(w) for w in blocked_words], F.lit(False))
    share = lambda v: F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0))
    seeds = (rows.withColumn("verdict", verdict).groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
             .select("host", F.when(named, 0.0).otherwise(F.col("trust")).alias("trust"),
                     F.when(named, 1.0).otherwise(F.col("distrust")).alias("distrust")))
    standing = host_scores(seeds, host_links(rows, "html")).select(
        "host", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow").alias("standing"))
    return (rows.drop("html").join(standing, "host")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "standing").alias("verdict")))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every row of ``pages``."""
    return judged_urls(table(spark, tables_dir, "pages"))
