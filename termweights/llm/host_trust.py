"""URL filters: rules for hosts and paths, and trust that spreads over links for the rest.

A rule allows or blocks a host with all its subdomains, below a path; the
longest rule that fits a page decides. For pages without a rule, their host
decides. Hosts start with trust for their share of allowed pages and with
distrust for their share of blocked ones. Trust follows the links between hosts
(personalised PageRank), and distrust goes against them, from a bad host
to those that link to it. A host whose distrust exceeds its trust is blocked.

Links are counted per pair of hosts before the shuffle, so a host with a
third of all pages costs no more than others. Each round hands on only what
the round before has added, and is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.tables import parked
from termweights.session import fresh_dir

#: The share of a host's trust or distrust that its links hand on.
DAMPING = 0.85
#: Rounds end when what is left to hand on is below this share of the start.
ERROR = 1e-4
#: How much more trust than distrust a host needs to be allowed.
MARGIN = 0.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKS = r"""(?is)<a\s(?:[^>]*?\s)?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: str) -> Column:
    """What stands after the first ``://`` up to the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """The path of an address, without its query and fragment."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: for each host with any, the rules of its own and its parents' names, the longest first."""
    names = hosts.select("host", F.split("host", r"\.").alias("parts")).select(
        "host", F.explode(F.expr("transform(sequence(1, size(parts)), i -> array_join(slice(parts, i, size(parts)), '.'))")).alias("at")
    )
    rule = F.struct(
        (-F.length("at") - F.length("path")).alias("order"), (-F.length("at")).alias("wider"), F.concat("at", "path").alias("rule"), "path", "verdict"
    )
    return names.join(rules.toDF("at", "path", "verdict"), "at").groupBy("host").agg(F.sort_array(F.collect_list(rule)).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, n)``: how many pages of a host link to another host."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINKS), 1), lambda h: F.translate(h, UPPER, LOWER)))
    links = pages.select(host_of("url").alias("src"), F.explode(targets).alias("dst")).where("src <> '' AND src <> dst")
    return links.groupBy("src", "dst").agg(F.count("*").alias("n"))


def shares(links: DataFrame) -> DataFrame:
    """``(kind, src, dst, share)``: what each host hands on, of its trust along links and of its distrust against them."""
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").union(
        links.select(F.lit("distrust"), F.col("dst"), F.col("src"), "n")
    )
    total = both.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    return both.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("total")).alias("share"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, error: float = ERROR) -> DataFrame:
    """``(host, trust, distrust)`` of every host that either reaches.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, ``links`` has ``src``,
    ``dst`` and ``n``. Values are right to within ``error`` of the sum of all
    seeds. What reaches a host without links stays there.
    """
    spark = seeds.sparkSession
    edges = parked(shares(links), "host-shares")
    folder = fresh_dir(spark, "trust-rounds")
    added = seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) AS (kind, value)")).where("value > 0")
    added = added.withColumn("value", F.col("value") * (1 - damping))
    start, turn = None, 0
    while True:
        added.write.parquet(f"{folder}/{turn}")
        added = spark.read.schema(added.schema).parquet(f"{folder}/{turn}")
        left = added.agg(F.sum("value")).first()[0] or 0.0
        start = left if start is None else start
        if left <= error * (1 - damping) * start:
            break
        turn += 1
        handed = added.withColumnRenamed("host", "src").join(edges, ["kind", "src"])
        added = handed.groupBy(F.col("dst").alias("host"), "kind").agg((damping * F.sum(F.col("value") * F.col("share"))).alias("value"))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0)).alias(kind)
    rounds = spark.read.schema(added.schema).parquet(*[f"{folder}/{i}" for i in range(turn + 1)])
    return rounds.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str, str]], margin: float = MARGIN) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Each of ``rules`` is a host,
    the beginning of a path and ``allow`` or ``block``; all rules for a host and
    its parents are tried on each of its pages. ``rule`` is null where none
    fits. An address without ``://`` has an empty host and path, and a host
    that nothing speaks against is allowed. Repeated rows are judged alike and
    an empty table gives an empty result. The last two columns are the host's.
    """
    spark = pages.sparkSession
    placed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    known = spark.createDataFrame(list(rules), "host string, path string, verdict string").distinct()
    fitting = parked(rules_by_host(placed.select("host").distinct(), known), "host-rules")
    found = F.expr("get(filter(rules, r -> startswith(path, r.path)), 0)")
    ruled = placed.join(fitting, "host", "left").select("page_id", "host", "path", found.alias("found"))
    part = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host <> ''").groupBy("host").agg(part("allow").alias("trust"), part("block").alias("distrust"))
    hosts = parked(spread_trust(parked(seeds, "host-seeds"), host_links(pages)), "host-trust")
    judged = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)) - margin, "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", judged).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
