"""Allow or block pages by rules, and other pages by trust spread over host links.

Trust is a personalised PageRank along the links between hosts, from hosts that
rules allow, as a share of the rank that comes from all hosts. Distrust runs against
the links: it is the share of a host's link paths that end at blocked pages, however
many other hosts link there. Both lie between 0 and 1, so they can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

#: Host, then the start of the path, and the verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DAMPING = 0.85
PASSES = 20
TOLERANCE = 1e-3
THRESHOLD = 0.5
SALTS = 16
ASCII = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, *ASCII), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain, and the start of the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank ``(host, rank)`` along ``edges(src, dst, share)`` from ``seeds(host, seed)``.

    Ranks are scaled so that a host without incoming links has its seed as rank.
    """
    ranks = seeds.select("host", F.col("seed").alias("rank"))
    if edges.isEmpty():
        return ranks
    for _ in range(PASSES):
        moved = edges.join(ranks, edges["src"] == ranks["host"]).select(F.col("dst").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        after = stored(moved.union(seeds.select("host", F.col("seed").alias("rank"))).groupBy("host").agg(F.sum("rank").alias("rank")))
        change = after.join(ranks.withColumnRenamed("rank", "old"), "host", "full").agg(F.max(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))).first()[0]
        ranks = after
        if (change or 0) < TOLERANCE:
            break
    return ranks


def shares(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Each host's links as shares of all that leave it."""
    totals = stored(links.groupBy(F.col(src).alias("src")).agg(F.sum("n").alias("total")))
    return stored(links.select(F.col(src).alias("src"), F.col(dst).alias("dst"), "n").join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")))


def trusted(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(host, rank)``: the share of each host's rank that starts at allowed pages, from 0 to 1.

    Every host with pages starts with a rank of one, so a host is only trusted as far
    as those that link there are, however many they are.
    """
    if links.isEmpty():
        return hosts.select("host", F.col("allow").alias("rank"))
    edges = shares(links, "host", "target")
    allowed = spread(edges, hosts.select("host", F.col("allow").alias("seed"))).toDF("host", "allowed")
    everyone = spread(edges, hosts.select("host", F.lit(1.0).alias("seed"))).toDF("host", "everyone")
    return everyone.join(allowed, "host", "left").select("host", F.least(F.coalesce("allowed", F.lit(0.0)) / F.col("everyone"), F.lit(1.0)).alias("rank"))


def distrusted(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(host, rank)``: the share of blocked pages that each host has or leads to, from 0 to 1.

    Paths along ``links(host, target, n)`` end at hosts with ruled pages, which
    count by their share of blocked ones, and at hosts without links, which count
    as clean. Blocked ends are set against all ends that a host reaches, so neither
    the number of hosts around a blocked one nor links among them thin distrust out.
    """
    own = hosts.select("host", F.col("block").alias("rank"))
    if links.isEmpty():
        return own
    ruled = stored(hosts.where("allow + block > 0").select("host", "block"))
    out = shares(links, "host", "target").toDF("host", "target", "share")
    ends = links.select(F.col("target").alias("host")).distinct().join(links.select("host").distinct(), "host", "left_anti")
    ends = stored(ends.union(ruled.select("host")).distinct().select("host", F.lit(1.0).alias("seed")))
    # Paths pass through hosts without ruled pages only.
    back = stored(out.join(ruled, "host", "left_anti").select(F.col("target").alias("src"), F.col("host").alias("dst"), "share"))
    blocked = spread(back, ruled.select("host", F.col("block").alias("seed"))).toDF("target", "blocked")
    reached = spread(back, ends).toDF("target", "reached")
    led = out.join(reached, "target").join(blocked, "target", "left").groupBy("host")
    led = led.agg((F.sum(F.col("share") * F.coalesce("blocked", F.lit(0.0))) / F.sum(F.col("share") * F.col("reached"))).alias("led"))
    rank = F.col("block") + (1 - F.col("allow") - F.col("block")) * F.coalesce("led", F.lit(0.0))
    return hosts.join(led, "host", "left").select("host", rank.alias("rank"))


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` per row of ``pages(page_id, url, html)``.

    A host's seed is the share of its pages that rules allow or block. Links are
    the html's absolute addresses on other hosts. A page without a rule is blocked
    if its host's distrust is at least ``threshold`` and above its trust. Null urls and urls without ``://`` have an
    empty host, which is never a seed and is allowed. Repeated rows count each, and
    other columns are ignored.
    """
    placed = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    ruled = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = stored(ruled.withColumn("by_rule", F.element_at(verdicts, F.col("rule"))).select("page_id", "host", "path", "rule", "by_rule"))
    share = lambda verdict: F.avg(F.when(F.col("by_rule") == verdict, 1.0).otherwise(0.0))
    hosts = stored(judged.where("host <> ''").groupBy("host").agg(share("allow").alias("allow"), share("block").alias("block")))

    targets = F.regexp_extract_all("html", F.lit(r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"), F.lit(1))
    linked = placed.where("host <> ''").select("host", F.explode(targets).alias("target"))
    links = linked.where(F.col("target").contains("://")).select("host", url_host(F.col("target")).alias("target"))
    links = stored(links.where("target <> '' and target <> host").groupBy("host", "target").agg(F.count("*").alias("n")))
    trust = trusted(links, hosts)
    distrust = distrusted(links, hosts)
    ranks = stored(trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full").na.fill(0.0))

    # One host may hold a large share of all pages, so its pages are dealt over several keys.
    salted = ranks.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = judged.withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
    both = rows.join(salted, ["host", "salt"], "left").na.fill(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    return both.select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page."""
    return judge_pages(table(spark, folder, "pages"))
