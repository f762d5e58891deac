"""URL filtering by path templates, judged by the labels of what they cover.

Each host's paths form a tree of segments. Where a branch has many different
children, those with a small share of its pages are no section names but ids,
titles or files, and become one wildcard: ``/en/742/`` and ``/en/499.html`` both
fall under ``/en/*``, and the tree goes on below it. Each branch has a purity, the
share of allowed pages among its labelled ones. A branch whose labels do not
differ statistically from its parent's is merged with it; else its own share is
smoothed towards the parent's. So a page follows its nearest labelled branch,
then its host and its site, and in the end the same template on all sites.

Labels are what explicit rules say about a URL: each rule names a host (which
includes its subdomains) and the beginning of a path, and the longest one wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved

PRIOR = 4.0  # labels that the wider branch counts for
DIFFERS = 2.0  # standard errors from which a branch stands on its own
MANY = 20  # children from which rare ones, with less than one part in MANY of the pages, become a wildcard
DEPTH = 8  # segments that form branches; longer paths belong to the branch of their first ones


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``(verdict, host, path)`` that fits, as a struct; NULL if none does. Ties go to the longer host."""
    found = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def segments_of(path: Column) -> Column:
    """The path's first ``DEPTH`` segments in lower case, empty ones left out."""
    return F.slice(F.filter(F.split(F.lower(path), "/"), lambda s: s != ""), 1, DEPTH)


def templates(paths: DataFrame) -> DataFrame:
    """``paths`` (``host``, ``segments``, ``pages``) with the ``template`` of each, an array of segments and ``*``.

    The tree is built from the top, one level at a time, because what is variable
    at one level decides which branches are one at the next.
    """
    node = ["host", "template"]
    walked = paths.withColumn("template", F.array().cast("array<string>"))
    deepest = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(deepest):
        walked = walked.withColumn("segment", F.get("segments", F.lit(level)))
        children = walked.where(F.col("segment").isNotNull()).groupBy(*node, "segment").agg(F.sum("pages").alias("own"))
        sizes = children.groupBy(*node).agg(F.count("*").alias("siblings"), F.sum("own").alias("all"))
        rare = children.join(sizes, node).where((F.col("siblings") >= MANY) & (F.col("own") * MANY < F.col("all")))
        # Written out, so that the join can split a branch with very many paths.
        rare = saved(rare.select(*node, "segment", F.lit("*").alias("wildcard")), "rare-segments")
        step = F.coalesce("wildcard", "segment")
        walked = saved(walked.join(rare, [*node, "segment"], "left").withColumn("template", F.when(
            step.isNull(), F.col("template")).otherwise(F.concat("template", F.array(step)))).drop("segment", "wildcard"), "url-paths")
    return walked


def site_of(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def purities(leaves: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``purity`` of each of ``leaves``, which also count allowed (``good``) and all labels (``n``)."""
    whole = F.col("template")
    # From wide to narrow: the leaf's branches on all sites together, its site, and its branches on its host.
    beginnings = lambda of: F.transform(F.sequence(F.lit(0), F.size(whole)), lambda k: F.struct(of.alias("of"), F.slice(whole, 1, k).alias("branch")))
    site = F.struct(F.concat(F.lit("site "), site_of(F.col("host"))).alias("of"), F.array().cast("array<string>").alias("branch"))
    above = F.concat(beginnings(F.lit("")), F.array(site), beginnings(F.concat(F.lit("host "), F.col("host"))))
    placed = leaves.select("host", "template", "good", "n", F.posexplode(above).alias("level", "at")).select("*", "at.*").drop("at")
    branches = placed.groupBy("of", "branch").agg(F.sum("good").alias("branch_good"), F.sum("n").alias("branch_n"))
    chains = placed.join(saved(branches, "url-branches"), ["of", "branch"]).groupBy("host", "template").agg(
        F.array_sort(F.collect_list(F.struct("level", "branch_good", "branch_n"))).alias("chain"))

    def narrower(wider: Column, branch: Column) -> Column:
        good, n = branch["branch_good"], branch["branch_n"]
        error = F.sqrt(wider * (1 - wider) / F.greatest(n, F.lit(1)))
        differs = (n > 0) & (F.abs(good / F.greatest(n, F.lit(1)) - wider) > DIFFERS * error)
        return F.when(differs, (good + PRIOR * wider) / (n + PRIOR)).otherwise(wider)

    top = F.col("chain")[0]
    everywhere = (top["branch_good"] + 1) / (top["branch_n"] + 2)
    return chains.select("host", "template", F.aggregate(F.slice("chain", 2, 2 * DEPTH + 3), everywhere, narrower).alias("purity"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], key: str = "page_id", url: str = "url") -> DataFrame:
    """Every page's ``host``, ``path``, ``rule`` (or NULL), ``template``, ``purity`` and ``verdict``.

    A matching rule decides; elsewhere the purity of the page's template does, and
    below one half it is blocked. NULL URLs and those without ``://`` have empty host
    and path and share one template.
    """
    rows = pages.select(F.col(key).alias("k"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", segments_of(F.col("path")))
    allowed = F.count_if(F.col("found.verdict") == "allow")
    paths = templates(rows.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), allowed.alias("good"), F.count("found.verdict").alias("n")))
    leaves = paths.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    judged = saved(paths.select("host", "segments", "template").join(purities(leaves), ["host", "template"]), "url-purities")
    return rows.join(judged, ["host", "segments"], "left").select(
        F.col("k").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(F.col("purity") < 0.5, "block").otherwise("allow")).alias("verdict"),
        F.array_join("template", "/").alias("template"), "purity")
