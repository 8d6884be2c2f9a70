"""Judge urls by written rules and, where none fits, by what the rules say about similar paths.

Every host has a tree of path templates.  Level by level, segment values that few of a node's paths
take become a wildcard (``*``); of the rest, branches whose labelled pages are no more and no less
often blocked than their siblings' merge into one (``~``).  This goes on to the end of the paths; where a
node has too few of them to split, one wildcard stands for the rest.  Pages that a rule decides are the labels.
A node's share of blocked pages is smoothed towards its parent's, the host's towards that of all hosts,
so a template with few or no labels inherits its surroundings' judgement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battlelake.session import write_and_read

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for a null url or one without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest rule that fits and its verdict, or null.

    A rule is a verdict and a host with a path, as in ``("block", "example.org/es/")``.  It fits the host
    and its subdomains where the url's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, min_share: float = 0.05, min_paths: int = 5, smoothing: float = 2.0) -> DataFrame:
    """(host, path, template, blocked_share) from distinct paths with counts of ``allowed`` and ``blocked`` pages."""
    total = paths.agg(F.sum("blocked"), F.sum(F.col("allowed") + F.col("blocked"))).first()
    prior = (total[0] or 0) / total[1] if total[1] else 0.0
    labelled, blocked = F.sum(F.col("allowed") + F.col("blocked")).alias("labelled"), F.sum("blocked").alias("blocked")

    def smoothed(parent: Column) -> Column:
        return (F.col("node_blocked") + smoothing * parent) / (F.col("node_labelled") + smoothing)

    hosts = paths.groupBy("host").agg(blocked.alias("node_blocked"), labelled.alias("node_labelled"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = paths.join(hosts, "host").select("host", "path", "allowed", "blocked", segments.alias("segments"),
                                            F.lit("").alias("template"), smoothed(F.lit(prior)).alias("share"))
    rows = write_and_read(rows, "url-templates")
    level, done = 0, rows.where(F.size("segments") == 0)
    while not (deeper := rows.where(F.size("segments") > level)).isEmpty():
        deeper = deeper.withColumn("segment", F.col("segments")[level])
        node = ["host", "template"]
        values = deeper.groupBy(*node, "segment").agg(F.count(F.lit(1)).alias("paths"), blocked, labelled)
        nodes = values.groupBy(*node).agg(F.sum("paths").alias("all_paths"), F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled"))
        pooled = F.try_divide("all_blocked", "all_labelled")
        apart = F.abs(F.try_divide("blocked", "labelled") - pooled) > 1.96 * F.sqrt(F.try_divide((pooled * (1 - pooled)), "labelled"))
        variable = (F.col("paths") < min_paths) | (F.col("paths") < min_share * F.col("all_paths"))
        branch = F.when(variable, "*").when(F.coalesce(apart, F.lit(False)), F.col("segment")).otherwise("~")
        values = values.join(nodes, node).withColumn("branch", branch)
        branches = values.groupBy(*node, "branch").agg(F.sum("blocked").alias("node_blocked"), F.sum("labelled").alias("node_labelled"))
        values = values.select(*node, "segment", "branch", (F.col("all_paths") >= min_paths).alias("splits")).join(branches, [*node, "branch"])
        left = F.when(F.col("splits"), F.col("segments")).otherwise(F.slice("segments", 1, level + 1)).alias("segments")
        moved = deeper.join(values, [*node, "segment"]).select(
            "host", "path", "allowed", "blocked", left, F.concat("template", F.lit("/"), "branch").alias("template"), smoothed(F.col("share")).alias("share"))
        rows, level = write_and_read(moved, "url-templates"), level + 1
        done = done.unionByName(rows.where(F.size("segments") == level))
    return done.select("host", "path", "template", F.col("share").alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that decided (or null), ``verdict``, ``template`` and ``blocked_share``.

    Where no rule fits, pages are blocked if their template's smoothed share of blocked pages exceeds
    ``threshold``.  Urls without a host share one template and are judged like any other.
    """
    host, path = url_parts(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    paths = judged.groupBy("host", "path").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"), F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    learned = F.when(F.col("blocked_share") > threshold, "block").otherwise("allow")
    return judged.join(path_templates(paths), ["host", "path"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "template", "blocked_share")
