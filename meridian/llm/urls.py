"""Verdicts on URLs: given rules first, then what their labels say about URLs built the same way.

The rules' verdicts label part of the URLs.  For all others a tree of path
templates is learnt per host.  Level by level, a segment that many of the
node's URLs share becomes a branch of its own, and all rare segments (ids,
names, dates) become one wildcard.  Branches whose share of blocked URLs does
not differ statistically are merged.  A template is rejected if nearly all of
its labelled URLs are blocked; the smoothing makes a few labels not enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import join_by_weight, stored

# A segment with fewer URLs, or a smaller share of its node's URLs, is variable.
MIN_ROWS = 10
MIN_SHARE = 0.02
# Segments further down are not told apart.
MAX_DEPTH = 6
REJECT_FROM = 0.9
# Hoeffding's bound on the difference of two shares, at five percent error.
HOEFFDING = math.sqrt(math.log(2 / 0.05) / 2)
_BRANCHES = "host string, template string, segment string, branch string, named long, urls long"


class Rule(NamedTuple):
    """A verdict ("allow" or "block") on all URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in lower case and the path; both are empty if the URL is NULL or has no "://"."""
    start = F.locate("://", F.col(url))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits columns host and path; NULL without one."""
    found = F.lit(None).cast("struct<rule:string, verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        hit = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(on_host & F.startswith("path", F.lit(rule.path)), hit).otherwise(found)
    return found


def judge(pages: DataFrame, url: str, rules: list[Rule]) -> DataFrame:
    """``pages`` with host, path, rule, verdict, template and purity.

    ``rule`` is NULL where no rule fits; there the template decides.
    ``purity`` is the smoothed share of blocked URLs among the template's
    labelled ones, one half without labels.  A page without a URL, or whose
    host has no labels, is allowed.  Repeated rows count as often as they
    occur.  Given columns with one of the new names are replaced.
    """
    made = ("host", "path", "rule", "verdict", "template", "purity")
    host, path = host_and_path(url)
    ruled = (
        pages.select(F.struct(*[c for c in pages.columns if c not in made]).alias("row"), host.alias("host"), path.alias("path"))
        .withColumn("found", longest_rule(rules))
        .withColumn("blocked", (F.col("found.verdict") == "block").cast("long"))
    )
    placed = _with_templates(stored(ruled, "ruled-urls"))
    labels = placed.groupBy("host", "template").agg(
        F.count("*").alias("urls"), F.count("blocked").alias("labelled"), F.sum("blocked").alias("bad")
    )
    purity = (F.coalesce("bad", F.lit(0)) + 1) / (F.col("labelled") + 2)
    templates = stored(labels.select("host", "template", "urls", purity.alias("purity")), "templates")
    by_template = F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow")
    return join_by_weight(placed, templates, ["host", "template"], "urls").select(
        "row.*",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_template).alias("verdict"),
        "template",
        "purity",
    )


def _with_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (with host, path, blocked) and each one's ``template``, stored."""
    # A segment must not look like a wildcard or like merged branches.
    plain = F.replace(F.replace(F.regexp_replace("path", "^/", ""), F.lit("*"), F.lit("%2A")), F.lit("|"), F.lit("%7C"))
    segments = F.when(F.col("path") == "", F.array().cast("array<string>")).otherwise(F.split(plain, "/"))
    hosts = stored(urls.groupBy("host").agg(F.count("*").alias("node_urls")), "hosts")
    rows = join_by_weight(urls, hosts, ["host"], "node_urls")
    rows = stored(rows.withColumn("segments", segments).withColumn("template", F.lit("")), "templates-0")
    deepest = min(MAX_DEPTH, rows.agg(F.max(F.size("segments"))).first()[0] or 0)
    for depth in range(deepest):
        here = rows.withColumn("segment", F.get("segments", F.lit(depth)))
        counts = here.where("segment is not null").groupBy("host", "template", "node_urls", "segment").agg(
            F.count("*").alias("urls"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")
        )
        shared = counts.where(F.col("urls") >= F.greatest(F.lit(MIN_ROWS), F.col("node_urls") * MIN_SHARE))
        # At most 1 / MIN_SHARE segments of a node can be that frequent.
        nodes = shared.groupBy("host", "template").agg(F.collect_list(F.struct("segment", "urls", "labelled", "bad")).alias("found"))
        branches = stored(nodes.mapInPandas(_merged_branches, _BRANCHES), "branches")
        joined = join_by_weight(here, branches, ["host", "template", "segment"], "urls")
        step = F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))
        rows = stored(
            joined.withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(step))
            .withColumn("node_urls", F.coalesce("named", "node_urls"))
            .drop("segment", "branch", "named", "urls"),
            f"templates-{depth + 1}",
        )
    below = F.when(F.size("segments") > MAX_DEPTH, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))
    return rows.withColumn("template", below).drop("segments", "node_urls")


def _merged_branches(nodes: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each frequent segment with the name of its branch, the branch's number of URLs and its own."""
    for frame in nodes:
        rows = []
        for node in frame.itertuples():
            found = [(s["segment"], s["urls"], s["labelled"], s["bad"]) for s in node.found]
            for group in merge_similar(found):
                branch, urls = "|".join(s[0] for s in group), sum(s[1] for s in group)
                rows += [(node.host, node.template, s[0], branch, urls, s[1]) for s in group]
        yield pd.DataFrame(rows, columns=["host", "template", "segment", "branch", "named", "urls"])


def merge_similar(found: list[tuple[str, int, int, int]]) -> list[list[tuple[str, int, int, int]]]:
    """Groups of segments (name, URLs, labelled, blocked) whose shares of blocked URLs are statistically alike.

    Segments without labels say nothing about that and stay alone.
    """
    groups = [[s] for s in sorted(found) if not s[2]]
    labelled = sorted((s for s in found if s[2]), key=lambda s: (s[3] / s[2], s[0]))
    total, bad = 0, 0
    for s in labelled:
        bound = HOEFFDING * (1 / math.sqrt(total) + 1 / math.sqrt(s[2])) if total else 0
        if total and abs(bad / total - s[3] / s[2]) < bound:
            groups[-1].append(s)
            total, bad = total + s[2], bad + s[3]
        else:
            groups.append([s])
            total, bad = s[2], s[3]
    return [sorted(g) for g in groups]
