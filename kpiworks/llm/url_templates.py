"""URL filters from path-template trees.

For each host the variable segments of its paths become wildcards, so that a host's URLs form a
small tree of templates. Sibling branches whose labelled shares do not differ significantly are
merged. A template is rejected when most of its labelled URLs are blocked, smoothed towards its
parent in the tree where the parent's branches are alike, else towards all labelled URLs. Labels come from rules that name
a host and the start of a path; a rule's own verdict stands for the URLs it fits.

All counting is done per host and template with map-side sums, so a host with a third of all
URLs costs no more than one row per template and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"),
         Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"),
         Rule("block", "com", "/de/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; '' without it."""
    found = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def by_rule(rules: Sequence[Rule], value: str) -> Column:
    """An attribute of the longest rule that fits ``host`` and ``path``; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def wildcard(segment: Column) -> Column:
    """The kind of a variable segment."""
    return (F.when(segment.rlike(r"^\d+$"), "{number}")
            .when(segment.rlike(r"^\d+\.\w+$"), "{number}.{type}")
            .when(segment.rlike(r"^[0-9a-fA-F-]{16,}$"), "{code}")
            .when(segment == "", "").otherwise("{name}"))


class Node:
    """A branch: labelled counts of itself and all below, and its children by segment."""

    def __init__(self) -> None:
        self.labelled = self.blocked = 0.0
        self.children: dict[str, Node] = {}

    def add(self, path: list[str], labelled: float, blocked: float) -> None:
        self.labelled += labelled
        self.blocked += blocked
        if path:
            self.children.setdefault(path[0], Node()).add(path[1:], labelled, blocked)


def alike(a: Node, b: Node, z: float = 1.96) -> bool:
    """Whether the blocked shares of two labelled branches do not differ significantly."""
    share = (a.blocked + b.blocked) / (a.labelled + b.labelled)
    spread = share * (1 - share) * (1 / a.labelled + 1 / b.labelled)
    return abs(a.blocked / a.labelled - b.blocked / b.labelled) <= z * spread ** 0.5


def branch_shares(node: Node, above: float, prior: float, weight: float) -> dict[tuple[str, ...], float]:
    """The smoothed blocked share of every path below ``node``. Labelled siblings are taken in the
    order of their shares, each joining the group before it if they are alike. Where groups
    differ, the parent says nothing about a branch, and ``prior`` takes its place."""
    share = (node.blocked + weight * above) / (node.labelled + weight)
    out = {(): share}
    groups: list[tuple[Node, list[str]]] = []
    labelled = [(c.blocked / c.labelled, name) for name, c in node.children.items() if c.labelled]
    for _, name in sorted(labelled):
        child = node.children[name]
        if not groups or not alike(groups[-1][0], child):
            groups.append((Node(), []))
        groups[-1][0].add([], child.labelled, child.blocked)
        groups[-1][1].append(name)
    base = share if len(groups) < 2 else prior
    joint = dict.fromkeys(node.children, base)
    for total, names in groups:
        joint |= dict.fromkeys(names, (total.blocked + weight * base) / (total.labelled + weight))
    for name, child in node.children.items():
        for path, value in branch_shares(child, joint[name], prior, weight).items():
            out[(name, *path)] = value
    return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url",
               key: str = "page_id", common: float = 1 / 64, depth: int = 12,
               weight: float = 4.0) -> DataFrame:
    """Per row: its key, host, path, fitting rule, verdict, template and smoothed blocked share.

    Segments that at least ``common`` of a host's URLs have at their place stay as they are, so a
    host has at most 1/common literals at each place; what lies deeper than ``depth`` segments
    counts as one. NULL urls and urls without ``://`` have an empty host and path and are judged
    like others. Repeated rows count each time. ``weight`` is the number of labelled URLs that
    the parent's share counts as."""
    seg = F.split("path", "/")
    seg = F.when(F.size(seg) > depth, F.concat(F.slice(seg, 1, depth), F.array(F.lit("{more}")))).otherwise(seg)
    rows = (pages.select(F.col(key), F.col(url).alias("_url"))
            .select(key, url_host("_url").alias("host"), url_path("_url").alias("path"))
            .withColumns({"rule": by_rule(rules, "name"), "ruled": by_rule(rules, "verdict"),
                          "segments": seg}))
    n = rows.groupBy("host").agg(F.count("*").alias("n"))
    places = (rows.select("host", F.posexplode("segments").alias("place", "segment"))
              .groupBy("host", "place", "segment").agg(F.count("*").alias("m")))
    literals = (places.join(n, "host").filter(F.col("m") >= F.greatest(F.lit(2), F.col("n") * common))
                .filter(~F.col("segment").rlike(r"^\d+$"))
                .groupBy("host").agg(F.collect_list(F.concat_ws(":", "place", "segment")).alias("literals")))
    known = lambda s, i: F.array_contains("literals", F.concat_ws(":", i, s))
    rows = rows.join(literals, "host", "left").withColumn(
        "template", F.transform("segments", lambda s, i: F.when(F.coalesce(known(s, i), F.lit(False)), s)
                                .otherwise(wildcard(s)))).drop("segments", "literals")
    counts = rows.groupBy("host", "template").agg(
        F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    total = counts.agg(F.sum("labelled"), F.sum("blocked")).first()
    # Other hosts' labels alone never reject a template: that takes labelled URLs of its own host.
    prior = min(0.5, (total[1] or 0) / total[0]) if total[0] else 0.0

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        root = Node()
        paths = [list(t) for t in group["template"]]
        for path, labelled, blocked in zip(paths, group["labelled"], group["blocked"]):
            root.add(path, labelled, blocked)
        shares = branch_shares(root, prior, prior, weight)
        return pd.DataFrame({"host": group["host"], "template": group["template"],
                             "blocked_share": [float(shares[tuple(p)]) for p in paths]})

    shares = counts.groupBy("host").applyInPandas(tree, "host string, template array<string>, blocked_share double")
    return rows.join(shares, ["host", "template"], "left").select(
        key, "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.concat_ws("/", "template").alias("template"), "blocked_share")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the url of every row of ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
