"""URL verdicts from rules and, where none fits, from the link graph of hosts.

Trust starts at hosts with allowed pages and follows links forward; distrust
starts at hosts with blocked pages and follows links backward, since a host that
links to bad hosts is suspect itself.  The pages that aren't blocked send rank
backward too, so a few blocked pages among many weigh little.  All three are
personalised PageRanks over the same weighted host edges, computed side by side.
A host is blocked when distrust makes up more than a set share of the rank its
links bring, or blocked pages more than that share of its own.

All of it is DataFrame operations on columns; no Python runs on the data.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.session import checkpoint_root

_ABSOLUTE_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a url; empty if it is NULL or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) between different hosts: absolute links in the pages,
    and a host with the domain it belongs to, in both directions."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_ABSOLUTE_LINK), F.lit(1))).alias("to"))
    links = links.groupBy(F.col("host").alias("src"), ascii_lower(F.col("to")).alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    labels = F.split("host", r"\.")
    # A host a.b.c.d belongs to b.c.d, which belongs to c.d.
    above = pages.select("host").distinct().where(F.size(labels) > 2).select(
        F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels) - 2),
            lambda i: F.struct(
                F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("low"),
                F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("high"),
            ),
        )).alias("e")
    ).select("e.*").distinct()
    members = above.select(F.col("low").alias("src"), F.col("high").alias("dst"), F.lit(1).cast("bigint").alias("weight"))
    both = members.unionByName(members.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    edges = links.unionByName(both).where("src != '' AND dst != '' AND src != dst")
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, error: float = 1e-3, steps_at_once: int = 4) -> DataFrame:
    """(kind, host, rank, arrived) from ``edges`` (kind, src, dst, weight) and
    ``seeds`` (kind, host, seed), one personalised PageRank per kind.

    ``arrived`` is the part of ``rank`` that came over edges.  Ranks are in units
    of the seeds, so those of different kinds can be compared.  Rank that reaches
    a host without edges stays there.  The steps end when the rank still to arrive,
    over all hosts of a kind, is at most ``error`` times its seeds; that is checked
    every ``steps_at_once`` steps.  Without seeds there are no rows."""
    first = (F.col("seed") * (1 - damping)).cast("double")
    ranks = seeds.where("seed > 0").select("kind", "host", first.alias("moving"), first.alias("rank"), F.lit(0.0).alias("arrived")).checkpoint()
    out = edges.groupBy("kind", "src").agg(F.sum("weight").alias("out"))
    links = edges.join(out, ["kind", "src"]).select(
        "kind", F.col("src").alias("host"), "dst", (F.col("weight") / F.col("out") * damping).alias("passed"), F.lit(0.0).alias("kept")
    )
    # A host keeps what it has over a link to itself, so a step is one join.
    hosts = edges.select("kind", F.col("dst").alias("host")).unionByName(ranks.select("kind", "host")).distinct()
    own = hosts.select("kind", "host", F.col("host").alias("dst"), F.lit(0.0).alias("passed"), F.lit(1.0).alias("kept"))
    links = links.unionByName(own).checkpoint()

    def moving() -> dict[str, float]:
        return {r.kind: r.moving for r in ranks.groupBy("kind").agg(F.sum("moving").alias("moving")).collect()}

    # What moves in a step shrinks by the damping at least, so all later steps
    # together bring no more than ``damping / (1 - damping)`` times the last one.
    enough = {kind: error * start / damping for kind, start in moving().items()}
    while any(rest > enough[kind] for kind, rest in moving().items()):
        for _ in range(steps_at_once):
            sent = F.col("moving") * F.col("passed")
            ranks = ranks.join(links, ["kind", "host"]).select(
                "kind", F.col("dst").alias("host"), sent.alias("moving"),
                *[(F.col(c) * F.col("kept") + sent).alias(c) for c in ("rank", "arrived")],
            ).groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in ("moving", "rank", "arrived")])
        ranks = ranks.checkpoint()  # keeps the plan short
    return ranks.drop("moving")


def judge_pages(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) for every row of ``pages``
    (page_id, url, html).

    ``verdict`` is that of the longest fitting rule, else ``block`` where
    ``distrust`` exceeds ``threshold``, else ``allow``.  ``distrust`` is the share
    of blocked pages among the host's own, or the share of distrust in the rank
    that its links bring, whichever is larger.  Pages without a host have no
    distrust.  NULL html has no links."""
    checkpoint_root(pages.sparkSession)
    url = F.col("url")
    read = pages.select("page_id", ascii_lower(url_part(url, 1)).alias("host"), url_part(url, 2).alias("path"), "html")
    ruled = read.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))

    edges = host_edges(read.select("host", "html")).checkpoint()
    forward = edges.withColumn("kind", F.lit("trust"))
    backward = edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.explode(F.array(F.lit("distrust"), F.lit("rest"))).alias("kind")
    )
    counts = ruled.groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("trust"), F.count_if(F.col("found.verdict") == "block").alias("distrust"),
        F.count(F.lit(1)).alias("pages"),
    ).withColumn("rest", F.col("pages") - F.col("distrust")).checkpoint()
    ranks = propagate(forward.unionByName(backward), counts.unpivot("host", ["trust", "distrust", "rest"], "kind", "seed"))
    # Allowed pages vouch for their own host, others only for those that link to it.
    brought = F.when(F.col("kind") == "trust", F.col("rank")).otherwise(F.col("arrived"))
    linked = ranks.groupBy("host").agg(F.try_divide(F.sum(F.when(F.col("kind") == "distrust", brought).otherwise(0.0)), F.sum(brought)).alias("linked"))
    hosts = counts.join(linked, "host", "left").select(
        "host", F.greatest(F.col("distrust") / F.col("pages"), F.coalesce("linked", F.lit(0.0))).alias("distrust")
    )

    judged = ruled.drop("html").join(hosts, "host", "left")
    by_graph = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), by_graph).alias("verdict"), "distrust",
    )
