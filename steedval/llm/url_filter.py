"""URL filter: explicit host and path rules first, then templates learned from labelled pages.

Paths become templates in which variable segments (numbers, dates, hashes, long slugs) are wildcards.  The templates
of a host form a tree.  Going down from the root, a branch whose share of good pages does not differ significantly
from what is already known is merged with its siblings; one that differs gets its own estimate, smoothed towards its
parent's.  Pages of templates with too low an estimate are blocked.  Everything is expressions, joins and aggregates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A path segment that varies from page to page.
VARIABLE = r"^(?=.*[0-9]).*$|^.{25,}$|^(?:[^-_]+[-_]){3,}.*$"
#: Parts that the counts of a branch are joined in, so that a busy host doesn't crowd one task.
PARTS = 16
#: Standard errors by which a branch must differ to be judged on its own.
DIFFERENCE = 2.0
#: Labelled pages that the parent's estimate counts for in its branch.
WEIGHT = 5.0
#: Templates with a smaller estimated share of good pages are blocked.
LEAST_GOOD = 0.5


class Rule(NamedTuple):
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with ASCII letters in lower case, and the path; both empty for null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """A struct ``(rule, verdict)`` of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def template(path: Column) -> Column:
    """The branches of ``path``, from the root to its own template, as numbers; variable segments are wildcards.

    Each number is a hash of the branch above and the segment, so a long path takes no more than a number per segment.
    """
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    plain = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))
    return F.aggregate(plain, F.array(F.lit(0).cast("bigint")), lambda done, s: F.array_append(done, F.xxhash64(F.element_at(done, -1), s)))


def template_purity(pages: DataFrame) -> DataFrame:
    """Estimated share of good pages per ``(host, template)`` of ``pages (host, template, good)``; ``good`` may be null."""
    own = pages.groupBy("host", "template").agg(F.count("good").alias("labelled"), F.count_if("good").alias("good"))
    lines = own.select("host", "template", "labelled", "good", F.posexplode("template").alias("depth", "branch"))
    branches = lines.groupBy("host", "branch").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    branches = branches.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    whole = own.agg(((F.sum("good") + 1) / (F.sum("labelled") + 2)).alias("overall"))  # one row
    node = F.struct("depth", "labelled", "good")
    placed = lines.select("host", "template", "depth", "branch", F.pmod(F.xxhash64("template"), F.lit(PARTS)).cast("int").alias("part"))
    trail = placed.join(branches, ["host", "branch", "part"]).groupBy("host", "template").agg(F.sort_array(F.collect_list(node)).alias("trail"))

    def judged(known: Column, n: Column) -> Column:
        gap = F.abs(n["good"] - known * n["labelled"])
        differs = gap > DIFFERENCE * F.sqrt(n["labelled"] * known * (1 - known))
        return F.when(differs, (n["good"] + WEIGHT * known) / (n["labelled"] + WEIGHT)).otherwise(known)

    return trail.join(F.broadcast(whole)).select("host", "template", F.aggregate("trail", F.coalesce("overall", F.lit(0.5)), judged).alias("purity"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per page: ``page_id, host, path, rule`` (null if none fits) and ``verdict`` (allow or block).

    ``labelled (url, good)`` holds pages of known worth.  Without labels every page that no rule fits is allowed.
    """

    def parted(table: DataFrame, *columns: str) -> DataFrame:
        host, path = host_and_path(table["url"])
        return table.select(*columns, host.alias("host"), path.alias("path")).withColumn("template", template(F.col("path")))

    seen = parted(pages, "page_id")
    known = parted(labelled, "good").select("host", "template", "good")
    checkpoint_dir(pages.sparkSession)
    # Stored before the join, so that adaptive execution can split the pages of a common template.
    purity = template_purity(seen.select("host", "template", F.lit(None).cast("boolean").alias("good")).unionByName(known)).checkpoint()
    ruled = F.col("ruled")
    return (
        seen.join(purity, ["host", "template"], "left")
        .withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            ruled["rule"].alias("rule"),
            F.coalesce(ruled["verdict"], F.when(F.col("purity") < LEAST_GOOD, "block").otherwise("allow")).alias("verdict"),
            "purity",
        )
    )
