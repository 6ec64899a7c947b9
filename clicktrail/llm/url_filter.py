"""Judging pages by their address: explicit rules first, then what is known of similar paths.

A rule names a host (its subdomains included) and the start of a path; the
longest rule that fits decides.  Pages with a rule also serve as labelled examples for the
rest.  The paths of each host form a tree of templates: numbers and other ids
become placeholders, and so does every segment that few pages share at its place: one
stays only if at least the square root of their number has it, which leaves few of them at any size.

Top-level branches of a host merge where most of their pages have the same subpath and all their
subpaths are distributed alike, by a chi-square test against the merged branch.  A template with labelled pages
of its own is judged by the blocked share of all its pages, smoothed towards that of its merged branch.  One
without any is judged by the merged branch alone, in which every branch has one vote: several
must be blocked before their likes are, however many pages one of them has.

Everything runs on counts of (host, path shape), not on pages, so a host with a
third of all pages is only as large as its number of different shapes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.sources.tables import read_table

SMOOTHING = 4.0
REJECT_AT = 0.8


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty where it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_shape(path: Column) -> Column:
    """The path with long hexadecimal ids and numbers as placeholders."""
    ids = F.regexp_replace(path, r"(?i)(?<=[/_.-])(?=[a-f-]*[0-9])[0-9a-f-]{12,}(?=[/_.]|$)", "{id}")
    return F.regexp_replace(ids, r"[0-9]+", "{n}")


def _templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (id, host, shape, ...) with ``branch``, the top-level segment, and ``below``, the rest as a template."""
    split = shapes.select("id", "host", "n", F.split(F.regexp_replace("shape", "^/", ""), "/").alias("parts"))
    segments = split.select("id", "host", "n", F.size("parts").alias("depth"), F.posexplode("parts").alias("place", "segment")).where("place > 0")
    place = ["host", "depth", "place"]
    seen = segments.groupBy(*place, "segment").agg(F.sum("n").alias("pages"))
    common = seen.join(seen.groupBy(*place).agg(F.sum("pages").alias("all")), place).where(F.col("pages") >= F.sqrt("all"))
    steps = segments.join(common.select(*place, "segment", F.col("segment").alias("kept")), [*place, "segment"], "left")
    in_order = F.array_sort(F.collect_list(F.struct("place", F.coalesce("kept", F.lit("*")).alias("step"))))
    below = steps.groupBy("id").agg(F.concat(F.lit("/"), F.array_join(in_order["step"], "/")).alias("below"))
    return shapes.withColumn("branch", F.substring_index(F.regexp_replace("shape", "^/", ""), "/", 1)).join(below, "id", "left").fillna("", ["below"])


def _judged(templates: DataFrame, prior: float) -> DataFrame:
    """``host, branch, below, merged, purity`` for every template; ``merged`` names the branches that its own is like."""
    cells = templates.groupBy("host", "branch", "below").agg(*[F.sum(c).alias(c) for c in ("n", "blocked", "allowed")])
    branches = cells.groupBy("host", "branch").agg(F.sum("n").alias("in_branch"), F.max_by("below", F.struct("n", "below")).alias("main"))
    cells = stored(cells.join(branches, ["host", "branch"]), "path-branches")
    pool = cells.groupBy("host", "main", "below").agg(F.sum("n").alias("pooled"))
    totals = pool.groupBy("host", "main").agg(F.sum("pooled").alias("total"), (F.count("*") - 1).alias("freedom"))
    share = F.col("pooled") / F.col("total")
    chi_square = F.sum(F.col("n") ** 2 / (F.col("in_branch") * share)) - F.first("in_branch")
    alike = (cells.join(pool, ["host", "main", "below"]).join(totals, ["host", "main"]).groupBy("host", "branch")
             .agg((chi_square <= F.first("freedom") + 3 * F.sqrt(2 * F.first("freedom")) + 1e-6).alias("alike")))
    named = cells.join(alike, ["host", "branch"]).withColumn("merged", F.when(F.col("alike"), F.concat(F.lit("*"), "main")).otherwise(F.col("branch")))
    votes = named.groupBy("host", "merged", "below").agg(
        ((F.sum(F.col("blocked") / F.col("n")) + SMOOTHING * prior) / (F.count("*") + SMOOTHING)).alias("likes"))
    own = (F.col("blocked") + SMOOTHING * F.col("likes")) / (F.col("n") + SMOOTHING)
    return named.join(votes, ["host", "merged", "below"]).select(
        "host", "branch", "below", "merged", F.when(F.col("blocked") + F.col("allowed") > 0, own).otherwise(F.col("likes")).alias("purity"))


def judged_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of ``pages``.

    ``verdict`` is that of the rule named in ``rule``; without one it is ``block`` if the
    page's template is rejected, else ``allow``.  ``purity`` is the smoothed blocked
    share that decides on the template.  Null addresses and those without a host are judged
    like any others, repeated rows are all returned, and other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", path_shape(F.col("path")))
    count_of = lambda verdict: F.count(F.when(F.col("fit.verdict") == verdict, 1))
    shapes = stored(urls.groupBy("host", "shape").agg(F.count("*").alias("n"), count_of("block").alias("blocked"), count_of("allow").alias("allowed"))
                    .withColumn("id", F.monotonically_increasing_id()), "path-shapes")
    blocked, allowed = shapes.agg(F.sum("blocked"), F.sum("allowed")).first()
    prior = min(0.5, (blocked or 0) / max(1, (blocked or 0) + (allowed or 0)))
    templates = stored(_templates(shapes), "path-templates")
    by_shape = templates.join(stored(_judged(templates, prior), "judged-templates"), ["host", "branch", "below"]).select(
        "host", "shape", F.concat(F.lit("/"), "branch", "below").alias("template"), "purity")
    learned = F.when(F.col("purity") >= REJECT_AT, "block").otherwise("allow")
    return urls.join(by_shape, ["host", "shape"], "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page in the crawl."""
    return judged_urls(read_table(spark, tables_dir, "pages"))
