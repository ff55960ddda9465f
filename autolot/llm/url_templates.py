"""Judge urls by rules, and by what rules say about urls of the same form.

Sites write their urls by templates: ``/en/825.html``, ``/en/19.html``.  For each
host, urls are gathered in a tree of path segments in which segments that vary
become wildcards.  Urls that a rule judges label the templates they belong to;
branches of one host whose labels don't differ beyond chance are merged.  A url
without a rule is rejected where its template's share of blocked urls, smoothed
by what templates of the same form have on all hosts, is high.

Pages are reduced to counts per template before anything is compared, and all of
this runs as Spark SQL expressions, joins and windows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm.storage import materialize

#: What follows a branch is variable if it has more distinct segments than
#: ``FIXED_SEGMENTS`` and more than one per ``URLS_PER_SEGMENT`` urls.
FIXED_SEGMENTS = 8
URLS_PER_SEGMENT = 20
#: Labelled urls that the share on all hosts counts for.
PRIOR_WEIGHT = 10
#: Templates join a branch whose share differs from theirs by fewer standard errors than this.
MERGE_ERRORS = 2.0
#: Templates with at least this share of blocked urls are rejected.
REJECT_SHARE = 0.5


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains, from a path on."""

    verdict: str
    place: str

    @property
    def host(self) -> str:
        return self.place.split("/", 1)[0]

    @property
    def path(self) -> str:
        return self.place[len(self.host) :]


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    """The url from its host on; empty for a null or a text without ``://``."""
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule], value: str) -> Column:
    """``place`` or ``verdict`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.place), rule.place)):
        same_host = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        found = F.when(same_host & F.startswith(path, F.lit(rule.path)), F.lit(getattr(rule, value))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The path's segments, with runs of digits written as ``0``."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda part: part != "")


def _templates(counted: DataFrame) -> DataFrame:
    """Add each row's ``template``: its segments, the variable ones as ``*``.

    ``counted`` has one row per host and ``segments``, with ``urls``.  The trees are
    gone through from the root down: branches that a wildcard joins are one branch
    below it.  Depths at which every host has few segments can't vary and are left out.
    """
    steps = counted.select("host", F.posexplode("segments").alias("depth", "segment")).distinct()
    wide = steps.groupBy("host", "depth").agg(F.count("*").alias("n")).where(F.col("n") > FIXED_SEGMENTS)
    varies = (F.count("*") > FIXED_SEGMENTS) & (F.count("*") * URLS_PER_SEGMENT > F.sum("urls"))
    placed = counted.withColumn("template", F.col("segments"))
    for depth in sorted(row["depth"] for row in wide.select("depth").distinct().collect()):
        placed = placed.withColumn("parent", F.slice("template", 1, depth))
        below = placed.where(F.size("template") > depth).groupBy("host", "parent", F.get("template", F.lit(depth)).alias("segment"))
        varied = below.agg(F.sum("urls").alias("urls")).groupBy("host", "parent").agg(varies.alias("varies")).where("varies")
        mark = F.concat("parent", F.array(F.lit("*")), F.slice("template", depth + 2, F.size("template")))
        marked = F.when(F.col("varies") & (F.size("template") > depth), mark).otherwise(F.col("template"))
        placed = placed.join(varied, ["host", "parent"], "left").withColumn("template", marked).drop("parent", "varies")
        placed = materialize(placed, "url_branches")
    return placed.withColumn("template", F.concat(F.lit("/"), F.array_join("template", "/")))


def _branch_starts(shares: Column) -> Column:
    """Least share of each branch, from a host's shares in order with their labels.

    A branch takes the next share while that doesn't differ beyond chance from the
    share of all that the branch holds so far; a chain of small steps is thus cut.
    """
    def variance(labelled: Column, blocked: Column) -> Column:
        even = (blocked + 1) / (labelled + 2)
        return even * (1 - even) / labelled

    def step(done: Column, item: Column) -> Column:
        pooled = done["blocked"] / done["labelled"]
        error = F.sqrt(variance(done["labelled"], done["blocked"]) + variance(item["labelled"], item["blocked"]))
        new = (done["labelled"] == 0) | (item["share"] - pooled > MERGE_ERRORS * error)
        return F.struct(
            F.when(new, F.concat(done["starts"], F.array(item["share"]))).otherwise(done["starts"]).alias("starts"),
            (item["labelled"] + F.when(new, 0).otherwise(done["labelled"])).alias("labelled"),
            (item["blocked"] + F.when(new, 0).otherwise(done["blocked"])).alias("blocked"))

    nothing = F.struct(F.array().cast("array<double>").alias("starts"), F.lit(0).cast("long").alias("labelled"), F.lit(0).cast("long").alias("blocked"))
    return F.aggregate(shares, nothing, step, lambda done: done["starts"])


def merge_branches(templates: DataFrame) -> DataFrame:
    """Give statistically similar templates of one host their labels together.

    Only templates with labels are merged, in the order of their share of blocked
    urls; see ``_branch_starts``.  A host's templates are first reduced to its
    distinct shares, which are few however many templates it has.
    """
    labelled = templates.where("labelled > 0").withColumn("share", F.col("blocked") / F.col("labelled"))
    shares = labelled.groupBy("host", "share").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    starts = shares.groupBy("host").agg(_branch_starts(F.sort_array(F.collect_list(F.struct("share", "labelled", "blocked")))).alias("starts"))
    branch = F.array_max(F.filter("starts", lambda start: start <= F.col("share"))).alias("branch")
    placed = shares.join(starts, "host").select("host", "share", "labelled", "blocked", branch)
    totals = placed.groupBy("host", "branch").agg(
        F.sum("labelled").alias("branch_labelled"), F.sum("blocked").alias("branch_blocked"), F.collect_list("share").alias("shares"))
    totals = totals.select("host", F.explode("shares").alias("share"), "branch_labelled", "branch_blocked")
    return labelled.select("host", "template", "share").join(totals, ["host", "share"]).drop("share")


def template_verdicts(counted: DataFrame) -> DataFrame:
    """Judge the template of every host and path form.

    ``counted`` has ``host``, ``segments`` and the numbers of ``urls``, of
    ``labelled`` and of ``blocked`` ones.  Returns ``host``, ``segments``,
    ``template``, ``purity`` (the smoothed share of blocked urls) and ``rejected``.
    """
    placed = _templates(materialize(counted, "url_forms"))
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    templates = placed.groupBy("host", "template").agg(*sums)
    # Templates of all hosts that begin with the same segment have the same form.
    form = F.split_part("template", F.lit("/"), F.lit(2)).alias("form")
    forms = templates.groupBy(form).agg(*sums).select("form", (F.col("blocked") / (F.col("labelled") + 1)).alias("prior"))
    judged = templates.select("host", "template", form).join(merge_branches(templates), ["host", "template"], "left").join(forms, "form")
    own = F.coalesce("branch_labelled", F.lit(0)), F.coalesce("branch_blocked", F.lit(0))
    purity = (own[1] + PRIOR_WEIGHT * F.col("prior")) / (own[0] + PRIOR_WEIGHT)
    judged = judged.select("host", "template", purity.alias("purity"), (purity >= REJECT_SHARE).alias("rejected"))
    return placed.select("host", "segments", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Say for every url whether to allow or to block it.

    The longest rule that fits decides; a rule fits its host and all subdomains,
    where the url's path starts with the rule's.  Other urls are judged by their
    template.  Returns ``key``'s column, ``host``, ``path``, ``rule`` (null where
    none fits), ``verdict`` and ``template``.  A null url, or one without ``://``,
    has an empty host and path, and is judged like all others of that form.
    Repeated rows are each judged; other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.select(
        "*", matching_rule(F.col("host"), F.col("path"), rules, "place").alias("rule"),
        matching_rule(F.col("host"), F.col("path"), rules, "verdict").alias("told"), _segments(F.col("path")).alias("segments"))
    counted = rows.groupBy("host", "segments").agg(
        F.count("*").alias("urls"), F.count("told").alias("labelled"), F.count_if(F.col("told") == "block").alias("blocked"))
    judged = rows.join(template_verdicts(counted), ["host", "segments"])
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("told", learned).alias("verdict"), "template")
