"""Judges URLs by rules, and those without a rule by the path templates of their host.

A host's paths form a tree. At each level, segments that are rare, or whose labelled URLs are
blocked about as often as those of their siblings, become one wildcard branch. A template is
rejected when its labelled URLs, smoothed by those of the branches above it, are almost all bad.
A tree over all hosts comes first: what it says of a path counts as some labelled URLs on each host,
so hosts without labelled URLs have distinct branches too.
Only distinct path shapes with their counts go through the tree, never single URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestats.storage import run_dir

#: Verdict and host/path-prefix; a host stands for its subdomains too.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds `host` (A-Z lower-cased) and `path`; both are empty without `://`."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), ascii_uppercase, ascii_lowercase)
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, _PARTS, 2)})


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits `host` and `path`, or null."""

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        return same & F.startswith(F.col("path"), F.lit(slash + path))

    longest_first = sorted((rule for _, rule in rules), key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in longest_first))


def path_templates(
    urls: DataFrame,
    depth: int = 4,
    min_share: float = 0.01,
    z: float = 2.58,
    smoothing: float = 5.0,
    elsewhere: DataFrame | None = None,
) -> DataFrame:
    """The template of every distinct (host, shape) and its smoothed share of blocked URLs.

    `urls` has host, shape (an array of segments) and blocked (true, false or null if unlabelled).
    Segments below `depth` count as one. `elsewhere` has the share of blocked URLs (rate) that shapes
    have on all hosts together; it counts as `smoothing` labelled URLs of each shape here.
    """
    spark = urls.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    counts = [F.sum(c).alias(c) for c in ("urls", "labelled", "bad")]
    one = F.lit(1)
    tree = stored(
        urls.groupBy("host", "shape").agg(
            F.count(one).alias("urls"),
            F.count("blocked").alias("labelled"),
            F.count_if("blocked").alias("bad"),
        ),
        "url_shapes",
    )
    if elsewhere is not None:
        known = F.when(F.col("rate").isNotNull(), F.lit(smoothing)).otherwise(0.0)
        tree = stored(
            tree.join(elsewhere.select("shape", "rate"), "shape", "left").select(
                "host",
                "shape",
                "urls",
                (F.col("labelled") + known).alias("labelled"),
                (F.col("bad") + known * F.coalesce("rate", F.lit(0.0))).alias("bad"),
            ),
            "url_shapes",
        )
    total = tree.agg((F.sum("bad") / F.nullif(F.sum("labelled"), F.lit(0))).alias("r")).first()
    hosts = tree.groupBy("host").agg(*counts)
    rate = (F.col("bad") + smoothing * (total.r or 0.0)) / (F.col("labelled") + smoothing)
    tree = tree.join(hosts.select("host", rate.alias("rate")), "host").withColumn(
        "template", F.lit("")
    )
    for level in range(depth):
        rest = F.array_join(F.slice("shape", level + 1, 1 << 30), "/")
        here = rest if level == depth - 1 else F.get("shape", F.lit(level))
        tree = stored(tree.withColumn("segment", F.coalesce(here, F.lit(""))), "url_tree")
        node = ["host", "template"]
        branches = tree.groupBy(*node, "segment").agg(*counts)
        nodes = branches.groupBy(*node).agg(*(F.sum(c).alias(f"all_{c}") for c in ("urls", "labelled", "bad")))
        others = F.col("all_labelled") - F.col("labelled")
        share = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(share * (1 - share) * (1 / F.nullif(F.col("labelled"), F.lit(0)) + 1 / F.nullif(others, F.lit(0))))
        gap = F.abs(F.col("bad") / F.nullif(F.col("labelled"), F.lit(0)) - (F.col("all_bad") - F.col("bad")) / F.nullif(others, F.lit(0)))
        distinct = branches.join(nodes, node).where(
            (F.col("urls") >= min_share * F.col("all_urls")) & (gap > z * error)
        )
        named = tree.join(
            distinct.select(*node, "segment", F.lit(True).alias("own")), [*node, "segment"], "left"
        )
        ended = F.size("shape") <= level
        step = F.when(ended, "").otherwise(
            F.concat(F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise("*"))
        )
        tree = stored(
            named.withColumn("template", F.concat("template", step)).drop("own", "segment"),
            "url_tree",
        )
        sums = tree.groupBy(*node).agg(*counts, F.max("rate").alias("above"))
        rate = (F.col("bad") + smoothing * F.col("above")) / (F.col("labelled") + smoothing)
        tree = tree.drop("rate").join(sums.select(*node, rate.alias("rate")), node)
    return tree.select("host", "shape", "template", "rate")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    reject_at: float = 0.8,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Allows or blocks the url of every page.

    The longest fitting rule decides. The URLs that rules decide are labelled examples for the
    others, and so are those of `labels` (url, blocked), if given: a URL without a rule is blocked if
    its template's smoothed share of blocked URLs reaches `reject_at`. Returns page_id, host, path, rule, verdict and template (null where a rule
    decided). A null url, or one without `://`, has an empty host and path and is judged like any
    other; repeated rows are judged alike; an empty table gives no rows; other columns are ignored.
    """
    verdict = {rule: verdict for verdict, rule in rules}
    blocked = F.col("rule").isin([rule for rule, v in verdict.items() if v == "block"])
    # Numbers are variable whatever their frequency.
    shape = F.filter(F.split(F.regexp_replace("path", r"\d+", "#"), "/"), lambda s: s != "")
    examples = ["host", "shape", "blocked"]
    urls = (
        with_host_and_path(pages.select("page_id", "url"))
        .withColumns({"rule": matching_rule(rules), "shape": shape})
        .withColumn("blocked", blocked)
    )
    seen = urls.select(*examples)
    if labels is not None:
        labelled = with_host_and_path(labels.select("url", F.col("blocked").cast("boolean")))
        seen = seen.union(labelled.withColumn("shape", shape).select(*examples))
    everywhere = path_templates(seen.withColumn("host", F.lit("")))
    templates = path_templates(seen, elsewhere=everywhere)
    by_template = F.when(F.col("rate") >= reject_at, "block").otherwise("allow")
    return urls.join(templates, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        reduce(
            lambda column, rule: column.when(F.col("rule") == rule, verdict[rule]),
            verdict,
            F.when(F.lit(False), ""),
        ).otherwise(by_template).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("template")).alias("template"),
    )
