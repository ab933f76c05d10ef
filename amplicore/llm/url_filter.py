"""Judge urls by allow and block rules: a sorted sweep over nested path intervals.

A rule names a host, with all its subdomains, and the start of a path. Every
url is filed under each parent domain that has rules, so that under one
domain a rule covers one interval of the sorted paths, and intervals are
nested or apart. Urls and rules are sorted together; the sweep keeps the last
rule opened at each depth, and the deepest that still covers a url is its
rule. The urls of a domain are dealt over many tasks, each with a copy of the
domain's rules, so a domain with most of the urls is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules for the crawled pages, and the verdict of a url that no rule fits.
PAGE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
DEFAULT_VERDICT = "allow"


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A table (rule, verdict) of the given rules."""
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a url without query and fragment; both empty without ``://``."""
    found = lambda part: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found(1), UPPER, LOWER), found(2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for ``pages(page_id, url)`` and ``rules(rule, verdict)``.

    The longest rule that fits decides; without any, ``rule`` is null and the
    verdict is ``default``. A rule given twice blocks if either says so; null
    rules are ignored. A null url has an empty host and path. Rows that agree
    in page_id, host and path are returned once; other columns are ignored.
    """
    spark = pages.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    rules = rules.select("rule", "verdict", F.translate(F.regexp_extract("rule", r"(?s)\A[^/]*", 0), UPPER, LOWER).alias("site"), F.regexp_extract("rule", r"(?s)\A[^/]*(.*)", 1).alias("start"))
    starts = rules.select("site", "start", F.explode(F.sequence(F.lit(0), F.length("start"))).alias("n")).select("site", "start", F.expr("left(start, n)").alias("outer"))
    outer = rules.select("site", F.col("start").alias("outer")).distinct()
    depth = starts.join(outer, ["site", "outer"]).groupBy("site", "start").agg(F.count("*").alias("depth"))
    rules = materialize(rules.join(depth, ["site", "start"]).withColumn("level", F.size(F.split("site", r"\."))), work_folder(spark, "url-rules"), "rules")
    depths, levels = rules.agg(F.max("depth"), F.collect_set("level")).first()

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("labels", F.split("host", r"\."))
    parents = [F.when(F.size("labels") >= level, F.array_join(F.slice("labels", -F.lit(level), level), ".")) for level in sorted(levels)]
    urls = urls.withColumn("site", F.explode_outer(F.array_compact(F.array(*parents).cast("array<string>"))))
    urls = urls.select("site", F.pmod(F.xxhash64("page_id", "path"), F.lit(n)).alias("share"), F.col("path").alias("at"), F.lit(1).alias("is_url"), "page_id", "host", "path",
                       F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<rule:string,verdict:string,start:string>").alias("opened"))
    opened = rules.select("site", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("share"), F.col("start").alias("at"), F.lit(0).alias("is_url"), F.lit(None).alias("page_id"),
                          F.lit(None).alias("host"), F.lit(None).alias("path"), "depth", F.struct("rule", "verdict", "start").alias("opened"))
    sweep = Window.partitionBy("site", "share").orderBy("at", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    stack = [F.last(F.when(F.col("depth") == d, F.col("opened")), ignorenulls=True).over(sweep).alias(f"open_{d}") for d in range(1, (depths or 0) + 1)]
    swept = urls.unionByName(opened).select("*", *stack).where("is_url = 1")
    fits = [F.when(F.startswith("path", F.col(f"open_{d}.start")), F.col(f"open_{d}")) for d in range(depths or 0, 0, -1)]
    swept = swept.withColumn("best", F.coalesce(*fits) if fits else F.col("opened"))
    best = F.max_by("best", F.when(F.col("best").isNotNull(), F.struct(F.length("best.rule"), F.length("site"))))
    return swept.groupBy("page_id", "host", "path").agg(best.alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict of every url of ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, PAGE_RULES))
