"""Allow and block rules for URLs, by host and path prefix.

A rule fits its host, all subdomains and every path that starts with the rule's.  With host names written from the top
level down, each rule covers an interval of sorted keys, and intervals are either nested or apart.  Keys and rules are
merged by sorting; the rule that was opened last carries the stack of rules it lies in, and the longest one that is still
open at a key decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts host and path in a key; it sorts before every sign of a host name.
MARK = "\x01"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; '' if there is none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), F.lit("")), upper, lower)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def _upward(host: Column) -> Column:
    """org.example.www for www.example.org."""
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def stacked(rules: DataFrame) -> DataFrame:
    """Per rule: its key and the stack of rules that cover it, itself included, from the shortest to the longest key."""
    keyed = rules.dropDuplicates(["host", "path"]).select(
        F.concat(_upward("host"), F.lit(MARK), "path").alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("own"))
    prefixes = keyed.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).select(
        "key", F.expr("left(key, n)").alias("outer"))
    outer = keyed.select(F.col("key").alias("outer"), "own")
    return prefixes.join(outer, "outer").groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(F.length("outer").alias("n"), "outer", "own"))).alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", groups: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the longest fitting one, else NULL) and ``verdict``.

    ``rules`` has the columns verdict, host and path; of rules with the same host and path one counts.  Rows are dealt
    evenly into ``groups`` whatever their host, and each group is swept together with a copy of the rules, so no host is
    too common.  Columns of ``pages`` with the names of the new ones are replaced.  Repeated rows stay.
    """
    groups = groups or 8 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.drop("rule", "verdict").withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    rows = pages.select(F.monotonically_increasing_id().alias("_row"), F.struct(*pages.columns).alias("_page")).withColumn(
        "_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    # One key for the host and each domain above it; the host's own key carries the row.
    labels = F.split(F.col("_page.host"), r"\.", -1)
    keys = rows.withColumn("_labels", labels).select(
        "_group", "_row", F.col("_page.path").alias("_path"), "_page", "_labels",
        F.explode(F.sequence(F.lit(1), F.size("_labels"))).alias("_n")).select(
        "_group", "_row", F.when(F.col("_n") == F.size("_labels"), F.col("_page")).alias("_page"),
        F.concat(F.array_join(F.slice(F.reverse("_labels"), F.lit(1), F.col("_n")), "."), F.lit(MARK), "_path").alias("key"))
    opened = stacked(rules).withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    sweep = Window.partitionBy("_group").orderBy("key", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = keys.unionByName(opened, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter("stack", lambda r: F.startswith(F.col("key"), r["outer"]))
    best = F.when(F.size("stack") > 0, F.try_element_at(fitting, F.lit(-1))["own"])
    judged = merged.where(F.col("_row").isNotNull()).select("_group", "_row", "_page", best.alias("own")).groupBy(
        "_group", "_row").agg(F.first("_page", ignorenulls=True).alias("_page"), F.max("own").alias("own"))
    return judged.select("_page.*", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", F.lit(default)).alias("verdict"))
