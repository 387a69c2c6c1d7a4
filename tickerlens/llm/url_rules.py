"""Judge URLs by host and path rules with one sorted sweep.

A host becomes a key of its labels in reverse order (``m.example.net`` is
``net/example/m/``), so a host and all its subdomains form one interval of
the sort order.  Rule intervals nest.  URLs and the points where rules begin
and end are sorted together, and the last such point before a URL carries the
stack of rules active there.  The sort is split by range over all partitions;
each partition starts with the stack that the ones before it leave open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules as host, path, action.
CORPUS_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, action)
"""


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for a null or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column) -> Column:
    """Labels closed by a slash each.  No host holds a slash, so keys nest exactly as hosts do."""
    return F.concat(F.array_join(labels, "/", ""), F.lit("/"))


def _stack_changes(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes, and what it is from there on."""
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "action").where(
        "host is not null and path is not null and action is not null").distinct()
    own = rules.groupBy("host").agg(F.collect_list(F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "action")).alias("own"))
    labels = _labels(F.col("host"))
    above = own.select("host", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("depth")).select(
        "host", _key(F.slice(_labels(F.col("host")), F.lit(1), F.col("depth"))).alias("above"),
        (F.col("depth") < F.size(labels)).alias("outer"))
    stacks = (above.join(own.select(_key(labels).alias("above"), "own"), "above").groupBy("host").agg(
        F.flatten(F.collect_list("own")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer"), F.col("own")))).alias("after")))
    key = _key(labels)
    # "0" follows "/" in the sort order, so this is the first key past the interval
    past = F.concat(key.substr(F.lit(1), F.length(key) - 1), F.lit("0"))
    return stacks.select(F.explode(F.array(
        F.struct(key.alias("key"), F.col("inside").alias("stack")),
        F.struct(past.alias("key"), F.col("after").alias("stack")))).alias("change")).select("change.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for every URL.

    ``pages`` has page_id and url, ``rules`` host, path and action; other
    columns are ignored.  A rule fits its host and all subdomains where the
    URL's path starts with the rule's path.  The rule whose host and path are
    longest together wins, and among equals the last in sort order.

    Returns one row per input row: page_id, host, path, rule (host and path of
    the rule, null if none fits) and verdict (its action, else ``default``).
    A null URL or one without ``://`` has an empty host and path and fits no
    rule.  Rules with a null part are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.select("page_id", "host", "path", _key(_labels(F.col("host"))).alias("key"), F.lit(True).alias("is_url"))
    swept = (urls.unionByName(_stack_changes(rules).withColumn("is_url", F.lit(False)), allowMissingColumns=True)
             .repartitionByRange("key", "is_url", "page_id", "path")
             .withColumn("part", F.spark_partition_id()))
    # stored, so that a retried task finds each row in the partition it was first put in
    swept = cut_lineage(swept, "url-sweep")
    left_open = swept.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("left"))
    # one row for each partition of the sort
    brought = left_open.select("part", F.last("left", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("brought"))
    so_far = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.coalesce(F.col("stack"), F.col("brought"))
    fits = F.filter("active", lambda r: F.col("path").startswith(r["path"]))
    return (swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).where("is_url")
            .join(brought, "part")
            .select("page_id", "host", "path", active.alias("active"))
            .select("page_id", "host", "path", F.array_max(fits).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored page's URL judged by the corpus rules."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), spark.sql(f"SELECT * FROM {CORPUS_RULES}"))
