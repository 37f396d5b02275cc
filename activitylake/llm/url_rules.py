"""Allow or block URLs by host and path rules, with hash-prefix lookups.

Each distinct URL is expanded into the expressions that could name it: every
suffix of its host joined with every leading part of its path that is as long as
some rule's. Expressions meet the rules in an equi-join on a short prefix of their
SHA-256 digest; the full digest then confirms a match, and the longest matching rule
decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.sources import files

ALLOW, BLOCK = "allow", "block"
PREFIX_DIGITS = 8
PAGE_RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*(/[^?#]*)?", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _host_suffixes(name: Column, most_labels: int) -> Column:
    labels = F.split(name, r"\.")
    lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))
    return F.transform(lengths, lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _path_prefixes(name: Column, lengths: list[int]) -> Column:
    """The first so many characters of a path, for each length that some rule's path has."""
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(name))
    return F.transform(fitting, lambda n: F.substring(name, 1, n))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``.

    ``rules`` has a ``rule``, a host and a path written together (``example.com/en/``),
    and its ``verdict``. A rule fits its host and all subdomains, for every path that
    starts with the rule's. The longest fitting rule wins; of one listed both ways, block wins. URLs that no rule fits, null
    ones included, get ``default``. Existing columns of the four names are replaced.
    """
    rules = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.col("digest")[0:PREFIX_DIGITS])
    rule_host = F.substring_index("rule", "/", 1)
    labels = F.coalesce(F.max(F.size(F.split(rule_host, r"\."))), F.lit(1))
    most_labels, lengths = rules.agg(labels, F.sort_array(F.collect_set(F.length("rule") - F.length(rule_host)))).first()

    target = F.col(f"`{url}`")
    urls = pages.select(target.alias("judged")).where(target.isNotNull()).distinct()
    hosts, paths = _host_suffixes(host(F.col("judged")), most_labels), _path_prefixes(path(F.col("judged")), lengths or [0])
    asked = urls.select("judged", F.explode(hosts).alias("suffix"), paths.alias("prefixes"))
    asked = asked.select("judged", F.explode("prefixes").alias("prefix"), "suffix")
    asked = asked.select("judged", F.sha2(F.concat("suffix", "prefix"), 256).alias("asked"))
    met = asked.withColumn("short", F.col("asked")[0:PREFIX_DIGITS]).join(rules, "short")
    fitting = met.where(F.col("asked") == F.col("digest"))
    best = fitting.groupBy("judged").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))

    taken = ("host", "path", "rule", "verdict")
    kept = [pages[f"`{c}`"] for c in pages.columns if c.lower() not in taken]
    return pages.join(best, pages[f"`{url}`"] == best["judged"], "left").select(
        *kept,
        F.coalesce(host(pages[f"`{url}`"]), F.lit("")).alias("host"),
        F.coalesce(path(pages[f"`{url}`"]), F.lit("")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL, and the rule that says so."""
    pages = files.read_parquet(spark, config.table_path(tables_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, rule string")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
