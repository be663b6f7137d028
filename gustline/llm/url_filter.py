"""URL allow and block rules, with boosted trees for URLs no rule covers.

The trees see lexical features only: lengths, depth, share of digits,
character entropy, number of parameters, and how common and how often
blocked the host's last label is.  They are trained on labelled URLs; the
job takes those its rules decide.  Everything runs as column expressions
and MLlib.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.store import saved, table

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

FEATURES = ("url_length", "host_labels", "depth", "digits", "entropy", "parameters", "suffix_share", "suffix_blocked")


@dataclass(frozen=True)
class UrlConfig:
    """``sample_urls`` labelled URLs train the trees; all URLs are judged."""

    rules: tuple[tuple[str, str], ...] = RULES
    sample_urls: int = 20_000
    trees: int = 10
    depth: int = 4
    seed: int = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules) -> Column:
    """The longest fitting rule as struct (length, rule, verdict), or null.

    A rule ``host/path`` fits the host and its subdomains if the URL's path
    starts with the rule's.
    """
    fits = []
    for verdict, rule in rules:
        name, _, rest = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the columns of FEATURES except the suffix statistics."""
    text = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    letters = F.split(text, "")
    counts = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / size)
    return urls.select(
        "*",
        F.length(text).cast("double").alias("url_length"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        (F.length("path") - F.length(F.translate("path", "/", ""))).cast("double").alias("depth"),
        ((F.length(text) - F.length(F.translate(text, string.digits, ""))) / size).alias("digits"),
        F.aggregate(counts, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)).alias("entropy"),
        (F.length(text) - F.length(F.translate(text, "=", ""))).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def judged(pages: DataFrame, config: UrlConfig = UrlConfig()) -> DataFrame:
    """page_id, host, path, rule, verdict and p_block of every row.

    URLs without a fitting rule get the trees' verdict; if the rules decide
    no URL, or all alike, there is nothing to learn and the verdict is the
    one they gave, else ``allow``.  Null URLs have an empty host and path.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), config.rules))
    rows = lexical_features(rows).withColumn("label", (F.col("found.verdict") == "block").cast("double"))
    suffixes = rows.groupBy(F.col("suffix").alias("of")).agg(
        F.count(F.lit(1)).alias("n"), ((F.coalesce(F.sum("label"), F.lit(0.0)) + 1) / (F.count("label") + 2)).alias("suffix_blocked")
    )
    suffixes = saved(suffixes, "suffixes")
    total = suffixes.agg(F.sum("n")).first()[0] or 1
    rows = rows.join(suffixes.withColumn("suffix_share", F.col("n") / total), F.col("suffix") == F.col("of"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    result = ["page_id", "host", "path", F.col("found.rule").alias("rule")]

    known = rows.where("label is not null").select("features", "label", F.xxhash64("url", "page_id").alias("draw"))
    sample = saved(known.orderBy("draw").limit(config.sample_urls).select("features", "label"), "labelled_urls")
    classes = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        default = "block" if classes == [1.0] else "allow"
        return rows.select(*result, F.coalesce("found.verdict", F.lit(default)).alias("verdict"), F.lit(None).cast("double").alias("p_block"))
    trees = GBTClassifier(maxIter=config.trees, maxDepth=config.depth, stepSize=0.3, seed=config.seed, checkpointInterval=-1)
    scored = trees.fit(sample).transform(rows)
    from pyspark.ml.functions import vector_to_array

    blocked = F.when(F.col("prediction") == 1, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        *result, F.coalesce("found.verdict", blocked).alias("verdict"), vector_to_array("probability")[1].alias("p_block")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judged(table(spark, tables_dir, "pages"))
