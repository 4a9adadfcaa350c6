"""Judging URLs: rules for hosts and paths, and boosted trees on lexical features for all others."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

FEATURES = ("length", "path_length", "depth", "host_labels", "longest_label", "digit_ratio", "hyphens", "parameters",
            "has_fragment", "entropy", "suffix_pages", "suffix_blocked")


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host and path. Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; both empty without one."""
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def rule_for(rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule of (verdict, host, path) as a struct ``rule``, ``verdict``; null where none fits.

    A rule fits its host and all subdomains, for paths that start with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        fitting = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _with_features(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    labels = F.split("host", r"\.")
    letters = F.split(F.concat("host", "path"), "")
    share = lambda c: (F.length(F.concat("host", "path")) - F.length(F.replace(F.concat("host", "path"), c, F.lit("")))) / F.length(F.concat("host", "path"))
    entropy = F.aggregate(F.filter(F.array_distinct(letters), lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))
    return (pages.withColumn("length", F.length(url)).withColumn("path_length", F.length("path")).withColumn("depth", count(F.col("path"), "/"))
            .withColumn("host_labels", F.size(labels)).withColumn("longest_label", F.array_max(F.transform(labels, F.length)))
            .withColumn("digit_ratio", count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)))
            .withColumn("hyphens", count(F.col("host"), "-")).withColumn("parameters", F.when(F.instr(url, "?") > 0, 1 + count(url, "&")).otherwise(0))
            .withColumn("has_fragment", (F.instr(url, "#") > 0).cast("int")).withColumn("entropy", entropy)
            .withColumn("suffix", F.concat_ws(".", F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2))))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]], training_rows: int = 20_000, trees: int = 20,
                seed: int = 11) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every page (``page_id``, ``url``).

    The longest fitting rule decides. URLs that no rule fits are judged by gradient-boosted trees:
    the URLs that a rule decides are their labels, and at most ``training_rows`` of them, chosen by
    a hash of the URL, are used to fit. Features are lengths, depth, digit ratio, entropy,
    parameters, and for the host's last two labels how many pages there are and which share of the
    labelled ones is blocked (without the page's own label). A null URL has an empty host and path
    and is judged like any other. Where the labels are all alike, the trees are left out and every
    other URL gets that verdict; without labels it is allowed. One row for each input row.
    """
    host, path = url_parts()
    found = pages.select("page_id", "url").withColumn("host", host).withColumn("path", path).withColumn("found", rule_for(rules))
    blocked = (F.col("found.verdict") == "block").cast("double")
    base = stored(_with_features(found).withColumn("blocked", blocked), "urls")
    suffixes = base.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_pages"), F.sum("blocked").alias("suffix_sum"),
                                          F.count("blocked").alias("suffix_labels"))
    own = F.coalesce("blocked", F.lit(0.0))
    others = F.col("suffix_labels") - F.col("blocked").isNotNull().cast("int")
    pages = base.join(suffixes, "suffix").withColumn("suffix_blocked", (F.coalesce("suffix_sum", F.lit(0.0)) - own + 1) / (others + 2))
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(pages)
    labelled = data.where("blocked IS NOT NULL").select("features", "blocked", F.xxhash64("url", F.lit(seed)).alias("draw"))
    sample = stored(labelled.orderBy("draw").limit(training_rows).select("features", "blocked"), "urls")
    kinds = [row[0] for row in sample.select("blocked").distinct().collect()]
    if len(kinds) == 2:
        model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=seed).fit(sample)
        data = model.transform(data).withColumn("block_score", vector_to_array("probability")[1])
    else:
        data = data.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    verdict = F.coalesce("found.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return data.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "block_score")
