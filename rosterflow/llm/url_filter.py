"""Allows or blocks URLs by host rules, and by gradient-boosted trees where no rule fits.

The URLs that a rule decides are the labelled ones.  The trees see lexical features only: lengths, depth, digit
ratio, entropy, parameter counts, and how the labelled URLs of the same host suffix were decided.  A labelled
URL gets these suffix statistics from the other half of the labelled URLs, so it never sees its own label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import join_lookup, read_table, saved, unit_hash

#: (host, path prefix, verdict): a rule fits its host and all subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SAMPLE = 50_000  # labelled URLs that train the trees
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_parts", "digits", "hyphens", "parameters",
            "entropy", "suffix_urls", "suffix_blocked"]


def url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host``, its A-Z in lower case, and ``path``; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()),
                             "path": F.regexp_extract(url, pattern, 2)})


def match_rules(rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest fitting rule, written as host and path, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits for each character, from the characters' shares of the text."""
    def bits(character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / F.length(text)
        return -share * F.log2(share)

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), lambda total, c: total + bits(c))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features of each URL's own text, and ``suffix``, the last two parts of its host."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")), "host_parts": F.size(F.split("host", r"\.")),
        "digits": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), F.length(url)), F.lit(0.0)),
        "hyphens": F.regexp_count(url, F.lit("[-_]")), "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "entropy": _entropy(url), "suffix": F.substring_index("host", ".", -2)})


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """For each suffix, the labelled URLs and the blocked ones in both halves of the labelled URLs."""
    return labelled.groupBy("suffix").agg(*(
        F.sum(F.when(F.col("half") == half, value).otherwise(0)).alias(f"{name}_{half}")
        for half in (0, 1) for name, value in (("urls", F.lit(1)), ("blocked", F.col("label")))))


def _with_statistics(urls: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the suffix features; labelled URLs take them from the half they are not in."""
    def count(name: str) -> Column:
        first, second = (F.coalesce(f"{name}_{half}", F.lit(0)) for half in (0, 1))
        return F.when(F.col("half") == 0, second).when(F.col("half") == 1, first).otherwise(first + second)

    return (join_lookup(urls, statistics, "suffix")
            .withColumns({"suffix_urls": F.log1p(count("urls")),
                          "suffix_blocked": (count("blocked") + 1) / (count("urls") + 2)}))


def train(labelled: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """Fit the trees on about ``sample`` labelled URLs; None unless some are allowed and some blocked.

    Allowed and blocked URLs weigh the same in total.
    """
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    drawn = saved(labelled.where(unit_hash("url", seed=3) < sample / sum(sizes.values()))
                  .withColumn("weight", F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0])
                              * sum(sizes.values()) / 2)
                  .select("label", "weight", *FEATURES).repartition(max(1, sample // 25_000)))
    if drawn.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(weightCol="weight", maxDepth=4, maxIter=12, stepSize=0.3, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(drawn)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page (``page_id``, ``url``).

    Where several rules fit, the longest decides.  URLs without a rule get the trees' verdict; if rules
    don't both allow and block some URLs, nothing can be learned and they are allowed.  A null URL has an empty
    host and path.
    """
    rule, verdict = match_rules(rules)
    urls = lexical_features(url_parts(pages.select("page_id", "url")).withColumns({"rule": rule, "verdict": verdict}))
    urls = urls.withColumn("label", (F.col("verdict") == "block").cast("double"))
    urls = urls.withColumn("half", F.when(F.col("rule").isNotNull(), (unit_hash("url", seed=8) * 2).cast("int")))
    labelled = urls.where("rule is not null")
    urls = _with_statistics(urls, saved(suffix_statistics(labelled)))
    model = train(urls.where("rule is not null"))
    if model is None:
        judged = urls.withColumn("prediction", F.lit(0.0))
    else:
        judged = model.transform(urls)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
