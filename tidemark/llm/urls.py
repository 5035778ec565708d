"""Judge urls by host and path rules, and the rest by boosted trees on lexical features.

The urls that a rule judges are the labelled examples for the trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
SUFFIX_BUCKETS = 1024
TRAINING_ROWS = 20_000
FEATURES = (
    "url_length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
    "suffix_share", "suffix_blocked",
)


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with its path."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        found.append(F.when(fits & path.startswith(slash + rest), rule))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a url's own text gives, and the bucket of its host's suffix (the last label)."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda x: x != "")
    shares = F.transform(
        F.array_distinct(letters), lambda x: (F.length(url) - F.length(F.replace(url, x, F.lit("")))) / length
    )
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "host_labels": F.size(F.split("host", r"\.")),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
            "entropy": F.aggregate(shares, F.lit(0.0), lambda total, x: total - x * F.log2(x)),
            "parameters": F.size(F.regexp_extract_all(url, F.lit(r"[?&][^=&#]*="), F.lit(0))),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
            "half": F.pmod(F.xxhash64(url), F.lit(2)).cast("int"),
            "suffix": F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS)),
        }
    )


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """Per suffix bucket, its share of all urls and, for the urls of each half, the part that is blocked in the other.

    So no url's own label, and none of its copies', enters its features. The parts are smoothed.

    There are at most SUFFIX_BUCKETS rows, however many suffixes occur.
    """
    in_other = [F.when(F.col("half") != half, F.col("label")) for half in (0, 1)]
    parts = [(F.coalesce(F.sum(label), F.lit(0.0)) + 1) / (F.count(label) + 2) for label in in_other]
    return urls.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_share"), F.array(*parts).alias("blocked_parts"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """page_id, host, path, rule and verdict of each row of pages (page_id, url; other columns are ignored).

    A fitting rule decides; otherwise boosted trees do, trained on at most training_rows urls that a rule judged,
    spread over all of them by a hash; allowed and blocked ones weigh the same in sum. Where the rules have judged all those urls alike, or none, that verdict
    holds for the rest, or allow. A null url, or one without ://, has an empty host and path and is judged like any
    other. Repeated rows are judged each; an empty table gives no rows.
    """
    named = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    by_rule = (verdicts[F.col("rule")] if rules else verdicts).cast("string")
    labelled = ruled.withColumns({"by_rule": by_rule, "label": F.when(by_rule.isNotNull(), (by_rule == BLOCK).cast("double"))})
    urls = lexical_features(labelled)
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        urls.join(F.broadcast(suffix_statistics(urls)), "suffix").withColumn(
            "suffix_blocked", F.col("blocked_parts")[F.col("half")]
        )
    )
    sample = (
        features.where("label IS NOT NULL")
        .select("features", "label", F.xxhash64("page_id", "url").alias("place"))
        .orderBy("place")
        .limit(training_rows)
        .persist()
    )
    classes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(classes) == 2:
        weight = F.when(F.col("label") == 1, 1 / classes[1.0]).otherwise(1 / classes[0.0]) * sum(classes.values()) / 2
        trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=7, weightCol="weight").fit(
            sample.withColumn("weight", weight)
        )
        scored = trees.transform(features)
        learned = F.when(vector_to_array("probability")[1] >= 0.5, BLOCK).otherwise(ALLOW)
    else:
        scored, learned = features, F.lit(BLOCK if 1.0 in classes else ALLOW)
    sample.unpersist()
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its url alone."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
