"""URL filter: fixed host and path rules, then association rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that labelled URLs share; the
combinations that predict the label "bad" with enough support and confidence
become rules.  An inverted index (each rule filed under one of its tokens)
finds the rules that a URL may match.

A null URL, or one without ``://``, has an empty host and path and no tokens:
no rule fits it, and it is allowed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host and path a URL must match, and the verdict; the longest fitting rule decides.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
_BAD = "=bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL, empty where there is no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: dict[str, str] = SITE_RULES) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path starts the URL's."""
    found = []
    for rule in rules:
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"))))
    return F.array_max(F.array(*found))["rule"]


def url_tokens(url: Column) -> Column:
    """Distinct tokens: host labels, path segments and query keys, with runs of digits as ``0``."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "0"))),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1))),
    )
    tokens = F.array_distinct(F.filter(parts, lambda x: ~x.endswith(":")))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.002, min_rows: int = 20, min_confidence: float = 0.8,
    min_lift: float = 1.5,
) -> DataFrame:
    """``rule_id, tokens, confidence, support, lift``: token combinations that predict ``bad``.

    ``labelled`` has ``url`` and a boolean ``bad``; rows with a null in either are left out.
    A combination needs ``min_support`` of the rows and at least ``min_rows`` of them.
    """
    rows = labelled.where(F.col("url").isNotNull() & F.col("bad").isNotNull())
    items = F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>")))
    support = min(1.0, max(min_support, min_rows / max(rows.count(), 1)))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(rows.select(items.alias("items")))
    rules = model.associationRules.where(
        F.array_contains("consequent", _BAD) & (F.col("lift") >= min_lift)
    )
    tokens = F.array_sort("antecedent")
    return rules.select(
        F.xxhash64(tokens).alias("rule_id"), tokens.alias("tokens"), "confidence", "support", "lift"
    )


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct URLs that hold all tokens of some rule, with the best rule's confidence."""
    # A rule is filed under its least common token, so frequent tokens open few rules.
    entries = rules.select("rule_id", "tokens", "confidence", F.explode("tokens").alias("token"))
    use = entries.groupBy("token").agg(F.count("*").alias("uses"))
    index = entries.join(use, "token").groupBy("rule_id").agg(
        F.min_by("token", F.struct("uses", "token")).alias("token"),
        F.first("tokens").alias("rule_tokens"), F.first("confidence").alias("confidence"),
    )
    tokens = urls.select("url").distinct().withColumn("url_tokens", url_tokens(F.col("url")))
    return (
        tokens.select("url", "url_tokens", F.explode("url_tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("rule_tokens", "url_tokens")) == 0)
        .groupBy("url").agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = SITE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` (of a mined rule)."""
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict", "confidence").withColumns({"host": host, "path": path})
    pages = pages.withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
    mined = matching_rules(pages.where(F.col("rule").isNull()), mine_rules(labelled))
    fixed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    found = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return pages.join(mined, "url", "left").withColumn("verdict", F.coalesce(fixed, found))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its URL.

    A page's path ends in the number of the document that it shows, whose
    labels (low quality or toxic: bad) also label the URL.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    shown = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d{1,18})(?:\D|$)", 1)
    labelled = pages.withColumn("doc_id", shown.try_cast("bigint")).join(
        labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")), "doc_id"
    )
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "confidence")
