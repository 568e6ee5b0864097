"""URL filters: listed rules for hosts and paths, and rules learned from labels.

A listed rule names a host and the beginning of a path and fits that host and
all its subdomains; the longest fitting rule decides.  Urls without a listed
rule are judged by association rules: frequent combinations of url tokens
(host parts, path words, query names) whose pages were mostly labelled bad.
They are mined by FP-growth, pruned by support and confidence, and found again
through an inverted index on each rule's rarest token, so that a url is only
compared with rules that share that token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


LISTED = (
    UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"), UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

BAD = "label=bad"
Z = 2.576       # standard deviations that hold 99 % of a normal distribution


def host_of(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """A struct (name, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The distinct host parts, path words without digits, and query names of a url."""
    def tagged(tag: str, parts: Column) -> Column:
        return F.transform(F.array_remove(parts, ""), lambda x: F.concat(F.lit(tag), x))
    query = F.coalesce(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(
        tagged("host:", F.split(host_of(url), r"\.")),
        tagged("path:", F.split(F.regexp_replace(path_of(url), "[0-9]+", ""), r"[/.\-_]+")),
        tagged("query:", F.regexp_extract_all(query, F.lit("([^&=]+)=?[^&]*"), 1))))


def learn_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.7,
                min_urls: int = 20, url: str = "url", bad: str = "bad") -> DataFrame:
    """Mine (tokens, confidence, support) from urls with a boolean column ``bad``.

    Keeps token sets that at least ``min_urls`` urls have and of which at least
    ``min_confidence`` are bad, if that is more than chance explains: the lower bound
    of their share (Wilson's, 99 %) must exceed the share of all urls.  Drops those that contain a smaller set already kept with at least the
    same confidence.  Without labelled urls there are no rules.
    """
    baskets = labelled.filter(F.col(bad).isNotNull()).select(F.concat(
        url_tokens(F.col(url)),
        F.when(F.col(bad), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    total = baskets.agg(F.count(F.lit(1)).alias("n"), F.avg(F.array_contains("items", BAD).cast("int")).alias("bad")).first()
    n, p = F.col("support") * total.n / F.col("confidence"), F.col("confidence")
    lowest = (p + Z**2 / (2 * n) - Z * F.sqrt(p * (1 - p) / n + Z**2 / (4 * n * n))) / (1 + Z**2 / n)
    rules = (model.associationRules
             .filter(F.array_contains("consequent", BAD) & (F.round(n) >= min_urls) & (lowest > (total.bad or 0.0)))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    smaller = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    # a smaller set shares the first token of some suffix of the larger one: join on one token
    parts = (rules.select("tokens", "confidence", F.explode("tokens").alias("first"))
             .join(smaller.withColumn("first", F.col("part")[0]), "first")
             .filter((F.size("part") < F.size("tokens"))
                     & (F.size(F.array_except("part", "tokens")) == 0)
                     & (F.col("part_confidence") >= F.col("confidence")))
             .select("tokens").distinct())
    return rules.join(parts, "tokens", "left_anti")


def judge_urls(pages: DataFrame, learned: DataFrame, listed: tuple[UrlRule, ...] = LISTED,
               url: str = "url", key: str = "page_id") -> DataFrame:
    """Return (key, host, path, rule, verdict, learned_rule), one row per page.

    ``rule`` names the listed rule that decided, if any.  Otherwise the verdict
    is ``block`` if a learned rule's tokens are all in the url, else ``allow``;
    ``learned_rule`` shows the most confident such rule.  Missing urls and urls
    without ``://`` have an empty host and path, and are allowed.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"),
                         path.alias("path"), listed_rule(host, path, listed).alias("listed"))
    urls = pages.filter("listed is null and host != ''").select("url").distinct().withColumn(
        "url_tokens", url_tokens(F.col("url")))
    frequency = (urls.select(F.explode("url_tokens").alias("token"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    # index every rule under the token that the fewest urls have
    index = (learned.select("tokens", "confidence", F.explode("tokens").alias("token"))
             .join(frequency, "token")
             .groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("n", "token")).alias("token")))
    matched = (urls.select("url", "url_tokens", F.explode("url_tokens").alias("token"))
               .join(index, "token")
               .filter(F.size(F.array_except("tokens", "url_tokens")) == 0)
               .groupBy("url").agg(F.max(F.struct(
                   "confidence", F.array_join("tokens", " ").alias("name"))).alias("best")))
    return (pages.join(matched, "url", "left").select(
        F.col("key").alias(key), "host", "path", F.col("listed.name").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("best").isNotNull(), "block").otherwise("allow"))
        .alias("verdict"), F.when(F.col("listed").isNull(), F.col("best.name")).alias("learned_rule")))
