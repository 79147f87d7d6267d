"""URL filtering: path rules by host, and boosted trees on lexical features where no rule fits.

The features need no fetch: lengths, depth, digits, hyphens, entropy, parameters, and how often
URLs of the same host suffix and the same file suffix were blocked among the labelled ones. The
trees learn from labelled URLs, a bounded sample, and judge hosts that no list names yet.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.operators.dimensions import small_side

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Weight of the overall share of blocked URLs in the share of one suffix, in URLs.
PRIOR = 5.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (written host/path) that fits, else null.

    A rule fits its host and all hosts under it if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, rule).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits for each character of a text."""
    size = F.length(text).cast("double")

    def bits(char: Column) -> Column:
        share = (size - F.length(F.replace(text, char))) / size
        return -share * F.log2(share)

    return F.aggregate(F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", bits(c)).otherwise(0.0)), F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))


def _lexical(rows: DataFrame) -> DataFrame:
    """Adds lexical features and suffixes to rows with a ``url``."""
    url = F.coalesce("url", F.lit(""))
    host, path = url_host(url), url_path(url)
    return rows.select(
        "*",
        F.length(url).cast("double").alias("f_length"),
        F.length(host).cast("double").alias("f_host_length"),
        F.size(F.split(host, r"\.")).cast("double").alias("f_host_parts"),
        F.regexp_count(host, F.lit("-")).cast("double").alias("f_host_hyphens"),
        F.regexp_count(path, F.lit("/[^/]")).cast("double").alias("f_depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1))).alias("f_digits"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("f_parameters"),
        _entropy(host).alias("f_entropy"),
        F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("host_suffix"),
        F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1).alias("file_suffix"),
    )


class UrlModel:
    """Boosted trees and the suffix statistics that they use; without trees, every URL has ``share``."""

    def __init__(self, share: float, suffixes: dict[str, DataFrame] | None = None, trees: PipelineModel | None = None) -> None:
        self.share, self.suffixes, self.trees = share, suffixes or {}, trees

    def features(self, rows: DataFrame) -> DataFrame:
        rows = _lexical(rows)
        for name, shares in self.suffixes.items():
            rows = rows.join(small_side(shares), name, "left").withColumn(f"f_{name}", F.coalesce(f"f_{name}", F.lit(self.share)))
        return rows

    def blocked(self, urls: DataFrame) -> DataFrame:
        """Distinct values of the column ``url`` with whether the model blocks them."""
        urls = urls.select("url").distinct()
        if self.trees is None:
            return urls.select("url", F.lit(self.share > 0.5).alias("blocked"))
        return self.trees.transform(self.features(urls)).select("url", (F.col("prediction") == 1).alias("blocked"))


def learn_urls(labelled: DataFrame, trees: int = 10, depth: int = 4) -> UrlModel:
    """A model from a bounded sample of URLs, in the columns url and blocked (1 or 0)."""
    rows = labelled.where("url is not null and blocked in (0, 1)").select("url", F.col("blocked").cast("double").alias("blocked")).checkpoint()
    count, total = rows.agg(F.count("*"), F.sum("blocked")).first()
    if not count or total in (0, count):
        return UrlModel((total or 0) / count if count else 0.0)
    share = total / count
    known = _lexical(rows)
    suffixes = {
        name: known.groupBy(name).agg(((F.sum("blocked") + PRIOR * share) / (F.count("*") + PRIOR)).alias(f"f_{name}")).checkpoint()
        for name in ("host_suffix", "file_suffix")
    }
    model = UrlModel(share, suffixes)
    table = model.features(rows)
    columns = [c for c in table.columns if c.startswith("f_")]
    gather = VectorAssembler(inputCols=columns, outputCol="features")
    boosted = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1).fit(gather.transform(table).select("features", "blocked"))
    model.trees = PipelineModel([gather, boosted])
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """Each page's host, path, longest fitting rule (null if none) and verdict, allow or block.

    ``pages`` has page_id and url; ``rules`` maps host/path to a verdict. Where no rule fits,
    the model decides. A null url has an empty host and path and is judged as an empty one.
    """
    url = F.col("url").cast("string")
    rows = pages.select("page_id", url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    judged = model.blocked(rows.where("rule is null").select(F.coalesce("url", F.lit("")).alias("url")))
    rows = rows.join(judged.withColumnRenamed("url", "_url"), F.coalesce("url", F.lit("")) == F.col("_url"), "left")
    verdict = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]).when(F.col("blocked"), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
