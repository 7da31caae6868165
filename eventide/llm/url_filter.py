"""Judge URLs by host and path: explicit rules first, then a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled URL table.  Rules name a host and a path
prefix; a rule covers the host's subdomains and the longest fitting rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4)
HASH_SLOTS = 1 << 14

# Site names of made-up junk and ordinary hosts, from which the default labelled URLs are formed.
JUNK_SITES = (
    "casino-win casino-royal best-casino lucky-casino slots-win mega-slots poker-win jackpot-club "
    "free-bets bets-online sport-bets free-spins adult-x adult-video xxx-video xxx-cams hot-cams adult-chat "
    "spam-farm link-farm spam-links seo-spam cheap-pills free-pills pills-online viagra-shop "
    "fast-loans free-loans payday-loans free-crypto crypto-win click-win free-prizes prize-win "
    "cheap-replica replica-watches warez-x free-warez torrent-x keygen-free "
    "ads-server ads-click banner-ads pop-ads click-track ad-tracker user-tracking track-pixel"
).split()
ORDINARY_SITES = (
    "library museum weather city-news daily-news gardening cooking travel-notes history-review "
    "physics-today mathematics chemistry-lab school university college-press hospital health-advice "
    "music-room theatre cinema-review football cycling hiking-club chess photography painting "
    "software-docs python-guide linux-notes databases open-maps railway airport council parliament "
    "farmers-market window-makers adult-education bookshop bakery furniture architecture astronomy "
    "biology geography language-course dictionary translation letters poetry science-forum the-herald "
    "northern-times evening-post research-notes engineering electronics recipes kitchen-tales "
    "wildlife birdwatching river-trust ocean-data climate-report economy finance-review statistics"
).split()


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs on ``host`` or below it whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def grams(text: Column, mark: str) -> Column:
    """Character n-grams, marked with where they come from."""
    def of_length(n: int) -> Column:
        last = F.char_length(text) - (n - 1)
        starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.lit([]).cast("array<int>"))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(n))))

    return F.concat(*[of_length(n) for n in GRAM_LENGTHS])


def with_grams(urls: DataFrame) -> DataFrame:
    """Add host, path and their n-grams to rows with a ``url``."""
    return (
        urls.withColumn("host", host_of(F.col("url")))
        .withColumn("path", path_of(F.col("url")))
        .withColumn("grams", F.concat(grams(F.col("host"), "h:"), grams(F.col("path"), "p:")))
    )


def default_labels(spark: SparkSession) -> DataFrame:
    """Labelled URLs (url, label; 1 = junk): every site name under a few common forms."""
    names = spark.createDataFrame(
        [(site, 1.0) for site in JUNK_SITES] + [(site, 0.0) for site in ORDINARY_SITES], "site string, label double"
    )
    forms = ["http://www.{}.example.com/en/12", "https://{}.example.org/de/345.html", "https://blog.{}.example.net/fr/6/"]
    url = F.explode(F.array(*[F.concat(*[F.lit(a), F.col("site"), F.lit(b)]) for a, b in (f.split("{}") for f in forms)]))
    return names.select(url.alias("url"), "label")


def train(labelled: DataFrame, regularisation: float = 0.001) -> PipelineModel:
    """Fit the classifier on a small table of ``url`` and ``label`` (1 = junk)."""
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_SLOTS, binary=True),
        LogisticRegression(regParam=regularisation, maxIter=50, standardization=False),
    ]
    return Pipeline(stages=stages).fit(with_grams(labelled).select("grams", "label"))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null if none does."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.text).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, model: PipelineModel, rules: tuple[UrlRule, ...] = ()) -> DataFrame:
    """page_id, host, path, rule, verdict and junk probability of every URL.

    A null URL, or one without ``://``, has an empty host and path: no rule
    fits and the classifier judges it by its base rate.  Repeated rows are
    judged alike; other columns are ignored.
    """
    scored = model.transform(with_grams(pages.select("page_id", "url")))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, learned).alias("verdict"),
        vector_to_array("probability")[1].alias("junk_probability"),
    )
