"""URL filter: rules first, then logistic regression on hashed character n-grams of host and path.

Everything runs as DataFrame expressions and Spark ML transformers; no Python touches a row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, start of the path). A rule also covers the host's subdomains.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Names of sites that a text corpus keeps and that it leaves out, to learn from.
WANTED_SITES = """
    weather library gardening station national father mother brother another northern southern history
    museum theatre university college science nature animals cooking recipes travel mountain river
    kitchen furniture teaching learning education reading writing poetry letters stories painting music
    orchestra painters engineering mathematics chemistry physics biology medicine hospital nursing health
    research institute foundation association translation dictionary encyclopedia journal morning evening
    times herald tribune village council government parliament elections court justice railway transport
    shipping harbour fishing farming forestry thinking together weathering thousand thirteen thread
    """.split()
UNWANTED_SITES = """
    casino casino-bonus casino-win online-casino poker free-poker slots win-slots jackpot free-bets sports-bets
    best-bets betting free-betting cheap-pills buy-pills diet-pills pills-online cheap-viagra pharmacy-deals
    adult adult-x adult-video xxx xxx-video porn free-porn sex-cams hot-cams escorts spam spam-farm link-farm
    link-spam seo-farm content-farm ads ads-track ad-track ads-server ad-click click-ads track-clicks
    tracker popup-ads payday-loans fast-loans cheap-loans free-money win-money easy-cash get-rich replica-watches
    cheap-watches free-download-crack warez torrent-crack keygen free-prizes win-prizes lottery-win hack-tools
    """.split()
_HOSTS = ("{}.example.org", "www.{}.example.net", "m.{}.example.com", "blog.{}.example.org")
_PATHS = ("/en/{}", "/de/{}.html", "/fr/{}/", "/es/{}")
NGRAMS, HASH_SIZE = (3, 4, 5), 1 << 16


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, label) of the listed sites, each under a few usual hosts and paths; label 1 is unwanted."""
    sites = [(name, 0) for name in WANTED_SITES] + [(name, 1) for name in UNWANTED_SITES]
    rows = [(f"http://{host.format(name)}{path.format(37 * k % 1000)}", label)
            for k, (name, label) in enumerate(sites) for host, path in zip(_HOSTS, _PATHS)]
    return spark.createDataFrame(rows, "url string, label int")


def host_of(url: Column) -> Column:
    """Host with A-Z in lower case; empty for a null url or one without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that covers a url, or nulls. Rules are lists that people write, so few."""
    ordered = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]
    return (F.coalesce(*(F.when(fit, h + p) for fit, (_, h, p) in zip(fits, ordered))),
            F.coalesce(*(F.when(fit, v) for fit, (v, _, _) in zip(fits, ordered))))


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from; all numbers count alike."""
    return F.concat(*(_marked_ngrams(mark, part, n) for mark, part in (("h", host), ("p", path)) for n in NGRAMS))


def _marked_ngrams(mark: str, part: Column, n: int) -> Column:
    text = F.concat(F.lit("^"), F.regexp_replace(part, "[0-9]+", "0"), F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(places, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(n))))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on a small table of (url, label)."""
    rows = labelled.select(_ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("url_ngrams"), F.col("label").cast("double").alias("label"))
    steps = [HashingTF(inputCol="url_ngrams", outputCol="url_features", numFeatures=HASH_SIZE, binary=True),
             LogisticRegression(featuresCol="url_features", labelCol="label", regParam=0.001, maxIter=50,
                                rawPredictionCol="url_odds", probabilityCol="url_chances", predictionCol="url_unwanted")]
    return Pipeline(stages=steps).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages``: ``allow`` or ``block``.

    The longest matching rule decides; without one the model does, also for urls without a host.
    A url that is null or has no ``://`` has an empty host and path, which the model judges like
    any other. Repeated rows are judged alike. An empty table gives no rows.
    """
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    parts = parts.select("id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    judged = model.transform(parts.withColumn("url_ngrams", _ngrams(F.col("host"), F.col("path"))))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    unwanted = F.col("url_unwanted") == 1
    return judged.select("id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(unwanted, "block").otherwise("allow")).alias("verdict"))
