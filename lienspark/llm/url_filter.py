"""Which URLs to crawl or keep: fixed rules first, then a classifier on character n-grams of host and path."""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.sources.tables import read_table

#: Verdict, host and path start.  A rule holds for its host and all hosts below it; the longest that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: The labelled table: invented URLs of sites that a text corpus should not take, and of ordinary ones.
BLOCKED = """
http://www.casino-royal.example.com/play  https://www.win-casino.example.net/en/12  https://bigcasino.example.org/bonus
https://m.slots-win.example.com/en/44  http://blog.poker-bets.example.net/77  https://free-bets.example.com/fr/5
https://www.bets-online.example.org/de/9  http://sports-bet.example.net/en/31  https://m.bet-now.example.com/free
http://blog.cheap-pills.example.org/buy  https://www.pills-store.example.com/en/2  https://cheap-meds.example.net/es/18
https://blog.buy-viagra.example.com/cheap  http://m.pills-4u.example.net/de/81  https://cheap-watches.example.org/en/6
https://blog.adult-video.example.com/en/3  http://xxx-adult.example.net/fr/14  https://www.adult-chat.example.org/live
https://hot-adult-x.example.net/es/7  http://porn-tube.example.com/en/52  https://m.sex-cams.example.org/12
https://www.ads-server.example.com/click  http://track-ads.example.net/en/90  https://www.adtrack.example.org/pixel
https://blog.click-track.example.com/r/1  http://m.ads-network.example.net/fr/33  https://popup-ads.example.org/en/8
https://m.spam-links.example.com/en/11  http://www.link-farm.example.net/es/29  https://www.spamfarm.example.org/seo
https://seo-spam.example.com/de/61  http://content-farm.example.net/en/70  https://blog.spam-site.example.org/fr/1
https://www.free-crack.example.com/keygen  http://warez-free.example.net/download  https://www.win-prize.example.org/claim
"""
ORDINARY = """
http://example.com/  https://www.example.org/en/1  https://news.example.net/en/2024/story
https://weather.example.com/en/7  http://library.example.net/fr/21  https://museum.example.org/es/48
https://garden.example.com/de/15  http://history.example.net/en/93  https://cooking.example.org/recipes
https://travel.example.com/fr/66  http://science.example.net/es/3  https://www.school.example.org/en/27
https://thrush.example.net/de/84  http://river.example.com/en/5  https://m.theatre.example.org/plan
https://hospital.example.com/de/9  http://letters.example.net/en/72  https://mountain.example.org/fr/38
https://thenation.example.com/en  http://otherside.example.net/en/55  https://www.thinking.example.org/en/16
https://station.example.com/es/91  http://blog.eastern.example.net/fr/4  https://m.another.example.org/de/62
https://therein.example.net/en/80  http://heather.example.com/en/19  https://blog.anthony.example.org/es/75
https://m.tenants.example.com/en/36  http://www.brother.example.net/de/57  https://nineteen.example.org/en/43
https://blog.council.example.com/page  http://m.harbour.example.net/es/10  https://www.reading.example.org/fr/88
https://lantern.example.com/en/24.html  http://blog.southend.example.net/en/6/  https://m.ratherton.example.org/en/99
"""

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path up to query or fragment; both empty for NULL or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column) -> Column:
    """The longest rule that fits, as verdict and text; NULL if none does."""
    fits = [F.when((F.concat(F.lit("."), host).endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in RULES]
    return F.array_max(F.array_compact(F.array(*fits)))


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of the marked host and path; those of the path carry a sign of their own."""
    def grams(text: Column, sign: str) -> Column:
        joined = lambda chars, n: F.transform(F.sequence(F.lit(1), F.size(chars) - n + 1),
                                              lambda i: F.concat(F.lit(sign), F.array_join(F.slice(chars, i, n), "")))
        sizes = F.array(*map(F.lit, GRAM_SIZES))
        # The text is cut into characters once; an array of one array hands them to every n-gram.
        return F.transform(F.array(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))), lambda chars: F.flatten(F.transform(
            sizes, lambda n: F.when(F.size(chars) >= n, joined(chars, n)).otherwise(F.array()))))[0]

    return F.concat(grams(F.concat(F.lit("<"), host, F.lit(">")), "h"), grams(F.concat(path, F.lit(">")), "p"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The examples, each with every usual prefix and ending, so that neither tells the classes apart."""
    rows = [(re.sub(r"://(?:www\.|blog\.|m\.)?(.*\.)?example\.\w+", rf"://{prefix}\1example.{ending}", url), label)
            for label, urls in ((1.0, BLOCKED), (0.0, ORDINARY)) for url in urls.split()
            for prefix in ("", "www.", "blog.", "m.") for ending in ("com", "net", "org")]
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed n-grams, from rows of ``url`` and ``label`` (1: block)."""
    rows = labelled.select(url_grams(*host_and_path(F.col("url"))).alias("grams"), "label")
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(regParam=0.02, maxIter=60, standardization=False),
    ]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """``page_id``, host, path, the rule that decided (NULL: none), the verdict and the model's block probability.

    A URL without ``://`` has no host or path; like any other without a rule, it gets the model's verdict.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"))).withColumn(
        "grams", url_grams(F.col("host"), F.col("path")))
    chance = vector_to_array("probability")[1]
    return model.transform(rows).select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(chance >= 0.5, "block").otherwise("allow")).alias("verdict"),
        chance.alias("block_score"))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), fit_url_model(labelled_urls(spark)))
