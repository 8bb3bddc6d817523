"""URL filtering by host and path rules and by a learnt model.

A rule names a host and the beginning of a path; it holds for the host's
subdomains too, and the longest fitting rule decides. Where none fits, a
logistic regression over hashed character n-grams of host and path decides,
trained from a small table of labelled URLs. All work is done by DataFrame
functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
BLOCK_FROM = 0.5

# Invented example URLs: words of gambling, adult, pharmacy, loan and spam
# hosts against ordinary sites, each crossed with a few paths.
LABELLED_HOSTS = {
    BLOCK: (
        "casino-royal casino-online poker-night online-bets bet-now sports-bets free-casino slots-jackpot lucky-slots "
        "adult-video adult-cams adult-shop xxx-movies x-rated sexy-chat porn-tube hot-adult spam-links spam-mails "
        "link-farm content-farm seo-spam cheap-pills free-viagra pills-shop payday-loans free-money win-prize "
        "crack-keygen warez-free"
    ).split(),
    ALLOW: (
        "news library museum university weather recipes gardening history science travel-notes city-council football "
        "chess-club music-school hospital bookshop maps railway farmers-market open-data winery poetry wikipedia "
        "photo-blog theatre thermal-baths north-station translation the-herald other-lands education nation-archive "
        "stationery weaving father-brown leather mother-tongue heritage earth-sciences athletics mathematics "
        "notebook forest harbour island orchestra pottery quarterly river sailing teachers village winter-sports"
    ).split(),
}
LABELLED_PATHS = ("/", "/en/12", "/de/345.html", "/fr/78?page=2", "/es/901/", "/about")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``verdict``."""
    rows = [
        (f"https://{sub}{host}.{end}{path}", verdict)
        for verdict, hosts in LABELLED_HOSTS.items()
        for i, host in enumerate(hosts)
        for j, path in enumerate(LABELLED_PATHS)
        for sub, end in [(("", "www.", "m.", "blog.")[(i + j) % 4], ("example.com", "example.net", "example.org")[(i + 2 * j) % 3])]
    ]
    return spark.createDataFrame(rows, "url string, verdict string")


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (such as ``example.com/en/``) that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # later conditions win
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def with_grams(urls: DataFrame) -> DataFrame:
    """Add ``grams``: the 3- to 5-character windows of the host (marked ``h``) and of the path (marked ``p``)."""

    def windows(mark: str, text: Column, n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))

    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat("path", F.lit("$"))
    return urls.withColumn("grams", F.concat(*(windows(m, t, n) for m, t in (("h", host), ("p", path)) for n in (3, 4, 5))))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on ``url`` and ``verdict`` (allow or block); other rows are left out."""
    rows = labelled.select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), (F.col("verdict") == BLOCK).cast("double").alias("blocked")
    ).where(F.col("blocked").isNotNull())
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(featuresCol="features", labelCol="blocked", regParam=0.01, maxIter=50, probabilityCol="chances"),
    ]
    return Pipeline(stages=steps).fit(with_grams(rows))


def judge(pages: DataFrame, rules: dict[str, str], model: PipelineModel) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row.

    Reads ``page_id`` and ``url`` alone. A NULL url or one without ``://`` has an
    empty host and path, fits no rule and is judged by the model like any other.
    """
    from pyspark.ml.functions import vector_to_array

    split = pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(with_grams(split)).withColumn("block_score", vector_to_array("chances")[1])
    rule = rule_for(F.col("host"), F.col("path"), rules)
    by_rule = F.lit(None).cast("string")
    for text, verdict in rules.items():
        by_rule = F.when(F.col("rule") == text, verdict).otherwise(by_rule)
    by_model = F.when(F.col("block_score") >= BLOCK_FROM, BLOCK).otherwise(ALLOW)
    return scored.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "block_score"
    )
