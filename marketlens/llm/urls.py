"""URL filter: host and path rules, and a learned verdict for URLs that no rule fits.

The learned part is a logistic regression on hashed character trigrams of host and path, fitted to a
small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path prefix and verdict; a host stands for all its subdomains too.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: Words in the host names of gambling, medicine spam, adult pages, advertising and tracking, and link farms.
UNWANTED = (
    "casino", "poker", "roulette", "jackpot", "slots", "betting", "bets", "gambling", "bingo", "lottery",
    "viagra", "cialis", "pills", "pharmacy", "meds", "steroids", "tramadol", "botox",
    "porn", "xxx", "sex", "adult", "escort", "webcams", "nude", "erotic",
    "ads", "adserver", "banner", "popup", "tracker", "tracking", "clicks", "affiliate",
    "spam", "backlinks", "seo", "linkfarm", "replica", "payday")
#: Words in the host names of ordinary publishers, schools, shops, offices and personal pages.
WANTED = (
    "news", "journal", "times", "herald", "gazette", "radio", "weather", "magazine", "press", "observer",
    "school", "university", "college", "library", "museum", "science", "physics", "history", "language", "archive",
    "bakery", "garden", "kitchen", "furniture", "bicycle", "books", "flowers", "coffee", "market", "travel",
    "council", "hospital", "police", "station", "parliament", "railway", "harbour", "airport", "forest", "village",
    "football", "chess", "music", "theatre", "cinema", "painting", "hiking", "sailing", "photo", "family",
    "software", "forum", "wiki", "recipes", "energy", "insurance", "lawyer", "architect", "engineer", "dentist")
#: Sounds from which names without a meaning are made, as companies and people have: one before each vowel, one behind.
ONSETS = ("b", "br", "ch", "cl", "d", "f", "g", "h", "j", "k", "l", "m", "n", "p", "r", "s", "sh", "st", "t", "th", "tr", "v", "w", "z")
VOWELS = ("a", "e", "i", "o", "u", "ea", "ou")
CODAS = ("", "n", "r", "s", "l", "ck", "nd", "th", "st", "ng", "x")
#: Words that stand beside either kind, and so tell nothing.
BESIDE = ("best", "free", "my", "online", "world")
#: What stands before and behind a name, and the path.
PLACES = (("", ".example.com", "/en/1042"), ("www.", ".example.org", "/88.html"), ("", ".example.net", "/2019/40517/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def meaningless_names() -> tuple[str, ...]:
    """Names of two syllables, each onset and vowel with a different second syllable and ending in turn; and acronyms."""
    first = [onset + vowel for onset in ONSETS for vowel in VOWELS]
    acronyms = [ONSETS[i] + ONSETS[(i * step + step) % len(ONSETS)] + ONSETS[(i + step) % len(ONSETS)] for step in (1, 5, 7, 11) for i in range(len(ONSETS))]
    return *acronyms, *(name + CODAS[i % 5] + first[(i * 37 + 11) % len(first)] + CODAS[i % len(CODAS)] for i, name in enumerate(first))


def labelled_urls(spark: SparkSession, unwanted: tuple[str, ...] = UNWANTED, wanted: tuple[str, ...] = WANTED) -> DataFrame:
    """The small fitting table ``host, path, label``, with 1 where the URL is unwanted.

    Names without a meaning count as wanted, so that a URL is blocked for what it says, not for being unknown.
    Each word is a host name by itself, and before and behind every word of ``BESIDE``. Domains and paths are dealt
    alike to both kinds.
    """
    names = F.explode(F.array(*[F.struct(F.lit(word).alias("word"), F.lit(float(bad)).alias("label"))
                                for words, bad in ((unwanted, 1), (wanted + meaningless_names(), 0)) for word in words]))
    beside = F.array(*map(F.lit, BESIDE))
    hosts = F.explode(F.concat(F.array("word"), F.transform(beside, lambda b: F.concat_ws("-", "word", b)),
                               F.transform(beside, lambda b: F.concat_ws("-", b, "word"))))
    places = F.explode(F.array(*[F.struct(*[F.lit(part).alias(name) for name, part in zip(("before", "behind", "path"), place)]) for place in PLACES]))
    return (spark.range(1).select(names.alias("n")).select("n.*").select("label", hosts.alias("name")).select("*", places.alias("p"))
            .select(F.concat("p.before", "name", "p.behind").alias("host"), "p.path", "label").coalesce(1))


def _trigrams(host: Column, path: Column) -> Column:
    """Trigrams of host and path, marked by which of the two they are from."""
    def of(text: Column, mark: str) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(framed) - 2, F.lit(1))),
                           lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(3))))

    return F.concat(of(host, "h"), of(path, "p"))


def fit_url_model(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Fit unwanted (label 1) against wanted URLs from ``host, path, label``."""
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashing, regression]).fit(labelled.withColumn("grams", _trigrams(F.col("host"), F.col("path"))))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    A rule fits its host and all subdomains where the path starts with the rule's; the longest fitting
    rule decides. Without one, the verdict is ``block`` if the model gives the URL more than even odds of
    being unwanted; ``score`` is that probability. Null and malformed URLs have empty parts and are judged
    by the model like any other. Repeated rows are returned as often as they occur; an empty table gives
    no rows; further columns are ignored.
    """
    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    fitting = [F.when(((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
               for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    scored = fit_url_model(labelled).transform(parts.withColumn("grams", _trigrams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1]
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.coalesce(*fitting).alias("r"), score.alias("score")).select(
        "page_id", "host", "path", "r.rule", F.coalesce("r.verdict", learned).alias("verdict"), "score")
