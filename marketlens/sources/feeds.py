"""Parsing fetched RSS 2.0 and Atom feed bodies into one row per entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

RSS_SCHEMA = (
    "channel struct<title string, item array<struct<title string, link string, description string, "
    f"pubDate string>>>, {CORRUPT} string")
ATOM_SCHEMA = (
    "title string, entry array<struct<title string, link array<struct<_href string, _rel string>>, summary string, "
    f"published string, updated string>>, {CORRUPT} string")
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Root element of the document after declarations, stylesheets, comments and a document type.
ROOT = r"^\s*(?:<\?(?s:.*?)\?>\s*|<!--(?s:.*?)-->\s*|<!DOCTYPE[^\[>]*(?:\[(?s:.*?)\]\s*)?>\s*)*<(rss|feed)[\s>/]"

ENTRY = "struct<title string, summary string, link string, published string>"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def _article_link(links: Column) -> Column:
    """Of an Atom entry's links the one to the article itself, else the first."""
    article = F.filter(links, lambda link: F.coalesce(link["_rel"], F.lit("alternate")) == "alternate")
    return F.coalesce(F.try_element_at(article, F.lit(1)), F.try_element_at(links, F.lit(1)))["_href"]


def parse_feed_docs(feed_docs: DataFrame) -> DataFrame:
    """Each fetch with ``parsed`` (HTTP 200 and a body that parses as RSS 2.0 or Atom),
    ``source`` (the feed's title, else its URL) and ``entries`` in document order.

    Text has entities decoded and surrounding white space removed; CDATA is kept as written.
    Only the parser of the document's own format runs on each body.
    """
    body = F.regexp_replace("body", "^\ufeff", "")
    kind = F.regexp_extract(body, ROOT, 1)
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    rss = F.from_xml(body, RSS_SCHEMA, XML_OPTIONS)
    atom = F.from_xml(body, ATOM_SCHEMA, XML_OPTIONS)
    staged = feed_docs.select(
        "feed_url", "fetched_at", "http_status",
        F.when(ok & (kind == "rss"), rss).alias("rss"),
        F.when(ok & (kind == "feed"), atom).alias("atom"))
    rss_ok = F.col("rss").isNotNull() & F.col(f"rss.{CORRUPT}").isNull() & F.col("rss.channel").isNotNull()
    atom_ok = F.col("atom").isNotNull() & F.col(f"atom.{CORRUPT}").isNull()
    rss_entries = F.transform(F.coalesce(F.col("rss.channel.item"), F.array()), lambda i: F.struct(
        i["title"].alias("title"), i["description"].alias("summary"), i["link"].alias("link"),
        i["pubDate"].alias("published")))
    atom_entries = F.transform(F.coalesce(F.col("atom.entry"), F.array()), lambda e: F.struct(
        e["title"].alias("title"), e["summary"].alias("summary"), _article_link(e["link"]).alias("link"),
        F.coalesce(_nonempty(e["published"]), e["updated"]).alias("published")))
    title = F.when(rss_ok, F.col("rss.channel.title")).otherwise(F.col("atom.title"))
    return staged.select(
        "feed_url", "fetched_at", "http_status",
        (rss_ok | atom_ok).alias("parsed"),
        F.coalesce(_nonempty(title), F.col("feed_url")).alias("source"),
        F.when(rss_ok, rss_entries).when(atom_ok, atom_entries).cast(f"array<{ENTRY}>").alias("entries"))


def parse_feeds(feed_docs: DataFrame) -> DataFrame:
    """One row per entry of every parsed fetch, uncapped: (feed_url, fetched_at, position,
    source, title, summary, link, published); missing fields are ''."""
    blank = F.lit("")
    return (parse_feed_docs(feed_docs).where("parsed")
            .select("feed_url", "fetched_at", "source", F.posexplode("entries").alias("position", "e"))
            .select("feed_url", "fetched_at", F.col("position").cast("int").alias("position"), "source",
                    *[F.coalesce(F.col(f"e.{f}"), blank).alias(f) for f in ("title", "summary", "link", "published")]))
