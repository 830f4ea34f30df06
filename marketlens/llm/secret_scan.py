"""Secret scanning of versioned texts with a ledger of what has been scanned.

Every version of a text is addressed by its SHA-256. A blob is scanned once per rule version, however
many paths and versions hold it, and the findings are joined back to all of them. A later run over a
longer history scans only blobs, or rules, that the ledger does not list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if the part in ``group`` has at least ``min_length`` characters.

    Matches are sought from left to right without overlap; one that is too short is dropped and the
    search goes on behind it. Raise ``version`` with every change, so that stored texts are scanned anew.
    """

    kind: str
    version: int
    pattern: str
    group: int
    min_length: int


ASSIGN = Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
# A run of key characters matches as a whole, so the least length can stand in these patterns themselves.
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20)
HEX = Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24)
RULES = (ASSIGN, ACCESS, HEX)
SPANS = "array<struct<start: bigint, end: bigint>>"
LEDGER = f"blob string, kind string, version int, spans {SPANS}"


def _matches(text: Column, rule: Rule) -> Column:
    """All matches of ``rule`` as gap before, length, and length of the tested part; null if there is none.

    The last entry has the gap behind the last match and no length.
    """
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    return F.when(text.rlike(rule.pattern), F.arrays_zip(
        gaps.alias("gap"), lengths(0).alias("length"), lengths(rule.group).alias("tested")))


def _spans(matches: DataFrame, rule: Rule) -> DataFrame:
    """Ledger rows of one rule from ``blob`` and the rule's column of matches, also where it found nothing."""
    so_far = Window.partitionBy("blob").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = (matches.select("blob", F.posexplode(rule.kind).alias("place", "m"))
             .where(F.col("m.length").isNotNull())
             .withColumn("end", F.sum((F.col("m.gap") + F.col("m.length")).cast("long")).over(so_far))
             .where(F.col("m.tested") >= rule.min_length)
             .groupBy("blob").agg(F.sort_array(F.collect_list(
                 F.struct((F.col("end") - F.col("m.length")).alias("start"), "end"))).alias("spans")))
    return matches.where(F.array_contains("due", rule.kind)).select("blob").join(spans, "blob", "left").select(
        "blob", F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
        F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def scan_versions(versions: DataFrame, path_columns: list[str], ledger: DataFrame | None = None,
                  content_column: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan what is new in ``versions``; return each row's findings, and the new ledger rows.

    The first result has the path columns of every row of ``versions`` with ``blob``, the digest of its
    content, and ``findings``, an array of ``start, end, kind`` in order of start and, where starts are
    equal, of the rules. Offsets count code points from 0; the end is exclusive. Append the second result,
    ``blob, kind, version, spans``, to the table from which the next run's ``ledger`` is read.
    Null content counts as empty; repeated rows are returned as often as they occur; an empty table
    gives no rows. Columns of ``versions`` that are not named are ignored.
    """
    content = F.coalesce(F.col(content_column).cast("string"), F.lit(""))
    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content"))
    # Equal texts are reduced to one before the shuffle.
    distinct = blobs.groupBy("blob").agg(F.any_value("content").alias("content"))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    if ledger is None:
        due = distinct.withColumn("due", kinds)
    else:
        current = F.lit(False)
        for rule in rules:
            current |= (F.col("kind") == rule.kind) & (F.col("version") == rule.version)
        ledger = ledger.where(current).select("blob", "kind", "version", "spans")
        done = ledger.groupBy("blob").agg(F.collect_set("kind").alias("done"))
        due = distinct.join(done, "blob", "left").withColumn(
            "due", F.array_except(kinds, F.coalesce("done", F.array().cast("array<string>")))).where(F.size("due") > 0)
    matches = materialize(due.select("blob", "due", *[
        F.when(F.array_contains("due", r.kind), _matches(F.col("content"), r)).alias(r.kind) for r in rules]), "secret-matches")
    new = materialize(reduce(DataFrame.unionByName, [_spans(matches, rule) for rule in rules]), "secret-ledger")

    known = new if ledger is None else new.unionByName(ledger)
    found = (known.where(F.size("spans") > 0)
             .select("blob", "kind", F.array_position(kinds, F.col("kind")).alias("rank"), F.explode("spans").alias("s"))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("s.start", "rank", "s.end", "kind"))).alias("all"))
             .select("blob", F.transform("all", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("findings")))
    paths = versions.select(*path_columns, F.sha2(content, 256).alias("blob")).join(found, "blob", "left")
    nothing = F.array().cast("array<struct<start: bigint, end: bigint, kind: string>>")
    return paths.select(*path_columns, "blob", F.coalesce("findings", nothing).alias("findings")), new


def scan_new_versions(versions: DataFrame, path_columns: list[str], ledger_folder: str, content_column: str = "text",
                      rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row as ``scan_versions`` gives them, with a ledger kept in ``ledger_folder`` between runs.

    Only texts, or rules, that no earlier run has scanned are scanned. The ledger grows once the scan is complete; a
    run that fails before adds nothing and can be repeated.
    """
    try:
        ledger = versions.sparkSession.read.schema(LEDGER).parquet(ledger_folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    findings, new = scan_versions(versions, path_columns, ledger, content_column, rules)
    new.write.mode("append").parquet(ledger_folder)
    return findings
