"""Benchmark decontamination by template: passages are found although numbers, names or units changed.

Texts are rewritten so that numbers, names and units of measure become typed placeholders. Windows of
five template words are joined by hash with those of the benchmark. A passage that holds enough of an
item's windows counts as a leak if its placeholders are filled consistently: what stood for one value of
the item stands for one value throughout the passage. Texts are also read in lower case, where names are
plain words, so that a passage is found whatever its case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import broadcast_within, materialize

WINDOW = 5
LEAST_SIMILARITY = 0.8
#: A benchmark with at most this many template windows (16 bytes each) is sent to every executor.
BROADCAST_WINDOWS = 2_000_000
#: Up to so many ids or digests of documents with a template match are sent to every executor.
BROADCAST_IDS = 200_000
#: Units of measure and currencies that are replaced where they follow a number.
UNITS = ("km/h", "mph", "km", "cm", "mm", "m", "miles", "mile", "feet", "foot", "ft", "inches", "inch", "yards", "yard",
         "kg", "g", "mg", "pounds", "pound", "lbs", "lb", "ounces", "ounce", "oz", "tons", "ton", "litres", "liters", "l", "ml",
         "gallons", "gallon", "hours", "hour", "h", "minutes", "minute", "min", "seconds", "second", "s", "days", "day",
         "weeks", "week", "months", "month", "years", "year", "dollars", "dollar", "euros", "euro", "cents", "cent", "percent")
#: Words that begin sentences and are no names, in English, German, French and Spanish.
OPENERS = ("A", "An", "The", "This", "That", "These", "Those", "There", "Here", "I", "You", "He", "She", "It", "We", "They", "My",
           "Your", "His", "Her", "Its", "Our", "Their", "How", "What", "When", "Where", "Which", "Who", "Whose", "Why", "If", "In",
           "On", "At", "By", "For", "From", "To", "With", "After", "Before", "During", "Each", "Every", "All", "Some", "Both",
           "And", "But", "Or", "So", "Then", "As", "While", "Is", "Are", "Was", "Were", "Do", "Does", "Did", "Can", "Let", "Find",
           "Der", "Die", "Das", "Ein", "Eine", "Er", "Sie", "Es", "Wir", "Ich", "Wie", "Was", "Wer", "Wo", "Wann", "Wenn", "Im",
           "Le", "La", "Les", "Un", "Une", "Il", "Elle", "Ils", "Nous", "Je", "Combien", "Quel", "Quelle", "Si", "El", "Los",
           "Las", "Una", "Cuando", "Como", "En", "De")
#: Slots are marked by letters that never begin a word of their own: a control character and the type.
NUMBER, NAME, UNIT = "\x01n", "\x01w", "\x01u"
#: Stands for a point or comma within a number.
POINT = "\x02"


def tokens(text: Column) -> Column:
    """Lower-case words, with a mark before each number, name and unit; null for a null text.

    White space of any kind counts alike, and so does punctuation outside numbers. Names are capitalised words
    that are no usual opening of a sentence. Words in capitals are names only within a sentence.
    """
    # A mark that the text itself holds counts as white space.
    clean = F.when(text.rlike("[\x01\x02]"), F.translate(text, "\x01\x02", "  ")).otherwise(text)
    joined = F.regexp_replace(clean, r"[.,](?<=\p{Nd}.)(?=\p{Nd})", POINT)
    number = F.regexp_replace(joined, rf"\p{{Nd}}(?<![\p{{L}}\p{{N}}{POINT}].)[\p{{Nd}}{POINT}]*+", f"{NUMBER}$0")
    unit = F.regexp_replace(number, rf"({NUMBER}[\p{{Nd}}{POINT}]++(?:-|[\s\p{{Z}}]*+))((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2")
    name = F.regexp_replace(unit, r"\p{Lu}(?<![\p{L}\p{N}\x01].)(?:(?=\p{Ll})|(?<=[\p{Ll},;][\s\p{Z}]{1,20}.))"
                                  rf"(?<!(?=(?:{'|'.join(OPENERS)})(?![\p{{L}}\p{{N}}])).)", f"{NAME}$0")
    return F.array_remove(F.split(F.lower(name), rf"[^a-z0-9\x01{POINT}\p{{L}}\p{{N}}]++"), "")


def without_names(words: Column) -> Column:
    """The words as a text in lower case would give them, where names are words like others."""
    return F.transform(words, lambda w: F.when(w.startswith(NAME), F.substring(w, 3, 1 << 30)).otherwise(w))


def template(words: Column, names: bool = True) -> Column:
    """The hash of each word, or of its type alone where it is marked; without ``names`` those are words like others."""
    def of(word: Column) -> Column:
        value = F.when(word.startswith(NAME), F.substring(word, 3, 1 << 30)) if not names else F
        return F.xxhash64(value.when(word.startswith("\x01"), F.substring(word, 1, 2)).otherwise(word))

    return F.transform(words, of)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used: as the variable of a transform."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hashes(words: Column, window: int, names: bool = True) -> Column:
    """The hash of each template window, or of all words where they are fewer; none for a text without words."""
    def of(parts: Column) -> Column:
        last = F.greatest(F.size(parts) - window + 1, F.lit(1))
        return F.when(F.size(parts) > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(parts, i, window))))

    return _bound(template(words, names), of)


def _readings(words: Column) -> Column:
    return _bound(words, lambda w: F.array(w, without_names(w)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY, window: int = WINDOW,
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: one row ``doc_id, item_id, similarity, slots, consistent``.

    ``similarity`` is the share of the item's template windows that the document has, ``least`` or more,
    in the reading that finds most.
    ``slots`` counts the values compared and ``consistent`` those that keep their counterpart; fewer than
    a share of ``least`` of them rejects the pair. Items of fewer words than a window are found only as a
    whole text. Null and empty texts on either side match nothing; repeated rows count once; rows with a
    null id are never reported. Empty tables give no rows; further columns are ignored.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), F.posexplode(_readings(tokens(F.col(item_text_column)))).alias("reading", "w")).where(
        "item_id is not null")
    item_windows = materialize(items.select("item_id", "reading", F.explode(_hashes(F.col("w"), window)).alias("hash")).distinct(), "item-windows")
    sizes = item_windows.groupBy("item_id", "reading").agg(F.count(F.lit(1)).alias("windows"))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    wanted = broadcast_within(item_windows.select("hash").distinct(), BROADCAST_WINDOWS)
    held = _bound(tokens(F.col("text")), lambda w: F.concat(_hashes(w, window), _hashes(w, window, names=False)))
    # Only hashes that the benchmark has leave the scan; items are looked up for those few.
    hits = materialize(
        texts.select("doc_id", F.explode(F.array_distinct(held)).alias("hash"))
        .join(wanted, "hash", "left_semi").distinct(), "window-hits")
    alike = (hits.join(item_windows, "hash")
             .groupBy("doc_id", "item_id", "reading").agg(F.count(F.lit(1)).alias("found")).join(sizes, ["item_id", "reading"])
             .withColumn("similarity", F.col("found") / F.col("windows")).where(F.col("similarity") >= least))
    alike = materialize(alike.select("doc_id", "item_id", "reading", "similarity"), "template-pairs")
    leaks = (alike.join(_slots(texts, items, alike, window), ["doc_id", "item_id", "reading"], "left")
             .na.fill(0, ["slots", "consistent"]).where(F.col("consistent") >= F.col("slots") * least))
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", "slots", "consistent")).alias("best")).select("doc_id", "item_id", "best.*")


def _slots(texts: DataFrame, items: DataFrame, pairs: DataFrame, window: int) -> DataFrame:
    """For pairs with placeholders: how many item values there are, and how many map to a single value.

    Windows of one passage lie equally far from those of the item, so each copy of an item within a
    document is judged by itself. The copy that covers most values counts, and of equal ones the most consistent.
    """
    def windows(rows: DataFrame, keys: list[str], side: str) -> DataFrame:
        spread = rows.select(*keys, "w", _hashes(F.col("w"), window).alias("h"))
        placed = spread.select(*keys, "w", F.posexplode("h").alias(f"{side}_at", "hash"))
        return placed.select(*keys, f"{side}_at", "hash", F.slice("w", F.col(f"{side}_at") + 1, window).alias(side))

    pair = ["doc_id", "item_id", "reading"]
    with_slots = items.where(F.exists("w", lambda w: w.startswith("\x01")))
    named = pairs.join(with_slots.select("item_id", "reading").distinct(), ["item_id", "reading"], "left_semi")
    # Written first: else the windows of every text are computed to see whether they have any.
    holders = broadcast_within(named.select("doc_id").distinct(), BROADCAST_IDS)
    held = materialize(texts.join(holders, "doc_id", "left_semi"), "slot-texts").select(
        "doc_id", F.explode(_readings(tokens(F.col("text")))).alias("w"))
    both = (windows(held, ["doc_id"], "theirs").join(windows(with_slots, ["item_id", "reading"], "ours"), "hash")
            .join(named, pair, "left_semi"))
    values = both.select(*pair, (F.col("theirs_at") - F.col("ours_at")).alias("shift"),
                         F.explode(F.arrays_zip("ours", "theirs")).alias("v")).where(F.col("v.ours").startswith("\x01"))
    mapped = values.groupBy(*pair, "shift", "v.ours").agg(F.countDistinct("v.theirs").alias("n"))
    copies = mapped.groupBy(*pair, "shift").agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(F.col("n") == 1).alias("consistent"))
    return copies.groupBy(*pair).agg(F.max(F.struct("slots", "consistent")).alias("best")).select(*pair, "best.*")
