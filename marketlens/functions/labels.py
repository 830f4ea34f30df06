"""Normalisation of the labels a language model writes into its JSON reply."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions import json as J

# English impact labels the model sometimes writes, and their French equivalents.
IMPACT_ALIASES = {"up": "hausse", "down": "baisse", "neutral": "neutre"}

# The reply keys, in the order the prompt asks for them.
REPLY_KEYS = ("type_evenement", "impact_attendu", "actifs_concernes", "localisation", "resume")


def _python_text(value: Column, key: str, base: str = "$") -> Column:
    """Member text as a Python-style ``str()``: JSON null reads 'none' after lower-casing."""
    kind = J.field_type(value, key, base)
    return (F.when(kind == "VOID", F.lit("None"))
            .when(kind == "BOOLEAN", F.initcap(F.try_variant_get(value, J.path(key, base), "string")))
            .otherwise(F.try_variant_get(value, J.path(key, base), "string")))


def normalize_impact(reply: Column, base: str = "$") -> Column:
    """impact_attendu lower-cased, with up/down/neutral mapped to hausse/baisse/neutre.

    Other values pass lower-cased and untrimmed; absent gives '' and JSON null gives 'none'.
    ``base`` is the path of the reply object inside ``reply``.
    """
    lowered = F.lower(F.coalesce(_python_text(reply, "impact_attendu", base), F.lit("")))
    mapping = F.create_map(*[F.lit(x) for pair in IMPACT_ALIASES.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, lowered), lowered)


def label_text(reply: Column, key: str, base: str = "$") -> Column:
    """A label as text; '' when absent or JSON null."""
    return F.coalesce(J.text_field(reply, key, base), F.lit(""))


def coerce_entities(reply: Column, span: Column, base: str = "$") -> Column:
    """actifs_concernes as a list of lower-case strings.

    A list keeps its items in order (a null item reads 'none', a number its decimal text);
    a non-empty string gives a one-item list; an object gives its keys in written order.
    Absent, null, '', an empty list or any other value gives [].
    """
    key = "actifs_concernes"
    kind = J.field_type(reply, key, base)
    items = F.try_variant_get(reply, J.path(key, base), "array<variant>")

    def item_text(item: Column) -> Column:
        item_kind = F.schema_of_variant(item)
        text = (F.when(item_kind == "VOID", F.lit("none"))
                .when(item_kind == "BOOLEAN", F.initcap(item.try_cast("string")))
                .otherwise(item.try_cast("string")))
        return F.lower(text)

    as_list = F.transform(items, item_text)
    text = F.try_variant_get(reply, J.path(key, base), "string")
    # Variant objects keep their keys sorted, so the written order comes from the raw text.
    keys = F.json_object_keys(F.get_json_object(span, "$." + key))
    empty = F.array().cast("array<string>")
    return (F.when(kind.startswith("ARRAY<"), as_list)
            .when((kind == "STRING") & (text != ""), F.array(F.lower(text)))
            .when(kind.startswith("OBJECT<"), F.coalesce(F.transform(keys, F.lower), empty))
            .otherwise(empty))
