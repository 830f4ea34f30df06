"""The chat prompt that asks a language model to label one article."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label sets the model must choose from.
EVENT_TYPES = ("politique", "economique", "technologique", "reglementaire")
IMPACTS = ("hausse", "baisse", "neutre")

SYSTEM_TEXT = "You turn news articles into database records. Your whole reply is a single JSON record."

USER_PREAMBLE = f"""Fill in one record for the article at the end of this message.

- resume: what happened, in at most 25 words of French.
- localisation: where it happened; an empty text if the article does not say.
- actifs_concernes: a list with every listed company, cryptocurrency or stock index that the article mentions; may be empty.
- impact_attendu: where those prices should move over the next trading days. Allowed: {", ".join(IMPACTS)}. Take the last if in doubt.
- type_evenement: the field in which the event belongs. Allowed: {", ".join(EVENT_TYPES)}.

"""


def chat_messages(title: Column, summary: Column) -> Column:
    """Array of (role, content): the system text, then the labelling request for one article.

    The user text ends with 'Titre: "<title>"', a line break and 'Résumé: <summary>', a NULL
    title or summary being written as ''.
    """
    user = F.concat(
        F.lit(USER_PREAMBLE), F.lit('Titre: "'), F.coalesce(title, F.lit("")), F.lit('"\n'),
        F.lit("Résumé: "), F.coalesce(summary, F.lit("")),
    )
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_TEXT).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )
