"""Chat models that can be plugged into batch inference.

A model factory takes no arguments and returns a function from a list of chat-message lists
to the newly generated text of each. ``keyword_labeller`` is a small offline stand-in that
answers in the requested JSON shape from words of the article; a deployment passes a factory
that loads its own language model once per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

# Words that point to each event type and to each expected impact (English and French).
EVENT_WORDS = {
    "politique": ("election", "vote", "parliament", "government", "gouvernement", "minister", "sanctions", "war"),
    "reglementaire": ("regulator", "probe", "lawsuit", "enquête", "fine", "law", "antitrust", "compliance"),
    "technologique": ("chip", "ai", "semiconductor", "software", "cloud", "tech", "launch", "patent"),
    "economique": ("earnings", "inflation", "rates", "taux", "market", "growth", "croissance", "jobs", "prix"),
}
IMPACT_WORDS = {
    "hausse": ("rally", "record", "growth", "croissance", "hausse", "buyback", "beat", "surge", "dividend"),
    "baisse": ("slump", "layoffs", "lawsuit", "probe", "baisse", "deficit", "recession", "strike", "cut"),
}

_TITLE = re.compile(r'Titre: "(.*)"\nRésumé: (.*)\Z', re.DOTALL)
_WORD = re.compile(r"\w+", re.UNICODE)


def _label(title: str, summary: str) -> dict:
    words = _WORD.findall(f"{title} {summary}".lower())
    counts = {k: sum(words.count(w) for w in ws) for k, ws in EVENT_WORDS.items()}
    event = max(sorted(counts), key=lambda k: counts[k]) if any(counts.values()) else "economique"
    up = sum(words.count(w) for w in IMPACT_WORDS["hausse"])
    down = sum(words.count(w) for w in IMPACT_WORDS["baisse"])
    impact = "hausse" if up > down else "baisse" if down > up else "neutre"
    named = [title.split(":", 1)[0].strip()] if ":" in title else []
    return {"type_evenement": event, "impact_attendu": impact, "actifs_concernes": named,
            "localisation": "Monde", "resume": title.strip()}


def keyword_labeller() -> Callable[[list[list[dict]]], list[str]]:
    """Factory of the offline stand-in model."""

    def generate(chats: list[list[dict]]) -> list[str]:
        replies = []
        for chat in chats:
            user = next((m["content"] for m in reversed(chat) if m["role"] == "user"), "")
            found = _TITLE.search(user)
            title, summary = (found.group(1), found.group(2)) if found else ("", user)
            replies.append(json.dumps(_label(title, summary), ensure_ascii=False))
        return replies

    return generate
