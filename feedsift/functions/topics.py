"""Topic tagging by keyword."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default topic labels.
PROTEST = "Protest/Activism"
MILITARY = "Military Action"
GENERAL = "General Conflict"


@dataclass(frozen=True)
class TopicRules:
    """Ordered `(label, keywords)` rules. The first rule with a keyword found anywhere in the text wins."""

    rules: tuple[tuple[str, tuple[str, ...]], ...] = (
        (PROTEST, ("protest", "embassy", "rally")),
        (MILITARY, ("drone", "missile", "attack")),
    )
    fallback: str = GENERAL

    @property
    def keywords(self) -> list[str]:
        return list(
            dict.fromkeys(word.lower() for _, words in self.rules for word in words)
        )

    def topic(self, lower_text: Column) -> Column:
        """Return the topic label for lowercased text. Null or unmatched text gets the fallback label."""
        rule_matches = [
            F.when(contains_any(lower_text, words), label)
            for label, words in self.rules
        ]
        return F.coalesce(*rule_matches, F.lit(self.fallback))


DEFAULT_TOPICS = TopicRules()


def contains_any(lower_text: Column, keywords: tuple[str, ...] | list[str]) -> Column:
    return reduce(
        or_, (lower_text.contains(word.lower()) for word in keywords), F.lit(False)
    )
