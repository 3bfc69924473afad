"""Prompt construction and response parsing for stance classification."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.text import coerce_text

# The three stance labels, plus fallback labels for calls that returned no stance.
PRO = "Pro-Iran"
ANTI = "Anti-Iran"
NEUTRAL = "Neutral"
UNKNOWN = "Unknown"
RETRY_NEEDED = "Retry_Needed"

STANCES = (PRO, ANTI, NEUTRAL)
CATEGORIES = (*STANCES, UNKNOWN, RETRY_NEEDED)

# An error message containing this HTTP status code indicates rate limiting.
RATE_LIMIT_MARKER = "429"


def is_rate_limit(error: Column) -> Column:
    return error.contains(RATE_LIMIT_MARKER)


@dataclass(frozen=True)
class StanceQuestion:
    """Prompt settings: the instruction prepended to a post, the allowed labels and the maximum excerpt length."""

    instruction: str = (
        "Analyze the post stance: 'Pro-Iran', 'Anti-Iran', or 'Neutral'. Return only the label.\n\nPost: "
    )
    labels: tuple[str, ...] = STANCES
    excerpt_chars: int = 500

    def excerpt(self, text: Column) -> Column:
        return F.substring(coerce_text(text), 1, self.excerpt_chars)

    def prompt(self, excerpt: Column) -> Column:
        return F.concat(F.lit(self.instruction), excerpt)

    def reply_label(self, response: Column) -> Column:
        """Return the canonical form of the first label in a response (case-insensitive), or `UNKNOWN`."""
        longest_first = sorted(self.labels, key=len, reverse=True)
        matched_label = F.regexp_extract(
            response, "(?i)" + "|".join(map(re.escape, longest_first)), 0
        )
        canonical_labels = F.create_map(
            *(F.lit(form) for label in self.labels for form in (label.lower(), label))
        )
        return F.coalesce(canonical_labels[F.lower(matched_label)], F.lit(UNKNOWN))

    def label(self, response: Column, error: Column) -> Column:
        """Return the label for a model call, ignoring the response if the call failed."""
        return F.when(error.isNull(), self.reply_label(response)).otherwise(
            error_label(error)
        )


DEFAULT_STANCE_PROMPT = StanceQuestion()


def error_label(error: Column) -> Column:
    """Return `RETRY_NEEDED` for rate-limit errors and `UNKNOWN` for any other failure."""
    return F.when(is_rate_limit(error), RETRY_NEEDED).otherwise(UNKNOWN)


def stance_counts(label: Column) -> list[Column]:
    """Return the aggregate expressions `n_pro`, `n_anti` and `n_neutral`."""
    names = ("n_pro", "n_anti", "n_neutral")
    return [
        F.count_if(label == stance).alias(name) for stance, name in zip(STANCES, names)
    ]
