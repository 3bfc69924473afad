"""English tokenization and Penn Treebank part-of-speech (POS) tagging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.text import NOT_SPACE, WORD, WORD_LOOKBEHIND

_WORD_END = rf"(?!['-]?[{WORD}])"
_CLITIC = rf"'(?i:s|re|ve|ll|d|m){_WORD_END}"
_NEGATION = rf"(?i:n't){_WORD_END}"
# A word includes internal hyphens and apostrophes, but excludes a trailing contraction.
_WORD_PART = (
    rf"[a-mo-z[[^nN]&&[{WORD}]]]++|(?!{_NEGATION})[nN]|(?!{_CLITIC})['-](?=[{WORD}])"
)
_STEM = rf"[{WORD}](?:{_WORD_PART})*+"
_PLAIN_WORD = "[a-z]++(?= )"
_TOKEN = rf"(?! )(?:{_PLAIN_WORD}|{_STEM}|(?=')(?<=[{WORD_LOOKBEHIND}]){_CLITIC}|{NOT_SPACE})"

# Fallback tags for out-of-vocabulary words. The first matching suffix wins.
_SUFFIX_TAGS = {
    "ing": "VBG",
    "ed": "VBD",
    "ly": "RB",
    "est": "JJS",
    "ous": "JJ",
    "ful": "JJ",
    "ive": "JJ",
    "s": "NNS",
}

# (previous tags, tag, corrected tag): 'to march' is a verb and 'the attack' a noun.
_CONTEXT_RULES = ((("TO", "MD"), "NN", "VB"), (("DT", "PRP$"), "VB", "NN"))

# Maps a tag's first letter to its POS class; all other tags default to noun.
_TAG_PREFIX_TO_POS = {"J": "a", "V": "v", "R": "r"}
_NOUN = "n"
POS_CLASSES = (*_TAG_PREFIX_TO_POS.values(), _NOUN)


def tokens(text: Column) -> Column:
    """Tokenize text into words, contraction suffixes and single punctuation marks, in order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def guess_pos_tag(lower_token: Column) -> Column:
    """Guess the POS tag of a lowercased token from its suffix and character classes."""
    suffix_matches = [
        F.when(lower_token.endswith(suffix), tag)
        for suffix, tag in _SUFFIX_TAGS.items()
    ]
    return (
        F.when(lower_token.rlike(r"\p{L}"), F.coalesce(*suffix_matches, F.lit("NN")))
        .when(lower_token.rlike(r"\p{N}"), "CD")
        .otherwise("SYM")
    )


def unlikely_tag_after(tag: Column) -> Column:
    """Return the tag that is unlikely to directly follow `tag`, or null if no rule applies."""
    return F.coalesce(
        *(
            F.when(tag.isin(*prev_tags), unlikely_tag)
            for prev_tags, unlikely_tag, _ in _CONTEXT_RULES
        )
    )


def replacement_tag(tag: Column) -> Column:
    """Return the correction for a tag flagged by `unlikely_tag_after`, or null if no rule applies."""
    return F.coalesce(
        *(
            F.when(tag == unlikely_tag, corrected_tag)
            for _, unlikely_tag, corrected_tag in _CONTEXT_RULES
        )
    )


def pos_class(tag: Column) -> Column:
    """Map a tag to its POS class for lemmatization: 'a' (adjective), 'v' (verb), 'r' (adverb) or 'n' (noun)."""
    return F.coalesce(
        *(
            F.when(tag.startswith(prefix), pos)
            for prefix, pos in _TAG_PREFIX_TO_POS.items()
        ),
        F.lit(_NOUN),
    )
