"""Derive fallback part-of-speech and lemma lexicons from a dictionary and basic English morphology.

A term is treated as an inflected form if reversing a suffix rule yields another dictionary term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.grammar import pos_class
from feedsift.sources.scratch import materialize

# English words treated as neither inflected forms nor stems, keyed by Penn Treebank tag.
_CLOSED_CLASS_WORDS = {
    "DT": "a all an another any each every no some that the these this those",
    "IN": "across as besides during for off out plus unless whereas",
    "MD": "can could may might must shall should will would",
    "NN": "evening morning news series species",
    "PRP": "he hers him ours she theirs they us we you yours",
    "PRP$": "her his its my our their your",
    "RB": "always less not perhaps sometimes thus yes",
    "TO": "to",
}

# Common irregular English forms as 'lemma:form,form', keyed by a representative tag for the word class.
_IRREGULAR_FORMS = {
    "VBN": (
        "be:am,is,are,was,were,been,being begin:began,begun break:broke,broken bring:brought build:built "
        "buy:bought come:came do:does,did,done,doing fall:fell,fallen feel:felt fight:fought find:found "
        "flee:fled get:got give:gave,given go:goes,went,gone,going have:has,had hear:heard hold:held "
        "keep:kept know:knew,known lead:led leave:left lose:lost make:made meet:met pay:paid rise:rose,risen "
        "run:ran say:said see:saw,seen sell:sold send:sent speak:spoke,spoken stand:stood strike:struck "
        "take:took,taken tell:told think:thought win:won write:wrote,written"
    ),
    "NNS": "child:children crisis:crises foot:feet life:lives man:men wife:wives woman:women",
    "JJR": "bad:worse,worst good:better,best",
}

# Regular English suffix rules as (tag, pattern, replacement).
_SUFFIX_RULES = (
    *(
        ("NNS", *rule)
        for rule in (
            (r"(?<!s)s", ""),
            (r"(?<=[osxz]|[cs]h)es", ""),
            ("ies", "y"),
            ("ves", "f"),
        )
    ),
    *(
        (tag, stem_ending + suffix, replacement)
        for tag, suffix in (
            ("VBD", "ed"),
            ("VBG", "ing"),
            ("JJR", "er"),
            ("JJS", "est"),
        )
        for stem_ending, replacement in (
            ("", ""),
            ("", "e"),
            ("i", "y"),
            (r"([bdglmnprt])\1", "$1"),
        )
    ),
)
_MIN_STEM_LENGTH = 3


def _derive_regular_forms(terms: DataFrame) -> DataFrame:
    """Return `word`, `tag` and `lemma` for each regularly inflected term, choosing the most frequent lemma."""
    candidate_exprs = (
        F.struct(
            F.lit(tag).alias("tag"),
            F.regexp_replace("term", rf"{pattern}\z", replacement).alias("lemma"),
        )
        for tag, pattern, replacement in _SUFFIX_RULES
    )
    candidates = terms.select(
        F.col("term").alias("word"), F.inline(F.array(*candidate_exprs))
    ).filter("lemma != word")
    lemmas = terms.filter(F.length("term") >= _MIN_STEM_LENGTH).withColumnRenamed(
        "term", "lemma"
    )
    matched_df = materialize(candidates.join(lemmas, "lemma"))
    # Most words ending in -er are nouns, so accept a comparative only if its superlative also exists.
    is_comparative = F.col("tag") == "JJR"
    comparatives = matched_df.filter(is_comparative).join(
        matched_df.filter(F.col("tag") == "JJS"), "lemma", "left_semi"
    )
    best_match = F.max(F.struct("term_count", "tag", "lemma")).alias("best")
    best_match_df = (
        matched_df.filter(~is_comparative)
        .unionByName(comparatives)
        .groupBy("word")
        .agg(best_match)
    )
    return best_match_df.select("word", "best.tag", "best.lemma")


def induce_lexicons(spell_terms: DataFrame) -> dict[str, DataFrame]:
    """Build a `pos_lexicon` and a `lemma_lexicon` from a spelling dictionary."""
    builtin_forms = [
        (word, tag, None)
        for tag, words in _CLOSED_CLASS_WORDS.items()
        for word in words.split()
    ]
    for tag, entries in _IRREGULAR_FORMS.items():
        for lemma, forms in (entry.split(":") for entry in entries.split()):
            builtin_forms += [(form, tag, lemma) for form in forms.split(",")]
    remaining_terms = spell_terms.select("term", "term_count").filter(
        ~F.col("term").isin([word for word, _, _ in builtin_forms])
    )
    builtin_df = spell_terms.sparkSession.createDataFrame(
        builtin_forms, "word string, tag string, lemma string"
    ).coalesce(1)
    forms = materialize(builtin_df.union(_derive_regular_forms(remaining_terms)))
    inflected_forms = forms.dropna().select(
        "word", pos_class(F.col("tag")).alias("pos_class"), "lemma"
    )
    # Include base forms so the standard rules can also resolve inflections too rare to be in the dictionary.
    base_forms = (
        inflected_forms.filter(F.length("lemma") >= _MIN_STEM_LENGTH)
        .select("lemma", "pos_class", F.lit(None))
        .distinct()
    )
    return {
        "pos_lexicon": forms.select("word", "tag"),
        "lemma_lexicon": inflected_forms.union(base_forms),
    }
