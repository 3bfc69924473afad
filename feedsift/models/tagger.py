"""A decision-list part-of-speech tagger (Yarowsky, 1994).

Each token feature, such as the word, its suffix or a neighbour, predicts the tag it most often occurred
with. The most reliable feature determines the tag. Training is a single count, and tagging a single lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import let, named
from feedsift.models.classifier import TrainingResult, accuracy
from feedsift.operators.lexicon import Lexicon
from feedsift.sources.scratch import materialize, write_and_read

_DEFAULT_TAG = "NN"

# The token attributes that each feature combines. The empty template yields the most common tag.
_FEATURE_TEMPLATES = (
    (),
    ("word",),
    ("shape",),
    ("shape", "last_1"),
    ("shape", "last_2"),
    ("shape", "last_3"),
    ("previous", "word"),
    ("previous", "shape"),
    ("previous", "last_1"),
    ("next", "shape"),
    ("next", "last_1"),
)

# Error pseudocounts added to each feature to down-weight rare ones. The word feature is
# trusted even after a single occurrence.
_FEATURE_SMOOTHING = 1.0
_WORD_SMOOTHING = 0.1


def _extract_token_features(words: Column, word: Column, index: Column) -> Column:
    lowered = F.lower(word)
    previous = F.lower(F.get(words, index - 1))
    shape = (
        F.when(word != lowered, "X")
        .when(word != F.upper(word), "x")
        .when(word.rlike(r"\p{N}"), "9")
        .otherwise(".")
    )
    is_sentence_start = previous.isNull() | previous.isin(".", "?", "!")
    return F.struct(
        lowered.alias("word"),
        F.concat_ws("", shape, F.when(is_sentence_start, "^")).alias("shape"),
        previous.alias("previous"),
        F.lower(F.get(words, index + 1)).alias("next"),
        *(
            F.right(lowered, F.lit(length)).alias(f"last_{length}")
            for length in (1, 2, 3)
        ),
    )


def _clues(sentence: Column) -> Column:
    """Return an array of feature keys for each word in `sentence`. Each key starts with its template index."""

    def build_keys(attributes: Column) -> Column:
        key_parts = (
            [F.lit(str(i)), *(attributes[name] for name in template)]
            for i, template in enumerate(_FEATURE_TEMPLATES)
        )
        return F.array(*(F.concat_ws(" ", *parts) for parts in key_parts))

    return let(
        sentence,
        lambda words: F.transform(
            words,
            lambda word, index: let(
                _extract_token_features(words, word, index), build_keys
            ),
        ),
    )


def train_tagging_rules(sentences: DataFrame) -> DataFrame:
    """Learn `(clue, tag, reliability)` rules from a `tokens` column of `(word, tag)` arrays."""
    examples = sentences.select(
        F.inline(F.arrays_zip("tokens", _clues(F.col("tokens.word")))).alias(
            "token", "clues"
        )
    )
    counts = (
        examples.filter(
            F.col("token.word").isNotNull() & F.col("token.tag").isNotNull()
        )
        .select(F.explode("clues").alias("clue"), "token.tag")
        .groupBy("clue", "tag")
        .count()
    )
    rules = counts.groupBy("clue").agg(
        F.max(F.struct("count", "tag")).alias("best"), F.sum("count").alias("seen")
    )
    smoothing = F.when(
        F.col("clue").startswith(f"{_FEATURE_TEMPLATES.index(('word',))} "),
        _WORD_SMOOTHING,
    ).otherwise(_FEATURE_SMOOTHING)
    return rules.select(
        "clue",
        "best.tag",
        (F.col("best.count") / (F.col("seen") + smoothing)).alias("reliability"),
    )


def predict_tags(
    df: DataFrame, column: str, rules: DataFrame, output_col: str
) -> DataFrame:
    """Add an array of predicted tags for the word array in `column`."""
    lexicon = Lexicon(
        rules.select(
            F.col("clue").alias("key"), F.struct("reliability", "tag").alias("value")
        )
    )

    def select_tags(_: Column, matches: Column) -> Column:
        def get_best_tag(index: Column) -> Column:
            return F.array_max(
                F.slice(
                    matches,
                    index * len(_FEATURE_TEMPLATES) + 1,
                    len(_FEATURE_TEMPLATES),
                )
            )["tag"]

        return F.transform(
            named(column),
            lambda _, index: F.coalesce(get_best_tag(index), F.lit(_DEFAULT_TAG)),
        )

    return lexicon.apply(df, output_col, F.flatten(_clues(named(column))), select_tags)


def train_tagger(labelled_texts: DataFrame, output_path: str) -> TrainingResult:
    """Train a tagger, saving it to `<output_path>/model` and its held-out accuracy to `<output_path>/report`."""
    sentences = labelled_texts.filter(F.array_size("tokens") > 0)
    rules = write_and_read(
        train_tagging_rules(sentences.filter(~F.col("held_out"))),
        f"{output_path}/model",
    )
    held_out = sentences.filter("held_out").select(
        "sample_id", "tokens.word", "tokens.tag"
    )
    tagged = predict_tags(held_out, "word", rules, "predicted")
    tokens = tagged.select(
        "sample_id",
        F.posexplode(F.arrays_zip("word", "tag", "predicted")).alias("pos", "token"),
    )
    predictions = materialize(
        tokens.select("sample_id", "pos", "token.*").filter(F.col("word").isNotNull())
    )
    return TrainingResult(
        predictions,
        write_and_read(accuracy(predictions, "tag"), f"{output_path}/report"),
    )
