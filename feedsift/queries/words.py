"""Queries for spelling correction, tokenization, part-of-speech tagging and lemmatization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions import grammar
from feedsift.functions.text import coerce_text
from feedsift.operators import spelling
from feedsift.operators.cleaning import CHARACTER_STEPS, clean_text
from feedsift.operators.lexicons import Lexicons
from feedsift.plans.dictionary import Dictionary
from feedsift.reports.cleaning import (
    compute_error_rates,
    count_spelling_errors,
    suggest_spellings,
)
from feedsift.sources.scratch import materialize, new_scratch_path, write_and_read
from feedsift.sources.tables import TEXT_COLUMN, read_repartitioned, read_table


def spell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary's lookup index and store it for later runs."""
    return write_and_read(
        spelling.spell_index(read_repartitioned(spark, data_dir, "spell_terms")),
        new_scratch_path(spark, "spell-index"),
    )


def spell_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-vocabulary word in the posts with its best correction."""
    return suggest_spellings(
        read_repartitioned(spark, data_dir, "posts"),
        Lexicons.from_folder(spark, data_dir),
    )


def fix_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each post and correct misspelled, concatenated and incorrectly split words."""
    posts = read_repartitioned(spark, data_dir, "posts")
    lexicons = Lexicons.from_folder(spark, data_dir)
    texts = posts.select("seq", F.col(TEXT_COLUMN).alias("corrected"))
    return clean_text(
        texts, "corrected", [*CHARACTER_STEPS, "fix_spelling"], lexicons, "corrected"
    )


def spelling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where spelling correction fixes or introduces errors in proofread posts, and save the overall rates."""
    proofread = read_repartitioned(spark, data_dir, "proofread_posts")
    lexicons = Lexicons.from_folder(spark, data_dir)
    errors = materialize(count_spelling_errors(proofread, lexicons))
    compute_error_rates(errors).write.parquet(
        new_scratch_path(spark, "spelling-error-rates")
    )
    return errors


def spell_terms_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge frequent words from English posts into a stored dictionary, so that names are not autocorrected."""
    dictionary = Dictionary(
        spark,
        new_scratch_path(spark, "dictionary"),
        Lexicons.from_folder(spark, data_dir),
    )
    dictionary.learn(read_repartitioned(spark, data_dir, "posts"))
    return dictionary.terms()


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the posts into one row per word, contraction suffix or punctuation mark."""
    tokens = grammar.tokens(coerce_text(F.col(TEXT_COLUMN)))
    return read_repartitioned(spark, data_dir, "posts").select(
        "seq", F.posexplode(tokens).alias("pos", "token")
    )


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's part-of-speech tag and the POS class used to look up its lemma."""
    posts = read_repartitioned(spark, data_dir, "posts").select(
        "seq", coerce_text(F.col(TEXT_COLUMN)).alias(TEXT_COLUMN)
    )
    tagged = Lexicons.from_folder(spark, data_dir).tagger.tag(posts, TEXT_COLUMN)
    return tagged.withColumn("pos_class", grammar.pos_class(F.col("tag")))


def pos_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS class of each manually tagged token, as ground truth for evaluating predictions."""
    tokens = read_table(spark, data_dir, "labelled_texts").select(
        "sample_id", F.posexplode("tokens").alias("pos", "token")
    )
    return tokens.select(
        "sample_id",
        "pos",
        "token.*",
        grammar.pos_class(F.col("token.tag")).alias("pos_class"),
    )


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each post and replace its tokens with their lemmas."""
    posts = read_repartitioned(spark, data_dir, "posts")
    lexicons = Lexicons.from_folder(spark, data_dir)
    return clean_text(posts, TEXT_COLUMN, ["lemmatize"], lexicons, "lemmas").select(
        "seq", "lemmas"
    )
