"""Queries that train a model, save it, and run inference with the saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions import grammar
from feedsift.functions.text import coerce_text
from feedsift.functions.topics import GENERAL
from feedsift.models import language, stance, tagger, themes, topics
from feedsift.models.context_spelling import ContextSpeller
from feedsift.models.lattice_spelling import LatticeSpeller
from feedsift.models.self_training import self_train
from feedsift.models.sequence_tagger import train_sequence_tagger
from feedsift.operators.cleaning import CHARACTER_STEPS, clean_text
from feedsift.operators.lemmas import TaggingLemmatizer
from feedsift.operators.lexicons import Lexicons
from feedsift.operators.stance import with_recorded_stance
from feedsift.plans.refine import DEFAULT_OPTIONS, RefineOptions, refine
from feedsift.reports.cleaning import compare_with_baseline_speller
from feedsift.sources.lexicon_files import build_pos_lexicon
from feedsift.sources.scratch import (
    materialize,
    new_scratch_path,
    persist_to_scratch,
    write_and_read,
)
from feedsift.sources.tables import TEXT_COLUMN, read_repartitioned, read_table


def _read_refined_posts(
    spark: SparkSession, data_dir: str, options: RefineOptions = DEFAULT_OPTIONS
) -> DataFrame:
    return refine(
        read_repartitioned(spark, data_dir, "posts"),
        options,
        Lexicons.from_folder(spark, data_dir),
    )


def _source_id_columns(table: str, key_column: str) -> tuple[Column, Column]:
    return F.lit(table).alias("source"), F.col(key_column).alias("id")


def language_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a character n-gram profile for each language in the labelled texts."""
    profiles = language.build_ngram_profiles(
        read_repartitioned(spark, data_dir, "labelled_texts")
    )
    return write_and_read(profiles, new_scratch_path(spark, "language-profiles"))


def language_profile_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's language and score using the saved profiles, and write a held-out accuracy report."""
    detector = language.ProfileDetector(language_profile_build(spark, data_dir))
    report = language.held_out_accuracy(
        read_repartitioned(spark, data_dir, "labelled_texts"), detector
    )
    report.write.parquet(new_scratch_path(spark, "language-profile-accuracy"))
    return detector.detect(
        read_repartitioned(spark, data_dir, "posts"), TEXT_COLUMN, score="score"
    ).select("seq", "lang", "score")


def pos_lexicon_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the POS lexicon, mapping each word to its most frequent tag, from the annotated training sentences."""
    sentences = read_table(spark, data_dir, "labelled_texts").filter(~F.col("held_out"))
    return write_and_read(
        build_pos_lexicon(sentences), new_scratch_path(spark, "pos-lexicon")
    )


def learn_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector, and predict the language of the held-out texts."""
    texts = read_repartitioned(spark, data_dir, "labelled_texts")
    return language.train_language_detector(
        texts, new_scratch_path(spark, "language-model")
    ).predictions


def learn_pos_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a part-of-speech tagger, and tag the held-out sentences."""
    texts = read_repartitioned(spark, data_dir, "labelled_texts")
    return tagger.train_tagger(
        texts, new_scratch_path(spark, "tagger-model")
    ).predictions


def learn_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a stance classifier on the recorded labels, and predict the stance of every post."""
    labelled_posts = with_recorded_stance(
        read_repartitioned(spark, data_dir, "posts"),
        read_table(spark, data_dir, "stance_log"),
    )
    return stance.train_stance_classifier(
        labelled_posts, new_scratch_path(spark, "stance-model")
    ).predictions


def learn_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for the two keyword topics on their context words, and score every refined post."""
    return topics.train_topic_classifier(
        _read_refined_posts(spark, data_dir), new_scratch_path(spark, "topic-model")
    ).predictions


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in posts that match no keyword, with top words as candidates for new keyword rules."""
    return themes.discover_themes(
        _read_refined_posts(spark, data_dir).filter(F.col("subject_tag") == GENERAL)
    )


def fix_spelling_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the English posts and correct their spelling with a bigram model trained on the same posts."""
    refined = _read_refined_posts(spark, data_dir, RefineOptions(steps=CHARACTER_STEPS))
    cleaned = materialize(refined.select("seq", F.col("final_text").alias("text")))
    speller = ContextSpeller(read_table(spark, data_dir, "spell_terms"), cleaned)
    return speller.correct(cleaned.withColumn("corrected", F.col("text")), "corrected")


def repair_word_boundaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and correct all posts and held-out proofread posts with a lattice speller trained on the posts.

    Writes held-out error rates for the speller and the nearest-term baseline to `<output>/report`.
    """
    lexicons = Lexicons.from_folder(spark, data_dir)
    output = output or new_scratch_path(spark, "lattice-spelling")
    posts = read_repartitioned(spark, data_dir, "posts").select(
        *_source_id_columns("posts", "seq"), F.col(TEXT_COLUMN).alias("text")
    )
    reference_text = F.when(F.col("text").isNotNull(), F.col("meant_text")).alias(
        "meant_text"
    )
    proofread = read_repartitioned(spark, data_dir, "proofread_posts").filter(
        "held_out"
    )
    texts = posts.unionByName(
        proofread.select(
            *_source_id_columns("proofread_posts", "proof_id"), "text", reference_text
        ),
        True,
    )
    texts = materialize(clean_text(texts, "text", CHARACTER_STEPS, lexicons, "text"))
    speller = LatticeSpeller(
        lexicons.table("spell_terms"), texts.filter("source = 'posts'")
    )
    eval_text = F.when(F.col("meant_text").isNotNull(), F.col("text"))
    texts = materialize(
        speller.correct(
            texts.withColumns({"corrected": F.col("text"), "text": eval_text}),
            "corrected",
        )
    )
    compare_with_baseline_speller(texts, "lattice", lexicons).write.parquet(
        f"{output}/report"
    )
    return texts.select("source", "id", "corrected")


def language_self_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Self-train a detector on the posts and word lists only, and predict the language of all posts and labelled texts.

    Saves the model to `<output>/model` and an accuracy comparison with the word-list baseline to `<output>/report`.
    """
    posts = read_repartitioned(spark, data_dir, "posts")
    stop_words = read_table(spark, data_dir, "stop_words")
    output = output or new_scratch_path(spark, "self-trained-languages")
    detector = self_train(posts, TEXT_COLUMN, stop_words, f"{output}/model")
    labelled_texts = read_repartitioned(spark, data_dir, "labelled_texts").select(
        "sample_id", "text", "lang"
    )
    labelled_texts = materialize(detector.detect(labelled_texts, "text", "predicted"))
    language.compare_accuracy_with_word_lists(labelled_texts, stop_words).write.parquet(
        f"{output}/report"
    )
    post_predictions = detector.detect(posts, TEXT_COLUMN, "predicted").select(
        *_source_id_columns("posts", "seq"), "predicted"
    )
    return post_predictions.union(
        labelled_texts.select(
            *_source_id_columns("labelled_texts", "sample_id"), "predicted"
        )
    )


def lemmatize_with_trained_tagger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sequence tagger, and return the tag and lemma of every token in the posts and held-out sentences.

    Saves the model to `<output>/model` and its held-out accuracy to `<output>/report`.
    """

    def normalize_and_index(token: Column, pos: Column) -> Column:
        return F.when(
            token["word"].isNotNull(),
            token.withField("word", F.lower(token["word"])).withField("pos", pos),
        )

    sentences = read_repartitioned(spark, data_dir, "labelled_texts")
    output = output or new_scratch_path(spark, "sequence-tagger")
    model = train_sequence_tagger(sentences.filter("NOT held_out"), f"{output}/model")
    tokens = grammar.tokens(F.lower(coerce_text(F.col(TEXT_COLUMN)))).alias("token")
    posts = read_repartitioned(spark, data_dir, "posts").select(
        *_source_id_columns("posts", "seq"), tokens
    )
    held_out = sentences.filter("held_out").withColumn(
        "hand", F.array_compact(F.transform("tokens", normalize_and_index))
    )
    held_out = held_out.select(
        *_source_id_columns("labelled_texts", "sample_id"),
        F.col("hand.word").alias("token"),
        "hand",
    )
    lemmatizer = TaggingLemmatizer(model, read_table(spark, data_dir, "lemma_lexicon"))

    def lemmatize_and_explode(texts: DataFrame, *extra_columns: str) -> DataFrame:
        exploded = F.posexplode(
            F.arrays_zip("token", "tag", "lemma", *extra_columns)
        ).alias("pos", "one")
        analysed = lemmatizer.analyse(texts, "token", "tag", "lemma")
        return analysed.select("source", "id", exploded).select(
            "source", "id", "pos", "one.*"
        )

    # Only the held-out tokens are read twice, so the post tokens are not persisted.
    held_out = lemmatize_and_explode(held_out.filter(F.array_size("hand") > 0), "hand")
    held_out = held_out.withColumns(
        {"pos": F.col("hand.pos"), "hand_tag": F.col("hand.tag")}
    ).drop("hand")
    held_out = persist_to_scratch(held_out, "held-out-tokens")
    model.accuracy(held_out).write.parquet(f"{output}/report")
    return lemmatize_and_explode(posts).unionByName(held_out.drop("hand_tag"))
