"""Predefined `(spark, data_dir)` queries that run each operator on the full `documents` or `pages` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.llm.curriculum import plan_curriculum
from feedsift.llm.decontamination import find_contamination
from feedsift.llm.jaccard_join import SimilarityRule, find_near_duplicates
from feedsift.llm.language_id import fit_language_model, identify_language
from feedsift.llm.line_dedup import deduplicate_lines
from feedsift.llm.quality import fit_quality_model, score_quality
from feedsift.llm.token_alignment import TokenizerPair, Vocabulary, align_tokens
from feedsift.llm.token_counts import count_tokens
from feedsift.llm.token_links import count_links, score_links
from feedsift.llm.token_store import read_tokens, write_tokens
from feedsift.llm.tokenization import Tokenizer, tokenizer_path
from feedsift.llm.toxicity import fit_toxicity_model, score_toxicity
from feedsift.llm.url_filter import ALLOW, BLOCK, classify_urls
from feedsift.sources.scratch import new_scratch_path, persist_to_scratch
from feedsift.sources.tables import read_repartitioned, table_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_COUNTING_TOKENIZER = "piece_bpe_32k.model"
_CONTEXT_TOKENS = 4096
_TOXICITY_THRESHOLD = 0.3
_ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_side_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `labels` or `benchmark` table, using the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def diverging_schedule() -> Column:
    """Return a schedule where all source weights start at 2 and diverge, with means cycling through 1, 2 and 3."""
    return F.array(F.lit(2), 2 * (F.col("source_no") % 3))


def url_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_side_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_digest, "contaminated"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking texts whose three-word shingles have Jaccard similarity of at least 0.9.

    Documents with identical shingle sets share a `set_id`, and `partner_id` is another set linked to theirs.
    """
    return find_near_duplicates(
        _read_documents(spark, data_dir),
        SimilarityRule(shingle_words=3, min_percent=90),
    ).members


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs, keeping first occurrences. Return each text, its removed line count and longest run."""
    docs = deduplicate_lines(_read_documents(spark, data_dir)).docs
    return docs.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "longest_run",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in id order, then read back a summary of each from the files."""
    path = new_scratch_path(spark, "token-store")
    write_tokens(
        _read_documents(spark, data_dir),
        path,
        Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER)),
        EOS_TOKEN_ID,
    )
    return read_tokens(spark, path, with_ids=False)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        Tokenizer.from_file(tokenizer_path(_COUNTING_TOKENIZER)),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > _CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _fold_id(5).eqNullSafe(0)
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes both the heuristic rules and the isolation forest."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_side_table(spark, data_dir, "labels"))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-length curriculum, and return the number of words used from each document and its first position."""
    plan = plan_curriculum(_read_documents(spark, data_dir), diverging_schedule())
    usage = plan.uses.groupBy("key").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return plan.documents.join(usage, "key", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "first_position",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest training example, holding out 25% of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _fold_id(4).eqNullSafe(2)
    model = fit_toxicity_model(
        docs, read_side_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.get("evidence", 0)["example_id"].alias("nearest_example"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's trust and distrust scores."""
    return classify_urls(
        read_repartitioned(spark, data_dir, "pages"), url_rules(spark)
    ).pages


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score its links by corpus frequency."""
    tokenizer_pair = TokenizerPair(
        *(Vocabulary.from_file(tokenizer_path(name)) for name in _ALIGNED_TOKENIZERS)
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    aligned = align_tokens(
        _read_documents(spark, data_dir),
        tokenizer_pair,
        [*count_cols, "groups", "links"],
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = persist_to_scratch(
        aligned.select("doc_id", *count_cols, digest, "links"), "alignments"
    )
    return score_links(aligned, count_links(aligned)).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )
