"""Test that every query expressible in SQL returns the same rows as its reference SQL on edge-case tables."""

from __future__ import annotations

import pytest

from feedsift.queries import (
    cleaning,
    cleaning_sql,
    collection,
    collection_sql,
    files,
    files_sql,
    insights,
    insights_sql,
    languages,
    languages_sql,
    learning,
    learning_sql,
    refining,
    refining_sql,
    stance,
    stance_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    collection.timeline_scan: collection_sql.LANDED_PAGES,
    collection.status_explode: collection_sql.STATUSES,
    collection.page_stop: collection_sql.PAGE_OUTCOMES,
    collection.strip_markup: collection_sql.STRIPPED_STATUSES,
    collection.post_project: collection_sql.STATUSES_AS_POSTS,
    collection.min_length_filter: collection_sql.LONG_ENOUGH_POSTS,
    collection.collection_quota: collection_sql.QUOTA_BY_PAGE,
    collection.collection_counts: collection_sql.PAGE_PROGRESS,
    collection.page_cursor: collection_sql.FEED_STATES,
    collection.timeline_requests: collection_sql.NEXT_REQUESTS,
    collection.collect_posts: collection_sql.COLLECTED_POSTS,
    collection.preview: collection_sql.FIRST_POSTS,
    collection.collect_resume: collection_sql.RESUMED_POSTS,
    collection.collected_upsert: collection_sql.ARCHIVED_POSTS,
    collection.hashtag_yield: collection_sql.HASHTAG_YIELD,
    collection.cursor_audit: collection_sql.CURSOR_VERDICTS,
    collection.cursor_walk: collection_sql.CURSOR_STEPS,
    collection.instance_overlap: collection_sql.INSTANCE_OVERLAP,
    files.posts_csv_sink: files_sql.EXPORTED_POSTS,
    files.refined_csv_sink: files_sql.EXPORTED_REFINED_POSTS,
    cleaning.coerce_text: cleaning_sql.COERCED_TEXT,
    cleaning.flatten_newlines: cleaning_sql.FLATTENED_TEXT,
    cleaning.convert_emojis: cleaning_sql.TEXT_WITH_EMOJI_NAMES,
    cleaning.remove_artifacts: cleaning_sql.TEXT_WITHOUT_ARTIFACTS,
    cleaning.remove_urls: cleaning_sql.TEXT_WITHOUT_URLS,
    cleaning.remove_html_tags: cleaning_sql.TEXT_WITHOUT_HTML_TAGS,
    cleaning.remove_social_tags: cleaning_sql.TEXT_WITHOUT_SOCIAL_TAGS,
    cleaning.remove_numbers: cleaning_sql.TEXT_WITHOUT_NUMBERS,
    cleaning.remove_punctuation: cleaning_sql.TEXT_WITHOUT_PUNCTUATION,
    cleaning.normalize_whitespace: cleaning_sql.TEXT_WITH_SINGLE_SPACES,
    cleaning.lowercase: cleaning_sql.LOWER_CASE_TEXT,
    cleaning.remove_stopwords: cleaning_sql.TEXT_WITHOUT_STOP_WORDS,
    cleaning.clean_text: cleaning_sql.CLEANED_TEXTS,
    cleaning.clean_until_stable: cleaning_sql.STABLE_TEXTS,
    cleaning.cleaning_impact: cleaning_sql.STEP_IMPACT,
    cleaning.artifact_damage: cleaning_sql.DAMAGED_WORDS,
    cleaning.subject_tag: cleaning_sql.TOPICS,
    languages.detect_language: languages_sql.LANGUAGES,
    languages.language_drop: languages_sql.ENGLISH_POSTS,
    languages.row_limit: languages_sql.FIRST_ENGLISH_POSTS,
    languages.language_translate: languages_sql.TRANSLATED_POSTS,
    languages.translation_coverage: languages_sql.TRANSLATION_COVERAGE,
    languages.language_confusion: languages_sql.LANGUAGE_CONFUSION,
    languages.language_mix_daily: languages_sql.DAILY_LANGUAGE_MIX,
    words.spell_index: words_sql.DELETION_INDEX,
    words.spell_suggestions: words_sql.SUGGESTIONS,
    words.fix_spelling: words_sql.CORRECTED_TEXTS,
    words.spell_terms_merge: words_sql.MERGED_DICTIONARY,
    words.tokenize: words_sql.TOKENS,
    words.pos_tag: words_sql.TAGGED_TOKENS,
    words.pos_class: words_sql.WORD_CLASSES,
    words.lemmatize: words_sql.LEMMAS,
    stance.stance_prompt: stance_sql.DISTINCT_PROMPTS,
    stance.stance_label: stance_sql.CALL_LABELS,
    stance.stance_errors: stance_sql.FAILED_CALLS,
    stance.predict_stance: stance_sql.FIRST_LABELS,
    stance.stance_retry: stance_sql.RETRIED_LABELS,
    stance.stance_pacing_audit: stance_sql.RUN_PACING,
    stance.stance_conflicts: stance_sql.LABEL_CONFLICTS,
    refining.refine_posts: refining_sql.REFINED_POSTS,
    refining.refine_posts_full: refining_sql.FULLY_REFINED_POSTS,
    refining.refine_posts_translated: refining_sql.REFINED_TRANSLATED_POSTS,
    refining.refine_documents: refining_sql.REFINED_DOCUMENTS,
    refining.collect_and_refine: refining_sql.REFINED_COLLECTED_POSTS,
    refining.refine_incremental: refining_sql.REFINED_LATEST_VERSIONS,
    insights.topic_keyword_audit: insights_sql.KEYWORD_HITS,
    insights.topic_stance_daily: insights_sql.DAILY_STANCE,
    insights.topic_bursts: insights_sql.TOPIC_BURSTS,
    insights.top_lemmas_by_topic: insights_sql.TOP_LEMMAS,
    insights.stance_keywords: insights_sql.STANCE_KEYWORDS,
    insights.emoji_by_stance: insights_sql.EMOJI_BY_STANCE,
    insights.link_hosts_by_stance: insights_sql.HOSTS_BY_STANCE,
    insights.hashtag_pairs: insights_sql.HASHTAG_PAIRS,
    insights.author_profiles: insights_sql.AUTHOR_PROFILES,
    insights.quote_threads: insights_sql.QUOTE_THREADS,
    streams.stream_collect_posts: collection_sql.COLLECTED_POSTS,
    streams.stream_collection_progress: streams_sql.HOURLY_COLLECTION,
    streams.stream_refine_posts: refining_sql.REFINED_POSTS,
    streams.stream_topic_counts: streams_sql.SLIDING_TOPIC_COUNTS,
    streams.stream_stance_join: streams_sql.LATEST_USABLE_LABELS,
    learning.language_profile_build: learning_sql.NGRAM_PROFILES,
    learning.language_profile_detect: learning_sql.LANGUAGES_BY_PROFILE,
    learning.pos_lexicon_build: learning_sql.MOST_FREQUENT_TAGS,
}

# Together, these queries cover every execution strategy that is only selected for large inputs.
SIZE_SENSITIVE_QUERIES = [
    collection.collect_posts,
    collection.cursor_audit,
    collection.cursor_walk,
    collection.instance_overlap,
    files.posts_csv_sink,
    cleaning.convert_emojis,
    cleaning.remove_stopwords,
    languages.row_limit,
    languages.language_translate,
    words.fix_spelling,
    words.pos_tag,
    words.lemmatize,
    stance.stance_retry,
    insights.hashtag_pairs,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert (
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
        > 0
    )


@pytest.mark.parametrize(
    "query", SIZE_SENSITIVE_QUERIES, ids=lambda query: query.__name__
)
def test_large_data_strategies_match_reference_sql(
    spark, awkward_dir, large_data, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
