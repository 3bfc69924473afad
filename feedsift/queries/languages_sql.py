"""DuckDB reference SQL for the queries in `feedsift.queries.languages`."""

from __future__ import annotations

from feedsift.queries.common_sql import (
    DETECTED_CTES,
    CREATED_AT_TIMESTAMP,
    POST_COLUMNS,
    POST_TEXT,
    TRANSLATED_CTES,
    languages,
    texts,
)

LANGUAGES = f"WITH {DETECTED_CTES} SELECT seq, lang, score FROM detected"

ENGLISH_POSTS = (
    f"WITH {DETECTED_CTES} SELECT seq, {POST_COLUMNS} FROM detected WHERE lang = 'en'"
)

FIRST_ENGLISH_POSTS = f"""
    WITH {DETECTED_CTES}
    SELECT seq, row_number() OVER (ORDER BY seq) AS row_no, {POST_COLUMNS} FROM detected WHERE lang = 'en'
    QUALIFY row_no <= 1000"""

TRANSLATED_POSTS = f"WITH {TRANSLATED_CTES} SELECT seq, sentiment_text, was_translated FROM translated_posts"

TRANSLATION_COVERAGE = f"""
    WITH {TRANSLATED_CTES}, {texts("translated_posts")}, {languages()}
    SELECT p.lang, count(*) AS n_posts, count(*) FILTER (was_translated) AS n_translated,
        count(*) FILTER (asked AND NOT was_translated) AS n_failed, count(*) FILTER (NOT asked) AS n_unasked,
        count(*) FILTER (was_translated AND languages.lang = 'en') AS n_now_english
    FROM (SELECT *, original IN (SELECT source_text FROM translation_log) AS asked FROM translated_posts) p
    JOIN languages ON t = md5({POST_TEXT}) WHERE p.lang <> 'en' GROUP BY p.lang"""

LANGUAGE_CONFUSION = f"""
    WITH {texts("labelled_texts", "coalesce(text, 'nan')")}, {languages()}
    SELECT l.lang, languages.lang AS detected, count(*) AS n_texts,
        n_texts / sum(n_texts) OVER (PARTITION BY l.lang) AS share
    FROM labelled_texts l JOIN languages ON t = md5(coalesce(text, 'nan')) WHERE l.lang IS NOT NULL GROUP BY 1, 2"""

DAILY_LANGUAGE_MIX = f"""
    WITH {DETECTED_CTES}
    SELECT day, lang, count(*) AS n_posts, n_posts / sum(n_posts) OVER (PARTITION BY day) AS share
    FROM (SELECT ({CREATED_AT_TIMESTAMP})::DATE AS day, lang FROM detected) GROUP BY day, lang"""
