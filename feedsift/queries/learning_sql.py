"""DuckDB reference SQL for the deterministic queries in `feedsift.queries.learning`."""

from __future__ import annotations

from feedsift.queries.common_sql import lowercase_sql

NGRAM_PROFILES = rf"""
    WITH words AS (
        SELECT lang, '_' || unnest(regexp_extract_all({lowercase_sql("text")}, '\p{{L}}+')) || '_' AS padded
        FROM labelled_texts WHERE NOT held_out AND lang IS NOT NULL),
    features AS (
        SELECT lang, substr(padded, unnest(range(1, length(padded) - n + 2)), n) AS feature
        FROM (SELECT *, unnest([1, 2, 3]) AS n FROM words))
    SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, feature))::INT AS place,
        feature, count(*) AS weight
    FROM features WHERE feature <> '_' GROUP BY lang, feature QUALIFY place <= 300"""

LANGUAGES_BY_PROFILE = rf"""
    WITH profiles AS ({NGRAM_PROFILES}),
    post_words AS (
        SELECT seq, '_' || unnest(regexp_extract_all({lowercase_sql("sentiment_text")}, '\p{{L}}+')) || '_' AS padded
        FROM posts),
    post_features AS (
        SELECT seq, substr(padded, unnest(range(1, length(padded) - n + 2)), n) AS feature
        FROM (SELECT *, unnest([1, 2, 3]) AS n FROM post_words)),
    best AS (
        SELECT seq, lang, sum(301 - place) AS score FROM post_features JOIN profiles USING (feature) GROUP BY seq, lang
        QUALIFY row_number() OVER (PARTITION BY seq ORDER BY score DESC, lang) = 1)
    SELECT seq, coalesce(lang, 'unknown') AS lang, coalesce(score, 0)::BIGINT AS score
    FROM posts LEFT JOIN best USING (seq)"""

MOST_FREQUENT_TAGS = f"""
    SELECT {lowercase_sql("token.word")} AS word, token.tag AS tag
    FROM (SELECT unnest(tokens) AS token FROM labelled_texts WHERE NOT held_out)
    WHERE word IS NOT NULL AND tag IS NOT NULL GROUP BY word, tag
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, tag) = 1"""
