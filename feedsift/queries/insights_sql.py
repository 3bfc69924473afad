"""DuckDB reference SQL for the deterministic queries in `feedsift.queries.insights`."""

from __future__ import annotations

from feedsift.queries.common_sql import (
    EMOJI_CTES,
    CREATED_AT_TIMESTAMP,
    URL_PATTERN,
    POST_TEXT,
    STANCE_COUNTS,
    STANCES,
    TRANSLATED_CTES,
    WORD_CHARS,
    labelled_ctes,
    lowercase_sql,
    refined_ctes,
    texts,
    topic,
)
from feedsift.queries.words_sql import lemmatized_cte

_TOPIC_EXPR = f"{topic('sentiment_text')} AS subject_tag"

KEYWORD_HITS = rf"""
    SELECT keyword, word, count(*) AS n_uses, count(DISTINCT seq) AS n_posts
    FROM (SELECT seq, unnest(regexp_extract_all({lowercase_sql("sentiment_text")}, '\p{{L}}+')) AS word FROM posts)
    JOIN (SELECT unnest(['protest', 'embassy', 'rally', 'drone', 'missile', 'attack']) AS keyword)
        ON contains(word, keyword)
    GROUP BY keyword, word"""

DAILY_STANCE = f"""
    WITH {TRANSLATED_CTES}, {labelled_ctes("translated_posts")}
    SELECT ({CREATED_AT_TIMESTAMP})::DATE AS day, {_TOPIC_EXPR}, count(*) AS n_posts, {STANCE_COUNTS},
        count(*) FILTER (stance_category NOT IN {STANCES}) AS n_unlabelled,
        (n_pro - n_anti) / nullif(n_pro + n_anti + n_neutral, 0) AS net_stance
    FROM labelled GROUP BY 1, 2"""

TOPIC_BURSTS = f"""
    WITH timed AS (SELECT {_TOPIC_EXPR}, date_trunc('hour', {CREATED_AT_TIMESTAMP}) AS hour_start FROM posts),
    hourly AS (SELECT subject_tag, hour_start, count(*) AS n_posts FROM timed WHERE hour_start IS NOT NULL GROUP BY ALL)
    FROM (
        SELECT *, (
            SELECT count(*) FROM timed e WHERE e.subject_tag = h.subject_tag
            AND e.hour_start < h.hour_start AND e.hour_start >= h.hour_start - INTERVAL 24 HOURS) AS n_before
        FROM hourly h)
    WHERE n_posts >= 5 AND 8 * n_posts > n_before"""

TOP_LEMMAS = f"""
    WITH {refined_ctes()}, {lemmatized_cte("usually_cleaned")}
    SELECT subject_tag, (row_number() OVER (PARTITION BY subject_tag ORDER BY count(*) DESC, lemma))::INT AS place,
        lemma, count(*) AS n_uses, count(DISTINCT seq) AS n_posts
    FROM (
        SELECT seq, subject_tag, unnest(regexp_extract_all(v, '[^ ]+')) AS lemma
        FROM refined JOIN lemmatized ON t = md5({POST_TEXT}))
    GROUP BY subject_tag, lemma QUALIFY place <= 20"""

STANCE_KEYWORDS = f"""
    WITH {refined_ctes()}, {labelled_ctes("refined")},
    uses AS (
        SELECT stance_category, unnest(regexp_extract_all(final_text, '[^ ]+')) AS word
        FROM labelled WHERE stance_category IN {STANCES}),
    counts AS (
        SELECT stance_category, word, count(*) AS n_in, (sum(n_in) OVER (PARTITION BY word) - n_in)::BIGINT AS n_out,
            sum(n_in) OVER (PARTITION BY stance_category) AS inside, sum(n_in) OVER () AS total,
            (SELECT count(DISTINCT word) FROM uses) AS n_words
        FROM uses GROUP BY stance_category, word)
    SELECT stance_category,
        (row_number() OVER (PARTITION BY stance_category ORDER BY (n_in + 1) / (n_out + 1) DESC, word))::INT AS place,
        word, n_in, n_out, ((n_in + 1) / (inside + n_words)) / ((n_out + 1) / (total - inside + n_words)) AS ratio
    FROM counts QUALIFY place <= 20"""

EMOJI_BY_STANCE = f"""
    WITH {texts()}, {EMOJI_CTES}, {labelled_ctes()}
    SELECT name, stance_category, count(*) AS n_uses, count(DISTINCT seq) AS n_posts
    FROM labelled JOIN emoji_segments ON t = md5({POST_TEXT})
    WHERE name IS NOT NULL AND sentiment_text IS NOT NULL GROUP BY name, stance_category"""

HOSTS_BY_STANCE = rf"""
    WITH {labelled_ctes()}
    SELECT regexp_replace(lower(regexp_extract(regexp_replace(link, '^https?://', ''), '^[A-Za-z0-9.-]*')), '^www\.',
        '')
            AS host,
        stance_category, count(*) AS n_links, count(DISTINCT seq) AS n_posts, count(DISTINCT username) AS n_authors
    FROM (SELECT *, unnest(regexp_extract_all(sentiment_text, '{URL_PATTERN}')) AS link FROM labelled)
    WHERE host <> '' GROUP BY host, stance_category"""

HASHTAG_PAIRS = f"""
    WITH uses AS (
        SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM (
            SELECT DISTINCT seq, {lowercase_sql("found[2:]")} AS tag
            FROM (SELECT seq, unnest(regexp_extract_all(sentiment_text, '&?#[{WORD_CHARS}]+')) AS found FROM posts)
            WHERE found LIKE '#%'))
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
        count(*) * (SELECT count(*) FROM posts) / (a.n * b.n) AS lift
    FROM uses a JOIN uses b USING (seq) WHERE a.tag < b.tag GROUP BY a.tag, b.tag, a.n, b.n"""

AUTHOR_PROFILES = f"""
    WITH {labelled_ctes()}, timed AS (SELECT *, {CREATED_AT_TIMESTAMP} AS instant FROM labelled WHERE username IS NOT NULL),
    switches AS (
        SELECT seq, stance_category <> lag(stance_category)
            OVER (PARTITION BY username ORDER BY instant, seq) AS switched
        FROM timed WHERE instant IS NOT NULL AND stance_category IN ('Pro-Iran', 'Anti-Iran'))
    SELECT username, count(*) AS n_posts, count(DISTINCT sentiment_text) AS n_texts, {STANCE_COUNTS},
        min(instant) AS first_at, max(instant) AS last_at, count(*) FILTER (switched) AS n_switches
    FROM timed LEFT JOIN switches USING (seq) GROUP BY username"""

QUOTE_THREADS = """
    WITH RECURSIVE urls AS (
        SELECT url, coalesce(regexp_extract(sentiment_text, '^RE: (https://[^/ ]+/@[^/ ]+/[0-9]+)', 1), '') AS quoted
        FROM posts WHERE url <> '' QUALIFY seq = max(seq) OVER (PARTITION BY url)),
    threads AS (
        SELECT url, url AS root_url, 0::BIGINT AS depth FROM urls WHERE quoted NOT IN (SELECT url FROM urls)
        UNION ALL
        SELECT urls.url, root_url, depth + 1 FROM threads JOIN urls ON quoted = threads.url)
    SELECT url, root_url, depth FROM urls LEFT JOIN threads USING (url)"""
