"""DuckDB reference queries for `feedsift.queries.collection`."""

from __future__ import annotations

from feedsift.queries.common_sql import POST_COLUMNS, flatten_text_sql, lowercase_sql

PAGES_CTES = f"""
    parsed AS (
        SELECT *, CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS elements
        FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM page_log)),
    judged AS (
        SELECT * EXCLUDE (body), CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'error'
            WHEN elements IS NULL OR len([e FOR e IN elements IF json_type(e) = 'OBJECT']) < len(elements)
                THEN 'malformed'
            WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS outcome
        FROM parsed),
    pages AS (
        SELECT judged.*, greatest(coalesce(quota, 2000), 0)::BIGINT AS quota,
            (CASE WHEN outcome = 'ok' THEN len(elements) ELSE 0 END)::INT AS n_statuses,
            CASE WHEN outcome = 'ok' THEN elements[-1] ->> 'id' END AS next_max_id,
            bool_and(outcome = 'ok') OVER (PARTITION BY feed_id ORDER BY page_no) AS before_stop
        FROM judged LEFT JOIN feeds USING (feed_id)),
    statuses AS (
        SELECT feed_id, page_no, pos, s ->> 'id' AS status_id, s ->> 'created_at' AS created_at,
            s ->> '$.account.username' AS username, s ->> 'content' AS content, s ->> 'url' AS url,
            regexp_replace(content, '<[^<]+?>', '', 'g') AS stripped,
            coalesce(length(stripped) > 30, false) AS long_enough, {flatten_text_sql("stripped")} AS sentiment_text
        FROM (
            SELECT feed_id, page_no, unnest(elements) AS s, (generate_subscripts(elements, 1) - 1)::INT AS pos
            FROM pages WHERE outcome = 'ok')),
    counted_pages AS (
        SELECT *, (sum(n_kept) OVER (PARTITION BY feed_id ORDER BY page_no))::BIGINT AS running_count
        FROM (
            SELECT pages.*, coalesce(n_kept, 0)::INT AS n_kept FROM pages LEFT JOIN (
                SELECT feed_id, page_no, count(*) AS n_kept FROM statuses WHERE long_enough GROUP BY ALL
            ) USING (feed_id, page_no)))"""

COLLECTED_CTES = f"""{PAGES_CTES},
    collected AS (
        SELECT feed_id, page_no, pos, {POST_COLUMNS}, instance, hashtag, fetched_at,
            row_number() OVER (PARTITION BY feed_id ORDER BY page_no, pos) AS post_no
        FROM statuses JOIN pages USING (feed_id, page_no) WHERE before_stop AND long_enough QUALIFY post_no <= quota)"""

_FETCHED_CTES = f"{PAGES_CTES}, fetched AS (FROM counted_pages WHERE before_stop AND running_count - n_kept < quota)"

LANDED_PAGES = """
    SELECT DISTINCT feed_id, page_no, instance, hashtag, max_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        status_code, length(body) AS body_chars
    FROM page_log"""

STATUSES = f"WITH {PAGES_CTES} SELECT feed_id, page_no, pos, status_id, created_at, username, content, url FROM statuses"

PAGE_OUTCOMES = f"WITH {PAGES_CTES} SELECT feed_id, page_no, outcome, n_statuses, before_stop FROM pages"

STRIPPED_STATUSES = f"""
    WITH {PAGES_CTES}
    SELECT feed_id, page_no, pos, length(stripped)::INT AS stripped_chars, long_enough, sentiment_text FROM statuses"""

STATUSES_AS_POSTS = (
    f"WITH {PAGES_CTES} SELECT feed_id, page_no, pos, {POST_COLUMNS} FROM statuses"
)

LONG_ENOUGH_POSTS = f"{STATUSES_AS_POSTS} WHERE long_enough"

QUOTA_BY_PAGE = f"""
    WITH {COLLECTED_CTES}
    SELECT feed_id, page_no, quota, count(pos)::INT AS n_taken, (n_kept - count(pos))::INT AS n_trimmed
    FROM counted_pages LEFT JOIN collected USING (feed_id, page_no) WHERE before_stop
    GROUP BY feed_id, page_no, quota, n_kept"""

PAGE_PROGRESS = f"WITH {_FETCHED_CTES} SELECT feed_id, page_no, n_statuses, n_kept, running_count, next_max_id FROM fetched"

FEED_STATES = f"""
    WITH {_FETCHED_CTES},
    last_pages AS (
        SELECT feed_id, running_count, next_max_id, count(*) OVER (PARTITION BY feed_id) AS n FROM fetched
        QUALIFY page_no = max(page_no) OVER (PARTITION BY feed_id)),
    stops AS (SELECT feed_id, arg_min(outcome, page_no) AS outcome FROM pages WHERE outcome <> 'ok' GROUP BY feed_id)
    SELECT feed_id, coalesce(n, 0) AS n_pages, least(coalesce(running_count, 0), wanted) AS final_count, next_max_id,
        CASE WHEN final_count = wanted THEN 'quota' ELSE coalesce(outcome, 'open') END AS state
    FROM (
        SELECT feed_id, greatest(coalesce(quota, 2000), 0) AS wanted FROM feeds
        UNION SELECT feed_id, quota FROM pages)
    LEFT JOIN last_pages USING (feed_id) LEFT JOIN stops USING (feed_id)"""

NEXT_REQUESTS = f"""
    WITH {PAGES_CTES},
    last_pages AS (FROM counted_pages QUALIFY page_no = max(page_no) OVER (PARTITION BY feed_id)),
    last_good AS (FROM pages WHERE outcome = 'ok' QUALIFY page_no = max(page_no) OVER (PARTITION BY feed_id))
    SELECT feed_id, coalesce(p.page_no::BIGINT + 1, 0) AS page_no,
        concat('https://', f.instance, '/api/v1/timelines/tag/', url_encode(f.hashtag), '?limit=50',
            '&max_id=' || url_encode(g.next_max_id)) AS url,
        coalesce(f.quota, 2000) - coalesce(running_count, 0) AS posts_wanted
    FROM feeds f LEFT JOIN last_pages p USING (feed_id) LEFT JOIN last_good g USING (feed_id)
    WHERE posts_wanted > 0 AND (g.page_no IS NULL OR g.next_max_id <> '')
        AND feed_id NOT IN (SELECT feed_id FROM pages WHERE outcome = 'empty')"""

COLLECTED_POSTS = (
    f"WITH {COLLECTED_CTES} SELECT feed_id, page_no, pos, {POST_COLUMNS} FROM collected"
)

FIRST_POSTS = f"""
    WITH {COLLECTED_CTES}
    SELECT feed_id, post_no::INT AS post_no, username, sentiment_text FROM collected WHERE post_no <= 10"""

RESUMED_POSTS = f"""
    WITH {PAGES_CTES},
    attempts AS (
        SELECT feed_id, page_no, quota, bool_or(outcome = 'empty') OVER so_far AS ended,
            (1 + count(*) FILTER (outcome IN ('error', 'malformed')) OVER so_far)::INT AS attempt
        FROM pages WINDOW so_far AS (PARTITION BY feed_id ORDER BY page_no))
    SELECT feed_id, page_no, pos, attempt, {POST_COLUMNS}
    FROM statuses JOIN attempts USING (feed_id, page_no) WHERE long_enough AND NOT ended
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY page_no, pos) <= quota"""

ARCHIVED_POSTS = f"""
    WITH {COLLECTED_CTES}
    SELECT url, created_at, username, sentiment_text,
        min(fetched_at) OVER (PARTITION BY url) AS first_fetched_at, fetched_at AS last_fetched_at
    FROM collected WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, feed_id DESC, page_no DESC, pos DESC) = 1"""

HASHTAG_YIELD = f"""
    WITH {COLLECTED_CTES},
    fates AS (
        SELECT pages.hashtag, feed_id, page_no, collected.url, CASE
            WHEN pos IS NULL THEN NULL WHEN NOT before_stop THEN 'after_stop' WHEN NOT long_enough THEN 'short'
            WHEN post_no IS NOT NULL THEN 'collected' ELSE 'over_quota' END AS fate
        FROM pages LEFT JOIN statuses USING (feed_id, page_no) LEFT JOIN collected USING (feed_id, page_no, pos))
    SELECT {lowercase_sql("hashtag")} AS hashtag, count(DISTINCT feed_id) AS n_feeds,
        count(DISTINCT (feed_id, page_no)) AS n_pages, count(fate) AS n_statuses,
        count(*) FILTER (fate = 'after_stop') AS n_after_stop, count(*) FILTER (fate = 'short') AS n_short,
        count(*) FILTER (fate = 'collected') AS n_collected, count(*) FILTER (fate = 'over_quota') AS n_over_quota,
        count(DISTINCT url) AS n_urls
    FROM fates GROUP BY 1"""

CURSOR_VERDICTS = f"""
    WITH {PAGES_CTES},
    repeats AS (
        SELECT feed_id, page_no, count(*) AS n FROM statuses s
        WHERE EXISTS (FROM statuses e WHERE e.feed_id = s.feed_id AND e.status_id = s.status_id
            AND e.page_no < s.page_no)
        GROUP BY ALL)
    SELECT p.feed_id, p.page_no, good.next_max_id AS expected_max_id, CASE
            WHEN p.page_no <> coalesce(lag(p.page_no::BIGINT) OVER (PARTITION BY p.feed_id ORDER BY p.page_no) + 1, 0)
            THEN 'gap'
            WHEN p.max_id IS DISTINCT FROM good.next_max_id THEN 'mismatch' ELSE 'ok' END AS verdict,
        coalesce(n, 0) AS n_repeated
    FROM pages p LEFT JOIN repeats USING (feed_id, page_no)
    ASOF LEFT JOIN (FROM pages WHERE outcome = 'ok') good ON p.feed_id = good.feed_id AND p.page_no > good.page_no"""

CURSOR_STEPS = f"""
    WITH RECURSIVE {PAGES_CTES},
    firsts AS (
        SELECT feed_id, page_no, max_id, next_max_id FROM pages WHERE outcome = 'ok'
        QUALIFY row_number() OVER (PARTITION BY feed_id, max_id ORDER BY fetched_at, page_no) = 1),
    walk AS (
        SELECT feed_id, page_no, next_max_id, [page_no] AS visited FROM firsts WHERE max_id IS NULL
        UNION ALL
        SELECT p.feed_id, p.page_no, p.next_max_id, list_append(visited, p.page_no)
        FROM walk w JOIN firsts p ON p.feed_id = w.feed_id AND p.max_id = w.next_max_id
        WHERE NOT list_contains(visited, p.page_no))
    SELECT feed_id, len(visited) - 1 AS step, page_no, next_max_id FROM walk"""

INSTANCE_OVERLAP = f"""
    WITH {COLLECTED_CTES},
    seen AS (
        SELECT *, count(*) OVER (PARTITION BY hashtag, instance) AS n
        FROM (SELECT DISTINCT {lowercase_sql("hashtag")} AS hashtag, instance, url FROM collected WHERE url <> ''))
    SELECT hashtag, a.instance AS instance_a, b.instance AS instance_b, a.n AS n_a, b.n AS n_b,
        count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS overlap
    FROM seen a JOIN seen b USING (hashtag, url) WHERE a.instance < b.instance GROUP BY 1, 2, 3, 4, 5"""
